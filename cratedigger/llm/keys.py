"""Row keys and join keys shared by the text jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedigger.session import new_run_dir

# A side is broadcast only when its counted rows, at a known width, stay below this size.
BROADCAST_BYTES = 64 * 1024 * 1024


def row_key(id_column: str, text_column: str) -> Column:
    """Identifies a document by its id and a hash of its text.

    Inside a struct, missing values compare as equal, so rows without an id join like any others.
    Rows that repeat both id and text are one document listed several times.
    """
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("digest"))


def reshuffled(hashed: Column) -> Column:
    """A one-to-one image of a 64-bit hash to join on after grouping by that hash.

    Spark splits an oversized join partition only if both sides are shuffled for the join itself.
    The output of ``groupBy(hash)`` is not shuffled again for a join on ``hash``, but it is for a
    join on this image, so a hash shared by a third of all rows no longer lands in one task.
    """
    return F.bitwise_not(hashed)


def broadcast_if_counted_small(side: DataFrame, rows: int, row_bytes: int) -> DataFrame:
    """Broadcast ``side`` when ``rows`` (a count of it) times ``row_bytes`` is small; else shuffle."""
    return F.broadcast(side) if rows * row_bytes <= BROADCAST_BYTES else side


def one_row_each(df: DataFrame, array: Column, name: str) -> DataFrame:
    """``df`` with one row per element of ``array``, which must hold no nulls.

    For a plain ``explode`` Spark adds a filter on the array's size and moves it below earlier
    projections, where costly arrays are computed again for every element.
    """
    return df.withColumn(name, F.explode_outer(array)).where(F.col(name).isNotNull())


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet below the session's shared checkpoint folder and read back.

    Unlike a checkpoint this computes ``df`` once and compresses it. Later steps read the files, so a
    lost executor costs no recomputation of what came before.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)
