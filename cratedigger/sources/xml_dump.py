"""Catalog dumps as XML files: one ``<release>`` element per record, read with a declared schema.

A dump may be one file or a folder of shards; shards let the scan split across tasks, since a single
large XML file is read by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.functions.release_xml import CORRUPT, RELEASE_XML_SCHEMA, XML_OPTIONS, clean_text, joined_texts
from cratedigger.operators.numbering import numbered


def read_dump_file(spark: SparkSession, path: str) -> DataFrame:
    """A dump file or folder as ``entry_no, release_xml``: the text of each ``<release>`` element, numbered
    in file order. Files are cut at end tags, so one large file is read by many tasks and a broken element
    spoils only itself. Text left after the last end tag becomes an entry too, and is rejected when parsed."""
    parts = spark.read.option("lineSep", "</release>").text(path).select(
        "value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    rows = numbered(parts, [F.col("file_path"), F.col("file_block_start"), F.col("row")], "entry_no")
    body = F.regexp_replace("value", r"^\s*(<\?xml[^>]*\?>)?\s*<releases[^>]*>|</releases>\s*$", "")
    return rows.withColumn("body", body).where(F.col("body").rlike(r"\S")).select(
        "entry_no", F.concat("body", F.lit("</release>")).alias("release_xml"))


def read_release_xml(spark: SparkSession, path: str) -> DataFrame:
    """Nested release records ``_id, title, artists, genres`` plus the corrupt-record column."""
    return (spark.read.format("xml").schema(RELEASE_XML_SCHEMA).option("rowTag", "release")
            .options(**XML_OPTIONS).load(path))


def flatten_releases(nested: DataFrame) -> DataFrame:
    """``release_id, title, artist, genre`` from parsed records with an integer id; texts trimmed,
    artists and genres joined with ``'; '`` in document order, absent or empty values NULL."""
    ok = nested.where(F.col(CORRUPT).isNull()).withColumn("x", F.struct(*[F.col(c) for c in ("title", "artists", "genres")]))
    rid = F.expr("try_cast(trim(_id) AS BIGINT)")
    return ok.where(rid.isNotNull()).select(
        rid.alias("release_id"), clean_text(F.col("x.title")).alias("title"),
        joined_texts(F.col("x.artists.artist.name")).alias("artist"), joined_texts(F.col("x.genres.genre")).alias("genre"))
