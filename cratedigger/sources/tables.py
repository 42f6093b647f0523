"""Keyed tables stored as Parquet snapshots.

Each keyed table (releases, scored releases, users) is a folder of immutable versions
``v=000001, v=000002, ...``. A version is written completely before a one-row entry is appended to the
table's ``_log`` folder, so readers only ever see finished versions and a job never overwrites the
version it is reading. A crashed write leaves an unlogged folder that the rerun overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version INT, path STRING, consumed_batch BIGINT, committed_at TIMESTAMP"


def table_path(base_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table from a folder of tables; its schema comes from the Parquet footer."""
    return spark.read.parquet(table_path(base_dir, name))


# Formats told by how a path ends, with the options that a table without a declared schema needs.
FORMATS = {"csv": {"header": "true", "inferSchema": "true"}, "json": {}, "orc": {}, "parquet": {}}


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a snapshot table, or else a file or folder in the format that its name
    ends in, such as ``users.csv``; Parquet if it names none."""
    if latest_version(spark, path):
        return read_latest(spark, path)
    ending = path.rstrip("/").rpartition(".")[2].lower()
    kind = ending if ending in FORMATS else "parquet"
    return spark.read.format(kind).options(**FORMATS[kind]).load(path)


def load_new_table(df: DataFrame, path: str) -> str:
    """First load of a keyed table; fails if the table already exists."""
    df.write.mode("errorifexists").parquet(path)
    return path


def _log_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/_log"


def read_log(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The committed versions of a snapshot table, or None if it has none yet."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_log_path(table_dir))
    except Exception as exc:  # a missing folder is an empty history
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def latest_version(spark: SparkSession, table_dir: str) -> dict | None:
    """The newest committed version as ``{version, path, consumed_batch}``, or None."""
    log = read_log(spark, table_dir)
    if log is None:
        return None
    row = log.orderBy(F.desc("version")).select("version", "path", "consumed_batch").first()
    return row.asDict() if row else None


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the newest committed version of a snapshot table."""
    latest = latest_version(spark, table_dir)
    if latest is None:
        raise FileNotFoundError(f"no committed version in {table_dir}")
    return spark.read.parquet(latest["path"])


def write_snapshot(df: DataFrame, table_dir: str, consumed_batch: int | None = None,
                   version: int | None = None) -> dict:
    """Write ``df`` as the next version of a snapshot table and commit it to the log.

    ``version`` pins the number (a rerun of a crashed job passes the number it was writing);
    ``consumed_batch`` records the last staging batch folded into this version.
    """
    spark = df.sparkSession
    if version is None:
        latest = latest_version(spark, table_dir)
        version = 1 if latest is None else latest["version"] + 1
    path = f"{table_dir.rstrip('/')}/v={version:06d}"
    df.write.mode("overwrite").parquet(path)
    entry = spark.createDataFrame([(version, path, consumed_batch)],
                                  "version INT, path STRING, consumed_batch BIGINT")
    (entry.withColumn("committed_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(_log_path(table_dir)))
    return {"version": version, "path": path, "consumed_batch": consumed_batch}


def upsert(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Insert new keys and replace the supplied columns of existing keys.

    Supplied columns win even when NULL, so an upsert can clear a value. When ``new`` supplies every
    column, the plan is an anti-join of the old rows against the new keys plus a union, which lets
    adaptive execution broadcast a small batch of new keys instead of shuffling the whole table.
    """
    old_cols = old.columns
    supplied = [c for c in new.columns if c != key]
    if set(old_cols) <= set(new.columns):
        kept = old.join(new.select(key), key, "left_anti")
        return kept.unionByName(new.select(*old_cols))
    o, n = old.alias("o"), new.withColumn("_present", F.lit(True)).alias("n")
    joined = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full")
    cols = [F.coalesce(F.col(f"n.{key}"), F.col(f"o.{key}")).alias(key)]
    for c in old_cols:
        if c == key:
            continue
        if c in supplied:
            cols.append(F.when(F.col("n._present"), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
        else:
            cols.append(F.col(f"o.{c}").alias(c))
    extra = [F.col(f"n.{c}").alias(c) for c in supplied if c not in old_cols]
    return joined.select(*cols, *extra)


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], query: str,
                   args: dict | None = None) -> DataFrame:
    """Name DataFrames as temporary views and run a parameterized SQL query over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})
