"""The two message feeds as batch DataFrames: envelope, decoding and validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.functions.messages import decode_messages
from cratedigger.sources.tables import read_table

COLLECTION = "collection"
ACTIVITY = "activity"
FEED_TABLES = {COLLECTION: "collection_msgs", ACTIVITY: "activity_msgs"}


def read_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """One feed's rows with a ``feed`` label: ``seq, sent_at, msg_key, value, feed``."""
    return read_table(spark, tables_dir, FEED_TABLES[feed]).withColumn("feed", F.lit(feed))


def read_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds, labelled; ``seq`` is one arrival order across them."""
    return read_feed(spark, tables_dir, COLLECTION).unionByName(read_feed(spark, tables_dir, ACTIVITY))


def decode_feed(msgs: DataFrame) -> DataFrame:
    """Add ``user_id, collection, reason, is_valid`` to feed rows."""
    return decode_messages(msgs)


def latest_per_user(valid: DataFrame, *carry: str) -> DataFrame:
    """The highest-``seq`` valid message of each user: ``user_id, collection, seq, carry...``.

    ``max_by`` combines map-side, so a user who sends a large share of all messages still yields one
    partial row per task before the shuffle.
    """
    best = valid.groupBy("user_id").agg(F.max_by(F.struct("collection", "seq", *carry), "seq").alias("m"))
    return best.select("user_id", "m.collection", "m.seq", *[f"m.{c}" for c in carry])


def sorted_out(msgs: DataFrame, *by: str) -> DataFrame:
    """What is left of feed rows, from one parse: the latest valid message of each user and every invalid one.

    Split it with ``latest_of`` and ``rejects_of``. It is much smaller than the parsed rows, so that it can be
    kept for both. Columns in ``by``, such as a batch number, are sorted out separately.
    """
    bad = F.when(~F.col("is_valid"), F.struct("seq", "feed", "value", "reason")).alias("bad")
    best = F.max_by(F.struct("collection", "seq", "feed"), "seq").alias("m")
    return decode_feed(msgs).groupBy(*by, "user_id", bad).agg(best, F.count(F.lit(1)).cast("int").alias("copies"))


def latest_of(sorted_rows: DataFrame, *by: str) -> DataFrame:
    """``by..., user_id, collection, seq, feed`` of what ``sorted_out`` returned."""
    return sorted_rows.where("bad is null").select(*by, "user_id", "m.*")


def rejects_of(sorted_rows: DataFrame, *by: str) -> DataFrame:
    """``seq, feed, value, reason, by...`` of what ``sorted_out`` returned, a row for each invalid message."""
    each = sorted_rows.where("bad is not null").withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return each.select("bad.*", *by)
