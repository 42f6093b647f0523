"""How many users were active in any span of days, from small daily summaries.

A summary keeps a sketch of the day's users, a few KB whatever their number, and the exact number of
messages. Sketches can be merged, so the users of a span are counted once although the feeds are gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedigger.session import new_run_dir
from cratedigger.sources.feeds import FEED_TABLES, decode_feed, read_feed

# Estimates from 2^12 registers are off by 1.6% on average.
SKETCH_BITS = 12


def add_activity(messages: DataFrame, summary_dir: str) -> None:
    """Append the daily summaries of feed messages; late messages add a further summary to their day."""
    valid = decode_feed(messages).where("is_valid and sent_at is not null")
    (valid.groupBy(F.to_date(F.date_format("sent_at", "yyyy-MM-dd")).alias("day"))
     .agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"), F.count(F.lit(1)).alias("messages"))
     .write.mode("append").parquet(summary_dir))


def activity_spans(summaries: DataFrame) -> DataFrame:
    """``(first_day, last_day, active_users, messages)`` for every span between two days with activity."""
    days = summaries.groupBy("day").agg(F.hll_union_agg("users").alias("users"), F.sum("messages").alias("messages"))
    firsts = days.select(F.col("day").alias("first_day"))
    so_far = Window.partitionBy("first_day").orderBy("day")
    spans = firsts.join(days, F.col("first_day") <= F.col("day"))
    return spans.select("first_day", F.col("day").alias("last_day"), F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far)).alias("active_users"),
                        F.sum("messages").over(so_far).alias("messages"))


def active_users_by_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize both feeds day by day and answer every span from the summaries."""
    summaries = f"{new_run_dir(spark, 'active_users_by_span')}/daily"
    for feed in FEED_TABLES:
        add_activity(read_feed(spark, tables_dir, feed), summaries)
    return activity_spans(spark.read.parquet(summaries))
