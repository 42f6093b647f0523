"""How many different friends and releases were suggested over many refresh cycles.

Every snapshot of the users leaves a summary: sketches of the suggested friends and releases, a few KB
whatever the number of users. Sketches can be merged, so a span of cycles is answered without the snapshots.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedigger.plans.cycle import run_cycle, stage_messages
from cratedigger.session import new_run_dir
from cratedigger.sources.feeds import FEED_TABLES, read_feed
from cratedigger.sources.tables import read_table

# Estimates from 2^14 registers are off by 0.8% on average.
SKETCH_BITS = 14
# Cycles that a report looks back over: the last one, a day and a week of hourly cycles.
SPANS = (1, 24, 168)


def add_summary(users: DataFrame, version: int, summary_dir: str) -> None:
    """Write the summary of one snapshot; doing so again replaces it."""
    (users.agg(F.hll_sketch_agg("recommended_user", F.lit(SKETCH_BITS)).alias("friends"),
               F.hll_sketch_agg("recommended_release", F.lit(SKETCH_BITS)).alias("releases"), F.count("recommended_user").alias("suggestions"))
     .write.mode("overwrite").parquet(f"{summary_dir}/version={version}"))


def suggested_over_spans(summaries: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """``(last_version, span, versions, friends, releases, suggestions)``: estimates for the last ``span`` snapshots up
    to each one; ``versions`` of them exist, and ``suggestions`` is the exact number in the last."""
    def over(span: int) -> DataFrame:
        # One row per snapshot, so a single window is small.
        back = Window.orderBy("version").rowsBetween(1 - span, 0)
        return summaries.select(F.col("version").alias("last_version"), F.lit(span).alias("span"), F.count(F.lit(1)).over(back).alias("versions"),
                                F.hll_sketch_estimate(F.hll_union_agg("friends").over(back)).alias("friends"),
                                F.hll_sketch_estimate(F.hll_union_agg("releases").over(back)).alias("releases"), "suggestions")
    return reduce(DataFrame.unionAll, [over(span) for span in spans])


def suggestions_over_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the stored users and those after a refresh cycle for each feed, and report on every span."""
    run = new_run_dir(spark, "suggestions_over_cycles")
    add_summary(read_table(spark, tables_dir, "users_scored"), 0, f"{run}/summaries")
    for batch, feed in enumerate(FEED_TABLES):
        stage_messages(read_feed(spark, tables_dir, feed), f"{run}/staging", f"{run}/rejects", batch)
        snapshot = run_cycle(spark, f"{run}/users", f"{tables_dir}/users_scored.parquet", f"{run}/staging", read_table(spark, tables_dir, "releases"))
        add_summary(spark.read.parquet(snapshot["path"]), snapshot["version"], f"{run}/summaries")
    return suggested_over_spans(spark.read.parquet(f"{run}/summaries"))
