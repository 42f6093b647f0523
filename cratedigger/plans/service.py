"""Jobs over the whole service: set it up from nothing, and bring a new catalog to all users.

Both write the tables that scheduled cycles read: the catalog under ``catalog/`` and the users under
``users/``, each as a new version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.functions.genres import SCORE_COLUMNS
from cratedigger.operators.recommend import recommend_by_rank
from cratedigger.operators.scoring import release_masks, user_scores
from cratedigger.plans.catalog import load_catalog
from cratedigger.plans.cycle import USER_COLUMNS, run_cycle, stage_messages
from cratedigger.plans.reports import format_report, stats_report
from cratedigger.plans.users import enrich_users
from cratedigger.session import checkpointed, new_run_dir
from cratedigger.sources.feeds import read_feeds
from cratedigger.sources.tables import read_table, write_snapshot
from cratedigger.sources.xml_dump import read_dump_file


def roll_out_catalog(users: DataFrame, releases: DataFrame) -> DataFrame:
    """Users with scores from ``releases`` and ``changed``: whether any score differs from the stored one.
    Changed users get a new suggestion, all others keep theirs."""
    new = user_scores(users, release_masks(releases)).select("user_id", F.struct(*SCORE_COLUMNS).alias("new"))
    joined = users.select(*USER_COLUMNS).join(new, "user_id")
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"new.{c}")) for c in SCORE_COLUMNS])
    kept = [F.when(~F.col("changed"), F.col(c)).alias(c) for c in ("recommended_release", "recommended_user")]
    rescored = joined.withColumn("changed", changed).select(
        "user_id", "collection", *[f"new.{c}" for c in SCORE_COLUMNS], *kept, "changed")
    return recommend_by_rank(checkpointed(rescored)).select(*USER_COLUMNS, "changed")


def catalog_rollout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a catalog dump, rescore everyone and renew the suggestions of users whose scores changed."""
    run = new_run_dir(spark, "catalog_rollout")
    catalog = load_catalog(spark, read_table(spark, tables_dir, "release_dump"), f"{run}/catalog",
                           base=read_table(spark, tables_dir, "releases"))
    users = roll_out_catalog(read_table(spark, tables_dir, "users_scored"), spark.read.parquet(catalog["releases_scored"]))
    report = spark.read.parquet(write_snapshot(users, f"{run}/rollout")["path"])
    write_snapshot(report.select(*USER_COLUMNS), f"{run}/users")
    return report


def bootstrap(spark: SparkSession, dump: DataFrame, messages: DataFrame, service_dir: str) -> DataFrame:
    """Build catalog, users and the front-end view in the new folder ``service_dir`` from a dump and feed
    messages alone. Prints the statistics report and returns the front-end view."""
    catalog = load_catalog(spark, dump, f"{service_dir}/catalog")
    releases = spark.read.parquet(catalog["releases_scored"])
    scores = ", ".join(f"{c} INT" for c in SCORE_COLUMNS)
    nobody = f"{service_dir}/no_users"
    spark.createDataFrame([], f"user_id STRING, collection ARRAY<BIGINT>, {scores}, recommended_release BIGINT, "
                              "recommended_user STRING").write.parquet(nobody)
    staging = f"{service_dir}/staging"
    stage_messages(messages, staging, f"{service_dir}/rejects", 0)
    users = spark.read.parquet(run_cycle(spark, f"{service_dir}/users", nobody, staging, releases)["path"])
    # The users are committed, so the batch staged above has served its purpose.
    (spark.createDataFrame([], "user_id STRING, collection ARRAY<BIGINT>, seq BIGINT, feed STRING")
     .write.mode("overwrite").parquet(f"{staging}/batch_id=0"))
    view = write_snapshot(enrich_users(users, releases), f"{service_dir}/users_view")
    print(format_report(stats_report(users).first()))
    return spark.read.parquet(view["path"])


def service_bootstrap(spark: SparkSession, tables_dir: str, dump_file: str | None = None) -> DataFrame:
    """Set the whole service up from the dump and both feeds; returns the front-end users.

    The dump is the table of elements, or the XML file ``dump_file`` if one is given.
    """
    dump = read_dump_file(spark, dump_file) if dump_file else read_table(spark, tables_dir, "release_dump")
    return bootstrap(spark, dump, read_feeds(spark, tables_dir), new_run_dir(spark, "service_bootstrap"))
