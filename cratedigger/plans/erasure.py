"""Removing users from the service on their request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.operators.joins import broadcast_if_small
from cratedigger.operators.recommend import recommend_by_rank
from cratedigger.plans.cycle import USER_COLUMNS, stage_messages
from cratedigger.plans.recommend import RECOMMEND_GENRE_RANK_SQL
from cratedigger.session import checkpointed, new_run_dir
from cratedigger.sources.feeds import FEED_TABLES, decode_feed, read_feed
from cratedigger.sources.tables import read_table, table_path, write_snapshot

ERASED_BY_DEFAULT = ("user3", "user7")


def _listed(spark: SparkSession, user_ids: list[str], name: str) -> DataFrame:
    ids = spark.createDataFrame([(u,) for u in set(user_ids)], f"{name} STRING")
    return broadcast_if_small(ids, len(user_ids), 64 + max(map(len, user_ids), default=0))


def users_without(users: DataFrame, user_ids: list[str]) -> DataFrame:
    """``users`` without the listed ones; whoever had one of them as friend gets new suggestions."""
    spark = users.sparkSession
    left = users.select(*USER_COLUMNS).join(_listed(spark, user_ids, "user_id"), "user_id", "left_anti")
    known = left.join(_listed(spark, user_ids, "gone"), F.col("recommended_user") == F.col("gone"), "left")
    kept = [F.when(F.col("gone").isNull(), F.col(c)).alias(c) for c in ("recommended_release", "recommended_user")]
    return recommend_by_rank(checkpointed(known.select(*USER_COLUMNS[:-2], *kept))).select(*USER_COLUMNS)


def messages_without(feed: DataFrame, user_ids: list[str]) -> DataFrame:
    """Feed rows that neither name a listed user nor were sent under their key."""
    spark = feed.sparkSession
    rows = decode_feed(feed).join(_listed(spark, user_ids, "user_id"), "user_id", "left_anti")
    return rows.join(_listed(spark, user_ids, "msg_key"), "msg_key", "left_anti").select(*feed.columns)


def erase(spark: SparkSession, tables_dir: str, user_ids: list[str], target: str) -> DataFrame:
    """Write the service's user data to the new folder ``target`` without the listed users.

    ``target`` gets both feed tables, a staging folder made from them, and a user table with a single
    version. The old folders still hold the users and are to be retired as a whole.
    """
    users = write_snapshot(users_without(read_table(spark, tables_dir, "users_scored"), user_ids), f"{target}/users")
    for number, (feed, name) in enumerate(FEED_TABLES.items()):
        messages_without(read_feed(spark, tables_dir, feed), user_ids).drop("feed").write.parquet(table_path(target, name))
        stage_messages(read_feed(spark, target, feed), f"{target}/staging", f"{target}/rejects", number)
    return spark.read.parquet(users["path"])


def erase_users(spark: SparkSession, tables_dir: str, user_ids: list[str] = ERASED_BY_DEFAULT) -> DataFrame:
    """Erase users everywhere; returns the suggestions of those who remain."""
    left = erase(spark, tables_dir, list(user_ids), new_run_dir(spark, "erase_users"))
    return left.select("user_id", "recommended_user", "recommended_release")


_GONE = ", ".join(f"'{u}'" for u in ERASED_BY_DEFAULT)
# SQL stating the result: the default suggestions over the users who remain.
ERASE_USERS_SQL = f"""
WITH remaining AS (SELECT * REPLACE (CASE WHEN recommended_user IN ({_GONE}) THEN NULL ELSE recommended_user END AS recommended_user,
                                     CASE WHEN recommended_user IN ({_GONE}) THEN NULL ELSE recommended_release END AS recommended_release)
                   FROM users_scored WHERE user_id NOT IN ({_GONE}))
SELECT user_id, recommended_user, recommended_release FROM ({RECOMMEND_GENRE_RANK_SQL.replace("users_scored", "remaining")})"""
