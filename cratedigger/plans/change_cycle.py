"""Refresh cycles that read what changed instead of the whole user table.

A folder holds these tables. Every cycle adds a ``version=<n>`` to each and commits it last, through the
log of ``waiting``; a version that was not committed is never read and is written anew by a rerun.

- ``users``: full rows of the users that changed, in ``BUCKETS`` folders by user id. The row of the highest
  version counts. ``seq`` is the message that it came from, so older messages change nothing.
- ``given``: suggestions made by the version. They hold until the user's row changes.
- ``members``: for each genre that a user scores in, the score level and all scores, sorted by level.
- ``levels``: the best user of every genre at each score level (see ``operators.friends``). It has one row per
  distinct score and genre, however many users there are, and is written whole.
- ``owners``: by how much the owner count of a release changed.
- ``waiting``: users with a score for whom no friend ranked above them yet.

New scores are merged into ``levels``. A user who leaves a level matters only where they were the best of it:
such levels are found again from ``members``, of which the scan skips all other levels. Old rows of changed
users and the collections of suggested friends come from their buckets alone. ``build`` makes version 0 from
a user table; calling it on ``read_users`` with a new folder merges a long chain of versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.functions.genres import SCORE_COLUMNS, SLUGS, has_positive_score
from cratedigger.operators.friends import GENRE_RANK, best_above, best_by_level, best_of_levels, friends_at_levels, level_members
from cratedigger.operators.lookups import in_ranges, key_ranges, recommendation_reset
from cratedigger.operators.picks import friend_top_releases
from cratedigger.operators.recommend import is_target
from cratedigger.operators.scoring import release_masks, release_owner_counts, user_scores
from cratedigger.plans.cycle import HOURLY_REFRESH_CYCLE_SQL, USER_COLUMNS, stage_messages
from cratedigger.session import checkpointed, new_run_dir
from cratedigger.sources.feeds import read_feeds
from cratedigger.sources.tables import latest_version, read_table, write_snapshot
from cratedigger.streaming.ingest import committed_batches, read_staging

BUCKETS = 256
# Small row groups let a scan of ``members`` skip the levels between two that it needs.
MEMBER_ROW_GROUP_BYTES = 8 << 20
BEST = [f"b{b}" for b in range(len(SLUGS))]


def _bucket(user_id: Column | str) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(BUCKETS)).cast("int")


def _slot() -> Column:
    """Genre ``a`` and ``level`` as one number that sorts by both."""
    return F.shiftleft(F.col("a").cast("long"), 32) + F.col("level")


def _write(df: DataFrame, folder: str, table: str, version: int, by: list[str] = ()) -> None:
    df.write.mode("overwrite").partitionBy(*by).parquet(f"{folder}/{table}/version={version}")


def _read(spark: SparkSession, folder: str, table: str, upto: int) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}").where(F.col("version") <= upto)


def _write_users(rows: DataFrame, folder: str, version: int) -> None:
    rows = rows.select(*USER_COLUMNS, "seq", _bucket("user_id").alias("bucket"))
    _write(rows.repartition("bucket", F.pmod(F.hash("user_id"), F.lit(8))), folder, "users", version, ["bucket"])


def _write_members(members: DataFrame, folder: str, version: int) -> None:
    (members.select(_slot().alias("slot"), "a", "level", "user_id", "v").repartitionByRange("slot", "user_id").sortWithinPartitions("slot")
     .write.mode("overwrite").option("parquet.block.size", str(MEMBER_ROW_GROUP_BYTES)).parquet(f"{folder}/members/version={version}"))


def _not_replaced(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of the version in which their user changed last."""
    later = users.where("version > 0").select(F.col("user_id").alias("later_id"), F.col("version").alias("later"))
    return rows.join(later, (F.col("user_id") == F.col("later_id")) & (F.col("later") > F.col("version")), "left_anti")


def users_by_id(spark: SparkSession, folder: str, upto: int, ids: DataFrame) -> DataFrame:
    """Current rows of the users in ``ids`` (``user_id``), without later suggestions."""
    buckets = [row[0] for row in ids.select(_bucket("user_id")).distinct().collect()]
    users = _read(spark, folder, "users", upto).where(F.col("bucket").isin(buckets))
    return _not_replaced(users.join(ids.select("user_id").distinct(), "user_id", "left_semi"), users)


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    """The whole user table as the last committed version left it, in ``USER_COLUMNS``."""
    version = latest_version(spark, f"{folder}/waiting")["version"]
    users = _read(spark, folder, "users", version)
    current = _not_replaced(users, users)
    if version == 0:
        return current.select(*USER_COLUMNS)
    given = _read(spark, folder, "given", version).select(
        F.col("user_id").alias("to"), F.col("version").alias("since"), F.col("friend"), F.col("release_id").alias("release"))
    joined = current.join(given, (F.col("user_id") == F.col("to")) & (F.col("since") >= F.col("version")), "left")
    return joined.select("user_id", "collection", *SCORE_COLUMNS, F.coalesce("recommended_release", "release").alias("recommended_release"),
                         F.coalesce("recommended_user", "friend").alias("recommended_user"))


def build(users: DataFrame, folder: str) -> None:
    """Version 0 of all tables in the new folder ``folder``. ``users`` has ``USER_COLUMNS`` and unique ids; a release
    that is stored without a friend counts as no suggestion for a user who has a score."""
    release = F.when(~is_target(), F.col("recommended_release"))
    _write_users(users.withColumns({"recommended_release": release, "seq": F.lit(None).cast("long")}), folder, 0)
    _write_members(level_members(users), folder, 0)
    _write(best_by_level(users), folder, "levels", 0)
    _write(release_owner_counts(users).withColumnRenamed("owners", "change"), folder, "owners", 0)
    write_snapshot(users.where(is_target()).select("user_id", *SCORE_COLUMNS), f"{folder}/waiting", version=0)


def _updated_levels(spark: SparkSession, folder: str, now: int, changed: DataFrame, members: DataFrame) -> DataFrame:
    """``levels`` after the users in ``changed`` left their old levels and joined those in ``members``."""
    levels = spark.read.parquet(f"{folder}/levels/version={now}")
    holders = levels.select("a", "level", F.explode(F.array(*[F.col(b)["user_id"] for b in BEST])).alias("user_id"))
    lost = checkpointed(holders.join(changed, "user_id", "left_semi").select("a", "level", _slot().alias("slot")).distinct())
    stored = _read(spark, folder, "members", now).where(in_ranges("slot", key_ranges(lost, "slot")))
    left = stored.join(F.broadcast(lost.select("slot")), "slot", "left_semi").join(changed, "user_id", "left_anti")
    found = best_of_levels(_not_replaced(left, _read(spark, folder, "users", now)))
    merged = levels.join(lost, ["a", "level"], "left_anti").unionByName(found).unionByName(best_of_levels(members))
    return merged.groupBy("a", "level").agg(*[F.min(b).alias(b) for b in BEST])


def _owner_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    lists = old.select("collection", F.lit(-1).alias("n")).unionByName(new.select("collection", F.lit(1).alias("n")))
    ids = lists.select(F.explode(F.array_distinct("collection")).alias("release_id"), "n")
    return ids.groupBy("release_id").agg(F.sum("n").alias("change")).where("change != 0")


def apply_changes(spark: SparkSession, folder: str, staged: DataFrame, masks: DataFrame, strategy: str = GENRE_RANK,
                  consumed_batch: int | None = None) -> int:
    """One cycle: ``staged`` (``user_id, collection, seq``, unique ids) replaces collections, then every user with
    a score and without a friend gets a suggestion. Returns the committed version."""
    now = latest_version(spark, f"{folder}/waiting")["version"]
    version = now + 1
    old = checkpointed(users_by_id(spark, folder, now, staged).select("user_id", "collection", F.col("seq").alias("applied")))
    fresh = checkpointed(staged.join(old.select("user_id", "applied"), "user_id", "left")
                         .where("applied is null or seq > applied").select("user_id", "collection", "seq"))
    changed = fresh.select("user_id")
    new = checkpointed(recommendation_reset(fresh.join(user_scores(fresh, masks), "user_id")))
    members = level_members(new)
    _write_users(new, folder, version)
    _write_members(members, folder, version)
    _write(_owner_changes(old.join(changed, "user_id", "left_semi"), new), folder, "owners", version)
    _write(_updated_levels(spark, folder, now, changed, members), folder, "levels", version)

    waiting = spark.read.parquet(f"{folder}/waiting/v={now:06d}").join(changed, "user_id", "left_anti")
    targets = waiting.unionByName(new.where(has_positive_score()).select("user_id", *SCORE_COLUMNS))
    above = best_above(spark.read.parquet(f"{folder}/levels/version={version}"), strategy)
    found = checkpointed(friends_at_levels(targets, above))
    friends = checkpointed(found.select(F.col("friend").alias("user_id")).where("user_id is not null").distinct())
    owners = _read(spark, folder, "owners", version).groupBy("release_id").agg(F.sum("change").alias("owners"))
    picks = friend_top_releases(friends.select(F.col("user_id").alias("friend_id")), users_by_id(spark, folder, version, friends), owners)
    given = (found.where("friend is not null").select("user_id", "friend")
             .join(picks.select(F.col("friend_id").alias("friend"), "release_id"), "friend", "left"))
    _write(given, folder, "given", version)
    write_snapshot(found.where("friend is null").select("user_id", *SCORE_COLUMNS), f"{folder}/waiting", consumed_batch, version)
    return version


def apply_staging(spark: SparkSession, folder: str, staging_dir: str, releases: DataFrame, strategy: str = GENRE_RANK) -> int:
    """A cycle over the complete staging batches that no earlier cycle consumed."""
    after, upto = latest_version(spark, f"{folder}/waiting")["consumed_batch"], committed_batches(spark, staging_dir)
    staged = read_staging(spark, staging_dir, after, upto if upto is not None else -1)
    return apply_changes(spark, folder, checkpointed(staged), release_masks(releases), strategy, upto)


def refresh_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled refresh on tables that are kept up to date: stage both feeds, change what they touch, suggest."""
    run = new_run_dir(spark, "refresh_from_changes")
    build(read_table(spark, tables_dir, "users_scored"), f"{run}/kept")
    stage_messages(read_feeds(spark, tables_dir), f"{run}/staging", f"{run}/rejects", 0)
    apply_staging(spark, f"{run}/kept", f"{run}/staging", read_table(spark, tables_dir, "releases"))
    return read_users(spark, f"{run}/kept")


# The result is that of the cycle over whole tables.
REFRESH_FROM_CHANGES_SQL = HOURLY_REFRESH_CYCLE_SQL
