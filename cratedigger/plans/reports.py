"""Reports on stored suggestions: statistics, distinct sets, concentration, staleness and overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.functions.genres import has_positive_score
from cratedigger.operators.joins import broadcast_if_measured
from cratedigger.operators.picks import friend_top_releases
from cratedigger.operators.scoring import release_owner_counts
from cratedigger.sources.tables import read_table


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "users_scored")


def stats_report(users: DataFrame) -> DataFrame:
    """One row: user count, mean collection sizes, suggestion counts and their diversity."""
    size = F.size("collection")
    with_friend = F.count("recommended_user")
    distinct_friends = F.count_distinct("recommended_user")
    distinct_releases = F.count_distinct("recommended_release")
    return users.agg(
        F.count(F.lit(1)).cast("long").alias("n_users"),
        F.avg(size).cast("double").alias("avg_size"),
        F.avg(F.when(size > 0, size)).cast("double").alias("avg_size_nonempty"),
        with_friend.cast("long").alias("with_friend"),
        distinct_friends.cast("long").alias("distinct_friends"),
        distinct_releases.cast("long").alias("distinct_releases"),
        F.try_divide(distinct_friends.cast("double"), with_friend).alias("friend_share"),
        F.try_divide(distinct_releases.cast("double"), F.count("recommended_release")).alias("release_share"),
    )


def format_report(row) -> str:
    """The report as text for a person to read."""
    def pct(x):
        return "n/a" if x is None else f"{100 * x:.2f}%"
    avg = "n/a" if row["avg_size"] is None else f"{row['avg_size']:.2f}"
    avg_ne = "n/a" if row["avg_size_nonempty"] is None else f"{row['avg_size_nonempty']:.2f}"
    return "\n".join([
        f"users:                       {row['n_users']}",
        f"mean collection size:        {avg} (non-empty only: {avg_ne})",
        f"users with a suggested friend: {row['with_friend']}",
        f"distinct suggested friends:  {row['distinct_friends']} ({pct(row['friend_share'])} of suggestions)",
        f"distinct suggested releases: {row['distinct_releases']} ({pct(row['release_share'])} of suggestions)",
    ])


def recommendation_stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The suggestion report; prints it and returns it as one row."""
    report = stats_report(_users(spark, tables_dir))
    row = report.first()
    print(format_report(row))
    return spark.createDataFrame([row], report.schema)


def approx_recommendation_stats(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact user count and HyperLogLog estimates of distinct suggested friends and releases.

    ``rsd`` is the relative standard deviation of the estimates; each sketch is a few KB and merges
    map-side, so the job is one pass with no shuffle of values.
    """
    return _users(spark, tables_dir).agg(
        F.count(F.lit(1)).cast("long").alias("n_users"),
        F.approx_count_distinct("recommended_user", rsd).cast("long").alias("approx_friends"),
        F.approx_count_distinct("recommended_release", rsd).cast("long").alias("approx_releases"))


def distinct_recommended_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct suggested friends, NULL kept as a value."""
    return _users(spark, tables_dir).select("recommended_user").distinct()


def distinct_recommended_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct suggested releases, NULL kept as a value."""
    return _users(spark, tables_dir).select("recommended_release").distinct()


def friend_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users are suggested each friend, and whether the friend is a known user."""
    users = _users(spark, tables_dir)
    counts = (users.where(F.col("recommended_user").isNotNull())
              .groupBy(F.col("recommended_user").alias("friend_id"))
              .agg(F.count(F.lit(1)).cast("long").alias("followers")))
    known = users.select(F.col("user_id").alias("friend_id"), F.lit(True).alias("known"))
    return (counts.join(known, "friend_id", "left")
            .select("friend_id", "followers", F.coalesce("known", F.lit(False)).alias("known")))


def stale_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored suggestions that no longer hold, with the first reason that applies.

    Facts about a suggestion depend on the ``(friend, release)`` pair only, so they are computed once
    per distinct pair and joined back; a friend suggested to many users is looked up once.
    """
    users = _users(spark, tables_dir)
    suggested = users.where(F.col("recommended_user").isNotNull())
    pairs = suggested.select("recommended_user", "recommended_release").distinct()
    friends = (users.select(F.col("user_id").alias("recommended_user"), F.col("collection").alias("fc"),
                            has_positive_score().alias("scored"), F.lit(True).alias("known"))
               .join(pairs.select("recommended_user").distinct(), "recommended_user", "left_semi"))
    facts = pairs.join(friends, "recommended_user", "left").select(
        "recommended_user", "recommended_release", F.coalesce("known", F.lit(False)).alias("known"),
        F.coalesce(F.array_contains("fc", F.col("recommended_release")), F.lit(False)).alias("owned"),
        F.coalesce("scored", F.lit(False)).alias("scored"))
    s, f = suggested.alias("s"), facts.alias("f")
    joined = s.join(f, (F.col("s.recommended_user") == F.col("f.recommended_user"))
                    & F.col("s.recommended_release").eqNullSafe(F.col("f.recommended_release")))
    reason = (F.when(~F.col("f.known"), F.lit("unknown_friend"))
              .when(F.col("s.user_id") == F.col("s.recommended_user"), F.lit("self"))
              .when(~F.col("f.owned"), F.lit("release_not_owned"))
              .when(~F.col("f.scored"), F.lit("friend_unscored")))
    return (joined.select(F.col("s.user_id").alias("user_id"), F.col("s.recommended_user").alias("recommended_user"),
                          reason.alias("reason")).where(F.col("reason").isNotNull()))


def friend_top_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each suggested friend with a non-empty collection, their most-owned release."""
    users = _users(spark, tables_dir)
    return friend_top_releases(users.select(F.col("recommended_user").alias("friend_id")), users)


def friend_collection_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Releases each user shares with their suggested friend, and whether they own their suggestion.

    The friend side holds one collection per distinct friend; it is broadcast when its size
    allows, so followers of a popular friend are not shuffled to one task.
    """
    users = _users(spark, tables_dir)
    linked = users.where(F.col("recommended_user").isNotNull())
    friend_ids = linked.select(F.col("recommended_user").alias("friend_id")).distinct()
    friends = (users.select(F.col("user_id").alias("friend_id"), F.col("collection").alias("fc"))
               .join(friend_ids, "friend_id", "left_semi"))
    friends = broadcast_if_measured(friends)
    j = linked.join(friends, linked["recommended_user"] == friends["friend_id"])
    own = F.coalesce(F.col("collection"), F.array().cast("array<bigint>"))
    theirs = F.coalesce(F.col("fc"), F.array().cast("array<bigint>"))
    return j.select("user_id", "friend_id", F.size(F.array_intersect(own, theirs)).cast("int").alias("n_shared"),
                    F.coalesce(F.array_contains("collection", F.col("recommended_release")), F.lit(False))
                    .alias("release_owned"))


def release_owner_heavy_hitters(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most-owned releases, in one pass over the collections.

    Owner counts are combined map-side per release, so the shuffle carries one partial count per
    release and task, however skewed ownership is; the counts are exact (zero error), and the top
    ``k`` is taken without sorting all releases.
    """
    owners = release_owner_counts(_users(spark, tables_dir))
    return owners.orderBy(F.desc("owners"), F.asc("release_id")).limit(k).select(
        "release_id", F.col("owners").cast("long"))


# SQL stating the results of the jobs above (DuckDB dialect, tables as views).
RECOMMENDATION_STATS_REPORT_SQL = """
SELECT count(*)::BIGINT AS n_users, avg(len(collection))::DOUBLE AS avg_size,
       avg(CASE WHEN len(collection) > 0 THEN len(collection) END)::DOUBLE AS avg_size_nonempty,
       count(recommended_user)::BIGINT AS with_friend,
       count(DISTINCT recommended_user)::BIGINT AS distinct_friends,
       count(DISTINCT recommended_release)::BIGINT AS distinct_releases,
       count(DISTINCT recommended_user) / nullif(count(recommended_user), 0)::DOUBLE AS friend_share,
       count(DISTINCT recommended_release) / nullif(count(recommended_release), 0)::DOUBLE AS release_share
FROM users_scored"""

DISTINCT_RECOMMENDED_USERS_SQL = "SELECT DISTINCT recommended_user FROM users_scored"
DISTINCT_RECOMMENDED_RELEASES_SQL = "SELECT DISTINCT recommended_release FROM users_scored"

FRIEND_IN_DEGREE_SQL = """
SELECT recommended_user AS friend_id, count(*)::BIGINT AS followers,
       recommended_user IN (SELECT user_id FROM users_scored) AS known
FROM users_scored WHERE recommended_user IS NOT NULL GROUP BY recommended_user"""

STALE_RECOMMENDATIONS_SQL = """
WITH s AS (SELECT u.user_id, u.recommended_user, u.recommended_release, f.user_id AS fid, f.collection AS fc,
                  greatest(""" + ", ".join(f"coalesce(f.{c}, 0)" for c in __import__("cratedigger").SCORE_COLUMNS) + """) > 0 AS scored
           FROM users_scored u LEFT JOIN users_scored f ON f.user_id = u.recommended_user
           WHERE u.recommended_user IS NOT NULL),
r AS (SELECT user_id, recommended_user,
             CASE WHEN fid IS NULL THEN 'unknown_friend'
                  WHEN user_id = recommended_user THEN 'self'
                  WHEN recommended_release IS NULL OR NOT coalesce(list_contains(fc, recommended_release), false)
                       THEN 'release_not_owned'
                  WHEN NOT scored THEN 'friend_unscored' END AS reason FROM s)
SELECT * FROM r WHERE reason IS NOT NULL"""

FRIEND_TOP_RELEASE_SQL = """
WITH o AS (SELECT release_id, count(DISTINCT user_id) AS owners
           FROM (SELECT user_id, unnest(collection) AS release_id FROM users_scored) GROUP BY release_id),
f AS (SELECT DISTINCT recommended_user AS friend_id FROM users_scored WHERE recommended_user IS NOT NULL),
e AS (SELECT DISTINCT f.friend_id, unnest(u.collection) AS release_id FROM f JOIN users_scored u ON u.user_id = f.friend_id)
SELECT friend_id, arg_min(release_id, (-owners, release_id)) AS release_id, max(owners)::BIGINT AS owners
FROM e JOIN o USING (release_id) GROUP BY friend_id"""

FRIEND_COLLECTION_OVERLAP_SQL = """
SELECT u.user_id, f.user_id AS friend_id,
       len(list_intersect(list_distinct(coalesce(u.collection, [])), list_distinct(coalesce(f.collection, []))))::INT AS n_shared,
       coalesce(list_contains(u.collection, u.recommended_release), false) AS release_owned
FROM users_scored u JOIN users_scored f ON f.user_id = u.recommended_user"""

APPROX_RECOMMENDATION_STATS_SQL = """
SELECT count(*)::BIGINT AS n_users, count(DISTINCT recommended_user)::BIGINT AS approx_friends,
       count(DISTINCT recommended_release)::BIGINT AS approx_releases FROM users_scored"""


def friend_reciprocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How suggestions link users: one row with ``linked`` (users whose suggested friend is a known
    user), ``mutual`` (of those, users whose friend suggests them back), ``endpoints`` (distinct
    suggested friends who have no suggestion themselves) and ``mutual_share``.

    A strategy that points everyone at a few genre leaders shows many links, few mutual ones and few
    endpoints. The friend side is one row per distinct suggested friend.
    """
    users = _users(spark, tables_dir)
    linked = users.where(F.col("recommended_user").isNotNull()).select("user_id", "recommended_user")
    friends = (users.select(F.col("user_id").alias("recommended_user"), F.col("recommended_user").alias("back"))
               .join(linked.select("recommended_user").distinct(), "recommended_user", "left_semi"))
    j = linked.join(friends, "recommended_user")
    ends = friends.where(F.col("back").isNull()).agg(F.count(F.lit(1)).cast("long").alias("endpoints"))
    counts = j.agg(F.count(F.lit(1)).cast("long").alias("linked"),
                   F.count_if(F.col("back") == F.col("user_id")).cast("long").alias("mutual"))
    both = counts.withColumn("_one", F.lit(1)).join(ends.withColumn("_one", F.lit(1)), "_one")
    return both.select("linked", "mutual", "endpoints",
                       F.try_divide(F.col("mutual").cast("double"), F.col("linked")).alias("mutual_share"))


FRIEND_RECIPROCITY_SQL = """
WITH l AS (SELECT u.user_id, u.recommended_user, f.recommended_user AS back
           FROM users_scored u JOIN users_scored f ON f.user_id = u.recommended_user)
SELECT count(*)::BIGINT AS linked, count(*) FILTER (WHERE back = user_id)::BIGINT AS mutual,
       (SELECT count(*) FROM users_scored f WHERE f.recommended_user IS NULL
          AND f.user_id IN (SELECT recommended_user FROM users_scored))::BIGINT AS endpoints,
       count(*) FILTER (WHERE back = user_id) / nullif(count(*), 0)::DOUBLE AS mutual_share
FROM l"""
