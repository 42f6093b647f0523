"""Which releases make up the genre scores of a few given users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.functions.genres import SLUGS, genre_flag
from cratedigger.operators.lookups import in_ranges, key_ranges
from cratedigger.sources.tables import read_table

LOOKED_UP_BY_DEFAULT = tuple(f"user{i}" for i in range(1, 10))


def explained_scores(users: DataFrame, releases: DataFrame, user_ids: list[str]) -> DataFrame:
    """One row per collection entry of the given users: ``user_id, pos, release_id, title, artist, genres``.

    ``genres`` names the flags of the release in slug order. Both tables are read by key: users by their
    ids, releases by the ranges that hold the users' entries, so tables sorted by key are mostly skipped.
    """
    entries = (users.where(F.col("user_id").isin(list(set(user_ids))))
               .select("user_id", F.posexplode("collection").alias("pos", "release_id")))
    flags = F.array_compact(F.array(*[F.when(genre_flag(F.col("genre"), s).isNotNull(), F.lit(s)) for s in SLUGS]))
    known = (releases.where(in_ranges("release_id", key_ranges(entries, "release_id")))
             .select("release_id", "title", "artist", F.array_join(flags, ",").alias("genres")))
    return entries.join(known, "release_id", "left").select("user_id", "pos", "release_id", "title", "artist", "genres")


def explain_user_scores(spark: SparkSession, tables_dir: str, user_ids: list[str] = LOOKED_UP_BY_DEFAULT) -> DataFrame:
    """Explain the scores of given users, by default the nine most frequent senders."""
    return explained_scores(read_table(spark, tables_dir, "users_scored"), read_table(spark, tables_dir, "releases"), list(user_ids))


# SQL stating the result.
EXPLAIN_USER_SCORES_SQL = f"""
WITH u AS (SELECT user_id, collection FROM users_scored WHERE user_id IN ({", ".join(f"'{u}'" for u in LOOKED_UP_BY_DEFAULT)})),
e AS (SELECT user_id, unnest(collection) AS release_id, generate_subscripts(collection, 1) - 1 AS pos FROM u)
SELECT user_id, pos::INT AS pos, release_id, title, artist,
       CASE WHEN r.release_id IS NOT NULL THEN concat_ws(',', {", ".join(f"CASE WHEN contains(lower(genre), '{s[:3]}') THEN '{s}' END" for s in SLUGS)}) END AS genres
FROM e LEFT JOIN releases r USING (release_id)"""
