"""Scores against a genre list of the caller's own, so genres can come and go without a code change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedigger.functions.genres import genre_vocabulary
from cratedigger.operators.joins import broadcast_if_measured
from cratedigger.sources.tables import write_snapshot


def flag_by_list(releases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The catalog plus ``genres``: the listed ``(gi, genre)`` whose first three letters occur in the
    lower-cased genre text. The list is a setting of a few lines, so it becomes part of the expression."""
    listed = [F.struct(F.lit(r["gi"]).alias("gi"), F.lit(r["slug"]).alias("genre"), F.lit(r["slug"][:3]).alias("start"))
              for r in vocabulary.collect()]
    kind = "array<struct<gi:int,genre:string,start:string>>"
    text = F.lower(F.coalesce("genre", F.lit("")))
    hits = F.filter(F.array(*listed).cast(kind), lambda g: text.contains(g["start"]))
    return releases.withColumn("genres", F.transform(hits, lambda g: F.struct(g["gi"].alias("gi"), g["genre"].alias("genre"))))


def genre_list_scores(users: DataFrame, releases: DataFrame, list_path: str, catalog_dir: str) -> DataFrame:
    """``(user_id, genre, gi, score)`` for every genre of the list at ``list_path`` (a slug per line) that
    a user scores in. The catalog flagged by the list becomes the newest version in ``catalog_dir``."""
    spark = users.sparkSession
    flagged = write_snapshot(flag_by_list(releases, genre_vocabulary(spark, list_path)), catalog_dir)
    genres = spark.read.parquet(flagged["path"]).where(F.size("genres") > 0).select("release_id", "genres")
    entries = users.select("user_id", F.explode("collection").alias("release_id"))
    hits = entries.join(broadcast_if_measured(genres), "release_id").select("user_id", F.inline("genres"))
    return hits.groupBy("user_id", "genre", "gi").agg(F.count(F.lit(1)).alias("score"))


# SQL stating the result (DuckDB dialect); a view ``genre_list`` holds the list as ``gi, slug``.
GENRE_LIST_SCORES_SQL = """
WITH e AS (SELECT user_id, unnest(collection) AS release_id FROM users_scored)
SELECT e.user_id, g.slug AS genre, g.gi::INT AS gi, count(*)::BIGINT AS score
FROM e JOIN releases r USING (release_id) JOIN genre_list g ON contains(lower(r.genre), substr(g.slug, 1, 3))
GROUP BY ALL"""
