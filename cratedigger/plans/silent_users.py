"""Users who own records but have stopped sending messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.functions.genres import slug_of, with_favorites
from cratedigger.plans.sql import RANKED_GENRES_SQL
from cratedigger.sources.feeds import decode_feed, read_feeds
from cratedigger.sources.tables import read_table, sql_over_views

QUESTION = """
SELECT u.user_id, favorites.genre AS favorite_genre, size(u.collection) AS n_releases, r.title AS suggested_title
FROM owners u LEFT JOIN favorites USING (user_id) LEFT JOIN releases r ON r.release_id = u.recommended_release
WHERE size(u.collection) >= :least AND NOT EXISTS (SELECT 1 FROM senders s WHERE s.user_id = u.user_id)"""


def silent_users(spark: SparkSession, tables_dir: str, least: int = 1) -> DataFrame:
    """Users with a collection of at least ``least`` entries who sent no valid message in either feed.

    Each comes with the favorite genre and the title of the waiting suggestion, to write to them about.
    """
    owners = read_table(spark, tables_dir, "users_scored")
    favorites = with_favorites(owners).where("g1 is not null").select("user_id", slug_of(F.col("g1")).alias("genre"))
    senders = decode_feed(read_feeds(spark, tables_dir)).where("is_valid").select("user_id").distinct()
    views = {"owners": owners, "favorites": favorites, "senders": senders, "releases": read_table(spark, tables_dir, "releases")}
    return sql_over_views(spark, views, QUESTION, {"least": least})


def _result_sql() -> str:
    from cratedigger.plans.feeds import FEEDS_DECODED_SQL
    return f"""
SELECT u.user_id, g.genre AS favorite_genre, len(u.collection)::INT AS n_releases, r.title AS suggested_title
FROM users_scored u LEFT JOIN (SELECT user_id, genre FROM ({RANKED_GENRES_SQL}) WHERE pos = 1) g ON g.user_id = u.user_id
LEFT JOIN releases r ON r.release_id = u.recommended_release
WHERE len(u.collection) > 0 AND u.user_id NOT IN (SELECT user_id FROM ({FEEDS_DECODED_SQL}) WHERE is_valid)"""


SILENT_USERS_SQL = _result_sql()
