"""Picking a release for a suggested friend: the most-owned release in the friend's collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedigger.operators.scoring import release_owner_counts


def friend_top_releases(friend_ids: DataFrame, users: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """``(friend_id, release_id, owners)`` for each distinct friend with a non-empty collection.

    Computed once per friend, not once per follower: suggestions concentrate on few friends, so
    joining followers to this small table avoids repeating the work for a popular friend.
    """
    owners = release_owner_counts(users) if owners is None else owners
    friends = friend_ids.select(F.col("friend_id")).where(F.col("friend_id").isNotNull()).distinct()
    held = (users.select(F.col("user_id").alias("friend_id"), "collection")
            .join(friends, "friend_id", "left_semi")
            .select("friend_id", F.explode(F.array_distinct("collection")).alias("release_id")))
    scored = held.join(owners, "release_id")
    best = scored.groupBy("friend_id").agg(
        F.min_by(F.struct("release_id", "owners"), F.struct(-F.col("owners"), F.col("release_id"))).alias("t"))
    return best.select("friend_id", F.col("t.release_id").alias("release_id"),
                       F.col("t.owners").cast("long").alias("owners"))
