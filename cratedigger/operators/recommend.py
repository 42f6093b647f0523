"""Suggestions: one friend and one release per user who has none yet.

Candidates are users with a positive score; targets are candidates without a stored friend.
Everyone else keeps both stored values, so suggestions are sticky across cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedigger.functions.genres import has_positive_score
from cratedigger.operators.friends import GENRE_RANK, NEXT_RANK, rank_friends
from cratedigger.operators.picks import friend_top_releases
from cratedigger.operators.scoring import release_owner_counts
from cratedigger.session import checkpointed


def candidates_of(users: DataFrame) -> DataFrame:
    return users.where(has_positive_score())


def is_target() -> F.Column:
    return has_positive_score() & F.col("recommended_user").isNull()


def apply_friends(users: DataFrame, with_friend: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Fill suggestions of targets from ``with_friend`` (``users`` plus ``friend`` and ``extra``),
    picking each friend's most-owned release; other rows keep their stored values."""
    picks = friend_top_releases(with_friend.select(F.col("friend").alias("friend_id")), users,
                                release_owner_counts(users))
    picks = picks.select(F.col("friend_id").alias("friend"), F.col("release_id").alias("_release"))
    joined = with_friend.join(picks, "friend", "left")
    target = is_target()
    out = joined.select(
        *[c for c in users.columns if c not in ("recommended_user", "recommended_release")],
        F.when(target, F.col("friend")).otherwise(F.col("recommended_user")).alias("recommended_user"),
        F.when(target, F.col("_release")).otherwise(F.col("recommended_release")).alias("recommended_release"),
        *[F.when(target, F.col(c)).alias(c) for c in extra])
    return out


def recommend_by_rank(users: DataFrame, strategy: str = GENRE_RANK) -> DataFrame:
    """All user columns with suggestions filled for targets by ``genre_rank`` or ``next_rank``."""
    if strategy not in (GENRE_RANK, NEXT_RANK):
        raise ValueError(strategy)
    with_friend = rank_friends(users, candidates_of(users), strategy)
    with_friend = with_friend.withColumn("friend", F.when(is_target(), F.col("friend")))
    return apply_friends(users, with_friend)


def _neighbor_inputs(users: DataFrame, blocked: bool):
    from cratedigger.functions.genres import ranked_genres, taste_vector
    block = F.get(ranked_genres(), 0)["gi"] if blocked else F.lit(0)
    cands = candidates_of(users).select(F.col("user_id").alias("id"), taste_vector().alias("vec"),
                                        block.alias("block"))
    targets = users.where(is_target()).select(F.col("user_id").alias("tid"), taste_vector().alias("tvec"),
                                               block.alias("block"))
    return targets, cands


def recommend_nearest_taste(users: DataFrame, blocked: bool = False, exact: bool = True) -> DataFrame:
    """All user columns plus ``dist2``, with suggestions filled for targets by the nearest taste
    vector (within the favorite-genre block when ``blocked``)."""
    from cratedigger.operators.nearest import nearest_neighbors
    targets, cands = _neighbor_inputs(users, blocked)
    nn = nearest_neighbors(targets, cands, k=1, exact=exact)
    found = checkpointed(nn.select(F.col("tid").alias("user_id"), F.col("nid").alias("friend"), "dist2"))
    with_friend = users.join(found, "user_id", "left")
    return apply_friends(users, with_friend, extra=["dist2"])
