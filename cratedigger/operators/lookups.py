"""Small selections over releases and users, for ad hoc use and for the jobs' building blocks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedigger.functions.genres import SCORE_COLUMNS, SLUGS, taste_vector


def release_lookup(scored: DataFrame, ids: list[int]) -> DataFrame:
    """The flags of the given releases (an ``IN`` filter the Parquet scan can skip row groups with)."""
    return scored.where(F.col("release_id").isin(ids)).select("release_id", *SCORE_COLUMNS)


def score_in(genre: Column | str) -> Column:
    """A user's stored score in a genre chosen per row (slug name), NULL as 0."""
    g = F.col(genre) if isinstance(genre, str) else genre
    return F.get(taste_vector(), F.array_position(F.array(*[F.lit(s) for s in SLUGS]), g).cast("int") - 1)


def user_score_lookup(users: DataFrame, user_id: str, genre: str) -> DataFrame:
    """One user's score in one genre."""
    return users.where(F.col("user_id") == user_id).select(
        "user_id", F.coalesce(F.col(f"{genre}_score"), F.lit(0)).alias("score"))


def users_above_score(users: DataFrame, genre: str, level: int) -> DataFrame:
    """Users scoring strictly above ``level`` in ``genre``."""
    return users.where(F.coalesce(F.col(f"{genre}_score"), F.lit(0)) > level)


def recommendation_reset(users: DataFrame) -> DataFrame:
    """Clear both suggestions (used for users whose collection changed)."""
    return users.withColumns({"recommended_release": F.lit(None).cast("bigint"),
                              "recommended_user": F.lit(None).cast("string")})


def nonempty_collections(users: DataFrame) -> DataFrame:
    """Users whose collection has at least one entry."""
    return users.where(F.size("collection") > 0)


# More ranges than this make a filter slow to evaluate.
MOST_RANGES = 64


def key_ranges(rows: DataFrame, key: str, most: int = MOST_RANGES) -> list[tuple[int, int]]:
    """At most ``most`` ranges that hold all integer keys of ``rows``, split at the widest gaps."""
    keys = rows.select(F.col(key).alias("k")).where("k is not null").distinct()
    ends = keys.agg(F.min("k"), F.max("k")).first()
    if ends[0] is None:
        return []
    gaps = (keys.withColumn("before", F.lag("k").over(Window.orderBy("k"))).where(F.col("k") - F.col("before") > 1)
            .orderBy(F.desc(F.col("k") - F.col("before")), "k").limit(most - 1).collect())
    gaps = sorted((row["before"], row["k"]) for row in gaps)
    return list(zip([ends[0], *[k for _, k in gaps]], [*[before for before, _ in gaps], ends[1]]))


def in_ranges(key: str, ranges: list[tuple[int, int]]) -> Column:
    """A filter that Parquet scans can skip row groups with."""
    return reduce(lambda a, b: a | b, [F.col(key).between(low, high) for low, high in ranges], F.lit(False))


def write_by_key(df: DataFrame, key: str, path: str, row_group_bytes: int = 8 << 20) -> None:
    """Write ``df`` to the new folder ``path`` for lookups by ``key``: sorted, in small row groups that each
    have a Bloom filter, so that a scan for a few keys skips nearly all of them."""
    (df.repartitionByRange(F.col(key)).sortWithinPartitions(key).write.option(f"parquet.bloom.filter.enabled#{key}", "true")
     .option("parquet.block.size", str(row_group_bytes)).parquet(path))
