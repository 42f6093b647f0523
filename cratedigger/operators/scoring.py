"""Genre flags of releases and genre scores of users.

A user's score in a genre is the number of collection entries whose catalog release carries that
genre's flag: repeated entries count again, ids missing from the catalog add nothing, and a zero is
stored as NULL. Entries are exploded next to a broadcast one-int-per-release catalog, and the
per-user sums are partially aggregated inside each task, so the only shuffle moves one row per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedigger.functions.genres import (
    SCORE_COLUMNS, SLUGS, genre_flag_columns, genre_mask, mask_bit,
)
from cratedigger.operators.joins import broadcast_if_small

# A catalog row joined to collection entries: release id (8 bytes) and the packed flags (4 bytes),
# plus hash-table overhead.
MASK_ROW_BYTES = 32


def flag_releases(releases: DataFrame) -> DataFrame:
    """The scored release table: release columns plus the 15 ``<slug>_score`` flags (1 or NULL)."""
    return releases.select("release_id", "title", "artist", "genre", *genre_flag_columns(F.col("genre")))


def release_masks(releases: DataFrame, catalog_rows: int | None = None) -> DataFrame:
    """``(release_id, mask)`` for releases with at least one flag, broadcast when the catalog is small.

    ``catalog_rows`` bounds the row count; it is counted from ``releases`` when not given.
    """
    masks = (releases.select("release_id", genre_mask(F.col("genre")).alias("mask"))
             .where(F.col("mask") != 0))
    rows = releases.count() if catalog_rows is None else catalog_rows
    return broadcast_if_small(masks, rows, MASK_ROW_BYTES)


def scores_from_sums(df: DataFrame) -> list:
    """Sum columns to stored scores: INT, with 0 as NULL."""
    return [F.when(F.col(c) > 0, F.col(c).cast("int")).alias(c) for c in SCORE_COLUMNS]


def user_scores(users: DataFrame, masks: DataFrame, key: str = "user_id",
                carry: list[str] | None = None) -> DataFrame:
    """``(key, <15 scores>, carry...)`` for every row of ``users`` (its ``collection`` is scored).

    A NULL or empty collection gives all-NULL scores. One aggregation, keyed by ``key``; small
    ``carry`` columns (ints, not arrays) ride along through it instead of needing a join back.
    """
    carry = carry or []
    entries = users.select(key, *carry, F.explode_outer("collection").alias("release_id"))
    hits = entries.join(masks, "release_id", "left")
    sums = hits.groupBy(key).agg(*[F.sum(mask_bit(F.col("mask"), gi)).alias(c)
                                   for gi, c in enumerate(SCORE_COLUMNS)],
                                 *[F.first(c).alias(c) for c in carry])
    return sums.select(key, *scores_from_sums(sums), *carry)


def release_owner_counts(users: DataFrame) -> DataFrame:
    """``(release_id, owners)``: distinct users whose collection holds each id, catalog or not.

    User rows are unique, so de-duplicating within each list gives distinct owners without a
    distinct over pairs; the count is combined map-side before the shuffle by release id.
    """
    return (users.select(F.explode(F.array_distinct("collection")).alias("release_id"))
            .groupBy("release_id").agg(F.count(F.lit(1)).alias("owners")))


def collection_entries(users: DataFrame, releases: DataFrame) -> DataFrame:
    """One row per collection element: ``user_id, pos, release_id, in_catalog``."""
    ids = releases.select("release_id").distinct().withColumn("in_catalog", F.lit(True))
    ids = broadcast_if_small(ids, releases.count(), 16)
    entries = users.select("user_id", F.posexplode("collection").alias("pos", "release_id"))
    return (entries.join(ids, "release_id", "left")
            .select("user_id", F.col("pos").cast("int").alias("pos"), "release_id",
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))


def unpivot_scores(users: DataFrame, *keep: str) -> DataFrame:
    """Long form ``(keep..., gi, genre, score)`` of the stored scores, one row per genre."""
    stacked = users.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(gi).alias("gi"), F.lit(slug).alias("genre"), F.col(c).alias("score"))
        for gi, (slug, c) in enumerate(zip(SLUGS, SCORE_COLUMNS))
    ])).alias("_g"))
    return stacked.select(*keep, "_g.gi", "_g.genre", "_g.score")
