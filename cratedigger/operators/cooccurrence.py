"""Co-ownership of releases.

Real collections come in two shapes, and the cheaper of two exact ways is taken after adding up what
each would cost:

- Scattered ids: every user's pairs are listed once, smaller id first, and counted map-side.
- Runs of consecutive ids: a user whose runs are ``I_1..I_m`` co-owns every pair in ``I_i x I_j``. For
  a release ``a``, the users co-owning ``(a, b)`` are the runs ``J`` (of users owning ``a``) that
  contain ``b``. These are counted as coverage of intervals, which takes one row per id and run
  instead of one per pair.

Either way a long collection is cut into slices that go to different tasks, and a popular release is
counted in many tasks: pairs are grouped by both ids, intervals by release and block of ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratedigger.operators.topk import top_k_per_group
from cratedigger.session import checkpointed

# Ids of one user that are expanded together.
SLICE = 256
# Intervals are cut at multiples of 2 ** BLOCK_BITS ids.
BLOCK_BITS = 12
# Rows that one interval costs (counting, two end points, running sum) against one for a pair.
INTERVAL_COST = 4


def with_runs(users: DataFrame) -> DataFrame:
    """Each user's distinct ``ids`` in order, and their maximal ``runs`` of consecutive values as
    ``array<struct<lo, hi>>``."""
    ids = users.select(F.sort_array(F.array_distinct(F.array_compact("collection"))).alias("ids")).where(F.size("ids") > 1)
    first = F.filter("ids", lambda x, i: (i == 0) | (F.get("ids", i - 1) < x - 1))
    last = F.filter("ids", lambda x, i: (i == F.size("ids") - 1) | (F.get("ids", i + 1) > x + 1))
    return ids.select("ids", F.zip_with(first, last, lambda lo, hi: F.struct(lo.alias("lo"), hi.alias("hi"))).alias("runs"))


def _sliced(owned: DataFrame, partners: str) -> DataFrame:
    """``a`` for every owned id, next to its user's ``partners``; slices of one user are dealt to different tasks."""
    starts = F.sequence(F.lit(1), F.size("ids"), F.lit(SLICE))
    slices = owned.select(F.explode(F.transform(starts, lambda i: F.slice("ids", i, SLICE))).alias("part"), partners)
    return slices.repartition(F.xxhash64("part", partners)).select(F.explode("part").alias("a"), partners)


def pair_counts(owned: DataFrame) -> DataFrame:
    """``a, b, cov``: users owning both, for every pair in both directions."""
    pairs = _sliced(owned, "ids").select("a", F.explode("ids").alias("b")).where("a < b")
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("cov"))
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return counted.select("cov", F.inline(both))


def interval_counts(owned: DataFrame, k: int) -> DataFrame:
    """``a, b, cov`` for those ``b`` that can be among the first ``k`` of ``a``."""
    covering = _sliced(owned, "runs").select("a", F.inline("runs"))
    weighted = covering.groupBy("a", "lo", "hi").agg(F.count(F.lit(1)).alias("w"))
    blocks = F.sequence(F.shiftright("lo", BLOCK_BITS), F.shiftright("hi", BLOCK_BITS))
    start = F.shiftleft("block", BLOCK_BITS)
    cut = weighted.select("*", F.explode(blocks).alias("block")).select(
        "a", "block", "w", F.greatest("lo", start).alias("lo"), F.least(F.col("hi") + 1, start + (1 << BLOCK_BITS)).alias("end"))
    ends = F.array(F.struct(F.col("lo").alias("pos"), F.col("w").alias("delta")),
                   F.struct(F.col("end").alias("pos"), (-F.col("w")).alias("delta")))
    events = cut.select("a", "block", F.inline(ends)).groupBy("a", "block", "pos").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("a", "block").orderBy("pos")
    segments = (events.select("a", "pos", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cov"),
                              F.lead("pos").over(w).alias("next"))
                .where((F.col("cov") > 0) & F.col("next").isNotNull()))
    # Inside a segment every id has the same count, so only its first k + 1 ids can be chosen
    # (one more in case the release itself lies in it).
    last = F.least(F.col("next") - 1, F.col("pos") + k)
    return segments.select("a", "cov", F.explode(F.sequence(F.col("pos"), last)).alias("b")).where("a != b")


def cooccurrence_top(users: DataFrame, k: int = 10) -> DataFrame:
    """``(release_id, position, other_id, users)``: for each owned release the ``k`` other releases
    co-owned by most users, ties to the smaller id."""
    # Written once: the optimizer would otherwise sort the ids again for each element of the runs.
    owned = checkpointed(with_runs(users))
    n = F.size("ids").cast("double")
    cost = owned.agg(F.sum(n * n / 2).alias("pairs"), F.sum(n * F.size("runs") * INTERVAL_COST).alias("intervals")).first()
    scattered = (cost["pairs"] or 0) < (cost["intervals"] or 0)
    counts = pair_counts(owned) if scattered else interval_counts(owned, k)
    top = top_k_per_group(counts, ["a"], [F.desc("cov"), F.asc("b")], k)
    return top.select(F.col("a").alias("release_id"), "position", F.col("b").alias("other_id"),
                      F.col("cov").cast("long").alias("users"))
