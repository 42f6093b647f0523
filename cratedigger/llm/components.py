"""Connected components of a link table that may have very large components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedigger.llm.keys import reshuffled, stored


def _to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Relink every node's neighbors to the smallest of them and itself.

    ``links`` are (a, b) with a > b. ``upward`` relinks the neighbors above a node, otherwise the node
    and its neighbors below it. The smallest neighbor is found by partial aggregation and joined back
    on freshly shuffled keys, so the center of a large star is split over tasks.
    """
    seen = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else links
    smallest = (seen.groupBy("a").agg(F.min("b").alias("m"))
                .select(reshuffled(F.col("a")).alias("k"), F.least("a", "m").alias("m")))
    joined = seen.withColumn("k", reshuffled(F.col("a"))).join(smallest, "k")
    if upward:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node but the roots.

    Alternates relinking upward and downward neighbors until nothing changes; the number of rounds
    grows with the logarithm of the longest chain. Each round is written, so a lost executor repeats
    one round at most. Links in either direction, repeated links and self-links are allowed.
    """
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a > b").distinct(), "links")
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if found == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found
        now = stored(_to_smallest(_to_smallest(now, upward=True), upward=False), "links")
