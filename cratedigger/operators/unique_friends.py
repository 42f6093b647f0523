"""One friend of similar taste for everyone, each user being the friend of exactly one other.

Start from everyone's nearest other user. Users who share the same nearest user form a fan and are
linked in a ring: two of them are no farther apart than the sum of their distances to the shared one.
A user who is alone in pointing at someone is inserted into the ring right after that someone, and so
on down the chain. By the triangle inequality every nearest distance is used at most twice, so all
distances together are at most twice the sum of the nearest distances. Two users who point only at
each other form a ring of two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedigger.operators.chains import chain_ends
from cratedigger.operators.numbering import numbered
from cratedigger.session import checkpointed


def unique_friends(nearest: DataFrame) -> DataFrame:
    """``(node, friend)`` from ``nearest``: ``node BIGINT, next BIGINT``, its nearest other node.

    Fans are read off the rows sorted by ``next``: joins go by position in that order, so a node that
    is nearest to a third of all others is no hot key.
    """
    rows = numbered(nearest.select("node", "next"), [F.col("next"), F.col("node")], "i")
    after = rows.select((F.col("i") - 1).alias("i"), F.col("node").alias("sibling"), F.col("next").alias("next_after"))
    before = rows.select((F.col("i") + 1).alias("i"), F.col("next").alias("next_before"))
    fans = checkpointed(rows.join(after, "i", "left").join(before, "i", "left").select(
        "node", "next", "sibling", (~F.col("next").eqNullSafe(F.col("next_before"))).alias("first"),
        (~F.col("next").eqNullSafe(F.col("next_after"))).alias("last")))
    alone = fans.where(F.col("first") & F.col("last"))
    heads = fans.where(F.col("first") & ~F.col("last")).select("next", F.col("node").alias("sibling"))
    rings = (fans.where(~F.col("last")).select("node", "sibling")
             .unionByName(fans.where(F.col("last") & ~F.col("first")).drop("sibling").join(heads, "next")
                          .select("node", "sibling")))
    inserted = alone.select(F.col("next").alias("node"), F.col("node").alias("follower"))
    steps = fans.select("node", F.when(F.col("first") & F.col("last"), F.col("next")).alias("next"))
    # The last of a chain closes the gap: it takes the friend that the head of its chain had in the ring.
    tails = steps.join(inserted, "node", "left_anti").select("node")
    closing = (chain_ends(steps).join(tails, "node", "left_semi").select("node", F.col("end").alias("head"))
               .join(rings.withColumnRenamed("node", "head"), "head").select("node", F.col("sibling").alias("friend")))
    return closing.unionByName(inserted.withColumnRenamed("follower", "friend"))
