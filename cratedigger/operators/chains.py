"""Following links from node to node until they end or go round in a cycle.

Every node has at most one link, so the links form chains that run into an end or a cycle. Jumps are
doubled each round (1, 2, 4, ... links at once), so a chain of a million links takes twenty rounds,
and each round is a join of plain numbers. Many nodes may link to the same one; only the nodes that
are reached are looked up, and they are broadcast when their count allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedigger.operators.joins import broadcast_if_small
from cratedigger.session import checkpointed

# A looked-up row holds at most four numbers and a flag, plus hash-table overhead.
ROW_BYTES = 96


def _looked_up(rows: DataFrame, reached: int) -> DataFrame:
    """Join to every row the row of the node it has arrived ``at``, whose columns get the prefix ``n_``.
    ``reached`` bounds the number of distinct ``at``."""
    there = rows.join(rows.select(F.col("at").alias("node")).distinct(), "node", "left_semi")
    there = there.select(*[F.col(c).alias(f"n_{c}") for c in rows.columns])
    return rows.join(broadcast_if_small(there, reached, ROW_BYTES), F.col("at") == F.col("n_node"))


def _final_nodes(nodes: DataFrame, reached: int) -> DataFrame:
    """The nodes where chains finish: ends and members of cycles.

    They are what is still reached after any number of steps. Doubling stops once the number of
    reached nodes no longer falls.
    """
    before, jumps, now = nodes.count(), nodes, reached
    while now < before:
        jumps = checkpointed(_looked_up(jumps, reached).select("node", F.col("n_at").alias("at")))
        before, now = now, jumps.select("at").distinct().count()
    return checkpointed(jumps.select(F.col("at").alias("node")).distinct())


def _cycle_sizes(ring: DataFrame, reached: int) -> DataFrame:
    """``(node, cycle_size)`` of nodes on cycles; each cycle is named by its smallest node."""
    rows = checkpointed(ring.select("node", "at", F.col("node").alias("low")))
    while True:
        seen = _looked_up(rows, reached)
        rows = checkpointed(seen.select("node", F.col("n_at").alias("at"), F.least("low", "n_low").alias("low"),
                                        (F.col("n_low") < F.col("low")).alias("lower")))
        if rows.where("lower").isEmpty():
            break
        rows = rows.drop("lower")
    sizes = rows.groupBy("low").agg(F.count(F.lit(1)).alias("cycle_size"))
    return rows.select("node", "low").join(sizes, "low").select("node", "cycle_size")


def chain_ends(links: DataFrame) -> DataFrame:
    """``(node, steps, end, cycle_size)`` for every row of ``links``.

    ``links`` holds ``node BIGINT`` (unique) and ``next BIGINT``: another node of the table, or NULL.
    ``end`` is the first node on the way, the node itself included, that has no next or lies on a
    cycle; ``cycle_size`` is NULL in the first case.
    """
    nodes = checkpointed(links.select("node", F.coalesce("next", "node").alias("at")))
    reached = nodes.select("at").distinct().count()
    final = _final_nodes(nodes, reached)
    flagged = nodes.join(final.withColumn("final", F.lit(True)), "node", "left")
    rows = checkpointed(flagged.select(
        "node", F.when(F.col("final"), F.col("node")).otherwise(F.col("at")).alias("at"),
        F.when(F.col("final"), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("steps"),
        F.col("final").isNull().alias("open")))
    while not rows.where("open").isEmpty():
        rows = checkpointed(_looked_up(rows, reached).select(
            "node", F.col("n_at").alias("at"), (F.col("steps") + F.col("n_steps")).alias("steps"),
            F.col("n_open").alias("open")))
    ring = nodes.join(final, "node", "left_semi").where(F.col("at") != F.col("node"))
    sizes = broadcast_if_small(_cycle_sizes(ring, reached).withColumnRenamed("node", "at"), reached, ROW_BYTES)
    return rows.join(sizes, "at", "left").select("node", "steps", F.col("at").alias("end"), "cycle_size")
