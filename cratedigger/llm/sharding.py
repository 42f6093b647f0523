"""Documents dealt to weighted shards by rendezvous hashing.

Each document draws one number per shard from its id and the shard's number alone and goes to the
shard with the best draw. A new shard can only win documents for itself, so growing from n to n + 1
equal shards moves about one document in n + 1 and none between old shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedigger.llm.keys import stored
from cratedigger.sources.tables import read_table


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """Number of the shard that wins ``key``; a shard wins in proportion to its weight.

    Missing keys all go to one shard, ties to the smaller shard number.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if weight <= 0:
            continue
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(docs: DataFrame, weights: list[float], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 16. Slots number a shard's documents from 0 without gaps.
    ``grown_shard`` is the shard after one more of the mean weight is added. A missing text counts as
    empty. Repeated rows share a shard and get slots of their own.

    Slots come from counts per input split, so no task sorts a whole shard.
    """
    grown = [*weights, sum(weights) / len(weights)]
    body = F.coalesce(F.col(text), F.lit(""))
    placed = stored(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), rendezvous_shard(F.col(doc_id), weights).alias("shard"),
        rendezvous_shard(F.col(doc_id), grown).alias("grown_shard"), F.spark_partition_id().alias("split")), "shards")
    before = Window.partitionBy("shard").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "split").count()
               .select("shard", "split", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    in_split = Window.partitionBy("shard", "split").orderBy("doc_id", "text_crc32")
    return (placed.withColumn("n", F.row_number().over(in_split)).join(offsets, ["shard", "split"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("offset") + F.col("n") - 1).alias("slot"), "grown_shard"))


def write_shards(docs: DataFrame, path: str, weights: list[float], doc_id: str = "doc_id") -> None:
    """Write whole rows to ``path``/shard=N; fails if ``path`` exists."""
    docs.withColumn("shard", rendezvous_shard(F.col(doc_id), weights)).write.partitionBy("shard").parquet(path)


def documents_on_forty_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents on 40 equal shards, and where each goes when a 41st is added."""
    return assign_shards(read_table(spark, tables_dir, "documents"), [1.0] * 40)
