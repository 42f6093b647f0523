"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint bit is set if it is set in more than half of the hashes of the document's three-word
shingles. Documents whose fingerprints differ in at most ``radius`` bits are linked, and linked
documents form a component.

Two fingerprints within the radius agree on at least three of ``radius + 3`` bit blocks, so each
fingerprint goes to one bucket per choice of three blocks. Inside a bucket fingerprints are stored as
bit planes: one 64-bit word holds the same bit of 64 fingerprints, and the distances of a fingerprint
to all 64 grow together in bitwise counters. Only distinct fingerprints are compared, and a bucket
gives back a spanning star per group, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.llm.components import component_roots
from cratedigger.llm.keys import reshuffled, row_key, stored
from cratedigger.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 2
SHINGLE_SEED = 42
# Buckets above this many fingerprints are dealt to tasks by pairs of chunks of about this size.
CHUNK = 4096
PAIRS_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text; 0 for one without words."""
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(run), SHINGLE_SEED) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def bit_planes(blocks: np.ndarray) -> np.ndarray:
    """Transpose blocks of 64 fingerprints: bit i of word b is bit b of fingerprint i."""
    bits = np.unpackbits(blocks.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    turned = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(turned).view(np.uint64).reshape(-1, 64)


def within_radius(queries: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """For each query and its own row of ``planes``, the word of those at most ``radius`` bits away.

    The counters start so high that they overflow exactly when a distance passes the radius. Pairs
    whose 64 distances have all overflowed are dropped before the next planes are read.
    """
    width = max(1, radius.bit_length())
    start = (1 << width) - 1 - radius
    full = ~np.uint64(0)
    counters = [np.full(len(queries), full if start >> k & 1 else 0, np.uint64) for k in range(width)]
    over = np.zeros(len(queries), np.uint64)
    live = np.arange(len(queries))
    result = np.zeros(len(queries), np.uint64)
    for bit in range(64):
        asked = np.uint64(0) - (queries[live] >> np.uint64(bit) & np.uint64(1))
        carry = planes[live, bit] ^ asked
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if bit % 8 == 7:
            going = over != full
            live, over, counters = live[going], over[going], [c[going] for c in counters]
            if not len(live):
                break
    result[live] = ~over
    return result


def linked_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of some distinct fingerprints, the smallest one reachable by links among them."""
    n, n_blocks = len(prints), -(-len(prints) // 64)
    padded = np.zeros(n_blocks * 64, np.uint64)
    padded[:n] = prints
    planes = bit_planes(padded)
    near = np.empty((n, n_blocks), np.uint64)
    step = max(1, PAIRS_AT_ONCE // n_blocks)
    for a in range(0, n, step):
        rows = prints[a:a + step]
        found = within_radius(np.repeat(rows, n_blocks), np.tile(planes, (len(rows), 1)), radius)
        near[a:a + step] = found.reshape(len(rows), n_blocks)
    if n % 64:
        near[:, -1] &= np.uint64((1 << n % 64) - 1)
    root = np.full(n, -1, np.int64)
    for first in range(n):  # prints are sorted, so the first one left is the smallest of its group
        if root[first] < 0:
            front = np.array([first])
            while len(front):
                root[front] = first
                reached = np.bitwise_or.reduce(near[front], axis=0)
                front = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little")[:n] & (root < 0))
    return prints[root]


def _bucket_links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links of all buckets in a partition sorted by bucket; a bucket may span several batches."""
    held = None

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["print"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.r_[True, np.any(rows[["key", "part"]].to_numpy()[1:] != rows[["key", "part"]].to_numpy()[:-1], axis=1)])
        out = [np.empty((0, 2), np.int64)]
        for a, b in zip(starts, np.r_[starts[1:], len(rows)]):
            group = np.unique(prints[a:b])
            if len(group) > 1:
                root = linked_groups(group, radius)
                linked = root != group
                out.append(np.stack([group[linked], root[linked]], axis=1).view(np.int64))
        both = np.concatenate(out)
        return pd.DataFrame({"a": both[:, 0], "b": both[:, 1]})

    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        last = (rows["key"] == rows["key"].iloc[-1]) & (rows["part"] == rows["part"].iloc[-1]) if len(rows) else None
        if last is None:
            continue
        held = rows[last]
        yield links(rows[~last])
    if held is not None:
        yield links(held)


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, chunk: int = CHUNK) -> DataFrame:
    """Links (a, b) that connect the distinct values of ``print`` lying within ``radius`` bits.

    Every pair within the radius ends up connected, though not always by a link of its own.
    """
    edges = [round(64 * k / (radius + 3)) for k in range(radius + 4)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(three) for three in combinations(blocks, 3)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    buckets = prints.select("print", F.explode(keyed).alias("key"))
    sizes = (buckets.groupBy("key").count().where("count > 1")
             .select(reshuffled(F.col("key")).alias("key"), F.ceil(F.col("count") / chunk).alias("chunks")))
    mine = F.pmod(F.xxhash64("print"), F.col("chunks"))
    # Every pair of chunks meets in one part; a bucket of one chunk is one part.
    parts = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1),
                        lambda other: F.least(other, F.col("mine")) * F.col("chunks") + F.greatest(other, F.col("mine")))
    dealt = (buckets.withColumn("key", reshuffled(F.col("key"))).join(sizes, "key").withColumn("mine", mine)
             .select("print", "key", F.explode(parts).alias("part"))
             .repartition("key", "part").sortWithinPartitions("key", "part"))
    return dealt.mapInPandas(lambda batches: _bucket_links(batches, radius), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, ``text_hash``, ``group``.

    ``component_id`` is the smallest id in the document's component, itself included; it is null if
    no row of the component has an id. ``group`` tells components apart even then. Words are separated by ASCII white space and A-Z are lower-cased.
    A text of fewer words than a shingle is one shingle. Missing, empty and blank texts have
    fingerprint 0 and are linked like any others. Repeated rows stay.
    """
    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="uint64").astype("int64")

    prints = stored(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), prints_of(F.col(text).cast("binary")).alias("print")), "simhash")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    roots = component_roots(fingerprint_links(distinct.select("print"), radius))
    grouped = (distinct.join(roots, distinct["print"] == roots["node"], "left")
               .select("print", "first", F.coalesce("root", "print").alias("root")))
    smallest = (grouped.groupBy("root").agg(F.min("first").alias("component_id"))
                .select(reshuffled(F.col("root")).alias("root"), "component_id"))
    of_print = (grouped.withColumn("root", reshuffled(F.col("root"))).join(smallest, "root")
                .select(F.col("print").alias("known"), "component_id", F.col("root").alias("group")))
    return (prints.join(of_print, F.col("print") == F.col("known"))
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "text_hash", "group"))


def one_of_each_group(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row per near-duplicate group: the smallest id, then the smallest text hash.

    Rows without an id stand behind all others. Of repeated rows one stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), F.struct(F.col("doc_id").alias("id"), F.col("text_hash").alias("digest")).alias("key")))
    kept = near_duplicates(docs, text, doc_id).groupBy("group").agg(first.alias("r")).select(F.col("r.key").alias("kept"))
    rows = docs.select(F.struct("*").alias("row"), row_key(doc_id, text).alias("doc"))
    return (rows.join(kept, F.col("doc") == F.col("kept"), "left_semi").dropDuplicates(["doc"])
            .select(*[F.col("row")[c].alias(c) for c in docs.columns]))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate component."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
