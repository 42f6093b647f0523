"""Removal of every byte under a 200-byte string that occurs more than once in the corpus.

Equal strings must meet in one task without sorting the whole corpus at once:

1. Each 200-byte window chooses an anchor: the 64-byte string with the smallest hash inside it. Equal
   windows choose equal anchors. Neighboring windows with one anchor form a run of text.
2. Runs are counted by hash. A run found twice is repeated throughout. A run whose anchor occurs
   nowhere else holds no repeated window.
3. Only runs that share an anchor but differ as a whole are fetched as text. They are dealt to shards
   by anchor, and a suffix array over each shard finds the windows they have in common.

An anchor with very many different runs would overfill a shard; its windows are counted by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.llm.keys import broadcast_if_counted_small, reshuffled, stored
from cratedigger.llm.suffix_array import repeated_windows
from cratedigger.sources.tables import read_table

LENGTH = 200
ANCHOR = 64
# Window starts handled at once; a longer text is read in overlapping segments.
SEGMENT = 1 << 20
SHARD_BYTES = 4 << 20
# Anchors with more different runs than fill a shard are resolved by counting window hashes.
CROWDED = SHARD_BYTES // (2 * LENGTH)
BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the bytes, and powers of the base and of its inverse modulo 2^64."""
    n = SEGMENT + 4096
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    power = lambda b: np.multiply.accumulate(np.append(np.ones(1, np.uint64), np.full(n, b, np.uint64)))
    return values, power(BASE), power(pow(BASE, -1, 1 << 64))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Hashes:
    """Hashes of any substrings of a text of at most ``SEGMENT`` + 4096 bytes."""

    def __init__(self, text: np.ndarray) -> None:
        values, power, self.inverse = _powers()
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[text] * power[:len(text)], dtype=np.uint64)])

    def of(self, start, stop) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * self.inverse[start])


def find_runs(text: bytes, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """First and last window start of each run, the hash of its anchor and of all its text."""
    raw = np.frombuffer(text, np.uint8)
    parts = []
    for base in range(0, len(raw) - length + 1, SEGMENT):
        part = raw[base:base + SEGMENT + length - 1]
        hashes = Hashes(part)
        at = np.arange(len(part) - anchor + 1)
        grams = hashes.of(slice(0, len(at)), slice(anchor, None))
        # The position in the low bits makes the leftmost of equal hashes the smallest.
        low = np.uint64((1 << 21) - 1)
        least, width, span = grams & ~low | at.astype(np.uint64), 1, length - anchor + 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if span > width:
            least = np.minimum(least[:width - span], least[span - width:])
        chosen = (least & low).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], len(chosen)) - 1
        parts.append((first + base, last + base, grams[chosen[first]].view(np.int64), hashes.of(first, last + length).view(np.int64)))
    if not parts:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(column) for column in zip(*parts))


def repeated_spans(docs: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """Per ``doc`` (two hashes) the ``spans`` of bytes to remove, as (start, stop); from ``doc`` and ``body``."""
    def runs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_runs(body, length) for body in batch["body"]]
            which = np.repeat(np.arange(len(batch)), [len(f[0]) for f in found])
            first, last, anchor, whole = (np.concatenate(c) if c else np.empty(0, np.int64) for c in (list(z) for z in zip(*found)))
            yield pd.DataFrame({"a": batch["a"].to_numpy()[which], "b": batch["b"].to_numpy()[which], "first": first.astype(np.int32),
                                "last": last.astype(np.int32), "anchor": anchor, "whole": whole})

    runs = stored(docs.select("doc.a", "doc.b", "body").mapInPandas(
        runs_of, "a long, b long, first int, last int, anchor long, whole long"), "text-runs")
    # An anchor found once has nothing to compare; the rest are few.
    shared = runs.groupBy("anchor").count().where("count > 1").select(reshuffled(F.col("anchor")).alias("anchor"))
    rest = stored(runs.withColumn("anchor", reshuffled(F.col("anchor"))).join(shared, "anchor", "left_semi"), "shared-runs")
    # One copy of each different run stands for all; only runs found once still need the answer.
    kinds = stored(rest.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("a", "b", "first", "last")).alias("r")), "run-kinds")
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    asked = stored(kinds.join(mixed, "anchor").select("r.*", "anchor", "kinds", "n"), "open-runs")

    copied = kinds.where("n > 1").select(reshuffled(F.col("whole")).alias("whole"), "anchor")
    span = F.struct(F.col("first").alias("start"), (F.col("last") + length).alias("stop")).alias("span")
    everywhere = rest.withColumn("whole", reshuffled(F.col("whole"))).join(copied, ["whole", "anchor"], "left_semi").select("a", "b", span)
    per_doc = asked.groupBy("a", "b").agg(F.collect_list(F.struct("first", "last", "anchor", "kinds", "n")).alias("open"))
    per_doc = broadcast_if_counted_small(per_doc.select(F.struct("a", "b").alias("in_doc"), "open"), asked.count(), 64)
    cut = F.substring("body", F.col("r.first") + 1, F.col("r.last") - F.col("r.first") + length)
    pieces = stored(docs.join(per_doc, F.col("doc") == F.col("in_doc")).select("doc", "body", F.explode("open").alias("r"))
                    .select("doc.a", "doc.b", "r.first", "r.anchor", "r.kinds", "r.n", cut.alias("piece")), "pieces")

    found = "a long, b long, start int, stop int"

    def by_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def answer(rows: pd.DataFrame) -> pd.DataFrame:
            out = []
            for (a, b, first, n), starts in zip(rows[["a", "b", "first", "n"]].itertuples(index=False), repeated_windows(list(rows["piece"]), length)):
                if n == 1 and len(starts):
                    cuts = np.flatnonzero(np.diff(starts) > 1)
                    out += [(a, b, first + x, first + y + length) for x, y in zip(starts[np.r_[0, cuts + 1]], starts[np.r_[cuts, -1]])]
            return pd.DataFrame(out, columns=["a", "b", "start", "stop"])

        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if held["piece"].map(len).sum() >= SHARD_BYTES:
                open_anchor = held["anchor"] == held["anchor"].iloc[-1]
                if not open_anchor.all():
                    yield answer(held[~open_anchor])
                    held = held[open_anchor]
        if held is not None and len(held):
            yield answer(held)

    def window_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b, first, n, piece in batch[["a", "b", "first", "n", "piece"]].itertuples(index=False):
                at = np.arange(len(piece) - length + 1)
                yield pd.DataFrame({"a": a, "b": b, "n": n, "start": (first + at).astype(np.int32),
                                    "h": Hashes(np.frombuffer(piece, np.uint8)).of(at, at + length).view(np.int64)})

    sharded = (pieces.where(F.col("kinds") <= crowded).repartition("anchor").sortWithinPartitions("anchor")
               .mapInPandas(by_suffixes, found))
    windows = pieces.where(F.col("kinds") > crowded).mapInPandas(window_hashes, "a long, b long, n long, start int, h long")
    twice = windows.groupBy("h").count().where("count > 1").select(reshuffled(F.col("h")).alias("h"))
    counted = (windows.where("n = 1").withColumn("h", reshuffled(F.col("h"))).join(twice, "h", "left_semi")
               .select("a", "b", "start", (F.col("start") + length).alias("stop")))
    spans = everywhere.unionByName(sharded.unionByName(counted).select("a", "b", F.struct("start", "stop").alias("span")))
    return spans.groupBy(F.struct("a", "b").alias("doc")).agg(F.collect_set("span").alias("spans"))


def drop_repeated_bytes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH,
                        crowded: int = CROWDED) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and the bytes ``kept``.

    Texts are judged as UTF-8 bytes of the input, all copies alike: none is kept as the first. Missing
    and empty texts, and texts shorter than ``length``, lose nothing. Rows that repeat an id and its
    text are copies of each other like any two documents.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.struct(F.xxhash64(doc_id).alias("a"), F.xxhash64(text).alias("b")).alias("doc"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("body"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def without(bodies: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for body, cut in zip(bodies, spans):
            if cut is None or not len(cut):
                out.append((0, 0, body))
                continue
            ends = np.zeros(len(body) + 1, np.int32)
            np.add.at(ends, [s["start"] for s in cut], 1)
            np.add.at(ends, [s["stop"] for s in cut], -1)
            gone = np.cumsum(ends[:-1]) > 0
            out.append((int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone)), np.frombuffer(body, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    spans = repeated_spans(keyed.select("doc", "body"), length, crowded).withColumnRenamed("doc", "in_doc")
    joined = keyed.join(spans, F.col("doc") == F.col("in_doc"), "left").select("doc_id", "body", without("body", "spans").alias("r"))
    return joined.select("doc_id", F.octet_length("body").cast("long").alias("n_bytes"), "r.*")


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts of repeated bytes and a digest of what is left."""
    out = drop_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
