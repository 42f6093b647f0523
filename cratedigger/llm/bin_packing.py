"""Whole documents packed together into few sequences by best-two-fit.

A sequence is filled greedily with the longest documents that still fit. Then its shortest document is
exchanged for the two unpacked ones that use the room best, if they use it better. How documents
combine depends on their lengths alone, so the packing is planned on the number of documents of each
length: a table no longer than the context, whatever the size of the corpus. Equal sequences are
planned once and repeated. Documents then look up their places by length and number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedigger.llm.keys import broadcast_if_counted_small, stored
from cratedigger.llm.packing import TEXTS_AT_ONCE, default_vocabulary, load_encoder
from cratedigger.sources.tables import read_table

CONTEXT = 1024
END_OF_DOCUMENT = 2
# Items of one length are numbered below this bound, so length and number fit one 64-bit key.
MOST_ITEMS = 1 << 44


def tightest_pair(left: np.ndarray, room: int) -> tuple[int, int] | None:
    """The two lengths with items ``left`` whose sum is highest without exceeding ``room``."""
    lengths = np.flatnonzero(left[:room + 1])
    second = np.searchsorted(lengths, np.minimum(lengths, room - lengths), side="right") - 1
    alone = (second == np.arange(len(lengths))) & (left[lengths] < 2)
    second = second - alone
    found = np.flatnonzero(second >= 0)
    if not len(found):
        return None
    best = found[np.argmax(lengths[found] + lengths[second[found]])]
    return int(lengths[best]), int(lengths[second[best]])


def best_two_fit(counts: np.ndarray) -> list[tuple[Counter, int]]:
    """Sequences as (number of items of each length, times that this sequence occurs).

    ``counts[n]`` is the number of items of length ``n``; its last index is the context length.
    """
    left, capacity, plan = counts.astype(np.int64), len(counts) - 1, []
    while left[1:].any():
        before, room, greedy = left.copy(), capacity, []
        while len(fitting := np.flatnonzero(left[1:room + 1])):
            greedy.append(int(fitting[-1]) + 1)
            left[greedy[-1]] -= 1
            room -= greedy[-1]
        chosen = greedy
        pair = tightest_pair(left, room + greedy[-1]) if room else None
        if pair and sum(pair) > greedy[-1]:
            chosen = [*greedy[:-1], *pair]
        uses, tried = Counter(chosen), Counter(greedy)
        times = 1 + min((int(before[n]) - max(uses[n], tried[n])) // uses[n] for n in uses)
        left = before
        for n, used in uses.items():
            left[n] -= used * times
        plan.append((uses, times))
    return plan


class Places(NamedTuple):
    """Where items go: one entry per length and planned sequence, ordered by ``key``."""
    key: np.ndarray
    uses: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, plan: list[tuple[Counter, int]]) -> Places:
        taken, first, rows = Counter(), 0, []
        for uses, times in plan:
            offset = 0
            for length in sorted(uses, reverse=True):
                rows.append((length * MOST_ITEMS + taken[length], uses[length], first, offset))
                taken[length] += uses[length] * times
                offset += uses[length] * length
            first += times
        return cls(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)

    def find(self, length: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the ``item``-th (from 0) of all items of ``length``."""
        key = length * MOST_ITEMS + item
        at = np.searchsorted(self.key, key, side="right") - 1
        nth, uses = key - self.key[at], self.uses[at]
        return self.sequence[at] + nth // uses, self.offset[at] + nth % uses * length


def cut_documents(docs: DataFrame, vocabulary: str, text: str, doc_id: str, context: int, end: int) -> DataFrame:
    """Token pieces of at most ``context`` ids. ``nth`` numbers equal lengths within a ``split`` of the input."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, seen = load_encoder(vocabulary), Counter()
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = []
                for split, doc, body in batch.iloc[at:at + TEXTS_AT_ONCE].itertuples(index=False):
                    ids = np.append(encode(body), np.uint32(end)).astype("<u4")
                    cuts = [0, *range(len(ids) % context or context, len(ids) + 1, context)]
                    for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                        length = stop - start
                        rows.append((split, doc, piece, start, length, ids[start:stop].tobytes(), seen[length]))
                        seen[length] += 1
                yield pd.DataFrame(rows, columns=["split", "doc_id", "piece", "start", "length", "ids", "nth"]).astype({"doc_id": object})

    kind = docs.select(F.col(doc_id).alias("doc_id")).schema["doc_id"].dataType.simpleString()
    source = docs.select(F.spark_partition_id().alias("split"), F.col(doc_id).cast("string").alias("doc_id"),
                         F.coalesce(text, F.lit("")).alias("text"))
    pieces = source.mapInPandas(cut, "split int, doc_id string, piece int, start long, length long, ids binary, nth long")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(kind))


def pack_whole_documents(docs: DataFrame, vocabulary: str, text: str = "text", doc_id: str = "doc_id",
                         context: int = CONTEXT, end: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``, ``offset``.

    A document is one piece unless its tokens, with the ``end`` id that closes it, exceed ``context``.
    Longer ones are cut into full pieces, of which the first may be shorter. ``ids`` holds little-endian
    32-bit token ids; the pieces of a sequence lie at ``offset`` one behind the other. Missing and empty
    texts give the ``end`` id alone. Repeated rows are packed each time; other columns are ignored. An
    empty table gives no rows. ``vocabulary`` is a path that every executor can read.
    """
    pieces = stored(cut_documents(docs, vocabulary, text, doc_id, context, end), "pieces", compression="zstd")
    sizes = stored(pieces.groupBy("split", "length").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    counts = np.zeros(context + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = Places.of(best_two_fit(counts))

    earlier = Window.partitionBy("length").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("split", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    before = broadcast_if_counted_small(before, sizes.count(), 48)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, item: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(np.int64), item.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (pieces.join(before, ["split", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset"))


def whole_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``ids`` and the ``lengths`` of the pieces inside, in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part.ids))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", joined.alias("ids"), F.col("parts.length").alias("lengths")))


def documents_packed_whole(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum in place of its token ids."""
    packed = pack_whole_documents(read_table(spark, tables_dir, "documents"), default_vocabulary())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
