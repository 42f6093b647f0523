"""Packing whole documents: round trip against the tokenizer, and few sequences against the optimum."""

from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cratedigger.llm.bin_packing import Places, best_two_fit, pack_whole_documents, whole_sequences
from cratedigger.llm.packing import default_vocabulary, load_encoder


def fewest_sequences(items: tuple, capacity: int) -> int:
    """By trying every set of items that holds the first one."""
    @lru_cache(maxsize=None)
    def fewest(left: tuple) -> int:
        if not left:
            return 0
        best = len(left)
        for chosen in range(1 << (len(left) - 1)):
            inside = [x for i, x in enumerate(left[1:]) if chosen >> i & 1]
            if left[0] + sum(inside) <= capacity:
                best = min(best, 1 + fewest(tuple(x for i, x in enumerate(left[1:]) if not chosen >> i & 1)))
        return best
    return fewest(tuple(sorted(items)))


def test_close_to_the_fewest_sequences():
    rng = np.random.default_rng(5)
    more = 0
    for _ in range(60):
        items = rng.integers(1, 21, 9)
        used = sum(times for _, times in best_two_fit(np.bincount(items, minlength=21)))
        least = fewest_sequences(tuple(items.tolist()), 20)
        assert least <= used <= least + 1
        more += used - least
    assert more <= 6


def test_exchange_uses_the_room_better_than_greedy():
    # Greedy fills 6 + 3 and leaves 1; exchanging 3 for 2 + 2 leaves nothing.
    assert best_two_fit(np.bincount([6, 3, 2, 2], minlength=11))[0] == ({6: 1, 2: 2}, 1)


@pytest.mark.parametrize("lengths", [[5] * 1000 + [3] * 400 + [1], [10] * 7, [1] * 95, []])
def test_every_item_has_its_own_place(lengths):
    counts = np.bincount(lengths, minlength=11) if lengths else np.zeros(11, int)
    places, taken = Places.of(best_two_fit(counts)), set()
    for length in np.flatnonzero(counts):
        sequence, offset = places.find(np.full(counts[length], length), np.arange(counts[length]))
        for s, o in zip(sequence.tolist(), offset.tolist()):
            cells = {(s, o + i) for i in range(length)}
            assert o + length <= 10 and not cells & taken
            taken |= cells


def test_documents_are_recovered_from_the_sequences(spark):
    exact = Tokenizer.from_file(default_vocabulary())
    rows = [(i, "word " * (i * 37 % 900)) for i in range(120)] + [(i % 3, "copy of a text") for i in range(300)]
    rows += [(-1, None), (-2, ""), (None, "no id"), (-3, "x" + " " * 3000 + "long words " * 9000), (-4, "word " * 1022), (-5, "word " * 1023)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash")).withColumn("n", F.lit(1))
    packed = pack_whole_documents(docs.repartition(7), default_vocabulary())
    found = packed.collect()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in whole_sequences(packed).collect()}
    assert all(len(ids) <= 1024 for ids in sequences.values())
    assert sum(map(len, sequences.values())) == sum(r.length for r in found)
    texts, got = {}, []
    for r in found:
        assert (sequences[r.sequence_id][r.offset:r.offset + r.length] == np.frombuffer(r.ids, "<u4")).all()
        if r.piece == 0 and r.length < 1024 and not any(p.doc_id == r.doc_id and p.piece for p in found):
            got.append((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()))
        else:
            assert r.piece == 0 or r.length == 1024
            texts.setdefault(r.doc_id, []).append((r.piece, r.start, r.ids))
    for doc, pieces in texts.items():
        pieces.sort()
        assert [p[1] for p in pieces] == np.cumsum([0, *[len(p[2]) // 4 for p in pieces[:-1]]]).tolist()
        got.append((doc, np.frombuffer(b"".join(p[2] for p in pieces), "<u4").tolist()))
    wanted = [(d, exact.encode(t or "", add_special_tokens=False).ids + [2]) for d, t in rows]
    def order(row):
        return row[0] is None, row[0] or 0, row[1]

    assert sorted(got, key=order) == sorted(wanted, key=order)
    assert pack_whole_documents(docs.limit(0), default_vocabulary()).collect() == []


@pytest.mark.parametrize("run", [" ", "\n"])
def test_two_million_white_space_characters(run):
    exact = Tokenizer.from_file(default_vocabulary())
    text = "a" + run * 2_000_000 + "b"
    assert load_encoder(default_vocabulary())(text).tolist() == exact.encode(text, add_special_tokens=False).ids
