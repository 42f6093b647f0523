"""Repeated byte strings against brute force on made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from cratedigger.llm.byte_dedup import drop_repeated_bytes
from cratedigger.llm.suffix_array import END, suffix_array


@pytest.mark.parametrize("symbols", [1, 2, 5, 200])
def test_suffix_array_against_sorting(symbols):
    rng = np.random.default_rng(symbols)
    for n in (0, 1, 2, 3, 50, 700):
        text = np.append(rng.integers(1, symbols + 1, n), END).astype(np.uint16)
        whole = text.tolist()
        assert suffix_array(text).tolist() == sorted(range(n + 1), key=lambda i: whole[i:])


@pytest.mark.parametrize("crowded", [2000, 3])
def test_repeated_bytes_against_brute_force(spark, crowded):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeé ", k=rng.randint(2, 9)))
    passages = [" ".join(word() for _ in range(n)) for n in (20, 34, 36, 45, 90, 150)]
    docs = []
    for i in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 60))) for _ in range(3)]
        docs.append((i, parts[0] + rng.choice(passages) + parts[1] + passages[2][rng.randint(0, 30):] + parts[2]))
    docs += [(100, None), (101, ""), (102, "x" * 900), (103, "ab" * 99), (104, "ab" * 101), (105, docs[5][1]), (5, docs[5][1]), (None, "short")]
    texts = [(t or "").encode() for _, t in docs]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    expected = Counter()
    for (doc, _), t in zip(docs, texts):
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        expected[doc, len(t), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), kept] += 1
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    out = drop_repeated_bytes(frame, crowded=crowded).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out) == expected
    assert drop_repeated_bytes(frame.limit(0)).count() == 0
