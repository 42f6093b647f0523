"""Line removal, decontamination and near-duplicates against brute force on small made-up texts."""

import random
import re
from collections import Counter

import pytest
import xxhash

from cratedigger.llm.decontaminate import benchmark_hits
from cratedigger.llm.line_dedup import drop_repeated_lines
from cratedigger.llm.simhash import near_duplicates

SCHEMA = "doc_id long, text string, h string, n_lines string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with repeated lines and passages, odd characters, and missing or empty ones."""
    rng = random.Random(5)
    words = ["Alpha", "beta", "ÉTÉ", "été", "x1", "the", "of", "gamma-ray", "Ünder"]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 6))) for _ in range(12)]
    docs = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "\n\n\n\n\n"), (203, "one line"), (None, lines[0]), (0, docs[0][1])]
    docs += [(300, " ".join(rng.choices(words, k=20_000))), (301, docs[3][1]), (302, docs[3][1] + "!")]
    return docs


def frame(spark, docs):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in docs], SCHEMA)


def test_repeated_lines_against_brute_force(spark, texts):
    seen, expected = set(), Counter()
    by_key = {}
    order = sorted(set(texts), key=lambda d: (d[0] is not None, d[0] or 0))
    for doc, text in order:
        lines = text.split("\n") if text is not None else []
        gone = set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i:i + 3])
            if "".join(window).strip():
                if window in seen:
                    gone |= {i, i + 1, i + 2}
                seen.add(window)
        by_key[doc, text] = (text if not gone else "\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone))
    for d in texts:
        expected[(d[0], *by_key[d])] += 1
    out = drop_repeated_lines(frame(spark, texts))
    assert out.columns == ["doc_id", "text", "h", "n_lines", "n_lines_removed"]
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_lines_removed) for r in out.collect()) == expected


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("short_items", [False, True])
def test_benchmark_hits_against_brute_force(spark, texts, short_items):
    source = [t for _, t in texts if t and 12 < len(words(t)) < 60]
    items = [(i, " ".join(t.split()[2:2 + n])) for i, (t, n) in enumerate(zip(source, [10, 11, 14, 30, 12] * 3))]
    items += [(90, None), (91, ""), (0, source[20]), (None, source[21])]
    if short_items:
        items += [(70, "gamma"), (71, "the of"), (72, "x1 x1 x1 alpha été")]
    out = benchmark_hits(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc["id"], r.n_words): (r.n_hit, r["items"]) for r in out.collect()}
    for doc, text in set(texts):
        w, hit, found = words(text), set(), set()
        for item, item_text in items:
            v = words(item_text)
            n = min(10, len(v))
            windows = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if n else set()
            at = [i for i in range(len(w) - n + 1) if tuple(w[i:i + n]) in windows] if n else []
            if at and item is not None:
                found.add(str(item))
            hit |= {i + k for i in at for k in range(n)}
        assert got[doc, len(w)] == (len(hit), sorted(found)), (doc, text and text[:80])


def simhash(text):
    w = [x for x in re.split(rb"[\x20\x09-\x0D]+", (text or "").encode().lower()) if x]
    shingles = [b" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_duplicates_against_all_pairs(spark, texts):
    rng = random.Random(2)
    base = " ".join(str(rng.random()) for _ in range(400)).split()
    docs = texts + [(1000 + i, " ".join(base[:200 + i])) for i in range(150)]  # a long chain of near copies
    prints = [simhash(t) for _, t in docs]
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(docs)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc, _) in enumerate(docs):
        if doc is not None:
            smallest[find(i)] = min(doc, smallest.get(find(i), doc))
    expected = Counter((d, f"{p:016x}", smallest.get(find(i))) for i, ((d, _), p) in enumerate(zip(docs, prints)))
    assert Counter(map(tuple, near_duplicates(frame(spark, docs)).select("doc_id", "fingerprint", "component_id").collect())) == expected


def test_buckets_above_the_chunk_size_lose_no_link(spark):
    from cratedigger.llm.components import component_roots
    from cratedigger.llm.simhash import fingerprint_links
    prints = [i ^ (i >> 1) for i in range(300)]  # a Gray code: each differs from the next in one bit
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "print long"), chunk=16)
    roots = component_roots(links).collect()
    assert {r.node for r in roots} == set(prints) - {0} and {r.root for r in roots} == {0}


def test_empty_tables(spark):
    empty = frame(spark, [(1, "a")]).limit(0)
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert drop_repeated_lines(empty).count() == near_duplicates(empty).count() == benchmark_hits(empty, items).count() == 0
    assert benchmark_hits(frame(spark, [(1, "a b")]), items.limit(0)).first()["n_hit"] == 0
