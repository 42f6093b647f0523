"""Co-ownership counts against brute force over all pairs."""

import random
from collections import Counter

import pytest

from cratedigger.operators.cooccurrence import cooccurrence_top, interval_counts, pair_counts, with_runs

SCHEMA = "user_id STRING, collection ARRAY<BIGINT>"


def brute_force(rows):
    pairs = Counter()
    for _, ids in rows:
        s = set(ids or []) - {None}
        pairs.update((a, b) for a in s for b in s if a != b)
    per_release = {}
    for (a, b), n in pairs.items():
        per_release.setdefault(a, []).append((-n, b))
    return {a: [(b, -n) for n, b in sorted(v)[:10]] for a, v in per_release.items()}


def found(top):
    out = {}
    for r in sorted(top.collect(), key=lambda r: (r.release_id, r.position)):
        out.setdefault(r.release_id, []).append((r.other_id, r.users))
    return out


def run_shaped():
    rnd = random.Random(11)
    rows = []
    for i in range(60):
        start = rnd.randrange(4070, 4110)  # across a block border
        ids = list(range(start, start + rnd.randrange(1, 40)))
        if i % 4 == 0:
            ids += [rnd.randrange(-5, 60) for _ in range(3)]  # scattered ids and repeats
        if i % 9 == 0:
            ids.reverse()
        rows.append((f"u{i}", ids))
    return rows + [("empty", []), ("none", None), ("gap", [3, None, 4]), ("one", [7])]


def scattered():
    rnd = random.Random(5)
    rows = [(f"u{i}", rnd.sample(range(0, 3000, 7), 30)) for i in range(40)]
    return rows + [("long", list(range(0, 2800, 7)))]  # more ids than one slice


@pytest.mark.parametrize("rows", [run_shaped(), scattered()], ids=["runs", "scattered"])
def test_matches_brute_force(spark, rows):
    assert found(cooccurrence_top(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows)


def test_both_ways_count_alike(spark):
    owned = with_runs(spark.createDataFrame(run_shaped(), SCHEMA))
    every = {(r.a, r.b): r["cov"] for r in pair_counts(owned).collect()}
    assert {(r.a, r.b): r["cov"] for r in interval_counts(owned, 1 << 12).collect()} == every


def test_no_users(spark):
    assert cooccurrence_top(spark.createDataFrame([], SCHEMA)).count() == 0
