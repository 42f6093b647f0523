"""Chains of links, one-to-one friends and row numbers against plain Python."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cratedigger.functions.genres import SCORE_COLUMNS
from cratedigger.operators.chains import chain_ends
from cratedigger.operators.numbering import numbered
from cratedigger.plans.strategies import friend_chain_lengths, recommend_unique_friends
from tests.conftest import tables


def _walk(links: dict, start: int) -> tuple:
    """Steps to the first node that has no link or lies on a cycle, that node, and the cycle's size."""
    seen, at = {}, start
    while at is not None and at not in seen:
        seen[at] = len(seen)
        at = links[at]
    if at is None:
        last = max(seen, key=seen.get)
        return seen[last], last, None
    return seen[at], at, len(seen) - seen[at]


@pytest.mark.parametrize("kind", ["random", "line", "ring", "star", "ends"])
def test_chain_ends_match_a_walk(spark, kind):
    rnd, n = random.Random(4), 60
    links = {"random": lambda i: rnd.choice([None, *(j for j in range(n) if j != i)]),
             "line": lambda i: i + 1 if i + 1 < n else None, "ring": lambda i: (i + 1) % n,
             "star": lambda i: 0 if i else 1, "ends": lambda i: None}[kind]
    links = {i: links(i) for i in range(n)}
    got = chain_ends(spark.createDataFrame(list(links.items()), "node BIGINT, next BIGINT")).collect()
    assert {r.node: (r.steps, r.end, r.cycle_size) for r in got} == {i: _walk(links, i) for i in links}


def test_numbers_follow_the_order(spark):
    rows = [(i * 7919 % 1000, i % 3) for i in range(1000)]
    df = spark.createDataFrame(rows, "a INT, b INT").repartition(7)
    got = sorted(numbered(df, [F.desc("b"), F.asc("a")], "i").collect(), key=lambda r: r.i)
    assert [r.i for r in got] == list(range(1000))
    assert [(r.a, r.b) for r in got] == sorted(rows, key=lambda r: (-r[1], r[0]))


def _users(spark, vectors: dict, folder: str) -> str:
    """A made-up user table whose scores are the given vectors."""
    scores = ", ".join(f"{c} INT" for c in SCORE_COLUMNS)
    rows = [(u, [int(u[1:]) % 5], *v, None, None) for u, v in vectors.items()]
    spark.createDataFrame(rows, f"user_id STRING, collection ARRAY<BIGINT>, {scores}, recommended_release BIGINT, "
                                "recommended_user STRING").write.parquet(f"{folder}/users_scored.parquet")
    return folder


@pytest.mark.parametrize("kind", ["scattered", "crowded", "line", "two", "one", "none"])
def test_everyone_is_suggested_once_and_near(spark, tmp_path, kind):
    rnd = random.Random(8)
    flat = [0] * 14
    vectors = {"scattered": [[rnd.randrange(9) + 1 for _ in range(15)] for _ in range(150)],
               "crowded": [[1] * 15] * 60 + [[rnd.randrange(4) + 1 for _ in range(15)] for _ in range(60)],
               "line": [[2 ** i, *flat] for i in range(25)], "two": [[1, *flat], [9, *flat]],
               "one": [[1, *flat]], "none": []}[kind]
    vectors = {f"u{i}": v for i, v in enumerate(vectors)}
    got = recommend_unique_friends(spark, _users(spark, vectors, str(tmp_path))).collect()
    assert sorted(r.user_id for r in got) == sorted(vectors)
    if len(vectors) < 2:
        assert all(r.recommended_user is None and r.dist2 is None and r.recommended_release is None for r in got)
        return
    assert Counter(r.recommended_user for r in got) == Counter(vectors.keys())
    assert all(r.recommended_user != r.user_id and r.recommended_release == int(r.recommended_user[1:]) % 5 for r in got)

    def dist2(a, b):
        return sum((x - y) ** 2 for x, y in zip(vectors[a], vectors[b]))
    assert all(r.dist2 == dist2(r.user_id, r.recommended_user) for r in got)
    nearest = sum(min(dist2(a, b) for b in vectors if b != a) ** 0.5 for a in vectors)
    assert sum(r.dist2 ** 0.5 for r in got) <= 2 * nearest + 1e-6


def test_friend_chains_follow_the_strategies(spark):
    from cratedigger.plans.recommend import (RECOMMEND_GENRE_RANK_SQL, RECOMMEND_NEAREST_SQL, RECOMMEND_NEXT_RANK_SQL)
    from tests.sqlcheck import duck
    folder = tables("sf0.001")
    con = duck(folder)
    con.execute("CREATE VIEW fresh AS SELECT * REPLACE (NULL::VARCHAR AS recommended_user) FROM users_scored")
    members = {r[0] for r in con.execute(
        f"SELECT user_id FROM users_scored WHERE greatest({', '.join(f'coalesce({c}, 0)' for c in SCORE_COLUMNS)}) > 0").fetchall()}
    want = {}
    for name, sql in (("genre_rank", RECOMMEND_GENRE_RANK_SQL), ("next_rank", RECOMMEND_NEXT_RANK_SQL),
                      ("nearest", RECOMMEND_NEAREST_SQL)):
        friends = con.execute(f"SELECT user_id, recommended_user FROM ({sql.replace('users_scored', 'fresh')})").fetchall()
        links = {u: f for u, f in friends if u in members}
        want |= {(name, u): _walk(links, u) for u in links}
    got = friend_chain_lengths(spark, folder).collect()
    assert {(r.strategy, r.user_id): (r.steps, r.end_user, r.cycle_size) for r in got} == want
