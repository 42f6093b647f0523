"""Jobs that may err a little stay within their stated error on whole tables."""

from collections import Counter

import pytest

from cratedigger.functions.genres import SLUGS
from cratedigger.plans.recommend import taste_clusters
from cratedigger.plans.reports import approx_recommendation_stats, release_owner_heavy_hitters
from cratedigger.plans.users import genre_score_quantiles
from tests.conftest import tables

FOLDERS = ["sf0.01", "odd"]


def users(spark, folder):
    return spark.read.parquet(f"{tables(folder)}/users_scored.parquet")


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_are_scores_of_nearly_the_right_rank(spark, folder):
    rows = users(spark, folder).select(*[f"{s}_score" for s in SLUGS]).collect()
    scores = {s: sorted(r[i] for r in rows if r[i] and r[i] > 0) for i, s in enumerate(SLUGS)}
    found = {r.genre: r for r in genre_score_quantiles(spark, tables(folder)).collect()}
    assert found.keys() == {s for s, v in scores.items() if v}
    for genre, r in found.items():
        v = scores[genre]
        assert r.n == len(v)
        for q, value in ((.25, r.q25), (.5, r.q50), (.75, r.q75), (.9, r.q90)):
            first, last = v.index(value) + 1, len(v) - v[::-1].index(value)
            assert first - .01 * r.n - 1 <= q * r.n <= last + .01 * r.n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_suggestions_within_five_percent(spark, folder):
    rows = users(spark, folder).select("recommended_user", "recommended_release").collect()
    got = approx_recommendation_stats(spark, tables(folder)).first()
    assert got.n_users == len(rows)
    for i, estimate in enumerate((got.approx_friends, got.approx_releases)):
        exact = len({r[i] for r in rows} - {None})
        assert abs(estimate - exact) <= .05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_most_owned_releases(spark, folder):
    owned = {(r.user_id, i) for r in users(spark, folder).select("user_id", "collection").collect() for i in r.collection or []}
    exact = Counter(i for _, i in owned if i is not None)
    got = {r.release_id: r.owners for r in release_owner_heavy_hitters(spark, tables(folder)).collect()}
    floor = sorted(exact.values(), reverse=True)[:100]
    assert len(got) == len(floor)
    slack = .001 * len(owned)
    assert all(abs(exact[i] - n) <= slack and exact[i] >= floor[-1] - slack for i, n in got.items())


def test_clusters_hold_every_scored_user_and_similar_tastes(spark):
    rows = taste_clusters(spark, tables("sf0.01"), k=5).collect()
    vectors = {r[0]: [x or 0 for x in r[1:]] for r in users(spark, "sf0.01").select("user_id", *[f"{s}_score" for s in SLUGS]).collect()}
    scored = {u: v for u, v in vectors.items() if max(v) > 0}
    assert {r.user_id for r in rows} == scored.keys() and {r.cluster for r in rows} == set(range(5))
    members = {}
    for r in rows:
        members.setdefault(r.cluster, []).append(scored[r.user_id])
    centers = {c: [sum(column) / len(vs) for column in zip(*vs)] for c, vs in members.items()}

    def distance(user, cluster):
        return sum((x - m) ** 2 for x, m in zip(scored[user], centers[cluster]))
    # Clusters have settled when nearly all users are nearest to the mean of their own.
    at_home = sum(min(centers, key=lambda c: distance(r.user_id, c)) == r.cluster for r in rows)
    assert at_home >= .95 * len(rows)
