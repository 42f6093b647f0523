"""The nine-user golden case: scores, the three strategies, the report and a second cycle."""

import pytest
from pyspark.sql import functions as F

from cratedigger.functions.genres import SCORE_COLUMNS
from cratedigger.operators.recommend import recommend_by_rank, recommend_nearest_taste
from cratedigger.operators.scoring import release_masks, user_scores
from cratedigger.plans.reports import stats_report

# Made-up catalog and collections: ties, repeats, unknown ids, an empty list and genre leaders.
RELEASES = [(1, "Rock"), (2, "Rock; Pop"), (3, "Jazz"), (4, "Jazz; Funk / Soul"), (5, "Rock; Jazz"),
            (6, "Pop"), (7, None), (8, "Rock; Pop")]
COLLECTIONS = [("user1", [1, 2]), ("user2", [1, 2, 5]), ("user3", [2, 5, 6, 8, 1]), ("user4", [3, 4]),
               ("user5", [3, 3, 4, 5]), ("user6", [7, 99]), ("user7", []), ("user8", [6]), ("user9", [5])]
EXPECTED = {
    "genre_rank": {"user1": ("user3", 5), "user2": ("user3", 5), "user4": ("user5", 5),
                   "user8": ("user3", 5), "user9": ("user5", 5)},
    "next_rank": {"user1": ("user2", 5), "user2": ("user3", 5), "user4": ("user5", 5),
                  "user8": ("user3", 5), "user9": ("user4", 3)},
    "nearest": {"user1": ("user2", 5), "user2": ("user1", 1), "user3": ("user2", 5), "user4": ("user9", 5),
                "user5": ("user4", 3), "user8": ("user9", 5), "user9": ("user1", 1)},
}


def _catalog(spark):
    return spark.createDataFrame([(i, f"t{i}", f"a{i}", g) for i, g in RELEASES],
                                 "release_id BIGINT, title STRING, artist STRING, genre STRING")


@pytest.fixture(scope="module")
def users(spark):
    base = spark.createDataFrame(COLLECTIONS, "user_id STRING, collection ARRAY<BIGINT>")
    scored = base.join(user_scores(base, release_masks(_catalog(spark))), "user_id")
    return scored.select("*", F.lit(None).cast("bigint").alias("recommended_release"),
                         F.lit(None).cast("string").alias("recommended_user")).cache()


def test_scores(users):
    got = {r.user_id: {c: r[c] for c in SCORE_COLUMNS if r[c] is not None} for r in users.collect()}
    assert got["user3"] == {"rock_score": 4, "pop_score": 3, "jazz_score": 1}
    assert got["user5"] == {"jazz_score": 4, "funk_score": 1, "rock_score": 1}
    assert got["user6"] == {} and got["user7"] == {}


def _suggestions(df):
    return {r.user_id: (r.recommended_user, r.recommended_release) for r in df.collect()
            if r.recommended_user is not None}


@pytest.mark.parametrize("strategy", ["genre_rank", "next_rank"])
def test_rank_strategies(users, strategy):
    assert _suggestions(recommend_by_rank(users, strategy)) == EXPECTED[strategy]


def test_nearest_strategy(users):
    out = recommend_nearest_taste(users)
    assert _suggestions(out) == EXPECTED["nearest"]
    assert {r.user_id: r.dist2 for r in out.collect()}["user4"] == 3


def test_report(users):
    r = stats_report(recommend_by_rank(users, "genre_rank")).first()
    assert r.n_users == 9 and abs(r.avg_size - 20 / 9) < 1e-12
    assert (r.with_friend, r.distinct_friends, r.distinct_releases) == (5, 2, 1)
