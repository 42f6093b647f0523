"""Plan shape: built-in expressions only in the hot paths, no joins where none are needed."""

from cratedigger.operators.recommend import recommend_by_rank
from cratedigger.operators.scoring import flag_releases
from tests.conftest import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_genre_flags_is_one_projection(spark):
    plan = _plan(flag_releases(spark.read.parquet(tables("sf0.001") + "/releases.parquet")))
    assert "Join" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_rank_strategy_has_no_pairwise_join(spark):
    users = spark.read.parquet(tables("sf0.001") + "/users_scored.parquet")
    plan = _plan(recommend_by_rank(users, "genre_rank"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_scans_prune_columns(spark):
    from cratedigger.plans.users import release_owner_counts
    plan = release_owner_counts(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<collection:array<bigint>>" in plan
