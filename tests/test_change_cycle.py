"""Cycles over changes leave the same users and suggestions as cycles over whole tables."""

import random

import pytest
from pyspark.sql import functions as F
from cratedigger.operators.scoring import release_masks, user_scores
from cratedigger.plans import change_cycle
from cratedigger.plans.change_cycle import apply_changes, build


def test_a_lost_level_is_found_without_reading_the_others(spark, tmp_path, monkeypatch):
    """The filter on members names only levels whose best user changed."""
    folder, seen = str(tmp_path / "kept"), []
    releases = spark.createDataFrame([(i, "Rock") for i in range(40)], "release_id BIGINT, genre STRING")
    known = spark.createDataFrame([(f"u{i}", list(range(i + 1))) for i in range(30)], "user_id STRING, collection ARRAY<BIGINT>")
    masks = release_masks(releases)
    users = known.join(user_scores(known, masks), "user_id").withColumns(
        {"recommended_release": F.lit(None).cast("long"), "recommended_user": F.lit(None).cast("string")})
    build(users, folder)
    ranges = change_cycle.key_ranges
    monkeypatch.setattr(change_cycle, "key_ranges", lambda rows, key: seen.append(ranges(rows, key)) or seen[-1])
    apply_changes(spark, folder, spark.createDataFrame([("u29", [1], 1)], "user_id STRING, collection ARRAY<BIGINT>, seq BIGINT"), masks)
    rock = 13 << 32
    assert seen == [[(rock + 30, rock + 30)]]
