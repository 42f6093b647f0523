"""Reading a few keys of a table that was written for it."""

from pyspark.sql import functions as F

from cratedigger.operators.lookups import in_ranges, key_ranges, write_by_key


def rows_scanned(df) -> int:
    """Rows that the Parquet scan handed on when ``df`` was computed."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    while "AdaptiveSparkPlan" in plan.getClass().getSimpleName():
        plan = plan.executedPlan()
    leaf = plan.collectLeaves().head()
    return leaf.metrics().apply("numOutputRows").value()


def test_most_row_groups_are_skipped(spark, tmp_path):
    rows = spark.range(200_000).select((F.col("id") * 3).alias("release_id"), F.concat(F.lit("user"), "id").alias("user_id"), F.sha2(F.col("id").cast("string"), 256).alias("x"))
    write_by_key(rows, "release_id", f"{tmp_path}/releases", row_group_bytes=1 << 19)
    write_by_key(rows, "user_id", f"{tmp_path}/users", row_group_bytes=1 << 19)
    wanted = spark.createDataFrame([(i,) for i in [*range(900, 1200), *range(500_000, 500_100), None]], "release_id long")
    ranges = key_ranges(wanted, "release_id")
    assert ranges == [(900, 1199), (500_000, 500_099)]
    found = spark.read.parquet(f"{tmp_path}/releases").where(in_ranges("release_id", ranges))
    assert found.count() == 133 and rows_scanned(found) < 40_000
    one = spark.read.parquet(f"{tmp_path}/users").where(F.col("user_id").isin("user77", "nobody"))
    assert one.count() == 1 and rows_scanned(one) < 40_000
    assert key_ranges(wanted.where("release_id is null"), "release_id") == []
    assert len(key_ranges(spark.range(0, 1000, 7), "id", most=5)) == 5
