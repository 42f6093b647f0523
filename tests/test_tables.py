"""Keyed-table writes: NULLs win in upserts, versions never overwrite, loads refuse to replace."""

import pytest

from cratedigger.sources.tables import latest_version, load_new_table, read_latest, upsert, write_snapshot


def test_upsert_supplied_null_wins(spark):
    old = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k INT, v STRING, w STRING")
    new = spark.createDataFrame([(2, None), (3, "c")], "k INT, v STRING")
    got = sorted(tuple(r) for r in upsert(old, new, "k").collect())
    assert got == [(1, "a", "x"), (2, None, "y"), (3, "c", None)]


def test_upsert_all_columns(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING")
    new = spark.createDataFrame([(2, None), (3, "c")], "k INT, v STRING")
    assert sorted(tuple(r) for r in upsert(old, new, "k").collect()) == [(1, "a"), (2, None), (3, "c")]


def test_snapshots_and_loads(spark, tmp_path):
    table = str(tmp_path / "users")
    df = spark.createDataFrame([(1, "a")], "k INT, v STRING")
    first = write_snapshot(df, table, consumed_batch=3)
    second = write_snapshot(read_latest(spark, table).union(df), table)
    assert (first["version"], second["version"]) == (1, 2)
    assert latest_version(spark, table)["path"] == second["path"]
    assert read_latest(spark, table).count() == 2 and spark.read.parquet(first["path"]).count() == 1
    load_new_table(df, str(tmp_path / "releases"))
    with pytest.raises(Exception):
        load_new_table(df, str(tmp_path / "releases"))


def test_csv_round_trip(spark, tmp_path):
    from cratedigger.plans.catalog import CSV_OPTIONS, CSV_SCHEMA
    rows = [(1, 'Four, "live"', '{"artist":[{"name":"B"}]}', None), (2, None, None, '{"genre":["Pop"]}'),
            (3, "multi\nline", "{}", "{}")]
    df = spark.createDataFrame(rows, CSV_SCHEMA)
    path = str(tmp_path / "csv")
    df.write.options(**CSV_OPTIONS).csv(path)
    back = spark.read.schema(CSV_SCHEMA).options(**CSV_OPTIONS).csv(path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_questions_over_snapshots_and_other_formats(spark, tmp_path):
    from cratedigger.__main__ import main
    from cratedigger.sources.tables import write_snapshot
    users, gifts, out = str(tmp_path / "users"), str(tmp_path / "gifts.csv"), str(tmp_path / "out")
    for score in (1, 2):
        write_snapshot(spark.createDataFrame([("a", score), ("b", 5)], "user_id STRING, score INT"), users)
    spark.createDataFrame([("a", 10)], "user_id STRING, gift INT").write.option("header", "true").csv(gifts)
    main(["query", "--table", f"users={users}", "--table", f"gifts={gifts}", "--out", out,
          "--sql", "SELECT user_id, score + gift AS total FROM users JOIN gifts USING (user_id)"])
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("a", 12)]
