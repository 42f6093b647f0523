"""The corpus pipeline on the small tables and on made-up odd rows."""

import pytest

import corpus_pipeline
from cratedigger.llm.keys import stored
from tests.conftest import tables


def test_each_stage_on_odd_rows(spark):
    folder = tables("sf0.001")
    items = [r.text for r in spark.read.parquet(folder + "/benchmark.parquet").collect()]
    real = spark.read.parquet(folder + "/documents.parquet")
    copy = real.orderBy("doc_id").first()
    odd = [(9000, None, None, None, None), (9001, "", "en", "", 0), (9002, "123 %%", None, "s", 6), (9003, copy.text, copy.lang, "s", 1),
           (9004, "start " + items[0] + " end", "en", "s", 1), (None, "a text without an id " * 9, "en", None, None), tuple(copy)]
    docs = real.union(spark.createDataFrame(odd, real.schema))
    ids = [{r.doc_id for r in docs.collect()}]
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stored(stage(spark, docs, folder), name)
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert name == "packing" or docs.columns == columns
    assert ids[0] - ids[1] == {9000, 9001, 9002}
    assert ids[1] == ids[2]
    assert 9003 in ids[2] - ids[3] and copy.doc_id in ids[3] and None in ids[3]
    assert 9004 in ids[3] - ids[4]
    assert ids[4] == ids[5]


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_without_any_language_label_stay(spark, label):
    texts = ["plain words", "日本", "é", "", "12 %%", None]
    docs = spark.createDataFrame([(i, t, label) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_documents_with_a_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2}


def test_run(spark):
    out = corpus_pipeline.run(spark, tables("sf0.001"))
    assert out.count() > 0 and {"doc_id", "ids", "length"} <= set(out.columns)


def test_short_benchmark_items_drop_nothing(spark, tmp_path):
    long_item = "one two three four five six seven eight nine ten"
    spark.createDataFrame([("1", "Paris"), ("2", long_item), ("3", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "I love Paris"), (2, f"so {long_item} go"), (3, None)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).collect()} == {1, 3}
