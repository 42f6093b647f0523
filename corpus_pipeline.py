"""From raw documents to packed training sequences.

Each stage is a function of the session, the documents its predecessor kept and the folder of tables.
Its result is written as Parquet before the next stage reads it, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.llm.decontaminate import WINDOW_WORDS, benchmark_hits, word_hashes
from cratedigger.llm.keys import row_key, stored
from cratedigger.llm.language import UNKNOWN, fit_language_model, identify_languages
from cratedigger.llm.line_dedup import drop_repeated_lines
from cratedigger.llm.packing import default_vocabulary, pack_documents
from cratedigger.llm.simhash import one_of_each_group
from cratedigger.sources.tables import read_table


def keep_documents_with_a_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be found: those without text or without a letter.

    If no document names its language, there is nothing to tell languages by, and letters decide alone.
    """
    model = fit_language_model(docs.where(F.col("lang") != UNKNOWN))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_languages(docs, model).where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of three or more lines that occurred before; every document stays, if only in part."""
    cut = drop_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark: ten words in a row of one item.

    Shorter items, such as a one-word answer, stand in too many clean documents to tell anything.
    """
    items = read_table(spark, tables_dir, "benchmark").where(F.size(word_hashes(F.col("text"))) >= WINDOW_WORDS)
    hits = benchmark_hits(docs, items).where("n_hit > 0").select(F.col("doc").alias("hit"))
    rows = docs.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("key"))
    return rows.join(hits, F.col("key") == F.col("hit"), "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences whose lengths are powers of two, none of more than one document."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("language", keep_documents_with_a_language),
    ("lines", cut_repeated_lines),
    ("near_duplicates", keep_one_near_duplicate),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
