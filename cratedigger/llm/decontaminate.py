"""Documents that contain passages of benchmark items.

A benchmark item is cut into windows of ten consecutive words (a shorter item is one window). A
document word inside any occurrence of a window is hit. Winnowing finds the documents to look at:
of every few neighboring five-word hashes the smallest is kept, which leaves at least one common
hash in any two texts that share ten words in a row. Only documents that share a hash with the
benchmark are compared window by window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.llm.keys import broadcast_if_counted_small, reshuffled, row_key, stored
from cratedigger.sources.tables import read_table

WINDOW_WORDS = 10
PRINT_WORDS = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_hashes(text: Column) -> Column:
    """Hashes of the words: runs of ASCII digits and letters, A-Z lower-cased, and non-ASCII characters."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    words = F.array_remove(F.split(lowered, BETWEEN_WORDS, -1), "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def _windows(df: DataFrame, n: int) -> DataFrame:
    """``df`` with one row per run of ``n`` consecutive ``words``, as columns ``at`` and ``run``.

    Rows with fewer words stay once, with nulls. ``words`` holds word hashes. The run is zipped from
    shifted copies of that array, so that combining its words is compiled code; functions with a
    lambda are interpreted.
    """
    count = F.greatest(F.size("words") - n + 1, F.lit(0))
    shifted = [F.slice("words", k + 1, count).alias(f"w{k}") for k in range(n)]
    return df.select("*", F.posexplode_outer(F.arrays_zip(*shifted)).alias("at", "run")).drop("words")


def _run_words(n: int, start: int = 0) -> list[Column]:
    return [F.col("run")[f"w{k}"] for k in range(start, start + n)]


def _prints(df: DataFrame, n: int, window: int) -> DataFrame:
    """``df`` with the ``print`` of each run of ``n`` words: the smallest hash of five words in a full
    window, the hash of all words in a shorter one; null where there is no run."""
    runs = _windows(df, n)
    if n == window and window > PRINT_WORDS:
        value = F.least(*[F.xxhash64(*_run_words(PRINT_WORDS, k)) for k in range(n - PRINT_WORDS + 1)])
    else:
        value = F.xxhash64(*_run_words(n))
    return runs.withColumn("print", F.when(F.col("run").isNotNull(), reshuffled(value))).drop("at", "run")


def _hashed_windows(df: DataFrame, lengths: list[int]) -> DataFrame:
    """One row per run of each length, with its start ``at``, its length ``n`` and two hashes."""
    parts = [_windows(df, n).where(F.col("run").isNotNull())
             .withColumns({"n": F.lit(n), "h": reshuffled(F.xxhash64(*_run_words(n))), "g": F.hash(*_run_words(n))})
             .drop("run") for n in lengths]
    return reduce(DataFrame.unionAll, parts)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Per document row key ``doc``: ``n_words``, ``n_hit`` and the sorted ``items`` it contains.

    Missing and empty texts have no words and are never hit; items without words match nothing.
    Item rows that repeat an id add their windows to that item. A hit without an item id counts
    words but adds no item. Repeated document rows are reported once.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), word_hashes(F.col(item_text)).alias("words"))
    items = items.where(F.size("words") > 0)
    sizes = items.groupBy(F.least(F.size("words"), F.lit(window)).alias("n")).agg(
        F.sum(F.size("words")).alias("rows")).collect()  # at most ``window`` rows
    short, item_words = sorted(r.n for r in sizes if r.n < window), sum(r.rows for r in sizes)
    lengths = [*short, window]
    own = items.withColumn("own", F.least(F.size("words"), F.lit(window)))

    wanted = reduce(DataFrame.unionAll, [_prints(own.where(F.col("own") == n), n, window).select("print") for n in lengths])
    wanted = broadcast_if_counted_small(wanted.distinct().withColumn("known", F.lit(True)), item_words, 16)
    texts = docs.select(row_key(doc_id, text).alias("doc"), word_hashes(F.col(text)).alias("words"))
    counted = texts.select("doc", F.size("words").cast("long").alias("n_words"), "words")
    prints = reduce(DataFrame.unionAll, [_prints(counted, n, window) for n in lengths])
    checked = stored(prints.join(wanted, "print", "left").groupBy("doc")
                     .agg(F.max("n_words").alias("n_words"), F.max("known").alias("suspect")), "text-prints")

    found = (_hashed_windows(own, lengths).where("n = own").groupBy("n", "h", "g")
             .agg(F.collect_set("item").alias("found")).withColumnRenamed("h", "j"))
    found = broadcast_if_counted_small(found, item_words, 64)
    suspects = checked.where("suspect").select(F.col("doc").alias("suspect"))
    bodies = docs.select(row_key(doc_id, text).alias("doc"), F.col(text).alias("body"))
    hits = (_hashed_windows(bodies.join(suspects, F.col("doc") == F.col("suspect"), "left_semi")
                            .select("doc", word_hashes(F.col("body")).alias("words")), lengths)
            .withColumnRenamed("h", "j").join(found, ["j", "g", "n"]))
    merged = F.aggregate(
        "runs", F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda acc, r: F.struct(F.greatest(acc.end, r.at + r.n).alias("end"),
                                (acc.total + F.greatest(F.lit(0), r.at + r.n - F.greatest(acc.end, r.at))).alias("total")),
        lambda acc: acc.total.cast("long"))
    per_doc = (hits.groupBy(F.col("doc").alias("hit"))
               .agg(F.sort_array(F.collect_set(F.struct("at", "n"))).alias("runs"),
                    F.array_sort(F.array_distinct(F.flatten(F.collect_set("found")))).alias("items"))
               .select("hit", merged.alias("n_hit"), "items"))
    return (checked.join(per_doc, F.col("doc") == F.col("hit"), "left")
            .select("doc", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark words and items found in it."""
    hits = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return hits.select(F.col("doc.id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))
