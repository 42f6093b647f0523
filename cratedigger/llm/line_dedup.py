"""Removal of passages of three or more lines that occurred before.

Every run of three consecutive lines is one window. A window found more than once in the whole
corpus keeps its first occurrence; the lines under all later occurrences are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.llm.keys import one_row_each, reshuffled, row_key
from cratedigger.sources.tables import read_table

WINDOW_LINES = 3


def drop_repeated_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                        window: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``n_lines`` and ``n_lines_removed``.

    Lines are what lies between line feeds. Occurrences are ordered by document id (missing ids
    first), text hash and line number; the first one stays. Windows may overlap, also within one
    document, and their covered lines merge into one removed run. Windows of blank lines only are
    ignored. Texts that are missing, empty or shorter than one window stay as they are. Rows that
    repeat both id and text are treated alike. An input column named like an output column is
    replaced; all others are kept.
    """
    rows = docs.select(F.struct("*").alias("row"), row_key(doc_id, text).alias("doc"),
                       F.split(F.col(text), "\n", -1).alias("lines"))

    def at(i):
        run = [F.get(F.col("lines"), i + k) for k in range(window)]
        blank = F.trim(F.concat(*run)) == ""
        return F.struct(i.alias("line"), F.xxhash64(*run).alias("h"), F.hash(*run).alias("g"), blank.alias("blank"))

    runs = F.when(F.size("lines") >= window, F.transform(F.sequence(F.lit(0), F.size("lines") - window), at))
    windows = one_row_each(rows.select("doc", "lines"), runs, "w").select("doc", "w.*").where(~F.col("blank")).drop("blank")
    repeated = (windows.groupBy("h", "g")
                .agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("n"))
                .where("n > 1").select(reshuffled(F.col("h")).alias("h"), "g", "first"))
    later = (windows.withColumn("h", reshuffled(F.col("h"))).join(repeated, ["h", "g"])
             .where(F.struct("doc", "line") != F.col("first"))
             .groupBy("doc").agg(F.sort_array(F.collect_set("line")).alias("starts")))

    # Between the end of one removed window and the start of the next lie the lines to keep.
    kept_from = F.concat(F.array(F.lit(0)), F.transform("starts", lambda s: s + window))
    kept_to = F.concat("starts", F.array(F.size("lines")))
    runs = F.filter(F.arrays_zip(kept_from.alias("a"), kept_to.alias("b")), lambda r: r.b > r.a)
    kept = F.flatten(F.transform("runs", lambda r: F.slice("lines", r.a + 1, r.b - r.a)))
    out = (rows.join(later.withColumnRenamed("doc", "cut"), F.col("doc") == F.col("cut"), "left")
           .withColumn("runs", F.when(F.col("starts").isNotNull(), runs))
           .withColumn("kept", F.when(F.col("runs").isNotNull(), kept)))
    n_lines = F.coalesce(F.when(F.col("lines").isNotNull(), F.size("lines")), F.lit(0))
    n_kept = F.coalesce(F.when(F.col("kept").isNotNull(), F.size("kept")), n_lines)
    added = {text: F.coalesce(F.array_join("kept", "\n"), F.col("row")[text]),
             "n_lines": n_lines, "n_lines_removed": n_lines - n_kept}
    columns = [added.pop(c).alias(c) if c in added else F.col("row")[c].alias(c) for c in docs.columns]
    return out.select(*columns, *[c.alias(name) for name, c in added.items()])


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the text left after removing repeated passages, and its line counts."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
