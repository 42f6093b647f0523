"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. One binary classifier per position learns, from letter
trigrams, which side of the code a text is on. The predicted language is the codeword with the
smallest total logistic loss against the classifiers' margins, so single wrong bits are outvoted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedigger.llm.keys import broadcast_if_counted_small, stored
from cratedigger.sources.tables import read_table

UNKNOWN = "und"
FEATURE_BITS = 16
SAMPLE_PER_LANGUAGE = 500
# So many times the wanted sample is looked at; with 100 texts or more a language is never short of some.
ENOUGH = 2
# Evidence grows with a text's letters up to this many trigrams.
FULL_EVIDENCE = 60
# Below this score the two nearest codewords are too close to tell apart.
CLEAR_SCORE = 0.6
BYTES_AT_ONCE = 1 << 20
KEEP_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def codewords(n: int) -> np.ndarray:
    """``n`` rows of +1 and -1: all distinct splits for up to 7 languages, else the best of many random codes."""
    if n <= 7:
        splits = range(1, max(2, 1 << (n - 1)))
        return np.array([[1 if i and s >> (i - 1) & 1 else -1 for s in splits] for i in range(n)])
    rng, width = np.random.default_rng(0), 10 * int(np.ceil(np.log2(n)))
    codes = [rng.choice([-1, 1], (n, width)) for _ in range(50)]
    return max(codes, key=lambda c: width - np.max(c @ c.T - 2 * width * np.eye(n)))


def trigrams(text: str) -> np.ndarray:
    """Hashed byte trigrams of the lower-cased letters; runs of other ASCII characters count as one space."""
    body = b" ".join((" " + text.lower() + " ").encode("utf-8", "replace").translate(KEEP_LETTERS).split())
    raw = np.frombuffer(b" " + body + b" ", np.uint8).astype(np.uint32)
    if len(raw) < 4:
        return np.empty(0, np.int64)
    return ((((raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)).astype(np.int64)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # features x bits, log odds of the +1 side

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        grams = trigrams(text)
        total = sum((self.weights[grams[a:a + BYTES_AT_ONCE]].sum(0, dtype=np.float64)
                     for a in range(0, len(grams), BYTES_AT_ONCE)), np.zeros(self.weights.shape[1]))
        margin = total / max(1, len(grams)) * min(len(grams), FULL_EVIDENCE)
        loss = np.logaddexp(0, -self.code * margin).sum(1)
        chance = np.exp(loss.min() - loss)
        best = int(loss.argmin())
        return self.languages[best], float(chance[best] / chance.sum())


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
                       per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``per_language`` whole texts of each language, those with the smallest hash.

    Ids are hashed, or the text of a row without an id. Rows that repeat an id count once for a language.
    Rows without language or text are ignored. Without any labelled text every prediction is ``und``.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.coalesce(F.when(F.col(doc_id).isNotNull(), F.xxhash64(doc_id)), F.xxhash64(text)).alias("h"))
    sizes = stored(labelled.groupBy("lang").count(), "language-sizes")
    # Hashes are even over their range, so few rows beyond the wanted ones lie below this limit.
    limit = F.lit(-2.0 ** 63) + F.least(F.lit(1.0), F.lit(ENOUGH * per_language) / F.col("count")) * F.lit(2.0 ** 64)
    limits = broadcast_if_counted_small(sizes.select(F.col("lang").alias("of"), limit.alias("limit")), sizes.count(), 64)
    low = labelled.join(limits, F.col("lang") == F.col("of")).where(F.col("h") <= F.col("limit"))
    pick = Window.partitionBy("lang").orderBy("h")
    rows = (low.groupBy("lang", "h").agg(F.min("text").alias("text")).withColumn("n", F.row_number().over(pick))
            .where(F.col("n") <= per_language).select("lang", "text").toLocalIterator())
    counts: dict[str, np.ndarray] = {}
    for row in rows:
        seen = counts.setdefault(row.lang, np.zeros(1 << FEATURE_BITS))
        grams = np.bincount(trigrams(row.text), minlength=1 << FEATURE_BITS)
        seen += grams / max(1, grams.sum())  # a long text counts no more than a short one
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((1 << FEATURE_BITS, 1), np.float32))
    code = codewords(len(languages))
    shares = np.stack([counts[name] / max(counts[name].sum(), 1e-9) for name in languages])
    floor = 1e-6
    sides = [np.stack([shares[code[:, b] == side].mean(0) if (code[:, b] == side).any() else np.full(shares.shape[1], floor)
                       for b in range(code.shape[1])], axis=1) for side in (1, -1)]
    return LanguageModel(languages, code, np.log((sides[0] + floor) / (sides[1] + floor)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, from the text alone.

    A text that is missing or has no letter is ``und`` with score 0 and ambiguous. Input columns of
    these names are replaced; all others are kept.
    """
    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    found = docs.select(F.struct("*").alias("row"), predict(F.col(text)).alias("found"))
    added = {"lang_pred": F.col("found.lang"), "score": F.col("found.score"), "ambiguous": F.col("found.score") < CLEAR_SCORE}
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    return found.select(*kept, *[c.alias(name) for name, c in added.items()])


def held_out(doc_id: str = "doc_id"):
    """The quarter of the documents that is kept out of training, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"))
