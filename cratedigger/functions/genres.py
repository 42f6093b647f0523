"""Genre vocabulary and the column expressions built on it.

A release carries free-text genre labels; a genre flag is set when the lower-cased text contains the
first three letters of the genre's slug. A user's score in a genre counts the flagged entries of their
collection. Scores are stored NULL for zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The 15 genre slugs, in the fixed order that gives each its index ``gi`` and names its
# ``<slug>_score`` column.
SLUGS = [
    "blues", "brass", "childrens", "classical", "electronic", "folk", "funk", "hiphop",
    "jazz", "latin", "nonmusic", "pop", "reggae", "rock", "stagescreen",
]
SCORE_COLUMNS = [f"{slug}_score" for slug in SLUGS]


def check_vocabulary(slugs: list[str]) -> None:
    """Reject a vocabulary whose three-letter prefixes collide, since flags match on the prefix."""
    prefixes = [s[:3] for s in slugs]
    if len(set(prefixes)) != len(prefixes) or any(len(p) < 3 for p in prefixes):
        raise ValueError(f"genre slugs need distinct three-letter prefixes: {slugs}")


check_vocabulary(SLUGS)


def vocabulary_df(spark: SparkSession, slugs: list[str] = SLUGS) -> DataFrame:
    """The vocabulary as a small DataFrame ``(gi, slug)``."""
    return spark.createDataFrame(list(enumerate(slugs)), "gi INT, slug STRING")


def genre_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a vocabulary file with one slug per line as ``(gi, slug)``; ``gi`` is the 0-based line
    number, blank lines counted."""
    lines = spark.read.text(path, wholetext=True).select(F.posexplode(F.split("value", r"\r?\n")).alias("gi", "line"))
    return lines.select("gi", F.trim("line").alias("slug")).where(F.col("slug") != "")


def slug_array() -> Column:
    """The slugs as a literal array column, indexed by ``gi``."""
    return F.array(*[F.lit(s) for s in SLUGS])


def slug_of(gi: Column) -> Column:
    """Slug name for a 0-based genre index; NULL for a NULL index."""
    return F.get(slug_array(), gi)


def genre_flag(genre: Column, slug: str) -> Column:
    """1 when the lower-cased genre text contains the slug's first three letters, else NULL."""
    return F.when(F.lower(genre).contains(slug[:3]), F.lit(1))


def genre_flag_columns(genre: Column) -> list[Column]:
    """The 15 ``<slug>_score`` flag columns of a release."""
    return [genre_flag(genre, s).cast("int").alias(c) for s, c in zip(SLUGS, SCORE_COLUMNS)]


def genre_mask(genre: Column) -> Column:
    """The 15 flags packed into one int, bit ``gi`` set for genre ``gi``; 0 when none is set.

    Joining exploded collection entries to a one-int-per-release catalog keeps the broadcast side
    small; the bits are unpacked after the per-user sums.
    """
    lowered = F.lower(genre)
    bits = [F.when(lowered.contains(s[:3]), F.lit(1 << gi)).otherwise(F.lit(0))
            for gi, s in enumerate(SLUGS)]
    total = bits[0]
    for b in bits[1:]:
        total = total + b
    return F.coalesce(total, F.lit(0)).cast("int")


def mask_bit(mask: Column, gi: int) -> Column:
    """1 when bit ``gi`` of a genre mask is set, else 0."""
    return F.shiftright(mask, gi).bitwiseAND(F.lit(1))


def taste_vector(prefix: str = "") -> Column:
    """The 15 stored scores in slug order with NULL as 0, as ``array<int>``."""
    return F.array(*[F.coalesce(F.col(prefix + c), F.lit(0)).cast("int") for c in SCORE_COLUMNS])


def ranked_genres(prefix: str = "") -> Column:
    """A user's positive scores as ``array<struct<neg, gi, score>>`` ordered by score descending,
    then slug order: element 0 is the favorite genre, element 1 the runner-up."""
    items = F.array(*[
        F.struct((-F.coalesce(F.col(prefix + c), F.lit(0))).cast("int").alias("neg"),
                 F.lit(gi).cast("int").alias("gi"),
                 F.coalesce(F.col(prefix + c), F.lit(0)).cast("int").alias("score"))
        for gi, c in enumerate(SCORE_COLUMNS)
    ])
    return F.array_sort(F.filter(items, lambda x: x["score"] > 0))


def has_positive_score(prefix: str = "") -> Column:
    """True when any of the 15 scores is positive (one comparison, which keeps the optimizer's
    inferred constraints small in long plans)."""
    return F.greatest(*[F.coalesce(F.col(prefix + c), F.lit(0)) for c in SCORE_COLUMNS]) > 0


def with_favorites(users: DataFrame) -> DataFrame:
    """Add ``g1, g1_score, g2, g2_score`` (genre indexes and scores); ``g2`` falls back to ``g1``
    for a single-genre user, with ``g2_score`` then equal to the ``g2`` score (= ``g1_score``)."""
    ranked = users.withColumn("_rk", ranked_genres())
    first, second = F.get(F.col("_rk"), 0), F.get(F.col("_rk"), 1)
    return (ranked
            .withColumn("g1", first["gi"]).withColumn("g1_score", first["score"])
            .withColumn("g2", F.coalesce(second["gi"], first["gi"]))
            .withColumn("g2_score", F.coalesce(second["score"], first["score"]))
            .drop("_rk"))


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance between two 15-element int vectors, as BIGINT."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y).cast("long") * (x - y).cast("long")),
                       F.lit(0).cast("long"), lambda acc, v: acc + v)
