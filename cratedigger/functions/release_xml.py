"""Decoding one ``<release>`` element of a catalog dump into a flat release row.

The element text is parsed on the JVM by ``from_xml`` against a declared schema (inference would
turn a single artist into a struct and several into an array). Entities and CDATA are decoded by the
parser; every text is trimmed, and an absent or empty element becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# The parts of a release element the catalog keeps; everything else (status, anv, join, released,
# tracklist) is ignored by the parser.
RELEASE_XML_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("artists", T.StructType([
        T.StructField("artist", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    ])),
    T.StructField("genres", T.StructType([T.StructField("genre", T.ArrayType(T.StringType()))])),
    T.StructField(CORRUPT, T.StringType()),
])

XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

# The same text inside one more element: counts the releases and keeps every name of every artist.
_NAMES = T.StructType([T.StructField("name", T.ArrayType(T.StringType()))])
_ARTISTS = T.StructType([T.StructField("artist", T.ArrayType(_NAMES))])
WRAPPED_SCHEMA = T.StructType([
    T.StructField("release", T.ArrayType(T.StructType([T.StructField("_id", T.StringType()),
                                                       T.StructField("artists", T.ArrayType(_ARTISTS))]))),
    T.StructField(CORRUPT, T.StringType()),
])

# The text must be a single element named ``release``: it opens with the tag and ends with its own
# end tag (or is self-closing), surrounded by nothing but white space.
_OPENS_AS_RELEASE = r"^\s*<release[\s/>]"
_CLOSES_AS_RELEASE = r"</release\s*>\s*$|^\s*<release[^<]*/>\s*$"
_INTEGER = r"^[+-]?[0-9]+$"


def clean_text(c: Column) -> Column:
    """Trim surrounding white space; an empty result is NULL."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def joined_texts(arr: Column) -> Column:
    """Join the non-empty trimmed texts with ``'; '`` in document order; NULL when none is left."""
    kept = F.filter(F.transform(arr, clean_text), lambda x: x.isNotNull())
    return F.when(F.size(kept) > 0, F.array_join(kept, "; "))


def _inner(elements: Column, field: str) -> Column:
    """The lists under ``field`` of all elements, joined in document order."""
    return F.flatten(F.transform(F.filter(elements, lambda e: e[field].isNotNull()), lambda e: e[field]))


def parse_entries(dump: DataFrame, xml_col: str = "release_xml") -> DataFrame:
    """Parse every dump entry; adds ``x`` (the parsed struct), ``artist_names`` (a list for each artist),
    ``names`` (all of them), ``well_formed`` and ``release_id``.

    ``release_id`` is NULL unless the id attribute holds an integer.
    """
    text = F.col(xml_col)
    wrapped = F.concat(F.lit("<entry>"), text, F.lit("</entry>"))
    parsed = dump.withColumns({"x": F.from_xml(text, RELEASE_XML_SCHEMA, XML_OPTIONS),
                               "_w": F.from_xml(wrapped, WRAPPED_SCHEMA, XML_OPTIONS)})
    well_formed = (F.col(f"x.{CORRUPT}").isNull() & F.col(f"_w.{CORRUPT}").isNull() & (F.size("_w.release") == 1) & text.rlike(_OPENS_AS_RELEASE)
                   & text.rlike(_CLOSES_AS_RELEASE))
    raw_id = F.regexp_replace(F.col("x._id"), r"^\s+|\s+$", "")
    release_id = F.when(well_formed & raw_id.rlike(_INTEGER), F.expr("try_cast(x._id AS BIGINT)"))
    artists = _inner(F.get(F.col("_w.release"), 0)["artists"], "artist")
    return (parsed.withColumn("well_formed", F.coalesce(well_formed, F.lit(False)))
            .withColumns({"release_id": release_id, "names": _inner(artists, "name"), "artist_names": F.transform(artists, lambda a: a["name"])})
            .drop("_w"))


def flat_release_columns() -> list[Column]:
    """``title, artist, genre`` of a parsed entry."""
    return [
        clean_text(F.col("x.title")).alias("title"),
        joined_texts(F.col("names")).alias("artist"),
        joined_texts(F.col("x.genres.genre")).alias("genre"),
    ]


def reject_reason() -> Column:
    """``'malformed'`` or ``'no_id'`` for an entry that cannot be loaded, else NULL."""
    return (F.when(~F.col("well_formed"), F.lit("malformed"))
            .when(F.col("release_id").isNull(), F.lit("no_id")))
