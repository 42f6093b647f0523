"""Catalog jobs: load a new XML dump, merge it into the catalog, flag genres, export and audit.

A dump arrives as a table with one ``<release>`` element per row (``entry_no, release_xml``). An entry
is accepted when it is one well-formed ``release`` element with an integer ``id``; the highest
``entry_no`` wins for an id listed twice. The parse runs once per job and is written to the run
folder, so the accepted rows and the rejects come from the same pass.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.functions.genres import SCORE_COLUMNS, SLUGS, genre_mask, mask_bit, slug_array
from cratedigger.functions.release_xml import flat_release_columns, parse_entries, reject_reason
from cratedigger.operators.scoring import flag_releases
from cratedigger.plans.sql import FLAG_COLUMNS_SQL, flag_sql
from cratedigger.session import new_run_dir
from cratedigger.sources.tables import latest_version, load_new_table, read_latest, read_table, upsert, write_snapshot

RELEASE_COLUMNS = ["release_id", "title", "artist", "genre"]


def parsed_dump(dump: DataFrame) -> DataFrame:
    """Every entry once: ``entry_no, release_id, title, artist, genre, reason`` (reason NULL if accepted)."""
    parsed = parse_entries(dump)
    return parsed.select("entry_no", "release_id", *flat_release_columns(),
                         reject_reason().alias("reason"))


def write_parsed(dump: DataFrame, run_dir: str) -> DataFrame:
    """Parse the dump once into the run folder and read the result back."""
    path = f"{run_dir}/parsed_dump"
    parsed_dump(dump).write.mode("overwrite").parquet(path)
    return dump.sparkSession.read.parquet(path)


def accepted_releases(parsed: DataFrame) -> DataFrame:
    """One row per accepted id from its highest-``entry_no`` entry: release columns plus ``entry_no``."""
    ok = parsed.where(F.col("reason").isNull())
    best = ok.groupBy("release_id").agg(
        F.max_by(F.struct("title", "artist", "genre", "entry_no"), "entry_no").alias("w"))
    return best.select("release_id", "w.title", "w.artist", "w.genre", "w.entry_no")


def dump_rejects(parsed: DataFrame) -> DataFrame:
    """Entries that cannot be loaded: ``entry_no, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("entry_no", "reason")


def merge_catalog(releases: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert accepted dump releases into the catalog: dump values win, NULLs included."""
    return upsert(releases.select(*RELEASE_COLUMNS), accepted.select(*RELEASE_COLUMNS), "release_id")


def with_null_scores(releases: DataFrame) -> DataFrame:
    """A releases table in the keyed schema: release columns plus 15 NULL score columns."""
    return releases.select(*releases.columns, *[F.lit(None).cast("int").alias(c) for c in SCORE_COLUMNS])


def release_dump_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the dump with a declared schema, load it as a new releases table, quarantine rejects."""
    run = new_run_dir(spark, "release_dump_parse")
    parsed = write_parsed(read_table(spark, tables_dir, "release_dump"), run)
    dump_rejects(parsed).write.mode("overwrite").parquet(f"{run}/rejects")
    load_new_table(with_null_scores(accepted_releases(parsed)), f"{run}/releases")
    return spark.read.parquet(f"{run}/releases").select(*RELEASE_COLUMNS, "entry_no")


def release_dump_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump entries that cannot be loaded, with reason ``malformed`` or ``no_id``."""
    return dump_rejects(parsed_dump(read_table(spark, tables_dir, "release_dump")))


def catalog_dump_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the parsed dump into the current catalog and write the merged catalog snapshot."""
    run = new_run_dir(spark, "catalog_dump_merge")
    parsed = write_parsed(read_table(spark, tables_dir, "release_dump"), run)
    dump_rejects(parsed).write.mode("overwrite").parquet(f"{run}/rejects")
    merged = merge_catalog(read_table(spark, tables_dir, "releases"), accepted_releases(parsed))
    snap = write_snapshot(merged, f"{run}/releases")
    return spark.read.parquet(snap["path"])


def release_genre_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag every catalog release against the 15 genres and write the scored release table."""
    run = new_run_dir(spark, "release_genre_flags")
    scored = flag_releases(read_table(spark, tables_dir, "releases"))
    snap = write_snapshot(scored, f"{run}/releases_scored")
    return spark.read.parquet(snap["path"])


def refresh_catalog(spark: SparkSession, releases: DataFrame, dump: DataFrame, catalog_dir: str) -> dict:
    """Parse, merge and flag a dump. ``catalog_dir`` may outlive the run: the merged and the scored
    catalog become its newest versions, which later cycles read, and each load keeps its own rejects."""
    load = f"{catalog_dir}/loads/{uuid.uuid4().hex[:12]}"
    parsed = write_parsed(dump, load)
    dump_rejects(parsed).write.parquet(f"{load}/rejects")
    merged = write_snapshot(merge_catalog(releases, accepted_releases(parsed)), f"{catalog_dir}/releases")
    scored = write_snapshot(flag_releases(spark.read.parquet(merged["path"])), f"{catalog_dir}/releases_scored")
    return {"releases": merged["path"], "releases_scored": scored["path"], "rejects": f"{load}/rejects"}


def load_catalog(spark: SparkSession, dump: DataFrame, catalog_dir: str, base: DataFrame | None = None) -> dict:
    """Merge a dump into the lasting catalog in ``catalog_dir``, whose newest version cycles read. Before
    its first version the dump is merged into ``base``, or starts an empty catalog."""
    if latest_version(spark, f"{catalog_dir}/releases"):
        base = read_latest(spark, f"{catalog_dir}/releases")
    elif base is None:
        base = spark.createDataFrame([], "release_id BIGINT, title STRING, artist STRING, genre STRING")
    return refresh_catalog(spark, base, dump, catalog_dir)


def catalog_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole catalog job: parse the dump, merge it into the catalog, flag genres, write both."""
    run = new_run_dir(spark, "catalog_refresh")
    out = refresh_catalog(spark, read_table(spark, tables_dir, "releases"),
                          read_table(spark, tables_dir, "release_dump"), run)
    return spark.read.parquet(out["releases_scored"])


# Reading the CSV back needs the declared column types.
CSV_SCHEMA = "_id BIGINT, title STRING, artists STRING, genres STRING"
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def dump_csv_rows(dump: DataFrame) -> DataFrame:
    """Every accepted entry (repeated ids kept) with nested artists and genres as JSON text.

    Each name of an artist element that has several becomes an entry of its own.
    """
    from cratedigger.functions.release_xml import clean_text
    parsed = parse_entries(dump).where(F.col("release_id").isNotNull())
    entries = F.flatten(F.transform("artist_names", lambda names: F.transform(
        F.when(F.size(names) > 0, names).otherwise(F.array(F.lit(None).cast("string"))), lambda n: F.struct(n.alias("name")))))
    artists = F.when(F.col("x.artists").isNotNull(), F.struct(F.when(F.size(entries) > 0, entries).alias("artist")))
    return parsed.select(F.col("release_id").alias("_id"), clean_text(F.col("x.title")).alias("title"),
                         F.to_json(artists).alias("artists"), F.to_json("x.genres").alias("genres"))


def dump_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dump's releases as one CSV folder with a header, and read it back."""
    run = new_run_dir(spark, "dump_csv_export")
    path = f"{run}/releases_csv"
    dump_csv_rows(read_table(spark, tables_dir, "release_dump")).write.options(**CSV_OPTIONS).csv(path)
    return spark.read.schema(CSV_SCHEMA).options(**CSV_OPTIONS).csv(path)


def dump_catalog_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each accepted dump release as ``new``, ``changed`` or ``unchanged`` against the catalog."""
    accepted = accepted_releases(parsed_dump(read_table(spark, tables_dir, "release_dump"))).alias("d")
    catalog = read_table(spark, tables_dir, "releases").select(*RELEASE_COLUMNS).alias("c")
    joined = accepted.join(catalog, F.col("d.release_id") == F.col("c.release_id"), "left")
    same = (F.col("d.title").eqNullSafe(F.col("c.title")) & F.col("d.artist").eqNullSafe(F.col("c.artist"))
            & F.col("d.genre").eqNullSafe(F.col("c.genre")))
    change = (F.when(F.col("c.release_id").isNull(), F.lit("new"))
              .when(same, F.lit("unchanged")).otherwise(F.lit("changed")))
    return joined.select(F.col("d.release_id").alias("release_id"), change.alias("change"))


def catalog_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row data quality summary of the catalog before scoring."""
    r = read_table(spark, tables_dir, "releases").withColumn("mask", genre_mask(F.col("genre")))
    flags = F.bit_count(F.col("mask"))

    def n(cond):
        return F.count_if(cond).cast("long")
    return r.agg(
        F.count(F.lit(1)).cast("long").alias("n_releases"),
        n(F.col("genre").isNull()).alias("null_genre"),
        n(F.col("genre") == "").alias("empty_genre"),
        n(F.col("mask") == 0).alias("unflagged"),
        n(flags >= 2).alias("multi_flagged"),
        n(F.col("artist").isNull() | (F.col("artist") == "")).alias("null_artist"),
        n(F.col("title").isNull()).alias("null_title"),
        n(F.col("title") != F.regexp_replace("title", r"^\s+|\s+$", "")).alias("padded_title"),
    )


def genre_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct genre label with its release count and the genre flags it triggers."""
    r = read_table(spark, tables_dir, "releases").where(F.col("genre").isNotNull())
    labels = r.select("release_id", F.explode(F.array_distinct(F.split("genre", "; "))).alias("label"))
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("releases"))
    lowered = F.lower(F.col("label"))
    hit = F.filter(slug_array(), lambda s: lowered.contains(F.substring(s, 1, 3)))
    return counts.select("label", F.col("releases").cast("long"), F.array_join(hit, ",").alias("slugs"))


def genre_catalog_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Releases per genre flag, all 15 genres present."""
    r = read_table(spark, tables_dir, "releases").select(genre_mask(F.col("genre")).alias("mask"))
    sums = r.agg(*[F.sum(mask_bit(F.col("mask"), gi)).alias(f"n{gi}") for gi in range(len(SLUGS))])
    rows = F.array(*[F.struct(F.lit(s).alias("slug"), F.lit(gi).alias("gi"),
                              F.coalesce(F.col(f"n{gi}"), F.lit(0)).cast("long").alias("releases"))
                     for gi, s in enumerate(SLUGS)])
    return sums.select(F.inline(rows))


# SQL stating the results of the jobs above (DuckDB dialect, tables as views).
RELEASE_GENRE_FLAGS_SQL = f"SELECT release_id, title, artist, genre,\n  {FLAG_COLUMNS_SQL}\nFROM releases"

_FLAG_COUNT_SQL = " + ".join(f"coalesce({flag_sql('genre', s)}, 0)" for s in SLUGS)

CATALOG_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT *, {_FLAG_COUNT_SQL} AS nflags FROM releases)
SELECT count(*)::BIGINT AS n_releases,
       count(*) FILTER (WHERE genre IS NULL)::BIGINT AS null_genre,
       count(*) FILTER (WHERE genre = '')::BIGINT AS empty_genre,
       count(*) FILTER (WHERE nflags = 0)::BIGINT AS unflagged,
       count(*) FILTER (WHERE nflags >= 2)::BIGINT AS multi_flagged,
       count(*) FILTER (WHERE artist IS NULL OR artist = '')::BIGINT AS null_artist,
       count(*) FILTER (WHERE title IS NULL)::BIGINT AS null_title,
       count(*) FILTER (WHERE title <> regexp_replace(title, '^\\s+|\\s+$', '', 'g'))::BIGINT AS padded_title
FROM r"""

GENRE_LABEL_AUDIT_SQL = f"""
WITH l AS (SELECT DISTINCT release_id, unnest(string_split(genre, '; ')) AS label
           FROM releases WHERE genre IS NOT NULL),
s AS (SELECT * FROM (VALUES {", ".join(f"({gi}, '{s}')" for gi, s in enumerate(SLUGS))}) t(gi, slug))
SELECT label, count(*)::BIGINT AS releases,
       coalesce((SELECT string_agg(slug, ',' ORDER BY gi) FROM s
                 WHERE contains(lower(label), substr(slug, 1, 3))), '') AS slugs
FROM l GROUP BY label"""

GENRE_CATALOG_PROFILE_SQL = f"""
WITH s AS (SELECT * FROM (VALUES {", ".join(f"({gi}, '{s}')" for gi, s in enumerate(SLUGS))}) t(gi, slug))
SELECT slug, gi::INT AS gi,
       (SELECT count(*) FROM releases WHERE contains(lower(genre), substr(slug, 1, 3)))::BIGINT AS releases
FROM s"""
