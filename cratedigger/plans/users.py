"""Jobs over the user snapshot: scores, vectors, favorites, ranks, leaderboards and catalog use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedigger.functions.genres import (
    SCORE_COLUMNS, SLUGS, genre_flag, ranked_genres, slug_of, taste_vector,
)
from cratedigger.operators.joins import broadcast_if_measured
from cratedigger.operators.scoring import (
    collection_entries as explode_entries, release_masks, release_owner_counts as owner_counts,
    unpivot_scores, user_scores,
)
from cratedigger.operators.topk import top_k_per_group
from cratedigger.plans.sql import RANKED_GENRES_SQL, RECOMPUTED_LONG_SQL, SCORES_LONG_SQL
from cratedigger.session import checkpointed, new_run_dir
from cratedigger.sources.tables import read_table, write_snapshot


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "users_scored")


def _releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "releases")


def user_genre_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full rebuild of every user's 15 genre scores from the stored collection and the catalog."""
    releases = _releases(spark, tables_dir)
    return user_scores(_users(spark, tables_dir), release_masks(releases))


def collection_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per collection entry with its position and whether the catalog has it."""
    return explode_entries(_users(spark, tables_dir), _releases(spark, tables_dir))


def score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored scores that differ from the scores recomputed from the stored collection."""
    users = _users(spark, tables_dir).select(
        "user_id", "collection", *[F.col(c).alias(f"stored_{c}") for c in SCORE_COLUMNS])
    stored_cols = [f"stored_{c}" for c in SCORE_COLUMNS]
    both = user_scores(users, release_masks(_releases(spark, tables_dir)), carry=stored_cols)
    pairs = F.array(*[F.struct(F.lit(s).alias("slug"), F.col(f"stored_{c}").alias("stored"),
                               F.col(c).alias("recomputed")) for s, c in zip(SLUGS, SCORE_COLUMNS)])
    long = both.select("user_id", F.inline(pairs))
    return long.where(~F.col("stored").eqNullSafe(F.col("recomputed")))


def taste_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's stored scores as a 15-element vector in slug order, NULL as 0."""
    return _users(spark, tables_dir).select("user_id", taste_vector().alias("vector"))


def favorite_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Favorite and second genre by stored score (second NULL for single-genre users)."""
    rk = _users(spark, tables_dir).select("user_id", ranked_genres().alias("rk")).where(F.size("rk") > 0)
    first, second = F.get(F.col("rk"), 0), F.get(F.col("rk"), 1)
    return rk.select("user_id", slug_of(first["gi"]).alias("g1"), first["score"].alias("g1_score"),
                     slug_of(second["gi"]).alias("g2"), second["score"].alias("g2_score"))


def positive_scores_long(users: DataFrame, *keep: str) -> DataFrame:
    """``(user_id, keep..., gi, genre, score)`` for every positive stored score."""
    return unpivot_scores(users, "user_id", *keep).where(F.col("score") > 0)


def score_histogram_ranks(long: DataFrame) -> DataFrame:
    """``(gi, score, rank)`` from users per (genre, score): rank = 1 + users scoring strictly higher.

    The histogram has one row per distinct score of a genre, so the window over it is small whatever
    the number of users.
    """
    hist = long.groupBy("gi", "score").agg(F.count(F.lit(1)).alias("n"))
    higher = F.sum("n").over(Window.partitionBy("gi").orderBy(F.desc("score"))
                             .rowsBetween(Window.unboundedPreceding, -1))
    return hist.select("gi", "score", (F.coalesce(higher, F.lit(0)) + 1).cast("long").alias("rank"))


def user_genre_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank every user within each genre by stored score; ties share a rank, gaps follow."""
    long = positive_scores_long(_users(spark, tables_dir))
    ranks = score_histogram_ranks(long)
    return long.join(ranks, ["gi", "score"]).select("genre", "user_id", "score", "rank")


def genre_leaderboard(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` users per genre by stored score, then user id, with their stored suggestions.

    Users below the k-th best score of their genre are dropped first using the score histogram, so
    only the top of each genre (plus ties) reaches the salted top-k.
    """
    long = positive_scores_long(_users(spark, tables_dir), "recommended_release", "recommended_user")
    ranks = score_histogram_ranks(long)
    contenders = long.join(ranks.where(F.col("rank") <= k), ["gi", "score"], "left_semi")
    top = top_k_per_group(contenders, ["gi"], [F.desc("score"), F.asc("user_id")], k)
    return top.select("genre", "position", "user_id", "score", "recommended_release", "recommended_user")


def genre_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top user of each genre (ties to the smallest user id)."""
    long = positive_scores_long(_users(spark, tables_dir))
    best = long.groupBy("gi", "genre").agg(F.min(F.struct((-F.col("score")).alias("neg"), "user_id")).alias("b"))
    return best.select("genre", F.col("b.user_id").alias("user_id"), (-F.col("b.neg")).cast("int").alias("score"))


def genre_user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: fans (positive score), favorites (favorite genre) and total score; all 15 genres."""
    users = _users(spark, tables_dir).select(*SCORE_COLUMNS, F.get(ranked_genres(), 0)["gi"].alias("g1"))
    aggs = []
    for gi, c in enumerate(SCORE_COLUMNS):
        aggs += [F.count_if(F.col(c) > 0).alias(f"f{gi}"), F.count_if(F.col("g1") == gi).alias(f"v{gi}"),
                 F.sum(F.coalesce(F.col(c), F.lit(0)).cast("long")).alias(f"t{gi}")]
    rows = F.array(*[F.struct(F.lit(s).alias("genre"), F.col(f"f{gi}").cast("long").alias("fans"),
                              F.col(f"v{gi}").cast("long").alias("favorites"),
                              F.coalesce(F.col(f"t{gi}"), F.lit(0)).cast("long").alias("total_score"))
                     for gi, s in enumerate(SLUGS)])
    return users.agg(*aggs).select(F.inline(rows))


def collection_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per collection-size bucket of 25; NULL collections form their own row."""
    size = F.size("collection")
    bucket = (F.floor(size / 25) * 25).cast("int")
    return (_users(spark, tables_dir).select(bucket.alias("bucket_start"))
            .groupBy("bucket_start").agg(F.count(F.lit(1)).cast("long").alias("users")))


def release_owner_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct owners of every release id found in a collection, catalog or not."""
    return owner_counts(_users(spark, tables_dir)).select("release_id", F.col("owners").cast("long"))


def unknown_release_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids referenced by collections or suggestions that the catalog lacks, with their use."""
    users = _users(spark, tables_dir)
    owners = owner_counts(users)
    suggested = (users.where(F.col("recommended_release").isNotNull())
                 .groupBy(F.col("recommended_release").alias("release_id"))
                 .agg(F.count(F.lit(1)).alias("suggested")))
    used = owners.join(suggested, "release_id", "full")
    known = _releases(spark, tables_dir).select("release_id")
    return (used.join(known, "release_id", "left_anti")
            .select("release_id", F.coalesce("owners", F.lit(0)).cast("long").alias("owners"),
                    F.coalesce("suggested", F.lit(0)).cast("long").alias("suggested")))


def release_popularity_by_genre(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` most-owned catalog releases within each genre."""
    releases = _releases(spark, tables_dir)
    flagged = releases.select("release_id", "title", F.explode(F.array(*[
        F.when(genre_flag(F.col("genre"), s).isNotNull(), F.lit(gi)) for gi, s in enumerate(SLUGS)
    ])).alias("gi")).where(F.col("gi").isNotNull())
    owned = flagged.join(owner_counts(_users(spark, tables_dir)), "release_id")
    top = top_k_per_group(owned, ["gi"], [F.desc("owners"), F.asc("release_id")], k)
    return top.select(slug_of(F.col("gi")).alias("genre"), "position", "release_id", "title",
                      F.col("owners").cast("long"))


def genre_score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate q25, q50, q75 and q90 of the positive stored scores per genre, with exact n.

    ``percentile_approx`` keeps a bounded sketch per genre (relative rank error about 1/accuracy) and
    merges sketches map-side, so a genre held by most users costs no more than a small one.
    """
    long = positive_scores_long(_users(spark, tables_dir))
    q = F.percentile_approx("score", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = long.groupBy("genre").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q"))
    return agg.select("genre", "n", *[F.get(F.col("q"), i).cast("int").alias(n)
                                      for i, n in enumerate(["q25", "q50", "q75", "q90"])])


def enrich_users(users: DataFrame, releases: DataFrame) -> DataFrame:
    """Users plus ``title, artist`` of their suggested release (NULL when none or unknown).

    Suggestions concentrate on few releases, so the catalog side is broadcast when its size allows;
    otherwise the shuffled join relies on adaptive skew splitting.
    """
    catalog = releases.select(F.col("release_id").alias("recommended_release"), "title", "artist")
    catalog = broadcast_if_measured(catalog)
    return users.join(catalog, "recommended_release", "left").select(*users.columns, "title", "artist")


def users_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Front-end users view, written as a table: users with their suggested release's title and artist."""
    run = new_run_dir(spark, "users_enriched")
    view = enrich_users(_users(spark, tables_dir), _releases(spark, tables_dir))
    snap = write_snapshot(view, f"{run}/users_view")
    return spark.read.parquet(snap["path"])


# SQL stating the results of the jobs above (DuckDB dialect, tables as views).
TASTE_VECTORS_SQL = ("SELECT user_id, [" + ", ".join(f"coalesce({c}, 0)" for c in SCORE_COLUMNS)
                     + "]::INT[] AS vector FROM users_scored")

FAVORITE_GENRES_SQL = f"""
WITH r AS ({RANKED_GENRES_SQL})
SELECT a.user_id, a.genre AS g1, a.score::INT AS g1_score, b.genre AS g2, b.score::INT AS g2_score
FROM r a LEFT JOIN r b ON b.user_id = a.user_id AND b.pos = 2 WHERE a.pos = 1"""

USER_GENRE_RANKS_SQL = f"""
SELECT genre, user_id, score::INT AS score, rank() OVER (PARTITION BY genre ORDER BY score DESC)::BIGINT AS rank
FROM ({SCORES_LONG_SQL}) WHERE score > 0"""

GENRE_LEADERBOARD_SQL = f"""
WITH l AS (SELECT s.genre, s.user_id, s.score, u.recommended_release, u.recommended_user
           FROM ({SCORES_LONG_SQL}) s JOIN users_scored u USING (user_id) WHERE s.score > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY score DESC, user_id) AS position FROM l)
SELECT genre, position::INT AS position, user_id, score::INT AS score, recommended_release, recommended_user
FROM r WHERE position <= 10"""

GENRE_LEADERS_SQL = f"""
SELECT genre, arg_min(user_id, (-score, user_id)) AS user_id, max(score)::INT AS score
FROM ({SCORES_LONG_SQL}) WHERE score > 0 GROUP BY genre"""

GENRE_USER_PROFILE_SQL = f"""
WITH s AS ({SCORES_LONG_SQL}), r AS ({RANKED_GENRES_SQL})
SELECT genre, count(*) FILTER (WHERE score > 0)::BIGINT AS fans,
       (SELECT count(*) FROM r WHERE r.pos = 1 AND r.genre = s.genre)::BIGINT AS favorites,
       sum(score)::BIGINT AS total_score
FROM s GROUP BY genre"""

COLLECTION_SIZE_HISTOGRAM_SQL = """
SELECT (25 * floor(len(collection) / 25))::INT AS bucket_start, count(*)::BIGINT AS users
FROM users_scored GROUP BY 1"""

RELEASE_OWNER_COUNTS_SQL = """
SELECT release_id, count(DISTINCT user_id)::BIGINT AS owners
FROM (SELECT user_id, unnest(collection) AS release_id FROM users_scored) GROUP BY release_id"""

UNKNOWN_RELEASE_IDS_SQL = f"""
WITH o AS ({RELEASE_OWNER_COUNTS_SQL}),
s AS (SELECT recommended_release AS release_id, count(*) AS suggested FROM users_scored
      WHERE recommended_release IS NOT NULL GROUP BY 1),
ids AS (SELECT release_id FROM o UNION SELECT release_id FROM s)
SELECT ids.release_id, coalesce(o.owners, 0)::BIGINT AS owners, coalesce(s.suggested, 0)::BIGINT AS suggested
FROM ids LEFT JOIN o USING (release_id) LEFT JOIN s USING (release_id)
WHERE ids.release_id NOT IN (SELECT release_id FROM releases)"""

COLLECTION_ENTRIES_SQL = """
SELECT u.user_id, (g.i - 1)::INT AS pos, u.collection[g.i] AS release_id,
       u.collection[g.i] IN (SELECT release_id FROM releases) AS in_catalog
FROM users_scored u, LATERAL (SELECT unnest(range(1, len(u.collection) + 1)) AS i) g
WHERE u.collection IS NOT NULL"""

USER_GENRE_SCORES_SQL = f"""
WITH r AS ({RECOMPUTED_LONG_SQL})
SELECT u.user_id, {", ".join(f"max(CASE WHEN r.gi = {gi} THEN r.n END)::INT AS {c}" for gi, c in enumerate(SCORE_COLUMNS))}
FROM users_scored u LEFT JOIN r USING (user_id) GROUP BY u.user_id"""

SCORE_DRIFT_SQL = f"""
WITH r AS ({RECOMPUTED_LONG_SQL}),
s AS (SELECT user_id, gi, genre, nullif(score, 0) AS stored FROM ({SCORES_LONG_SQL}))
SELECT s.user_id, s.genre AS slug, s.stored::INT AS stored, r.n::INT AS recomputed
FROM s LEFT JOIN r USING (user_id, gi) WHERE s.stored IS DISTINCT FROM r.n"""

RELEASE_POPULARITY_BY_GENRE_SQL = f"""
WITH o AS ({RELEASE_OWNER_COUNTS_SQL}),
f AS (SELECT DISTINCT releases.release_id, g.gi, g.slug AS genre
      FROM (SELECT * FROM (VALUES {", ".join(f"({gi}, '{s}')" for gi, s in enumerate(SLUGS))}) t(gi, slug)) g
      JOIN releases ON contains(lower(releases.genre), substr(g.slug, 1, 3))),
j AS (SELECT f.genre, f.release_id, r.title, o.owners FROM f JOIN o USING (release_id) JOIN releases r USING (release_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY owners DESC, release_id) AS position FROM j)
SELECT genre, position::INT AS position, release_id, title, owners::BIGINT AS owners FROM k WHERE position <= 10"""

USERS_ENRICHED_SQL = """
SELECT u.*, r.title, r.artist FROM users_scored u LEFT JOIN releases r ON r.release_id = u.recommended_release"""


def release_cooccurrence_top(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each owned release, the ``k`` releases most often owned together with it."""
    from cratedigger.operators.cooccurrence import cooccurrence_top
    return cooccurrence_top(_users(spark, tables_dir), k)


def implicit_release_recs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Implicit ALS over ownership: ten unowned releases per user, evaluated on held-out ids.

    Each user with at least 20 distinct ids holds out the id at the last list position; the model is
    trained on everything else and saved with the run. The held-out hit rate of the model and of the
    most-owned-ids baseline are printed and written next to the result.
    """
    from cratedigger.operators.implicit import als_recommend, hit_rate, holdout_split, popular_baseline_hit_rate
    run = new_run_dir(spark, "implicit_release_recs")
    train, held = holdout_split(_users(spark, tables_dir))
    train = checkpointed(train)
    recs = als_recommend(train, k, model_path=f"{run}/als_model")
    path = write_snapshot(recs, f"{run}/recs")["path"]
    recs = spark.read.parquet(path)
    model_rate, base_rate = hit_rate(recs, held).first(), popular_baseline_hit_rate(train, held, k).first()
    report = spark.createDataFrame(
        [("als", model_rate["users"], model_rate["hits"], model_rate["hit_rate"]),
         ("most_owned", base_rate["users"], base_rate["hits"], base_rate["hit_rate"])],
        "method STRING, users BIGINT, hits BIGINT, hit_rate DOUBLE")
    report.write.mode("overwrite").parquet(f"{run}/holdout_report")
    print(f"held-out hit rate: als {model_rate['hit_rate']}, most-owned baseline {base_rate['hit_rate']}")
    return recs


RELEASE_COOCCURRENCE_TOP_SQL = """
WITH s AS (SELECT DISTINCT user_id, unnest(collection) AS id FROM users_scored),
p AS (SELECT a.id AS release_id, b.id AS other_id, count(*) AS users FROM s a JOIN s b USING (user_id)
      WHERE a.id <> b.id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY release_id ORDER BY users DESC, other_id) AS position FROM p)
SELECT release_id, position::INT AS position, other_id, users::BIGINT AS users FROM r WHERE position <= 10"""


def _genre_pairs(genres: F.Column) -> F.Column:
    """All pairs ``(a, b)``, ``a < b``, of a row's genre indexes (at most 105)."""
    return F.flatten(F.transform(genres, lambda a: F.transform(
        F.filter(genres, lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b")))))


def genre_pair_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pair of genres: users with a positive stored score in both, releases flagged with
    both, and the users' lift (users in both over what independent genres would give).

    Each user and release contributes its own genre pairs (at most 105), counted map-side, so the
    shuffles carry one partial count per pair and task.
    """
    from cratedigger.functions.genres import genre_mask
    users = _users(spark, tables_dir).select(taste_vector().alias("v"))
    gis = F.sequence(F.lit(0), F.lit(len(SLUGS) - 1))
    pos = users.select(F.filter(gis, lambda i: F.get(F.col("v"), i) > 0).alias("g"))
    n = users.agg(F.count(F.lit(1)).alias("n"))
    fans = pos.select(F.explode("g").alias("gi")).groupBy("gi").agg(F.count(F.lit(1)).alias("fans"))
    upairs = (pos.select(F.explode(_genre_pairs(F.col("g"))).alias("p"))
              .groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(F.count(F.lit(1)).alias("users")))
    flags = _releases(spark, tables_dir).select(genre_mask(F.col("genre")).alias("m")).select(
        F.filter(gis, lambda i: F.col("m").bitwiseAND(F.pow(F.lit(2), i).cast("int")) != 0).alias("g"))
    rpairs = (flags.select(F.explode(_genre_pairs(F.col("g"))).alias("p"))
              .groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(F.count(F.lit(1)).alias("releases")))
    all_pairs = spark.createDataFrame([(a, b) for a in range(len(SLUGS)) for b in range(a + 1, len(SLUGS))],
                                      "a INT, b INT")
    fa = fans.select(F.col("gi").alias("a"), F.col("fans").alias("fa"))
    fb = fans.select(F.col("gi").alias("b"), F.col("fans").alias("fb"))
    j = (all_pairs.join(upairs, ["a", "b"], "left").join(rpairs, ["a", "b"], "left")
         .join(fa, "a", "left").join(fb, "b", "left").join(n.withColumn("_one", F.lit(1)),
                                                              F.lit(1) == F.col("_one")))
    users_both = F.coalesce("users", F.lit(0)).cast("long")
    return j.select(slug_of(F.col("a")).alias("genre_a"), slug_of(F.col("b")).alias("genre_b"),
                    users_both.alias("users"), F.coalesce("releases", F.lit(0)).cast("long").alias("releases"),
                    F.try_divide((users_both * F.col("n")).cast("double"), F.col("fa") * F.col("fb")).alias("lift"))


GENRE_PAIR_AFFINITY_SQL = f"""
WITH s AS ({SCORES_LONG_SQL}),
n AS (SELECT count(*) AS n FROM users_scored),
f AS (SELECT gi, genre, count(*) FILTER (WHERE score > 0) AS fans FROM s GROUP BY gi, genre),
p AS (SELECT a.gi AS ga, b.gi AS gb, count(*) AS users FROM s a JOIN s b ON a.user_id = b.user_id AND a.gi < b.gi
      WHERE a.score > 0 AND b.score > 0 GROUP BY ALL),
fl AS (SELECT release_id, gi FROM ({__import__("cratedigger.plans.sql", fromlist=["x"]).RELEASE_FLAGS_LONG_SQL})),
rp AS (SELECT a.gi AS ga, b.gi AS gb, count(DISTINCT a.release_id) AS releases FROM fl a JOIN fl b
       ON a.release_id = b.release_id AND a.gi < b.gi GROUP BY ALL)
SELECT fa.genre AS genre_a, fb.genre AS genre_b, coalesce(p.users, 0)::BIGINT AS users,
       coalesce(rp.releases, 0)::BIGINT AS releases,
       CASE WHEN fa.fans * fb.fans > 0 THEN coalesce(p.users, 0) * n.n / (fa.fans * fb.fans)::DOUBLE END AS lift
FROM f fa JOIN f fb ON fa.gi < fb.gi CROSS JOIN n
LEFT JOIN p ON p.ga = fa.gi AND p.gb = fb.gi LEFT JOIN rp ON rp.ga = fa.gi AND rp.gb = fb.gi"""
