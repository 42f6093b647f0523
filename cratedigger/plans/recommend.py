"""Suggestion jobs: the three friend strategies and their comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.operators.friends import GENRE_RANK, NEXT_RANK
from cratedigger.operators.recommend import recommend_by_rank
from cratedigger.session import new_run_dir
from cratedigger.sources.tables import read_table, write_snapshot

OUT = ["user_id", "recommended_user", "recommended_release"]


def recommend_genre_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default strategy; writes the users with suggestions as a new snapshot."""
    run = new_run_dir(spark, "recommend_genre_rank")
    users = recommend_by_rank(read_table(spark, tables_dir, "users_scored"), GENRE_RANK)
    snap = write_snapshot(users, f"{run}/users")
    return spark.read.parquet(snap["path"]).select(*OUT)


def recommend_next_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user just above in the favorite genre, second genre breaking ties."""
    return recommend_by_rank(read_table(spark, tables_dir, "users_scored"), NEXT_RANK).select(*OUT)


# SQL stating the result: the plain theta-join and all-pairs forms of the strategies (DuckDB dialect).
def _vector_sql(alias: str) -> str:
    from cratedigger.functions.genres import SCORE_COLUMNS
    return "[" + ", ".join(f"coalesce({alias}.{c}, 0)" for c in SCORE_COLUMNS) + "]"


def _dist2_sql(a: str, b: str) -> str:
    return " + ".join(f"({a}.v[{i}] - {b}.v[{i}]) * ({a}.v[{i}] - {b}.v[{i}])" for i in range(1, 16))


_STRATEGY_BASE_SQL = f"""
WITH u AS (SELECT *, {_vector_sql('users_scored')} AS v FROM users_scored),
c AS (SELECT * FROM u WHERE list_max(v) > 0),
r AS (SELECT user_id, g.gi, row_number() OVER (PARTITION BY user_id ORDER BY u.v[g.gi + 1] DESC, g.gi) AS pos
      FROM u, (SELECT unnest(range(0, 15)) AS gi) g WHERE u.v[g.gi + 1] > 0),
t AS (SELECT c.user_id, c.v, r1.gi AS g1, coalesce(r2.gi, r1.gi) AS g2
      FROM c JOIN r r1 ON r1.user_id = c.user_id AND r1.pos = 1
      LEFT JOIN r r2 ON r2.user_id = c.user_id AND r2.pos = 2 WHERE c.recommended_user IS NULL),
o AS (SELECT release_id, count(DISTINCT user_id) AS owners
      FROM (SELECT user_id, unnest(collection) AS release_id FROM users_scored) GROUP BY release_id),
fr AS (SELECT x.user_id AS friend, arg_min(o.release_id, (-o.owners, o.release_id)) AS rel
       FROM (SELECT DISTINCT user_id, unnest(collection) AS release_id FROM users_scored) x
       JOIN o USING (release_id) GROUP BY x.user_id)"""

_STRATEGY_OUT_SQL = """
SELECT u.user_id,
       CASE WHEN t.user_id IS NOT NULL THEN f.friend ELSE u.recommended_user END AS recommended_user,
       CASE WHEN t.user_id IS NOT NULL THEN fr.rel ELSE u.recommended_release END AS recommended_release{extra}
FROM u LEFT JOIN t USING (user_id) LEFT JOIN f USING (user_id) LEFT JOIN fr ON fr.friend = f.friend"""

RECOMMEND_GENRE_RANK_SQL = _STRATEGY_BASE_SQL + """,
f AS (SELECT t.user_id, arg_min(c.user_id, (-c.v[t.g2 + 1], c.user_id)) AS friend
      FROM t JOIN c ON c.v[t.g1 + 1] > t.v[t.g1 + 1] GROUP BY t.user_id)""" + _STRATEGY_OUT_SQL.format(extra="")

RECOMMEND_NEXT_RANK_SQL = _STRATEGY_BASE_SQL + """,
f AS (SELECT t.user_id, arg_min(c.user_id, (c.v[t.g1 + 1], -c.v[t.g2 + 1], c.user_id)) AS friend
      FROM t JOIN c ON c.v[t.g1 + 1] > t.v[t.g1 + 1] GROUP BY t.user_id)""" + _STRATEGY_OUT_SQL.format(extra="")

RECOMMEND_NEAREST_SQL = _STRATEGY_BASE_SQL + f""",
p AS (SELECT t.user_id, c.user_id AS other, ({_dist2_sql('t', 'c')})::BIGINT AS d FROM t JOIN c ON c.user_id <> t.user_id),
f AS (SELECT user_id, arg_min(other, (d, other)) AS friend, min(d) AS dist2 FROM p GROUP BY user_id)""" + \
    _STRATEGY_OUT_SQL.format(extra=",\n       CASE WHEN t.user_id IS NOT NULL THEN f.dist2 END AS dist2")

RECOMMEND_NEAREST_BLOCKED_SQL = _STRATEGY_BASE_SQL + f""",
g AS (SELECT user_id, gi AS g1 FROM r WHERE pos = 1),
p AS (SELECT t.user_id, c.user_id AS other, ({_dist2_sql('t', 'c')})::BIGINT AS d
      FROM t JOIN g gt ON gt.user_id = t.user_id JOIN c ON c.user_id <> t.user_id
      JOIN g gc ON gc.user_id = c.user_id AND gc.g1 = gt.g1),
f AS (SELECT user_id, arg_min(other, (d, other)) AS friend, min(d) AS dist2 FROM p GROUP BY user_id)""" + \
    _STRATEGY_OUT_SQL.format(extra=",\n       CASE WHEN t.user_id IS NOT NULL THEN f.dist2 END AS dist2")


def recommend_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user with the nearest taste vector, found exactly, plus their most-owned release."""
    from cratedigger.operators.recommend import recommend_nearest_taste
    users = recommend_nearest_taste(read_table(spark, tables_dir, "users_scored"))
    return users.select(*OUT, "dist2")


def recommend_nearest_blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest taste vector among candidates sharing the target's favorite genre."""
    from cratedigger.operators.recommend import recommend_nearest_taste
    users = recommend_nearest_taste(read_table(spark, tables_dir, "users_scored"), blocked=True)
    return users.select(*OUT, "dist2")


def recommend_nearest_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate nearest-taste friends: each target searches only the cells that could hold a much
    nearer user than its own cell does. Recall against the exact search (share of targets whose friend is at the exact minimum
    distance) is printed and written next to the result."""
    from cratedigger.operators.recommend import recommend_nearest_taste
    run = new_run_dir(spark, "recommend_nearest_approx")
    users = read_table(spark, tables_dir, "users_scored")
    approx = recommend_nearest_taste(users, exact=False).select(*OUT, "dist2")
    path = write_snapshot(approx, f"{run}/users")["path"]
    approx = spark.read.parquet(path)
    exact = recommend_nearest_taste(users).select("user_id", F.col("dist2").alias("exact"))
    cmp = approx.join(exact, "user_id").where(F.col("exact").isNotNull() | F.col("dist2").isNotNull())
    recall = cmp.agg(F.count(F.lit(1)).alias("targets"),
                     F.count_if(F.col("dist2").eqNullSafe(F.col("exact"))).alias("hits"))
    recall = recall.withColumn("recall", F.try_divide(F.col("hits").cast("double"), F.col("targets")))
    row = recall.first()
    recall.write.mode("overwrite").parquet(f"{run}/recall")
    print(f"nearest-taste recall: {row['hits']} of {row['targets']} targets at the exact distance "
          f"({row['recall']})")
    return approx


def suggestion_summary(users: DataFrame, strategy: str) -> DataFrame:
    return users.agg(F.lit(strategy).alias("strategy"),
                     F.count("recommended_user").cast("long").alias("with_friend"),
                     F.count_distinct("recommended_user").cast("long").alias("distinct_friends"),
                     F.count_distinct("recommended_release").cast("long").alias("distinct_releases"))


def strategy_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage and diversity of the three strategies, recomputed for every scored user."""
    from cratedigger.operators.recommend import recommend_nearest_taste
    users = read_table(spark, tables_dir, "users_scored").withColumn(
        "recommended_user", F.lit(None).cast("string")).withColumn("recommended_release", F.lit(None).cast("bigint"))
    parts = [suggestion_summary(recommend_by_rank(users, GENRE_RANK), GENRE_RANK),
             suggestion_summary(recommend_by_rank(users, NEXT_RANK), NEXT_RANK),
             suggestion_summary(recommend_nearest_taste(users), "nearest")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def similar_users_top5(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each scored user's ``k`` nearest other scored users by taste vector."""
    from cratedigger.functions.genres import taste_vector
    from cratedigger.operators.nearest import nearest_neighbors
    from cratedigger.operators.recommend import candidates_of
    cands = candidates_of(read_table(spark, tables_dir, "users_scored")).select(
        F.col("user_id").alias("id"), taste_vector().alias("vec"), F.lit(0).alias("block"))
    targets = cands.select(F.col("id").alias("tid"), F.col("vec").alias("tvec"), "block")
    nn = nearest_neighbors(targets, cands, k=k)
    return nn.select(F.col("tid").alias("user_id"), "position", F.col("nid").alias("neighbor_id"), "dist2")


def taste_clusters(spark: SparkSession, tables_dir: str, k: int | None = None, seed: int = 7) -> DataFrame:
    """Cluster scored users by taste vector with k-means (MLlib, k-means|| seeding); ``k`` defaults
    to about one cluster per 2,000 users. Returns ``user_id, cluster, dist2`` (squared distance to
    the centroid); the model is saved with the run. Clusters are blocks for the nearest-friend
    search: users of one cluster are each other's most likely nearest tastes."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    from cratedigger.functions.genres import taste_vector
    from cratedigger.operators.recommend import candidates_of
    run = new_run_dir(spark, "taste_clusters")
    users = candidates_of(read_table(spark, tables_dir, "users_scored")).select(
        "user_id", taste_vector().alias("vec"))
    data = users.withColumn("features", array_to_vector(F.col("vec").cast("array<double>"))).persist()
    n = data.count()
    clusters = k or n // 2000 + 2
    model = KMeans(k=clusters, seed=seed, maxIter=20, featuresCol="features").fit(data)
    model.write().overwrite().save(f"{run}/kmeans_model")
    out = model.transform(data)
    centers = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
                                    "cluster INT, center ARRAY<DOUBLE>")
    joined = out.withColumnRenamed("prediction", "cluster").join(F.broadcast(centers), "cluster")
    dist2 = F.aggregate(F.zip_with(F.col("vec").cast("array<double>"), "center", lambda a, b: (a - b) * (a - b)),
                        F.lit(0.0), lambda acc, v: acc + v)
    result = joined.select("user_id", F.col("cluster").cast("int"), dist2.alias("dist2"))
    path = write_snapshot(result, f"{run}/clusters")["path"]
    data.unpersist()
    return spark.read.parquet(path)


def _comparison_sql() -> str:
    reset = ("(SELECT * REPLACE (NULL::VARCHAR AS recommended_user, NULL::BIGINT AS recommended_release) "
             "FROM users_scored)")
    parts = []
    for name, sql in (("genre_rank", RECOMMEND_GENRE_RANK_SQL), ("next_rank", RECOMMEND_NEXT_RANK_SQL),
                      ("nearest", RECOMMEND_NEAREST_SQL)):
        body = sql.replace("FROM users_scored", f"FROM {reset} users_scored")
        parts.append(f"""SELECT '{name}' AS strategy, count(recommended_user)::BIGINT AS with_friend,
       count(DISTINCT recommended_user)::BIGINT AS distinct_friends,
       count(DISTINCT recommended_release)::BIGINT AS distinct_releases FROM ({body})""")
    return "\nUNION ALL\n".join(parts)


STRATEGY_COMPARISON_SQL = _comparison_sql()

SIMILAR_USERS_TOP5_SQL = f"""
WITH u AS (SELECT *, {_vector_sql('users_scored')} AS v FROM users_scored),
c AS (SELECT * FROM u WHERE list_max(v) > 0),
p AS (SELECT a.user_id, b.user_id AS neighbor_id, ({_dist2_sql('a', 'b')})::BIGINT AS dist2
      FROM c a JOIN c b ON a.user_id <> b.user_id),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY dist2, neighbor_id) AS position FROM p)
SELECT user_id, position::INT AS position, neighbor_id, dist2 FROM r WHERE position <= 5"""
