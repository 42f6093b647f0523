"""What the suggestion strategies lead to: later collections, chains of friends, and a fair alternative."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.functions.genres import SCORE_COLUMNS, squared_distance, taste_vector
from cratedigger.operators.chains import chain_ends
from cratedigger.operators.friends import GENRE_RANK, NEXT_RANK, rank_friends
from cratedigger.operators.implicit import popularity_ranks
from cratedigger.operators.joins import broadcast_if_measured
from cratedigger.operators.nearest import nearest_neighbors
from cratedigger.operators.numbering import numbered
from cratedigger.operators.picks import friend_top_releases
from cratedigger.operators.recommend import candidates_of, recommend_by_rank, recommend_nearest_taste
from cratedigger.operators.unique_friends import unique_friends
from cratedigger.plans.feeds import staged_users
from cratedigger.session import checkpointed
from cratedigger.sources.tables import read_table

NEAREST = "nearest"
STRATEGIES = [GENRE_RANK, NEXT_RANK, NEAREST, "stored", "popular"]


def most_owned_missing(users: DataFrame) -> DataFrame:
    """``(user_id, release_id)``: the most-owned id that each user lacks, ties to the smaller id.

    With ids ranked by owners, a user who owns ranks 1 to n but not n + 1 gets the id of rank n + 1.
    """
    owned = users.select("user_id", F.explode(F.array_distinct("collection")).alias("release_id"))
    ranks = popularity_ranks(owned)
    have = owned.join(ranks, "release_id").groupBy("user_id").agg(F.array_sort(F.collect_list("pop_rank")).alias("have"))
    unbroken = F.size(F.filter("have", lambda rank, i: rank == i + 1))
    first_gap = users.select("user_id").join(have, "user_id", "left").select(
        "user_id", (F.when(F.col("have").isNull(), F.lit(0)).otherwise(unbroken) + 1).cast("long").alias("pop_rank"))
    return first_gap.join(broadcast_if_measured(ranks), "pop_rank").select("user_id", "release_id")


def strategy_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each strategy's suggested release turns up in the user's later collection."""
    stored = read_table(spark, tables_dir, "users_scored")
    later = staged_users(spark, tables_dir).select("user_id", F.col("collection").alias("later"))
    tests = checkpointed(candidates_of(stored).join(later, "user_id").select(
        "user_id", "recommended_release", F.coalesce("collection", F.array().cast("array<bigint>")).alias("had"), "later"))
    # Strategies fill users without a friend, so only the tested ones are left without.
    tested = tests.select("user_id", F.lit(True).alias("tested"))
    users = checkpointed(stored.join(tested, "user_id", "left").withColumn(
        "recommended_user", F.when(F.col("tested").isNull(), F.lit(""))).drop("tested"))
    suggestions = {
        GENRE_RANK: recommend_by_rank(users, GENRE_RANK).select("user_id", "recommended_release"),
        NEXT_RANK: recommend_by_rank(users, NEXT_RANK).select("user_id", "recommended_release"),
        NEAREST: recommend_nearest_taste(users).select("user_id", "recommended_release"),
        "stored": tests.select("user_id", "recommended_release"),
        "popular": most_owned_missing(stored),
    }
    every = reduce(DataFrame.union, [df.select(F.lit(name).alias("strategy"), "*") for name, df in suggestions.items()])
    every = every.toDF("strategy", "user_id", "release_id").where(F.col("release_id").isNotNull())
    new = every.join(tests, "user_id").where(~F.array_contains("had", F.col("release_id")))
    counts = new.groupBy("strategy").agg(F.count(F.lit(1)).alias("suggested"),
                                         F.count_if(F.array_contains("later", F.col("release_id"))).alias("hits"))
    names = spark.createDataFrame([(s,) for s in STRATEGIES], "strategy STRING")
    return names.join(counts, "strategy", "left").select(
        "strategy", F.coalesce("suggested", F.lit(0)).alias("suggested"), F.coalesce("hits", F.lit(0)).alias("hits"),
        F.try_divide(F.col("hits").cast("double"), F.col("suggested")).alias("hit_rate"))


def numbered_members(users: DataFrame) -> DataFrame:
    """Users with a positive score, numbered in ``user_id`` order (``n``): ties between numbers fall as
    ties between ids would, and links between users are joins of plain numbers."""
    return numbered(candidates_of(users).select("user_id", *SCORE_COLUMNS), [F.col("user_id")], "n")


def nearest_members(members: DataFrame) -> DataFrame:
    """``(node, next)``: the number of each member and of the nearest other member."""
    key = F.lpad(F.col("n").cast("string"), 19, "0")
    ids = members.select(key.alias("id"), taste_vector().alias("vec"), F.lit(0).alias("block"))
    found = nearest_neighbors(ids.select(F.col("id").alias("tid"), F.col("vec").alias("tvec"), "block"), ids)
    return found.select(F.col("tid").cast("long").alias("node"), F.col("nid").cast("long").alias("next"))


def friend_chain_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where suggestions lead when followed from friend to friend, for each strategy and member."""
    members = numbered_members(read_table(spark, tables_dir, "users_scored"))
    by_number = members.select(F.col("n").alias("user_id"), *SCORE_COLUMNS)
    friends = [rank_friends(by_number, by_number, s).select(F.col("user_id").alias("node"), F.col("friend").alias("next"))
               for s in (GENRE_RANK, NEXT_RANK)]
    found = nearest_members(members)
    friends.append(members.select(F.col("n").alias("node")).join(found, "node", "left"))
    # One graph for all strategies: node 3n + i is member n under strategy i.
    links = reduce(DataFrame.unionByName, [f.select((F.col("node") * 3 + i).alias("node"), (F.col("next") * 3 + i).alias("next"))
                                           for i, f in enumerate(friends)])
    ends = chain_ends(links).select(F.get(F.array(*map(F.lit, STRATEGIES[:3])), (F.col("node") % 3).cast("int")).alias("strategy"),
                                    F.expr("node div 3").alias("n"), "steps", F.expr("end div 3").alias("end"), "cycle_size")
    ends = checkpointed(ends)
    names = members.select("n", "user_id")
    end_names = names.select(F.col("n").alias("end"), F.col("user_id").alias("end_user")).join(
        ends.select("end").distinct(), "end", "left_semi")
    return (ends.join(names, "n").join(broadcast_if_measured(end_names), "end")
            .select("strategy", "user_id", "steps", "end_user", "cycle_size"))


def recommend_unique_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A friend of similar taste for everyone, nobody being suggested twice."""
    users = read_table(spark, tables_dir, "users_scored")
    members = numbered_members(users).select("n", "user_id", *SCORE_COLUMNS)
    pairs = unique_friends(nearest_members(members))
    them = members.select(F.col("n").alias("friend"), F.col("user_id").alias("recommended_user"), taste_vector().alias("theirs"))
    found = checkpointed(pairs.join(them, "friend").select(F.col("node").alias("n"), "recommended_user", "theirs"))
    picks = friend_top_releases(found.select(F.col("recommended_user").alias("friend_id")), users).select(
        F.col("friend_id").alias("recommended_user"), F.col("release_id").alias("recommended_release"))
    rows = members.select("n", "user_id", taste_vector().alias("mine")).join(found, "n", "left").join(
        picks, "recommended_user", "left")
    return rows.select("user_id", "recommended_user", "recommended_release",
                       squared_distance(F.col("mine"), F.col("theirs")).alias("dist2"))


def _backtest_sql() -> str:
    from cratedigger.plans.feeds import FEEDS_DECODED_SQL
    from cratedigger.plans.recommend import RECOMMEND_GENRE_RANK_SQL, RECOMMEND_NEAREST_SQL, RECOMMEND_NEXT_RANK_SQL
    reset = ("(SELECT * REPLACE (NULL::VARCHAR AS recommended_user, NULL::BIGINT AS recommended_release) "
             "FROM users_scored)")
    parts = [f"SELECT '{name}' AS strategy, user_id, recommended_release AS rel FROM ("
             + sql.replace("FROM users_scored", f"FROM {reset} users_scored") + ")"
             for name, sql in ((GENRE_RANK, RECOMMEND_GENRE_RANK_SQL), (NEXT_RANK, RECOMMEND_NEXT_RANK_SQL),
                               (NEAREST, RECOMMEND_NEAREST_SQL))]
    recomputed = "\nUNION ALL\n".join(parts)
    return f"""
WITH l AS (SELECT user_id, arg_max(collection, seq) AS later FROM ({FEEDS_DECODED_SQL}) WHERE is_valid GROUP BY user_id),
t AS (SELECT u.*, coalesce(u.collection, []) AS had, l.later FROM users_scored u JOIN l USING (user_id)
      WHERE greatest({", ".join(f"coalesce({c}, 0)" for c in SCORE_COLUMNS)}) > 0),
own AS (SELECT release_id, count(DISTINCT user_id) AS owners
        FROM (SELECT user_id, unnest(collection) AS release_id FROM users_scored) GROUP BY release_id),
s AS ({recomputed}
UNION ALL SELECT 'stored', user_id, recommended_release FROM t
UNION ALL SELECT 'popular', t.user_id, arg_min(own.release_id, (-own.owners, own.release_id))
          FROM t JOIN own ON NOT list_contains(t.had, own.release_id) GROUP BY t.user_id),
c AS (SELECT strategy, count(*) AS suggested, count(*) FILTER (WHERE list_contains(later, rel)) AS hits
      FROM s JOIN t USING (user_id) WHERE rel IS NOT NULL AND NOT list_contains(had, rel) GROUP BY strategy)
SELECT n.strategy, coalesce(suggested, 0)::BIGINT AS suggested, coalesce(hits, 0)::BIGINT AS hits,
       CASE WHEN suggested > 0 THEN hits / suggested END AS hit_rate
FROM (SELECT unnest(['genre_rank', 'next_rank', 'nearest', 'stored', 'popular']) AS strategy) n LEFT JOIN c USING (strategy)"""


# SQL stating the result (DuckDB dialect, tables as views).
STRATEGY_BACKTEST_SQL = _backtest_sql()
