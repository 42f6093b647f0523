"""Exact top-k search by inner product over a pivot-distance index.

Every vector belongs to its nearest pivot and is filed by its distance from it. Vectors of one pivot,
in order of distance, are cut into cells: rings (annuli) around the pivot. A query first searches the
ring it lies in. Its k-th best score then bounds how far a better vector can be, and by the triangle
inequality only rings that reach into that range are searched; all others are skipped unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedigger.llm.keys import reshuffled, stored
from cratedigger.sources.tables import read_table

CELL_ROWS = 2048
# Tasks compare vectors in blocks of at most this many numbers.
BLOCK_NUMBERS = 1 << 21
# Queries and cells meet in groups of at most about this many numbers on either side.
GROUP_NUMBERS = 1 << 22
# Groups of cells at least, so that small inputs use several tasks too.
PARTS = 32
RESULT = "query_id long, rank int, vec_id long, score long"
CELL = "cell string, pivot int, near double, far double, longest double, ids binary, rows binary"


def quantized(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` per component, or null if the vector or a component is missing or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy()).astype(np.float64)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0))


def _reachable(queries: np.ndarray, floor: np.ndarray, pivot: np.ndarray, cell: pd.Series) -> np.ndarray:
    """Positions of the queries for which ``cell``, a ring around ``pivot``, may hold a vector scoring at least ``floor``.

    2 q.x = |q|^2 + |x|^2 - d(q, x)^2, and d(q, x) is at least the gap between d(q, pivot) and the ring.
    """
    to_pivot = _distances(queries, pivot[None])[:, 0]
    gap = np.maximum(0, np.maximum(cell["near"] - to_pivot, to_pivot - cell["far"]) - 1e-6 * (1 + to_pivot))
    bound = ((queries * queries).sum(1) + cell["longest"] ** 2 - gap ** 2) / 2
    return np.flatnonzero(bound * (1 + 1e-9) + 1e-3 >= floor)


def _compact(values: np.ndarray) -> np.ndarray:
    """The whole numbers ``values`` in single precision if inner products of such rows stay exact there."""
    return values.astype(np.float32) if (values * values).sum(1).max(initial=0) < 1 << 24 else values


class _Found:
    """The ``k`` best hits of every query so far, ties to the smaller id, and the score that a further one needs."""

    def __init__(self, floor: np.ndarray, k: int):
        self.floor, self.k, self.hits, self.waiting = floor.copy(), k, [], 0

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        self.hits.append((query, ids, score.astype(np.int64)))
        self.waiting += len(query)
        if self.waiting > BLOCK_NUMBERS // 4:
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self.hits:
            return tuple(np.zeros((3, 0), np.int64))
        query, ids, score = map(np.concatenate, zip(*self.hits))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.floor[query[last]] = np.maximum(self.floor[query[last]], score[last])
        self.hits, self.waiting = [(query[place < self.k], ids[place < self.k], score[place < self.k])], 0
        return self.hits[0]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vector: str = "embedding", vec_id: str = "vec_id",
          scale: int = 256, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` best other rows for every row where ``is_query``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Scores are inner products of the quantized vectors; they are exact below 2^53. Ties go to the
    smaller id. Vectors that are missing, empty or hold a missing or non-finite component take no
    part, nor do rows without an id. Vectors are compared with those of the same length only. Rows that
    repeat an id are the same row. With fewer than ``k`` other rows all are returned.

    Of rows with equal vectors only the ``k + 1`` smallest ids can be in a result, so only those are
    indexed, and equal queries are searched once. Pivots are sampled; their number grows with the
    square root of the rows. The sizes and distances of the cells, about one row for 2,048 vectors,
    go through Spark's driver.
    """
    rows = stored(vectors.select(F.col(vec_id).cast("long").alias("id"), quantized(F.col(vector), scale).alias("v"),
                                 F.coalesce(is_query, F.lit(False)).alias("asks")).where("id is not null and v is not null"), "vectors")
    lengths = [r[0] for r in rows.select(F.size("v")).distinct().collect()]
    found = [_top_k(rows.where(F.size("v") == length), length, k, cell_rows) for length in lengths]
    return reduce(DataFrame.unionByName, found) if found else rows.sparkSession.createDataFrame([], RESULT)


def _top_k(rows: DataFrame, width: int, k: int, cell_rows: int) -> DataFrame:
    """``top_k`` of quantized vectors ``v`` that all have ``width`` components."""
    first = Window.partitionBy("v", "asks").orderBy("id")
    indexed = rows.distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    n_pivots = int(np.ceil(np.sqrt(max(1, rows.count()))))
    sample = rows.select("v").distinct().orderBy(F.xxhash64("v")).limit(n_pivots).toPandas()["v"]
    pivots = _matrix(sample)

    def to_pivot(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(1, BLOCK_NUMBERS // len(pivots))
        for batch in (whole.iloc[at:at + step] for whole in batches for at in range(0, len(whole), step)):
            if len(batch):
                d = _distances(_matrix(batch["v"]), pivots)
                yield batch.assign(pivot=d.argmin(1).astype(np.int32), distance=d.min(1))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None

        def cell(part: pd.DataFrame) -> dict:
            v, ids = _matrix(part["v"]), part["id"].to_numpy(np.int64)
            return {"cell": f"{part['pivot'].iloc[0]}/{ids[0]}/{part['distance'].iloc[0]}", "pivot": part["pivot"].iloc[0],
                    "near": part["distance"].min(), "far": part["distance"].max(),
                    "longest": np.sqrt((v * v).sum(1).max()), "ids": ids.tobytes(), "rows": _compact(v).tobytes()}

        for batch in batches:
            rest = batch if held is None else pd.concat([held, batch], ignore_index=True)
            done, held = [], None
            for pivot, ring in rest.groupby("pivot", sort=False):
                whole = len(ring) if pivot != rest["pivot"].iloc[-1] else len(ring) // cell_rows * cell_rows
                done += [cell(ring.iloc[a:min(a + cell_rows, whole)]) for a in range(0, whole, cell_rows)]
                held = ring.iloc[whole:]
            yield pd.DataFrame(done, columns=["cell", "pivot", "near", "far", "longest", "ids", "rows"])
        if held is not None and len(held):
            yield pd.DataFrame([cell(ring) for _, ring in held.groupby("pivot")])

    placed = (indexed.select("id", "v")
              .mapInPandas(to_pivot, "id long, v array<long>, pivot int, distance double"))
    cells = stored(placed.repartition("pivot").sortWithinPartitions("pivot", "distance", "id").mapInPandas(cut, CELL), "rings")
    rings = cells.select("cell", "pivot", "near", "far", "longest").toPandas()

    def nearest_ring(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Deal queries to the ring they lie in."""
        names, step = rings["cell"].to_numpy(), max(1, BLOCK_NUMBERS // max(1, len(rings)))
        for batch in (whole.iloc[at:at + step] for whole in batches for at in range(0, len(whole), step)):
            d = _distances(_matrix(batch["v"]), pivots)[:, rings["pivot"].to_numpy()]
            c = np.maximum(0, np.maximum(rings["near"].to_numpy() - d, d - rings["far"].to_numpy())) + d * 1e-3
            yield batch[["query", "v"]].assign(cell=names[c.argmin(1)])

    def search(queries: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        """The best hits of a group of queries in a group of cells; cells out of reach are skipped."""
        if queries.empty or some.empty:
            return pd.DataFrame({"query": [], "id": [], "score": []}, dtype=np.int64)
        wide, found = _matrix(queries["v"]), _Found(queries["floor"].to_numpy(), k + 1)
        q = _compact(wide)
        for _, cell in some.iterrows():
            ids = np.frombuffer(cell["ids"], np.int64)
            v = np.frombuffer(cell["rows"], np.float32 if len(cell["rows"]) == 4 * width * len(ids) else np.float64).reshape(-1, width)
            asking, step = _reachable(wide, found.floor, pivots[cell["pivot"]], cell), max(1, BLOCK_NUMBERS // len(ids))
            for at in (asking[s:s + step] for s in range(0, len(asking), step)):
                scores = q[at] @ v.T
                row, column = np.nonzero(scores >= found.floor[at][:, None])
                found.add(at[row], ids[column], scores[row, column])
        at, ids, score = found.best()
        return pd.DataFrame({"query": queries["query"].to_numpy()[at], "id": ids, "score": score})

    def meet(queries: DataFrame, some: DataFrame, *keys: str) -> DataFrame:
        return (queries.select(*keys, "query", "v", "floor").groupBy(*keys)
                .cogroup(some.select(*keys, "pivot", "near", "far", "longest", "ids", "rows").groupBy(*keys))
                .applyInPandas(search, "query long, id long, score long"))

    def part(column: str, parts: Column) -> Column:
        return F.pmod(F.xxhash64(column), parts).cast("int")

    def every(parts: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), (parts - 1).cast("int")))

    asking = rows.where("asks")
    distinct = stored(asking.groupBy("v").agg(F.min("id").alias("query")), "queries")
    at_home = stored(distinct.mapInPandas(nearest_ring, "query long, v array<long>, cell string"), "at_home")
    group = max(1, GROUP_NUMBERS // width)
    crowds = at_home.groupBy("cell").agg(F.ceil(F.count("*") / group).alias("parts"))
    own = (meet(at_home.join(crowds, "cell").select("*", part("query", F.col("parts")).alias("part"), F.lit(float("-inf")).alias("floor")),
                cells.join(crowds, "cell").select("*", every(F.col("parts")).alias("part")), "cell", "part")
           .groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least")))
    floor = F.when(F.col("n") > k, F.col("least").cast("double")).otherwise(float("-inf"))
    bounded = distinct.join(own, "query").select("query", "v", floor.alias("floor"))
    # Every group of queries meets every group of cells once. Their sizes are bounded, their number grows.
    sides = [F.lit(int(np.ceil(max(1, n) / group))) for n in (distinct.count(), max(rows.count(), group * min(len(rings), PARTS)))]
    hits = meet(bounded.select("*", part("query", sides[0]).alias("some"), every(sides[1]).alias("among")),
                cells.select("*", every(sides[0]).alias("some"), part("cell", sides[1]).alias("among")), "some", "among")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = (hits.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
            .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "id", "score"))).alias("found")))
    # Equal queries share a search; each leaves itself out and keeps the k best others.
    answers = (distinct.join(best, "query").select(reshuffled(F.xxhash64("v")).alias("key"), F.col("v").alias("same"), "found"))
    each = (asking.select("id", "v").distinct().withColumn("key", reshuffled(F.xxhash64("v")))
            .join(answers, "key").where(F.col("v") == F.col("same")))
    others = F.slice(F.filter("found", lambda f: f.id != F.col("id")), 1, k)
    return (each.select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "f"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("f.id").alias("vec_id"), F.col("f.score").alias("score")))


def embedding_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, over all embeddings, of every row whose id is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_k(vectors, F.col("vec_id") % 50 == 0)
