"""A manifest that proves which documents a dataset holds.

Every document is a leaf digest. Runs of up to 16 digests are hashed into one, level by level, first
within each source and then over the sources, until one root remains. The nodes are kept as records
from a digest to its children. To prove a document, its request descends from the root: its rank, read
digit by digit in base 16, names the child to follow, and the children not followed are collected. In
reverse they are the proof: hashed around the document's leaf they give the root again, unless the
document was changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedigger.llm.keys import broadcast_if_counted_small, stored
from cratedigger.operators.numbering import numbered

FANOUT = 16
# The tree over the sources; the sources' own trees are numbered from 0.
TOP = -1
DOCUMENT_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its UTF-8 length, ``:`` and itself, or ``-`` if missing."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parent(position: Column) -> Column:
    return F.floor(position / FANOUT).cast("long")


def _depth(leaves: int) -> int:
    """Levels of hashing that leave one node of ``leaves``."""
    depth = 0
    while leaves > 1:
        leaves, depth = -(-leaves // FANOUT), depth + 1
    return depth


def _hash_up(nodes: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Hash ``nodes`` (tree, leaves, position, digest) up to one node a tree: these, and all records."""
    records, done = [], []
    levels = _depth(nodes.agg(F.max("leaves")).first()[0] or 0)
    for level in range(levels):
        remaining = F.ceil(F.col("leaves") / F.lit(FANOUT ** level))
        done.append(nodes.where(remaining <= 1))
        runs = (nodes.where(remaining > 1).groupBy("tree", "leaves", _parent(F.col("position")).alias("position"))
                .agg(F.sort_array(F.collect_list(F.struct("position", "digest")))["digest"].alias("children"))
                .withColumn("digest", F.sha2(F.array_join("children", ""), 256)))
        runs = stored(runs, f"{name}-{level}")
        records.append(runs.select("digest", "children"))
        nodes = runs.select("tree", "leaves", "position", "digest")
    empty = nodes.sparkSession.createDataFrame([], "digest string, children array<string>")
    return reduce(DataFrame.unionByName, done, nodes), reduce(DataFrame.unionByName, records, empty)


def document_digests(docs: DataFrame, fields: list[str] = DOCUMENT_FIELDS, keep: list[str] = ()) -> DataFrame:
    """``doc_id``, ``source``, the columns to ``keep`` and ``leaf``, the digest of all ``fields``."""
    return docs.select("doc_id", "source", *keep, leaf_digest(*[F.col(field) for field in fields]).alias("leaf"))


def build_manifest(rows: DataFrame, source: str = "source", order: str = "doc_id", leaf: str = "leaf") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The hashed tree over ``rows``, one for each document, as three tables.

    - leaves: each ``row`` as a struct, its ``leaf`` digest, ``tree`` (its source's number), ``position``
      there and ``leaves``, the documents of that source;
    - trees: ``tree``, ``leaves``, the source's ``subroot`` and the dataset's ``root``;
    - records: ``digest`` and its ``children`` for every hashed run, each once.

    Leaves ascend by ``order`` within a source, ties by digest, and sources by their UTF-8 bytes, missing
    values first in both. Repeated rows are leaves of their own. An empty table gives three empty ones.
    Rows are numbered by ranges, so a source that holds most documents is spread over tasks.
    """
    given = stored(rows.select(F.struct("*").alias("row"), F.col(leaf).alias("leaf"), F.col(source).alias("source"),
                               F.col(order).alias("order")), "digests")
    ranked = numbered(given, [F.col("source"), F.col("order"), F.col("leaf")], "nth")
    sources = ranked.groupBy("source").agg(F.min("nth").alias("first"), F.count(F.lit(1)).alias("leaves"))
    sources = stored(numbered(sources, [F.col("source")], "tree").withColumnRenamed("source", "name"), "sources")
    count, longest = sources.agg(F.count(F.lit(1)), F.coalesce(F.max(F.octet_length("name")), F.lit(0))).first()
    leaves = stored(ranked.join(broadcast_if_counted_small(sources, count, 64 + longest), F.col("source").eqNullSafe(F.col("name")))
                    .select("row", "leaf", "tree", (F.col("nth") - F.col("first")).alias("position"), "leaves"), "leaves")
    subroots, records = _hash_up(leaves.select("tree", "leaves", "position", F.col("leaf").alias("digest")), "source-runs")
    top = subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(count).cast("long").alias("leaves"),
                          F.col("tree").alias("position"), "digest")
    root, above = _hash_up(top, "top-runs")
    found = root.select("digest").first()
    trees = subroots.select("tree", "leaves", F.col("digest").alias("subroot"), F.lit(found and found[0]).cast("string").alias("root"))
    return leaves, stored(trees, "trees"), stored(records.unionByName(above).dropDuplicates(["digest"]), "records")


def _descend(paths: DataFrame, wanted: DataFrame, records: DataFrame) -> DataFrame:
    """One level down: from nodes reached (tree, position, digest, path) to their ``wanted`` children.

    The path gains the children left and right of the one followed.
    """
    opened = paths.join(records, "digest").select(F.col("tree").alias("_tree"), F.col("position").alias("_parent"), "path", "children")
    digit = (F.col("position") % FANOUT).cast("int")
    beside = F.struct(F.array_join(F.slice("children", 1, digit), "").alias("left"),
                      F.array_join(F.slice("children", digit + 2, FANOUT), "").alias("right"))
    return (wanted.join(opened, (F.col("tree") == F.col("_tree")) & (_parent(F.col("position")) == F.col("_parent")))
            .select(*wanted.columns, F.get("children", digit).alias("digest"), F.concat("path", F.array(beside)).alias("path")))


def prove(requests: DataFrame, trees: DataFrame, records: DataFrame) -> DataFrame:
    """``requests`` (rows of the leaves table) with ``digest``, the leaf reached, and their ``proof``.

    ``proof`` lists, from the leaf to the root, the digests ``left`` and ``right`` of the path, joined.
    Requests that share a node descend together and part where their digits differ, so a level costs a
    join of at most one row per node. Only the last step makes a row per document.
    """
    def below(nodes: DataFrame, level: int) -> DataFrame:
        return nodes.select("tree", F.floor(F.col("position") / FANOUT ** level).cast("long").alias("position")).distinct()

    spark = requests.sparkSession
    asked = stored(requests.select("tree", "leaves", _parent(F.col("position")).alias("position")).distinct(), "asked")
    facts = trees.agg(F.count(F.lit(1)), F.max("leaves"), F.first("root")).first()
    start = "tree long, position long, digest string, path array<struct<left: string, right: string>>"
    paths = spark.createDataFrame([(TOP, 0, facts[2], [])] if facts[0] else [], start)
    entered = asked.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("position")).distinct()
    for level in reversed(range(_depth(facts[0]))):
        paths = stored(_descend(paths, below(entered, level), records), "paths-to-sources")
    # A source's own tree is entered at its subroot, each at the level that its size gives it.
    entries = paths.select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "digest", "path")
    entries = stored(entries.join(trees.select("tree", "leaves"), "tree"), "paths-to-subroots")

    def at_height(height: int) -> DataFrame:
        least = FANOUT ** (height - 1) if height else 0
        return entries.where((F.col("leaves") > least) & (F.col("leaves") <= FANOUT ** height)).drop("leaves")

    height = _depth(facts[1] or 0)
    paths = at_height(height)
    for level in reversed(range(1, height)):
        reached = _descend(paths, below(asked.where(F.col("leaves") > FANOUT ** level), level - 1), records)
        paths = stored(reached.unionByName(at_height(level)), f"paths-{level}")
    proved = _descend(paths, requests.where("leaves > 1"), records) if height else None
    single = requests.where("leaves = 1").join(at_height(0).drop("position"), "tree").select(*requests.columns, "digest", "path")
    found = proved.unionByName(single) if proved is not None else single
    return found.withColumn("proof", F.reverse("path")).drop("path")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and a proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, beside: F.sha2(F.concat(beside.left, digest, beside.right), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf to the root, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside.left, beside.right)), ""), 256)
