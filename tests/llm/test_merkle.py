"""The manifest against a plain recursive computation of tree and proofs."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cratedigger.llm.merkle import build_manifest, document_digests, fold, proof_digest, prove


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list) -> tuple[str, list]:
    """Root of ``nodes`` and, for each, its siblings on the way there."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for leaf, place in enumerate(at):
            run = runs[place // 16]
            proofs[leaf] += run[:place % 16] + run[place % 16 + 1:]
        nodes, at = [digest(*run) for run in runs], [place // 16 for place in at]
    return nodes[0], proofs


def expected(rows: list) -> list:
    """(doc_id, leaf, subroot, root, digest of the proof) of each row."""
    def leaf(row):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted(((r[0] is not None, r[0] or 0, leaf(r), r[0]) for r in rows if r[1] == source), key=lambda r: r[:3])
        trees.append((own, *climb([r[2] for r in own])))
    root, above = climb([subroot for _, subroot, _ in trees])
    return [(doc, own_leaf, subroot, root, digest(*proof, *top))
            for (own, subroot, proofs), top in zip(trees, above) for (_, _, own_leaf, doc), proof in zip(own, proofs)]


def ordered(rows: list) -> list:
    return sorted(rows, key=str)


@pytest.mark.parametrize("sizes", [{"a": 300, None: 17, "é": 16, "Z": 1, "": 2}, {"a": 1}, {"a": 5}, {f"s{i}": 1 + i % 3 for i in range(20)}, {}])
def test_proofs_of_all_documents(spark, sizes):
    rows, number = [], 0
    for source, size in sizes.items():
        for i in range(size):
            number += 7
            rows.append((number % 1009, source, None if i % 5 == 0 else "en", i if i % 3 else None, None if i % 11 == 3 else f"Text é {i}"))
    if len(rows) > 100:
        rows += [rows[3], rows[3], (None, "a", None, None, None), (None, "a", None, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumn("tree", F.lit("clash")).withColumn("position", F.lit("clash"))
    leaves, trees, records = build_manifest(document_digests(docs.repartition(5), keep=["tree"]))
    proved = prove(leaves, trees, records).withColumn("folded", fold(F.col("leaf"), F.col("proof"))).join(trees.drop("leaves"), "tree")
    got = proved.select("row.doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")), "folded", "digest",
                        fold(F.sha2(F.lit("x"), 256), F.col("proof")).alias("other")).collect()
    assert all(r.folded == r.root != r.other and r.digest == r.leaf for r in got)
    assert ordered(tuple(r)[:5] for r in got) == ordered(expected(rows) if rows else [])
    some = leaves.where("leaf < '4'")
    assert prove(some, trees, records).count() == some.count()
