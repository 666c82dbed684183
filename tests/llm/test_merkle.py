"""The Merkle manifest against a plain tree, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from matchboard.llm import merkle


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and every leaf's siblings before and after it on each level."""
    places, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            start = at - at % 3
            proofs[leaf].append(("".join(nodes[start:at]), "".join(nodes[at + 1 : start + 3])))
        nodes, places = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [at // 3 for at in places]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> dict:
    sources = sorted({source for source, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = {s: tree([digest(str(i)) for t, i in sorted(rows, key=lambda r: r[1]) if t == s]) for s in sources}
    root, above = tree([parts[s][0] for s in sources])
    found = {}
    for source, upper in zip(sources, above):
        ids = sorted(i for s, i in rows if s == source)
        found |= {i: (source, parts[source][0], root, proof + upper) for i, proof in zip(ids, parts[source][1])}
    return found


def manifest(spark, rows: list[tuple], height: int):
    leaves = spark.createDataFrame(rows, "source string, doc_id long").withColumn("leaf", F.sha2(F.col("doc_id").cast("string"), 256))
    return merkle.manifest(leaves.repartition(3), height)


@pytest.mark.parametrize("height, sizes", [(1, [1, 2, 3, 4, 31, 9, 10]), (2, [100, 1]), (1, [28])])
def test_every_proof_is_that_of_a_plain_tree(spark, height, sizes):
    names = [None, "", "a", "B", "é", "zz", "Ω"]
    rows = [(names[s], 1000 * s + i) for s, size in enumerate(sizes) for i in range(size)]
    found = manifest(spark, rows, height).withColumn("folded", merkle.folded("leaf", "proof")).collect()
    assert {r.doc_id: (r.source, r.subroot, r.root, [tuple(level) for level in r.proof]) for r in found} == expected(rows)
    assert all(r.folded == r.root for r in found)


def test_a_changed_document_leads_to_another_root(spark):
    wrong = merkle.folded(F.sha2(F.lit("changed"), 256), "proof") == F.col("root")
    assert manifest(spark, [("a", i) for i in range(11)], 1).where(wrong).count() == 0


def test_odd_rows(spark):
    # Made-up rows: a null id, repeated rows, and extra columns with the names of results.
    leaves = spark.createDataFrame([("a", None), ("a", 5), ("a", 5), (None, 1)], "source string, doc_id long")
    leaves = leaves.select("*", merkle.leaf("doc_id", "source").alias("leaf"), F.lit(1).alias("group"), F.lit(2).alias("levels"), F.lit(3).alias("block"))
    got = merkle.manifest(leaves, 1)
    assert got.columns == [*leaves.columns, "subroot", "root", "proof"]
    assert sorted(got.select(merkle.folded("leaf", "proof") == F.col("root"), "group", "levels", "block").collect()) == [(True, 1, 2, 3)] * 4
    assert got.where("doc_id is null").first().leaf == digest("-", "1:a")
    assert merkle.manifest(leaves.limit(0), 1).collect() == []


def test_a_leaf_tells_null_from_text(spark):
    row = spark.range(1).select(merkle.leaf(F.lit(None), F.lit("é:"), F.lit(-3)), merkle.leaf(F.lit("-"))).first()
    assert tuple(row) == (digest("-3:é:2:-3"), digest("1:-"))
