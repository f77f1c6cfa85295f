"""The Merkle manifest against a tree built node by node.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tillgate.llm import manifest


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels(leaves: list[str]) -> list[list[str]]:
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([sha(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def siblings(tree: list[list[str]], place: int) -> list[str]:
    out = []
    for level in tree[:-1]:
        out += level[place ^ 1 : (place ^ 1) + 1]
        place //= 2
    return out


@pytest.mark.parametrize("sizes", [{}, {None: 1}, {"a": 1, "b": 2}, {None: 5, "a": 1, "z": 130, "é": 37}, {"a": 1, "b": 1025, "c": 3}])
def test_proofs_equal_a_tree_built_node_by_node(spark, sizes):
    rows = [(i, g, sha(str(g), str(i)), "x") for g, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows[::-1], "doc_id long, lang string, leaf string, place string").repartition(4)
    claimed = F.when(F.col("doc_id") % 3 == 1, F.lit(sha("forged"))).otherwise(F.col("leaf"))
    proven = manifest.prove(leaves.withColumnRenamed("place", "note").withColumn("claimed", claimed), "lang", ["doc_id"])
    got = {(r["lang"], r["doc_id"]): r for r in manifest.check_proofs(proven, "claimed").collect()}
    assert len(got) == len(rows)
    trees = {g: levels([sha(str(g), str(i)) for i in range(n)]) for g, n in sizes.items()}
    top = levels([tree[-1][0] for tree in trees.values()]) if trees else []
    for number, (g, tree) in enumerate(trees.items()):
        for i in range(sizes[g]):
            r = got[g, i]
            assert (r["subroot"], r["root"]) == (tree[-1][0], top[-1][0])
            assert r["proof_sha256"] == sha(*siblings(tree, i), *siblings(top, number))
            assert r["verified"] == (i % 3 != 1) == (r["folded_root"] == r["root"])


def test_row_digest_tells_null_from_empty_and_counts_bytes(spark):
    rows = spark.createDataFrame([(1, None, "é"), (None, "", "-")], "a long, b string, c string")
    got = [r[0] for r in rows.select(manifest.row_digest([F.col("a"), F.col("b"), F.col("c")])).collect()]
    assert got == [sha("1:1", "-", "2:é"), sha("-", "0:", "1:-")]


def test_repeated_rows_are_leaves_each(spark):
    leaves = spark.createDataFrame([(None, "a", sha("x"))] * 3, "doc_id long, lang string, leaf string")
    rows = manifest.check_proofs(manifest.prove(leaves, "lang", ["doc_id"]), "leaf").collect()
    assert len(rows) == 3 and all(r["verified"] for r in rows)
    assert {r["root"] for r in rows} == {levels([sha("x")] * 3)[-1][0]}
