"""Merkle proofs against a tree built node by node."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and each node's siblings as one text."""
    paths, place = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(place):
            start = at - at % 3
            paths[leaf] += "".join(nodes[start:at] + nodes[at + 1 : start + 3])
        place = [at // 3 for at in place]
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    sizes = {None: 4, "": 1, "a": 100, "b": 2, "Z": 27, "é": 28, "ab": 9}
    keys = [None, *range(1000)]
    rows = [(keys[i], group, "clash") for group, size in sizes.items() for i in range(size)]
    found = merkle.prove(
        spark.createDataFrame(rows, "id bigint, source string, root string").repartition(5).withColumn("leaf", merkle.row_digest(F.col("id"), F.col("source"))), "leaf", "id", "source")
    got = {(r.id, r.source): r for r in found.withColumns({
        "sum": merkle.proof_digest(F.col("proof")), "folded": merkle.fold(F.col("leaf"), F.col("proof")), "forged": merkle.fold(F.lit("no leaf"), F.col("proof"))}).collect()}
    assert len(got) == len(rows)

    written = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    trees = {}
    for group in sorted(sizes, key=lambda g: (g is not None, (g or "").encode())):
        trees[group] = plain_tree([digest(written(keys[i]) + written(group)) for i in range(sizes[group])])
    root, above = plain_tree([subroot for subroot, _ in trees.values()])
    for (group, (subroot, paths)), upper in zip(trees.items(), above):
        for i, path in enumerate(paths):
            r = got[keys[i], group]
            assert (r.subroot, r.root, r.sum, r.folded) == (subroot, root, digest(path + upper), root), (group, i)
            assert r.forged != root


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "a", "leaf")], "id bigint, source string, leaf string")
    assert [(r.subroot, r.root, r.proof) for r in merkle.prove(one, "leaf", "id", "source").collect()] == [("leaf", "leaf", [])]
    assert merkle.prove(one.limit(0), "leaf", "id", "source").isEmpty()
