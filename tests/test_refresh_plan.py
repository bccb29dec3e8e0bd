"""Loops and rebuild stages against a plain search over small made-up graphs."""

from __future__ import annotations

import random

import pytest

from tessera.operators import loops
from tessera.operators.lineage import find_cycles


def plain_plan(names: list[str], edges: set[tuple[str, str]]) -> dict[str, tuple]:
    after = {n: {n} for n in names}
    for _ in names:
        for s, t in edges:
            after[s] |= after[t]
    loop = {}
    for n in names:
        own = {m for m in after[n] if n in after[m]}
        loop[n] = min(own) if len(own) > 1 or (n, n) in edges else None
    part = {n: loop[n] or n for n in names}
    stage = dict.fromkeys(part.values(), 0)
    for _ in names:
        for s, t in edges:
            if part[s] != part[t]:
                stage[part[t]] = max(stage[part[t]], stage[part[s]] + 1)
    return {n: (stage[part[n]], loop[n], any(loop[m] and n in after[m] for m in names)) for n in names}


@pytest.mark.parametrize(("seed", "n_edges"), [(1, 18), (2, 30)])
def test_plan_equals_a_plain_search(spark, seed, n_edges):
    rng = random.Random(seed)
    names = [f"t{i:02}" for i in range(22)]
    edges = {(rng.choice(names), rng.choice(names)) for _ in range(n_edges)}
    found = loops.refresh_plan(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([*edges], "source string, target string"))
    assert {r.node: (r.stage, r.loop, r.blocked) for r in found.collect()} == plain_plan(names, edges)


def test_two_loops_joined_by_an_edge(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("c", "d"), ("d", "c"), ("d", "e"), ("e", "e")], "source string, target string")
    assert {r.node: r.loop for r in loops.find_loops(edges).collect()} == {"a": "a", "b": "a", "c": "c", "d": "c", "e": "e"}
    assert sorted(r.nodes for r in find_cycles(edges).collect()) == [["a", "b"], ["c", "d"], ["e"]]


def test_no_edges(spark):
    nodes = spark.createDataFrame([("a",), ("b",)], "name string")
    none = spark.createDataFrame([], "source string, target string")
    assert sorted(map(tuple, loops.refresh_plan(nodes, none).collect())) == [("a", 0, None, False), ("b", 0, None, False)]
    assert loops.refresh_plan(nodes.limit(0), none).isEmpty()
