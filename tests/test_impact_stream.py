"""Impact levels kept by the stream against a search from every node."""

from __future__ import annotations

import random

import pytest

from tessera.streaming.impact import ImpactTables


def plain_levels(nodes: set[str], edges: set[tuple[str, str]]) -> dict[str, str]:
    levels = {}
    for start in nodes:
        seen, turn = {start}, [start]
        while turn:
            turn = [t for s, t in edges if s in turn and t in nodes and t not in seen]
            seen |= set(turn)
        levels[start] = "high" if len(seen) > 6 else "medium" if len(seen) > 3 else "low"
    return levels


@pytest.mark.parametrize("seed", [1, 2])
def test_levels_follow_writes_in_any_order(spark, tmp_path, seed):
    rng = random.Random(seed)
    names = [f"n{i}" for i in range(40)]
    edges = {(rng.choice(names), rng.choice(names)) for _ in range(38)} | {("n1", "n2"), ("n2", "n1"), ("n3", "n3"), ("n4", "no node")}
    writes = [(n, None) for n in names] + [*edges] + [*edges][:5] + [("n1", None)]
    rng.shuffle(writes)
    for epoch in range(3):
        tables = ImpactTables(spark, str(tmp_path))  # as after a restart
        tables.update(spark.createDataFrame(writes[epoch::3], "source string, target string"), epoch)
        known = [w for e in range(epoch + 1) for w in writes[e::3]]
        nodes, pairs = {s for s, t in known if t is None}, {(s, t) for s, t in known if t is not None and s in names}
        assert {r.node: r.impact_level for r in tables.levels().collect()} == plain_levels(nodes, {(s, t) for s, t in pairs if s in nodes})
    tables.update(spark.createDataFrame(writes[2::3], "source string, target string"), 2)  # a repeated batch changes nothing
    assert {r.node: r.impact_level for r in tables.levels().collect()} == plain_levels(nodes, pairs)
