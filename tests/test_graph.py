"""Graph jobs against brute-force Python versions over the current lineage graph of the test tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from comparing import data_root
from tessera.operators import lineage as ln
from tessera.operators import reach
from tessera.plans import lineage as jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def graph(request, spark):
    n, e = jobs.graph(spark, data_root(request.param))
    names = [r.name for r in n.select("name").collect()]
    pairs = sorted({(r.source, r.target) for r in e.select("source", "target").collect()})
    return n, e, names, pairs


def brute_components(names, pairs):
    parent = {x: x for x in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in names:
        groups[find(x)].append(x)
    return {x: min(g) for g in groups.values() for x in g}


def brute_reach(pairs, start):
    nxt = defaultdict(set)
    for a, b in pairs:
        nxt[a].add(b)
    dist, frontier, hop = {}, {start}, 0
    while frontier:
        hop += 1
        frontier = {b for a in frontier for b in nxt[a] if b not in dist and b != start}
        for b in frontier:
            dist[b] = hop
    return dist


def brute_cycles(pairs):
    nxt = defaultdict(set)
    for a, b in pairs:
        nxt[a].add(b)
    found = set()

    def walk(start, node, path):
        for b in nxt[node]:
            if b == start:
                found.add(tuple(path))
            elif b > start and b not in path:
                walk(start, b, path + [b])

    for s in sorted(nxt):
        walk(s, s, [s])
    return found


def test_components_match_union_find(spark, graph):
    n, e, names, pairs = graph
    got = {r.node: r.component for r in ln.connected_components(n, e).collect()}
    assert got == brute_components(names, pairs)


def test_downstream_matches_breadth_first_search(spark, graph):
    n, e, names, pairs = graph
    starts = spark.createDataFrame([(x,) for x in names], "start string")
    got = defaultdict(dict)
    for r in ln.downstream(e, n, starts).collect():
        got[r.start][r.node] = r.hops
    for x in names:
        assert got.get(x, {}) == brute_reach(pairs, x), x


def test_cycles_match_depth_first_enumeration(spark, graph):
    _, e, _, pairs = graph
    got = {tuple(r.nodes) for r in ln.find_cycles(e).collect()}
    assert got == brute_cycles(pairs)


def test_cycles_on_a_made_up_graph(spark):
    # Two cycles sharing a node, a self-loop and a dangling chain.
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "c"), ("e", "e"), ("f", "g")]
    e = spark.createDataFrame(pairs, "source string, target string")
    got = {tuple(r.nodes) for r in ln.find_cycles(e).collect()}
    assert got == {("a", "b", "c"), ("c", "d"), ("e",)}


def test_impact_matches_reach_and_direct_readers(spark, graph):
    n, e, names, pairs = graph
    starts = spark.createDataFrame([(x,) for x in names], "start string")
    readers = spark.createDataFrame([("t1", [names[0]]), ("t2", [names[0], names[-1]]), ("t3", [])],
                                    "name string, input_tables array<string>")
    got = {r.start: r for r in ln.impact_analysis(e, n, readers, starts).collect()}
    assert set(got) == set(names)
    for x in names:
        affected = sorted(brute_reach(pairs, x))
        assert list(got[x].affected) == affected
        direct = sorted(t for t, ins in (("t1", [names[0]]), ("t2", [names[0], names[-1]])) if x in ins)
        assert list(got[x].affected_transformations) == direct
        level = "high" if len(affected) > 5 else "medium" if len(affected) > 2 else "low"
        assert got[x].impact_level == level


def test_reach_counts_match_a_search(graph):
    n, e, names, pairs = graph
    back = [(b, a) for a, b in pairs]
    want = {x: (len(brute_reach(back, x)), len(brute_reach(pairs, x))) for x in names}
    assert {r.node: (r.upstream, r.downstream) for r in reach.lineage_reach(n, e).collect()} == want


def test_reach_is_estimated_beyond_the_kept_hashes(spark):
    # A chain of three nodes before a loop of two, from which 30000 others hang; made up for this test.
    edges = spark.range(30000).selectExpr("if(id % 2 = 0, 'x', 'y') as source", "concat('leaf ', id) as target").unionByName(
        spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "x"), ("x", "y"), ("y", "x"), ("c", "c")], "source string, target string"))
    nodes = edges.selectExpr("explode(array(source, target)) as name").distinct().unionByName(spark.createDataFrame([("alone",)], "name string"))
    found = {r.node: (r.upstream, r.downstream) for r in reach.lineage_reach(nodes, edges).filter("node not like 'leaf %' or node in ('leaf 0', 'leaf 1')").collect()}
    assert {k: v[0] for k, v in found.items()} == {"alone": 0, "a": 0, "b": 1, "c": 2, "x": 4, "y": 4, "leaf 0": 5, "leaf 1": 5}
    assert found["alone"][1] == found["leaf 0"][1] == 0
    assert all(abs(found[k][1] / 30001 - 1) < 0.15 for k in "abcxy")


@pytest.mark.parametrize("module, search", [
    (reach, lambda e, n: reach.count_reachable(e, n)),
    (ln, lambda e, n: ln.reachable(e, n.selectExpr("name as start"))),
])
def test_no_round_of_a_search_sends_the_graph_through_the_driver(spark, monkeypatch, module, search):
    plans = []

    def recorded(df, cut=module.cut_lineage):
        out = cut(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(module, "cut_lineage", recorded)
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d")], "source string, target string")
    found = search(edges, spark.createDataFrame([(x,) for x in "abcd"], "name string"))
    assert found.count() > 0 and any("SortMergeJoin" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)
