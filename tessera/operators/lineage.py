"""Lineage graph as tables: current nodes, edges and transformations, traversals and graph measures.

The write logs are reduced to current state with partial aggregates (``max_by`` on the sequence).
Traversals are frontier loops of joins: each step joins the newest frontier to the edges, removes pairs
already visited with an anti join, and checkpoints to the shared folder so plans and lineage stay short
however deep the graph is. Hub nodes referenced by many edges skew the edge side of those joins, which
adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import none_text
from tessera.operators.loops import find_loops
from tessera.session import cut_lineage

NODE_COLUMNS = ["name", "node_type", "schema_name", "table_name", "description", "owner", "tags", "columns",
                "created_at", "updated_at"]
EDGE_COLUMNS = ["source", "target", "relationship_type", "transformation_logic", "created_at"]


def _latest(df: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_r")).select(*keys, "_r.*")


def upsert_nodes(nodes_log: DataFrame) -> DataFrame:
    """Current nodes: the write with the greatest seq per name; NULL tags become an empty list."""
    cur = _latest(nodes_log, ["name"])
    return cur.withColumn("tags", F.coalesce("tags", F.array().cast("array<string>"))).select(*NODE_COLUMNS)


def current_node_types(nodes_log: DataFrame) -> DataFrame:
    """Name and type of every current node (the same winners as ``upsert_nodes``, two columns only)."""
    return _latest(nodes_log.select("seq", "name", "node_type"), ["name"]).select("name", "node_type")


def known_endpoints(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    names = nodes.select(F.col("name").alias("_n"))
    return (edges.join(names, F.col("source") == F.col("_n"), "left_semi")
            .join(names, F.col("target") == F.col("_n"), "left_semi"))


def rejected_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return edges.join(known_endpoints(edges, nodes).select("seq"), "seq", "left_anti")


def upsert_edges(edges_log: DataFrame, nodes: DataFrame) -> DataFrame:
    """Current edges: last write per (source, target) among writes whose endpoints are both nodes."""
    return _latest(known_endpoints(edges_log, nodes), ["source", "target"]).select(*EDGE_COLUMNS)


def current_transformations(transforms_log: DataFrame) -> DataFrame:
    return _latest(transforms_log, ["name"])


def transformation_edges(transforms_log: DataFrame, nodes: DataFrame) -> DataFrame:
    """Input-to-output edges of current transformations; per pair the transformation with greatest seq."""
    cur = current_transformations(transforms_log)
    pairs = (cur.select("name", "seq", F.explode_outer("input_tables").alias("source"), "output_tables")
             .select("name", "seq", "source", F.explode("output_tables").alias("target"))
             .filter(F.col("source").isNotNull() & F.col("target").isNotNull()))
    best = pairs.groupBy("source", "target").agg(F.max_by("name", "seq").alias("transformation"))
    return known_endpoints(best, nodes).select("source", "target", F.lit("transforms").alias("relationship_type"),
                                               "transformation")


# ---- traversal ----------------------------------------------------------------------------------------

def reachable(edges: DataFrame, starts: DataFrame, max_hops: int | None = None) -> DataFrame:
    """(start, node, hops) for every node reachable from a start by directed ``edges(source, target)``.

    Breadth-first: hops is the shortest path length. The start itself is not reported, even on a cycle.
    """
    e = cut_lineage(edges.select("source", "target").distinct())
    frontier = cut_lineage(starts.select("start", F.col("start").alias("node"), F.lit(0).alias("hops")).distinct())
    # Visited pairs are kept as the checkpointed frontiers of past hops and merged into one checkpoint
    # every few hops, so each hop writes only its own frontier.
    visited = [frontier]
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        seen = _union(visited).select("start", "node")
        # Merge joins: a broadcast would send the edges or the visited pairs through the driver again at every hop.
        step = (frontier.join(e.hint("merge"), frontier["node"] == e["source"])
                .select("start", F.col("target").alias("node"), F.lit(hop).alias("hops")).distinct()
                .join(seen.hint("merge"), ["start", "node"], "left_anti"))
        step = cut_lineage(step)
        if step.isEmpty():
            break
        visited.append(step)
        if len(visited) >= VISITED_MERGE:
            visited = [cut_lineage(_union(visited))]
        frontier = step
    return _union(visited).filter(F.col("hops") > 0)


VISITED_MERGE = 8


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reversed_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("target").alias("source"), F.col("source").alias("target"))


def _starts(starts: DataFrame, nodes: DataFrame) -> DataFrame:
    return starts.select(F.col(starts.columns[0]).alias("start")).distinct().join(
        nodes.select(F.col("name").alias("start")), "start", "left_semi")


def upstream(edges: DataFrame, nodes: DataFrame, starts: DataFrame) -> DataFrame:
    return reachable(reversed_edges(edges), _starts(starts, nodes)).select("start", "node", "hops")


def downstream(edges: DataFrame, nodes: DataFrame, starts: DataFrame) -> DataFrame:
    return reachable(edges, _starts(starts, nodes)).select("start", "node", "hops")


def full_lineage(edges: DataFrame, nodes: DataFrame, starts: DataFrame) -> DataFrame:
    s = _starts(starts, nodes)
    up = reachable(reversed_edges(edges), s)
    down = reachable(edges, s)
    e = edges.select("source", "target")
    up_set = up.select("start", "node").unionByName(s.select("start", F.col("start").alias("node")))
    down_set = down.select("start", "node").unionByName(s.select("start", F.col("start").alias("node")))
    up_edges = up_set.join(e, up_set["node"] == e["target"]).groupBy("start").agg(
        F.count(F.lit(1)).alias("upstream_edges"))
    down_edges = down_set.join(e, down_set["node"] == e["source"]).groupBy("start").agg(
        F.count(F.lit(1)).alias("downstream_edges"))
    counts = (s.join(up.groupBy("start").agg(F.count(F.lit(1)).alias("ancestors")), "start", "left")
              .join(down.groupBy("start").agg(F.count(F.lit(1)).alias("descendants")), "start", "left")
              .join(up_edges, "start", "left").join(down_edges, "start", "left")
              .fillna(0, ["ancestors", "descendants", "upstream_edges", "downstream_edges"]))
    return counts.select("start", "ancestors", "descendants",
                         (F.col("ancestors") + F.col("descendants") + 1).alias("total_nodes"),
                         "upstream_edges", "downstream_edges")


#: A change to a node has a high or medium impact if more other nodes than this depend on it.
HIGH_IMPACT, MEDIUM_IMPACT = 5, 2


def impact_level(affected: Column) -> Column:
    return F.when(affected > HIGH_IMPACT, "high").when(affected > MEDIUM_IMPACT, "medium").otherwise("low")


def impact_analysis(edges: DataFrame, nodes: DataFrame, transforms: DataFrame, starts: DataFrame) -> DataFrame:
    s = _starts(starts, nodes)
    down = reachable(edges, s).groupBy("start").agg(F.array_sort(F.collect_list("node")).alias("affected"))
    readers = (transforms.select("name", F.explode("input_tables").alias("start")).distinct()
               .groupBy("start").agg(F.array_sort(F.collect_set("name")).alias("affected_transformations")))
    empty = F.array().cast("array<string>")
    out = s.join(down, "start", "left").join(readers, "start", "left").select(
        "start", F.coalesce("affected", empty).alias("affected"),
        F.coalesce("affected_transformations", empty).alias("affected_transformations"))
    return out.withColumn("impact_level", impact_level(F.size("affected")))


# ---- graph measures --------------------------------------------------------------------------------------

def degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    ends = edges.select(F.explode(F.array("source", "target")).alias("name"))
    deg = ends.groupBy("name").agg(F.count(F.lit(1)).alias("connections"))
    return nodes.select("name").join(deg, "name", "left").fillna(0, ["connections"])


def top_connected(nodes: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    from pyspark.sql.window import Window
    top = degrees(nodes, edges).orderBy(F.col("connections").desc(), F.col("name").asc()).limit(k)
    w = Window.orderBy(F.col("connections").desc(), F.col("name").asc())
    return top.select(F.row_number().over(w).alias("rank"), F.col("name").alias("node"),
                      F.col("connections").cast("bigint"))


def orphan_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    ends = edges.select(F.explode(F.array("source", "target")).alias("name"))
    return nodes.select("name").join(ends, "name", "left_anti").select(F.col("name").alias("node"))


def graph_summary(nodes: DataFrame, edges: DataFrame, transforms: DataFrame) -> DataFrame:
    n = nodes.agg(F.count(F.lit(1)).alias("n"))
    m = edges.agg(F.count(F.lit(1)).alias("m"))
    t = transforms.agg(F.count(F.lit(1)).alias("t"))
    head =(n.withColumn("_k", F.lit(1)).join(m.withColumn("_k", F.lit(1)), "_k")
            .join(t.withColumn("_k", F.lit(1)), "_k"))
    density = F.when(F.col("n") > 1, F.col("m") / (F.col("n") * (F.col("n") - 1))).otherwise(F.lit(0.0))
    base = head.selectExpr("stack(3, 'total_nodes', cast(n as double), 'total_edges', cast(m as double), "
                           "'total_transformations', cast(t as double)) as (measure, value)")
    dens = head.select(F.lit("density").alias("measure"), density.cast("double").alias("value"))
    by_node = nodes.groupBy(F.concat(F.lit("nodes_type:"), none_text("node_type")).alias("measure")).agg(
        F.count(F.lit(1)).cast("double").alias("value"))
    by_tr = transforms.groupBy(F.concat(F.lit("transformations_type:"), none_text("transformation_type"))
                               .alias("measure")).agg(F.count(F.lit(1)).cast("double").alias("value"))
    return base.unionByName(dens).unionByName(by_node).unionByName(by_tr)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Weakly connected components; each node is labelled with the smallest node name in its component.

    Min-label propagation with pointer jumping (a label takes its own label's label each round), which
    shortens long chains geometrically; every round is checkpointed.
    """
    und = (edges.select(F.col("source").alias("a"), F.col("target").alias("b"))
           .unionByName(edges.select(F.col("target").alias("a"), F.col("source").alias("b")))
           .filter(F.col("a") != F.col("b")).distinct())
    und = cut_lineage(und)
    labels = cut_lineage(nodes.select(F.col("name").alias("node"), F.col("name").alias("label")))
    while True:
        offered = und.join(labels, und["a"] == labels["node"]).select(F.col("b").alias("node"), "label")
        proposed = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        # Few distinct labels stand for a large component, so their own labels are looked up once and broadcast at run time.
        jumps = proposed.select("label").distinct().join(
            proposed.select(F.col("node").alias("label"), F.col("label").alias("next")), "label")
        hop = proposed.join(jumps, "label", "left").select("node", F.least("label", F.coalesce("next", "label")).alias("label"))
        hop = cut_lineage(hop)
        changed = hop.join(labels.withColumnRenamed("label", "_old"), "node").filter(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = hop
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


def find_cycles(edges: DataFrame, max_len: int | None = None) -> DataFrame:
    """Every elementary directed cycle, rotated to start at its smallest node name; self-loops included.

    Paths grow from each cycle's smallest node and only through larger names, so each cycle is found
    exactly once; a path closes when an edge leads back to its start. Edges between different loops are left out, so a
    path never leaves the nodes from which it can come back.
    """
    spark = edges.sparkSession
    loops = (edges.filter(F.col("source") == F.col("target")).select("source").distinct()
             .select(F.array("source").alias("nodes"), F.lit(1).alias("length")))
    found = [loops] if max_len is None or max_len >= 1 else []
    loops = cut_lineage(find_loops(edges))
    ends = [loops.select(F.col("node").alias(end), "loop") for end in ("source", "target")]
    core = cut_lineage(edges.select("source", "target").filter("source != target").distinct()
                       .join(ends[0], "source").join(ends[1], ["target", "loop"]).select("source", "target"))
    paths = cut_lineage(core.filter(F.col("target") > F.col("source")).select(
        F.col("source").alias("start"), F.col("target").alias("last"), F.array("source", "target").alias("nodes")))
    length = 2
    while not paths.isEmpty() and (max_len is None or length <= max_len):
        ext = paths.join(core, paths["last"] == core["source"])
        closed = ext.filter(F.col("target") == F.col("start")).select("nodes", F.lit(length).alias("length"))
        found.append(cut_lineage(closed))
        length += 1
        if max_len is not None and length > max_len:
            break
        paths = cut_lineage(ext.filter((F.col("target") > F.col("start")) & ~F.array_contains("nodes", F.col("target")))
                            .select("start", F.col("target").alias("last"),
                                    F.concat("nodes", F.array("target")).alias("nodes")))
    out = spark.createDataFrame([], "nodes array<string>, length int")
    for part in found:
        out = out.unionByName(part.select("nodes", F.col("length").cast("int")))
    return out


# ---- model scan ----------------------------------------------------------------------------------------

REF_PATTERN = r"""\{\{\s*ref\((['"])([^'"]*)\1\)\s*\}\}"""
SOURCE_PATTERN = r"""\{\{\s*source\((['"])([^'"]*)\1,\s*(['"])([^'"]*)\3\)\s*\}\}"""


def extract_dependencies(models: DataFrame) -> DataFrame:
    """Name, layer and sorted distinct one-argument ``ref`` targets and ``source.table`` pairs per file."""
    folder = F.regexp_extract("path", r"models/([^/]+)/", 1)
    refs = F.regexp_extract_all("text", F.lit(REF_PATTERN), 2)
    src = F.zip_with(F.regexp_extract_all("text", F.lit(SOURCE_PATTERN), 2),
                     F.regexp_extract_all("text", F.lit(SOURCE_PATTERN), 4),
                     lambda s, t: F.concat(s, F.lit("."), t))
    return models.select(
        F.regexp_extract("path", r"([^/]+)\.sql$", 1).alias("name"),
        F.when(folder.startswith("staging"), "staging").when(folder.startswith("marts"), "mart")
        .otherwise("intermediate").alias("layer"),
        "path", F.array_sort(F.array_distinct(F.concat(refs, src))).alias("dependencies"))


def scan_registrations(deps: DataFrame, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Transformations, nodes and edges implied by scanned models: each model and dependency is a node."""
    ts = F.lit(str(as_of)).cast("timestamp_ntz")
    transforms = deps.select(
        "name", F.concat(F.lit("Model "), F.col("name")).alias("description"),
        F.lit("dbt_model").alias("transformation_type"), F.col("path").alias("logic"),
        F.lit(None).cast("string").alias("owner"), F.col("dependencies").alias("input_tables"),
        F.array("name").alias("output_tables"), F.col("dependencies"), ts.alias("created_at"), ts.alias("updated_at"))
    edges = (deps.select(F.explode("dependencies").alias("source"), F.col("name").alias("target"))
             .distinct().withColumn("relationship_type", F.lit("transforms")))
    # A scanned model keeps its layer as node type even where another model also references it.
    model_nodes = deps.select("name", F.col("layer").alias("node_type"), F.lit(0).alias("_rank"))
    dep_nodes = deps.select(F.explode("dependencies").alias("name")).withColumn(
        "node_type", F.when(F.col("name").contains("."), "source").otherwise("model")).withColumn("_rank", F.lit(1))
    nodes = model_nodes.unionByName(dep_nodes).groupBy("name").agg(
        F.min_by("node_type", F.struct("_rank", "node_type")).alias("node_type"))
    return transforms, nodes, edges
