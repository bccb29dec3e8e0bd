"""Lineage jobs over the node, edge and transformation write logs and the model source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import lineage as ln
from tessera.operators import loops
from tessera.operators import reach
from tessera.session import warehouse_dir
from tessera.sources import files, store
from tessera.sources.schemas import LINEAGE_EDGES, LINEAGE_NODES, LINEAGE_TRANSFORMS
from tessera.sources.tables import read_source

# Time stamped on registrations made by the model scan.
SCAN_AS_OF = "2026-01-01 00:00:00"


def nodes(spark: SparkSession, root: str) -> DataFrame:
    return ln.upsert_nodes(read_source(spark, root, "lineage_nodes"))


def graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Current nodes (name and type only, so the scan skips descriptions and column lists) and edges."""
    n = ln.current_node_types(read_source(spark, root, "lineage_nodes"))
    return n, ln.upsert_edges(read_source(spark, root, "lineage_edges"), n)


def transforms(spark: SparkSession, root: str) -> DataFrame:
    return ln.current_transformations(read_source(spark, root, "lineage_transforms"))


def _starts(n: DataFrame, names: list[str] | None, node_type: str) -> DataFrame:
    """The named nodes, or all of a type when no names are given."""
    return n.filter(F.col("node_type") == node_type if names is None else F.col("name").isin(names)).select("name")


def upsert_nodes(spark: SparkSession, root: str) -> DataFrame:
    return nodes(spark, root)


def upsert_edges(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    n = nodes(spark, root)
    log = read_source(spark, root, "lineage_edges")
    store.append(ln.rejected_edges(log, n), warehouse or warehouse_dir(spark), "rejected_edges")
    return ln.upsert_edges(log, n)


def transformation_edges(spark: SparkSession, root: str) -> DataFrame:
    return ln.transformation_edges(read_source(spark, root, "lineage_transforms"), nodes(spark, root))


def upstream(spark: SparkSession, root: str, starts: list[str] | None = None) -> DataFrame:
    """Ancestors of the nodes in ``starts``, by default of every report node."""
    n, e = graph(spark, root)
    return ln.upstream(e, n, _starts(n, starts, "report"))


def downstream(spark: SparkSession, root: str, starts: list[str] | None = None) -> DataFrame:
    """Descendants of the nodes in ``starts``, by default of every source node."""
    n, e = graph(spark, root)
    return ln.downstream(e, n, _starts(n, starts, "source"))


def full_lineage(spark: SparkSession, root: str, starts: list[str] | None = None) -> DataFrame:
    """Both directions for the nodes in ``starts``, by default for every model node."""
    n, e = graph(spark, root)
    return ln.full_lineage(e, n, _starts(n, starts, "model"))


def impact_analysis(spark: SparkSession, root: str, starts: list[str] | None = None) -> DataFrame:
    """What a change to each node in ``starts`` affects, by default to each source node."""
    n, e = graph(spark, root)
    readers = ln.current_transformations(read_source(spark, root, "lineage_transforms")
                                         .select("seq", "name", "input_tables"))
    return ln.impact_analysis(e, n, readers, _starts(n, starts, "source"))


def graph_summary(spark: SparkSession, root: str) -> DataFrame:
    n, e = graph(spark, root)
    kinds = ln.current_transformations(read_source(spark, root, "lineage_transforms")
                                       .select("seq", "name", "transformation_type"))
    return ln.graph_summary(n, e, kinds)


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    return ln.connected_components(*graph(spark, root))


def top_connected(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ln.top_connected(*graph(spark, root), k=k)


def orphan_nodes(spark: SparkSession, root: str) -> DataFrame:
    return ln.orphan_nodes(*graph(spark, root))


def find_cycles(spark: SparkSession, root: str, max_len: int | None = None) -> DataFrame:
    return ln.find_cycles(graph(spark, root)[1], max_len)


def extract_dependencies(spark: SparkSession, root: str) -> DataFrame:
    return ln.extract_dependencies(read_source(spark, root, "model_files"))


def lineage_scan(spark: SparkSession, root: str, as_of: str = SCAN_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Register scanned models as transformations and nodes, add one edge per dependency, save the store."""
    out = warehouse or warehouse_dir(spark)
    deps = ln.extract_dependencies(read_source(spark, root, "model_files"))
    new_t, new_n, new_e = ln.scan_registrations(deps, as_of)
    ts = F.lit(str(as_of)).cast("timestamp_ntz")
    cur_nodes = nodes(spark, root)
    missing = new_n.join(cur_nodes.select("name"), "name", "left_anti").select(
        "name", "node_type", *[F.lit(None).cast("string").alias(c) for c in
                               ("schema_name", "table_name", "description", "owner")],
        F.array().cast("array<string>").alias("tags"), F.lit("[]").alias("columns"), ts.alias("created_at"),
        ts.alias("updated_at"))
    all_nodes = cur_nodes.unionByName(missing)
    edges_log = read_source(spark, root, "lineage_edges")
    # Every scanned edge is written after all landed writes; pairs are distinct, so one sequence suffices.
    top_seq = edges_log.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("_top"))
    scanned = (new_e.withColumn("_one", F.lit(1)).join(top_seq.withColumn("_one", F.lit(1)), "_one")
               .select((F.col("_top") + 1).alias("seq"), "source", "target", "relationship_type",
                       F.lit(None).cast("string").alias("transformation_logic"), ts.alias("created_at")))
    all_edges = ln.upsert_edges(edges_log.unionByName(scanned), all_nodes)
    t_log = read_source(spark, root, "lineage_transforms")
    t_top = t_log.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("_top"))
    new_t = (new_t.withColumn("_one", F.lit(1)).join(t_top.withColumn("_one", F.lit(1)), "_one")
             .withColumn("seq", F.col("_top") + 1).drop("_one", "_top"))
    all_t = ln.current_transformations(t_log.unionByName(new_t.select(*t_log.columns)))
    store.publish(all_nodes, out, "lineage_nodes")
    store.publish(all_edges, out, "lineage_edges")
    store.publish(all_t, out, "lineage_transforms")
    return new_e.select("source", "target", "relationship_type")


def refresh_plan(spark: SparkSession, root: str) -> DataFrame:
    """The order in which all tables can be rebuilt, and those that can't because they wait on each other."""
    return loops.refresh_plan(*graph(spark, root))


def lineage_reach(spark: SparkSession, root: str) -> DataFrame:
    """How many nodes lie upstream and downstream of every node."""
    return reach.lineage_reach(*graph(spark, root))


def lineage_export(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Save current nodes, edges and transformations as JSON and reload them with declared schemas."""
    out = f"{warehouse or warehouse_dir(spark)}/lineage_export/{store._stamp()}"
    current = {"nodes": (nodes(spark, root), LINEAGE_NODES),
               "edges": (ln._latest(read_source(spark, root, "lineage_edges"), ["source", "target"]), LINEAGE_EDGES),
               "transformations": (transforms(spark, root), LINEAGE_TRANSFORMS)}
    rows = []
    for name, (df, full_schema) in current.items():
        schema = T.StructType([f for f in full_schema.fields if f.name in df.columns])
        df = df.select(*[f.name for f in schema.fields])
        files.write_json(df, f"{out}/{name}")
        back, _ = files.read_json(spark, f"{out}/{name}", schema)
        saved, reloaded = df.count(), back.count()
        identical = saved == reloaded and df.exceptAll(back).isEmpty() and back.exceptAll(df).isEmpty()
        rows.append((name, saved, reloaded, identical))
    return spark.createDataFrame(rows, "store_table string, saved bigint, reloaded bigint, identical boolean")


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------------

UPSERT_NODES_SQL = """
select name, arg_max_null(node_type, seq) as node_type, arg_max_null(schema_name, seq) as schema_name,
       arg_max_null(table_name, seq) as table_name, arg_max_null(description, seq) as description, arg_max_null(owner, seq) as owner,
       coalesce(arg_max_null(tags, seq), []) as tags, arg_max_null(columns, seq) as columns,
       arg_max_null(created_at, seq) as created_at, arg_max_null(updated_at, seq) as updated_at
from lineage_nodes group by name
"""

_GRAPH = f"""nodes as ({UPSERT_NODES_SQL}),
edges as (select source, target, arg_max_null(relationship_type, seq) as relationship_type,
                 arg_max_null(transformation_logic, seq) as transformation_logic, arg_max_null(created_at, seq) as created_at
          from lineage_edges where source in (select name from nodes) and target in (select name from nodes)
          group by source, target)"""

UPSERT_EDGES_SQL = f"with {_GRAPH} select * from edges"

TRANSFORMATION_EDGES_SQL = f"""with {_GRAPH},
t as (select name, max(seq) as seq, arg_max_null(input_tables, seq) as i, arg_max_null(output_tables, seq) as o
      from lineage_transforms group by name),
p as (select name, seq, unnest(i) as source, o from t),
pairs as (select name, seq, source, unnest(o) as target from p)
select source, target, 'transforms' as relationship_type, arg_max_null(name, seq) as transformation
from pairs where source in (select name from nodes) and target in (select name from nodes)
group by source, target
"""

TOP_CONNECTED_SQL = f"""with {_GRAPH},
ends as (select source as name from edges union all select target from edges),
d as (select n.name, count(e.name) as connections from nodes n left join ends e on n.name = e.name group by n.name)
select cast(row_number() over (order by connections desc, name) as integer) as rank, name as node, connections
from d order by connections desc, name limit 10
"""

ORPHAN_NODES_SQL = f"""with {_GRAPH}
select name as node from nodes where name not in (select source from edges union select target from edges)
"""

GRAPH_SUMMARY_SQL = f"""with {_GRAPH},
t as (select name, arg_max_null(transformation_type, seq) as transformation_type from lineage_transforms group by name),
c as (select (select count(*) from nodes) as n, (select count(*) from edges) as m, (select count(*) from t) as k)
select 'total_nodes' as measure, cast(n as double) as value from c
union all select 'total_edges', cast(m as double) from c
union all select 'total_transformations', cast(k as double) from c
union all select 'density', case when n > 1 then m / (n * (n - 1)) else 0 end from c
union all select 'nodes_type:' || coalesce(node_type, 'None'), count(*) from nodes group by node_type
union all select 'transformations_type:' || coalesce(transformation_type, 'None'), count(*) from t
          group by transformation_type
"""

_TRAVERSE = """{graph},
starts as (select name as start from nodes where node_type = '{kind}'),
steps as (select {a} as x, {b} as y from edges),
recursive_walk as (
  with recursive r(start, node, hops) as (
    select start, start, 0 from starts
    union
    select r.start, s.y, r.hops + 1 from r join steps s on r.node = s.x
    where r.hops < (select count(*) from nodes))
  select start, node, cast(min(hops) as integer) as hops from r group by start, node)
select * from recursive_walk where node <> start
"""

UPSTREAM_SQL = "with " + _TRAVERSE.format(graph=_GRAPH, kind="report", a="target", b="source")
DOWNSTREAM_SQL = "with " + _TRAVERSE.format(graph=_GRAPH, kind="source", a="source", b="target")

_Q = {"sq": "'([^'\"]*)'", "dq": '"([^\'"]*)"'}
_REFS = " || ".join(
    f"regexp_extract_all(text, '\\{{\\{{\\s*ref\\({q.replace(chr(39), chr(39) * 2)}\\)\\s*\\}}\\}}', 1)"
    for q in _Q.values())
_SOURCES = " || ".join(
    f"list_transform(regexp_extract_all(text, '\\{{\\{{\\s*source\\({a.replace(chr(39), chr(39) * 2)},\\s*"
    f"{b.replace(chr(39), chr(39) * 2)}\\)\\s*\\}}\\}}', 0), "
    f"lambda m: regexp_extract(m, '\\({a.replace(chr(39), chr(39) * 2)},\\s*{b.replace(chr(39), chr(39) * 2)}"
    f"\\)', 1) || '.' || regexp_extract(m, '\\({a.replace(chr(39), chr(39) * 2)},\\s*"
    f"{b.replace(chr(39), chr(39) * 2)}\\)', 2))"
    for a in _Q.values() for b in _Q.values())

EXTRACT_DEPENDENCIES_SQL = f"""
select regexp_extract(path, '([^/]+)\\.sql$', 1) as name,
       case when regexp_extract(path, 'models/([^/]+)/', 1) like 'staging%' then 'staging'
            when regexp_extract(path, 'models/([^/]+)/', 1) like 'marts%' then 'mart' else 'intermediate' end as layer,
       path, list_sort(list_distinct({_REFS} || {_SOURCES})) as dependencies
from model_files
"""

LINEAGE_SCAN_SQL = f"""
select distinct unnest(dependencies) as source, name as target, 'transforms' as relationship_type
from ({EXTRACT_DEPENDENCIES_SQL}) d
"""
