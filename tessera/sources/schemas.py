"""Declared schemas of the landed tables. Readers never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampNTZType()
DT = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDERS = _struct(("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
                 ("o_orderdate", TS), ("o_orderpriority", S))
LINEITEM = _struct(("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I),
                   ("l_quantity", D), ("l_extendedprice", D), ("l_discount", D), ("l_tax", D),
                   ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", TS))
ORDER_CHANGES = _struct(("change_id", L), ("changed_at", TS), ("deleted", B), ("o_orderkey", L), ("o_custkey", L),
                        ("o_orderstatus", S), ("o_totalprice", D), ("o_orderdate", TS))
LINE_CHANGES = _struct(("change_id", L), ("changed_at", TS), ("deleted", B), ("l_orderkey", L), ("l_linenumber", I),
                       ("l_partkey", L), ("l_quantity", D), ("l_extendedprice", D), ("l_discount", D), ("l_tax", D))
CUSTOMER = _struct(("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D), ("c_mktsegment", S))
PART = _struct(("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S), ("p_size", I), ("p_retailprice", D))
SUPPLIER = _struct(("s_suppkey", L), ("s_name", S), ("s_nationkey", I), ("s_acctbal", D))

TICKS = _struct(("tick_id", L), ("symbol", S), ("trade_ts", TS), ("price", D), ("size", L), ("venue", S),
                ("received_at", TS))
BARS = _struct(("symbol", S), ("date", DT), ("open_price", D), ("high_price", D), ("low_price", D),
               ("close_price", D), ("adjusted_close", D), ("volume", L), ("data_fetched_at", TS))
PROFILE_DOCS = _struct(("doc_id", L), ("symbol", S), ("fetched_at", TS), ("payload", S))

ERROR_CONTEXT = _struct(("user_id", S), ("session_id", S), ("request_id", S), ("component", S),
                        ("operation", S), ("environment", S), ("version", S))
ERROR_EVENTS = _struct(("error_id", S), ("logged_at", TS), ("severity", S), ("category", S), ("error_type", S),
                       ("message", S), ("stack_trace", S), ("context", ERROR_CONTEXT), ("input_data", S),
                       ("tags", T.ArrayType(S)), ("metadata", S), ("resolution", S), ("resolved_at", TS),
                       ("assigned_to", S), ("ingested_at", TS))
CHECK_RESULTS = _struct(("run_id", L), ("run_ts", TS), ("category", S), ("check_name", S), ("table_name", S),
                        ("status", S), ("success", B), ("error", S), ("details", S))
TASK_RUNS = _struct(("attempt_id", L), ("dag_id", S), ("task_id", S), ("run_id", S), ("logical_date", TS),
                    ("try_number", I), ("state", S), ("start_ts", TS), ("end_ts", TS), ("error_message", S))

LINEAGE_NODES = _struct(("seq", L), ("name", S), ("node_type", S), ("schema_name", S), ("table_name", S),
                        ("description", S), ("owner", S), ("tags", T.ArrayType(S)), ("columns", S),
                        ("created_at", TS), ("updated_at", TS))
LINEAGE_EDGES = _struct(("seq", L), ("source", S), ("target", S), ("relationship_type", S),
                        ("transformation_logic", S), ("created_at", TS))
LINEAGE_TRANSFORMS = _struct(("seq", L), ("name", S), ("description", S), ("transformation_type", S),
                             ("logic", S), ("owner", S), ("input_tables", T.ArrayType(S)),
                             ("output_tables", T.ArrayType(S)), ("dependencies", T.ArrayType(S)),
                             ("created_at", TS), ("updated_at", TS))
MODEL_FILES = _struct(("path", S), ("text", S))
CATALOG_ASSETS = _struct(("version_id", L), ("id", S), ("name", S), ("description", S), ("schema_name", S),
                         ("table_name", S), ("classification", S), ("owner", S), ("steward", S),
                         ("quality_level", S), ("quality_score", D), ("created_at", TS), ("updated_at", TS),
                         ("last_accessed", TS), ("columns", S), ("tags", S), ("business_glossary", S),
                         ("usage_statistics", S), ("lineage", S), ("compliance_info", S), ("metadata", S))
ASSET_METRICS = _struct(("metric_id", L), ("asset_id", S), ("metric_name", S), ("metric_value", D),
                        ("threshold", D), ("status", S), ("measured_at", TS))

EVENTS = _struct(("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S), ("value", D), ("props", S))

TABLES: dict[str, T.StructType] = {
    "orders": ORDERS, "lineitem": LINEITEM, "customer": CUSTOMER, "part": PART, "supplier": SUPPLIER,
    "ticks": TICKS, "bars": BARS, "profile_docs": PROFILE_DOCS, "error_events": ERROR_EVENTS,
    "check_results": CHECK_RESULTS, "task_runs": TASK_RUNS, "lineage_nodes": LINEAGE_NODES,
    "lineage_edges": LINEAGE_EDGES, "lineage_transforms": LINEAGE_TRANSFORMS, "model_files": MODEL_FILES,
    "order_changes": ORDER_CHANGES, "line_changes": LINE_CHANGES, "catalog_assets": CATALOG_ASSETS, "asset_metrics": ASSET_METRICS, "events": EVENTS,
}
