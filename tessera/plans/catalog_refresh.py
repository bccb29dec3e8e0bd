"""Keeps the data catalog up to date with the warehouse: builds its tables and records what each of them holds.

Every table is written once, and Spark counts its rows and known values while they pass by (``DataFrame.observe``). Only the
distinct keys take a second look, at the key columns of what was written. Later tables read the written ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators import bars as bm
from tessera.operators import catalog as ct
from tessera.operators import orders as om
from tessera.operators.profiles import company_profiles
from tessera.plans.market import COMPANY_PROFILES_SQL
from tessera.session import warehouse_dir
from tessera.sources import store
from tessera.sources.tables import read_source


@dataclass(frozen=True)
class Asset:
    """A warehouse table: the tables it is built from, in the order of ``build``'s arguments, and its key."""

    name: str
    inputs: tuple[str, ...]
    key: tuple[str, ...]
    build: Callable[..., DataFrame]


def _fact(summary: DataFrame, orders: DataFrame) -> DataFrame:
    return orders.join(summary, "order_key").select(*orders.columns, "gross_item_sales_amount", "item_discount_amount")


#: Inputs come before the tables that read them.
ASSETS = [
    Asset("stg_orders", ("orders",), ("order_key",), om.stg_orders),
    Asset("stg_line_items", ("lineitem",), ("order_item_key",), om.stg_line_items),
    Asset("order_items", ("stg_line_items", "stg_orders"), ("order_item_key",), lambda lines, orders: om.order_items(orders, lines)),
    Asset("order_items_summary", ("order_items",), ("order_key",), om.order_items_summary),
    Asset("fct_orders", ("order_items_summary", "stg_orders"), ("order_key",), _fact),
    Asset("load_bars", ("bars",), ("symbol", "trading_date"), bm.load_bars),
    Asset("company_profiles", ("profile_docs",), ("symbol",), company_profiles),
]

REFRESH_COLUMNS = ("asset string, column_names array<string>, inputs array<string>, row_count bigint, completeness double, "
                   "uniqueness double, quality_score double")


def write_observed(rows: DataFrame, warehouse: str, asset: Asset) -> tuple[DataFrame, tuple]:
    """Write a table's new version and measure it: rows, share of values that are known, and distinct keys for each row."""
    seen = Observation()
    counts = [F.count(F.col(c)).alias(f"known_{i}") for i, c in enumerate(rows.columns)]
    path = store.publish(rows.observe(seen, F.count(F.lit(1)).alias("rows"), *counts), warehouse, asset.name)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    n = seen.get["rows"]
    known = sum(seen.get[f"known_{i}"] for i in range(len(rows.columns)))
    complete = known / (n * len(rows.columns)) if n else 0.0
    unique = written.select(*asset.key).distinct().count() / n if n else 0.0
    return written, (asset.name, rows.columns, list(asset.inputs), n, complete, unique, (complete + unique) / 2)


def refresh_assets(tables: Callable[[str], DataFrame], assets: list[Asset], warehouse: str) -> DataFrame:
    """Build ``assets`` in order and describe them; ``tables`` reads an input that is none of them."""
    written: dict[str, DataFrame] = {}
    found = []
    for asset in assets:
        inputs = [written[name] if name in written else tables(name) for name in asset.inputs]
        written[asset.name], measured = write_observed(asset.build(*inputs), warehouse, asset)
        found.append(measured)
    spark = written[assets[0].name].sparkSession
    return spark.createDataFrame(found, REFRESH_COLUMNS).withColumn("quality_level", ct.quality_level(F.col("quality_score")))


def record_refresh(refreshed: DataFrame, warehouse: str) -> None:
    """Append the refreshed assets to the catalog's write logs: the assets, their new metric batch and their lineage.

    An asset's id is its name, so a later refresh replaces it and grants on it stay.
    """
    now = F.lit(refreshed.select(F.localtimestamp()).first()[0])
    assets = refreshed.select(
        F.col("asset").alias("id"), F.col("asset").alias("name"), F.col("asset").alias("table_name"), F.to_json("column_names").alias("columns"),
        F.to_json("inputs").alias("lineage"), F.to_json(F.struct("row_count")).alias("usage_statistics"), "quality_score", "quality_level", now.alias("updated_at"))
    values = F.explode(F.create_map(F.lit("completeness"), "completeness", F.lit("uniqueness"), "uniqueness")).alias("metric_name", "metric_value")
    edges = refreshed.select(F.explode("inputs").alias("source"), F.col("asset").alias("target"), F.lit("transforms").alias("relationship_type"), now.alias("created_at"))
    store.append(assets, warehouse, "catalog_asset_writes")
    store.append(refreshed.select(F.col("asset").alias("asset_id"), values).withColumn("measured_at", now), warehouse, "asset_metric_writes")
    store.append(edges, warehouse, "lineage_edge_writes")


def catalog_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild all warehouse tables from the landed ones and bring their catalog entries up to date."""
    out = warehouse or warehouse_dir(spark)
    refreshed = refresh_assets(lambda name: read_source(spark, root, name), ASSETS, out)
    record_refresh(refreshed, out)
    return refreshed


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------------

_TABLE_SQL = {
    "stg_orders": om.STG_ORDERS_SQL, "stg_line_items": om.STG_LINE_ITEMS_SQL, "order_items": om.ORDER_ITEMS_SQL,
    "order_items_summary": om.ORDER_ITEMS_SUMMARY_SQL, "fct_orders": om.FCT_ORDERS_SQL, "load_bars": bm.LOAD_BARS_SQL,
    "company_profiles": COMPANY_PROFILES_SQL,
}


def _measured_sql(asset: Asset) -> str:
    table = _TABLE_SQL[asset.name]
    return f"""
select '{asset.name}' as asset, {list(asset.inputs)} as inputs, (select count(*) from ({table}) t) as row_count,
       coalesce((select count(v) / count(*) from (from ({table}) t select columns(*)::varchar) unpivot include nulls (v for n in (columns(*)))), 0) as completeness,
       coalesce((select count(distinct ({', '.join(asset.key)},)) / nullif(count(*), 0) from ({table}) t), 0) as uniqueness"""


CATALOG_REFRESH_SQL = f"""
with tables as ({' union all '.join(map(_measured_sql, ASSETS))}),
scored as (select *, (completeness + uniqueness) / 2 as quality_score from tables)
select asset, inputs, row_count, completeness, uniqueness, quality_score,
       case when quality_score >= 0.95 then 'excellent' when quality_score >= 0.85 then 'good' when quality_score >= 0.7 then 'fair' else 'poor' end
       as quality_level
from scored
"""
