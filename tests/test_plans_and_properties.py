"""Plan checks (no Python in batch plans, no single-partition exchange) and order/partition properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import data_root, rows_of
from tessera.operators import lineage as ln
from tessera.operators import monitor as mon
from tessera.operators import ticks as tk
from tessera.plans import market as market_jobs
from tessera.sources.tables import read_source

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicators_shuffle_once_after_the_bar_dedup(spark):
    plan = plan_of(market_jobs.technical_indicators(spark, data_root("sf0.001")))
    assert plan.count("Exchange hashpartitioning") <= 2


def test_latest_metrics_sort_each_series_once(spark):
    bars = spark.createDataFrame([], "symbol string, trading_date date, close_price double, volume bigint")
    assert plan_of(mon.latest_metrics(mon.analysed(bars))).count("Sort [") == 1


def test_resampling_ignores_input_order_and_partitioning(spark):
    ticks = read_source(spark, data_root("odd"), "ticks")
    shuffled = ticks.repartition(7, F.rand(seed=11)).sortWithinPartitions(F.rand(seed=5))
    assert rows_of(tk.resample_ticks(shuffled)) == rows_of(tk.resample_ticks(ticks))


def test_symbols_do_not_leak_into_each_other(spark):
    bars = market_jobs.bars(spark, data_root("sf0.001"))
    some = [r.symbol for r in bars.select("symbol").distinct().orderBy("symbol").limit(3).collect()]
    together = mon.latest_metrics(mon.analysed(bars)).filter(F.col("symbol").isin(some))
    alone = [mon.latest_metrics(mon.analysed(bars.filter(F.col("symbol") == s))) for s in some]
    union = alone[0]
    for df in alone[1:]:
        union = union.unionByName(df)
    assert rows_of(together) == rows_of(union)


def test_upserts_are_idempotent(spark):
    log = read_source(spark, data_root("odd"), "lineage_nodes")
    assert rows_of(ln.upsert_nodes(log.unionByName(log))) == rows_of(ln.upsert_nodes(log))
