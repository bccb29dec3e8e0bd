"""Checks of the market data and of the rules that label it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import backtest
from tessera.operators import bar_checks
from tessera.operators import bars as bm
from tessera.operators import risk
from tessera.plans import market as market_jobs
from tessera.plans.quality import next_run_id
from tessera.session import warehouse_dir
from tessera.sources import store
from tessera.sources.schemas import CHECK_RESULTS


def market_data_quality(spark: SparkSession, root: str, as_of: str = market_jobs.MARKET_AS_OF,
                        warehouse: str | None = None) -> DataFrame:
    """Judge every symbol's bars and log one check result per symbol under a new run id."""
    out = warehouse or warehouse_dir(spark)
    judged = bar_checks.market_data_quality(market_jobs.bars(spark, root))
    verdicts = spark.read.parquet(store.publish(judged, out, "market_data_quality"))
    results = verdicts.select(
        F.lit(next_run_id(spark, root, out)).cast("bigint").alias("run_id"),
        F.lit(str(as_of)).cast("timestamp_ntz").alias("run_ts"), F.lit("market_data").alias("category"),
        F.concat(F.lit("market_data_"), "symbol").alias("check_name"), F.lit("bars").alias("table_name"), "status",
        F.lit(None).cast("boolean").alias("success"), F.lit(None).cast("string").alias("error"),
        F.to_json(F.struct("completeness", "validity", "days_behind")).alias("details"))
    store.append(results.select(*CHECK_RESULTS.names), out, "check_results")
    return verdicts


def signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Forward returns after every trading signal, trend and RSI label of the performance fact."""
    staged = bm.stg_bars(market_jobs.bars(spark, root), market_jobs.MARKET_AS_OF)
    return backtest.signal_backtest(bm.fct_performance(staged, market_jobs.MARKET_AS_OF))


def market_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk figures of every symbol over its whole price history."""
    return risk.market_risk(market_jobs.bars(spark, root))


MARKET_RISK_SQL = risk.MARKET_RISK_SQL_TEMPLATE.format(bars=bm.LOAD_BARS_SQL)
