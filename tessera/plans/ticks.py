"""Tick-feed jobs: resampled bars, the long-bar indicator workload, feed checks and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import bars as bm
from tessera.operators import quality as dq
from tessera.operators import ticks as tk
from tessera.operators.indicators import INDICATOR_COLUMNS, indicators_cte, technical_indicators
from tessera.session import run_folder
from tessera.sources.tables import read_source


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "ticks")


def resample_ticks(spark: SparkSession, root: str, interval: str = "1 minute") -> DataFrame:
    return tk.resample_ticks(_ticks(spark, root), interval)


def tick_bar_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Hourly bars from prints fed into the fifteen full-window indicators."""
    hourly = tk.resample_ticks(_ticks(spark, root), "1 hour")
    ind = technical_indicators(hourly, order="bucket_start", close="close", volume="volume")
    return ind.select("symbol", "bucket_start", *INDICATOR_COLUMNS)


def daily_bar_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return tk.daily_reconciliation(tk.resample_ticks(_ticks(spark, root), "1 day"),
                                   bm.load_bars(read_source(spark, root, "bars")))


def approx_tick_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return tk.tick_quantiles(_ticks(spark, root))


def tick_feed_checks(spark: SparkSession, root: str, keep_failures_in: str | None = None) -> DataFrame:
    """Verdict per feed test; failing rows of every error-severity test are written for inspection."""
    ticks = _ticks(spark, root)
    rules = tk.feed_check_rules()
    out = keep_failures_in or run_folder(spark, "tick_feed_checks")
    error_rules = {k: v for k, v in rules.items() if k != "late_arrival"}
    dq.failing_row_tags(ticks, error_rules).write.partitionBy("test_name").parquet(f"{out}/failures")
    tk.duplicate_tick_rows(ticks).write.parquet(f"{out}/failures_tick_id_unique")
    dup = spark.read.parquet(f"{out}/failures_tick_id_unique").agg(F.count(F.lit(1)).alias("failures")) \
        .select(F.lit("tick_id_unique").alias("test_name"), "failures")
    counts = dq.row_rule_failures(ticks, rules).unionByName(dup)
    return dq.rule_verdicts(counts, {"late_arrival": "warn"})


# ---- reference SQL (DuckDB) ---------------------------------------------------------------------------

def _bucket_sql(micros: int) -> str:
    day = "date_trunc('day', trade_ts)"
    return (f"{day} + to_microseconds(cast(floor(date_diff('microsecond', {day}, trade_ts) / {micros}) "
            f"* {micros} as bigint))")


def resample_sql(interval: str) -> str:
    return f"""
select symbol, {_bucket_sql(tk.interval_micros(interval))} as bucket_start,
       first(price order by trade_ts, tick_id) as open, max(price) as high, min(price) as low,
       last(price order by trade_ts, tick_id) as close, sum(coalesce(size, 0)) as volume, count(*) as trade_count
from (select distinct on (tick_id) * from ticks) t
where price is not null and price > 0
group by all
"""


RESAMPLE_TICKS_SQL = resample_sql("1 minute")

TICK_BAR_INDICATORS_SQL = f"""
with hourly as (select symbol, bucket_start as trading_date, close as close_price, volume
                from ({resample_sql('1 hour')}) h), {indicators_cte('hourly')}
select symbol, trading_date as bucket_start, {', '.join(INDICATOR_COLUMNS)} from ind
"""

DAILY_BAR_RECONCILIATION_SQL = f"""
with t as (select symbol, cast(bucket_start as date) as date, close as tick_close, volume as tick_volume
           from ({resample_sql('1 day')}) d),
v as (select symbol, trading_date as date, close_price as vendor_close, volume as vendor_volume
      from ({bm.LOAD_BARS_SQL}) b where trading_date in (select date from t))
select coalesce(t.symbol, v.symbol) as symbol, coalesce(t.date, v.date) as date,
       case when t.symbol is not null and v.symbol is not null then 'both'
            when t.symbol is not null then 'ticks_only' else 'vendor_only' end as presence,
       tick_close, vendor_close,
       case when tick_close is not null and vendor_close is not null and vendor_close <> 0
            then (tick_close - vendor_close) / vendor_close * 100 end as close_diff_pct,
       tick_volume, vendor_volume
from t full outer join v on t.symbol = v.symbol and t.date = v.date
"""

TICK_FEED_CHECKS_SQL = """
with c as (
  select count(*) filter (where price is null) as price_not_null,
         count(*) filter (where size is null) as size_not_null,
         count(*) filter (where price <= 0) as price_positive,
         count(*) filter (where size < 0) as size_non_negative,
         count(*) filter (where venue not in ('XN', 'XB', 'OTC')) as venue_accepted,
         count(*) filter (where date_diff('microsecond', trade_ts, received_at) > 60000000) as late_arrival,
         (select count(*) from ticks where tick_id in (select tick_id from ticks group by 1 having count(*) > 1))
           as tick_id_unique
  from ticks),
u as (unpivot c on columns(*) into name test_name value failures)
select test_name, case when test_name = 'late_arrival' then 'warn' else 'error' end as severity, failures,
       case when failures = 0 then 'pass' when test_name = 'late_arrival' then 'warn' else 'fail' end as status
from u
"""
