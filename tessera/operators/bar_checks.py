"""Completeness, validity and freshness of loaded daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.bars import LOAD_BARS_SQL

MIN_COMPLETENESS = 0.95
MIN_VALIDITY = 0.99


def market_data_quality(bars: DataFrame) -> DataFrame:
    """One verdict per symbol over loaded bars.

    A market day is a date on which any symbol has a bar. A symbol is expected to have a complete bar on every
    market day since its first one. Unknown values make a bar incomplete, but never invalid.
    """
    o, h, lo, c, v = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price", "volume"))
    known = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull() & v.isNotNull()
    faulty = (lo < 0) | (v < 0) | (lo > h) | (o < lo) | (o > h) | (c < lo) | (c > h)
    symbols = bars.groupBy("symbol").agg(
        F.min("trading_date").alias("first_date"), F.max("trading_date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"), F.count_if(known).alias("complete"), F.count_if(faulty).alias("faulty"))
    # One row per calendar date at most, so numbering them in one task stays small whatever the number of bars.
    days = bars.select("trading_date").distinct().select(
        "trading_date", F.row_number().over(Window.orderBy(F.desc("trading_date"))).cast("bigint").alias("from_latest"))
    first = days.select(F.col("trading_date").alias("first_date"), F.col("from_latest").alias("expected_days"))
    last = days.select(F.col("trading_date").alias("last_date"), (F.col("from_latest") - 1).alias("days_behind"))
    passed = ((F.col("completeness") > MIN_COMPLETENESS) & (F.col("validity") > MIN_VALIDITY)
              & (F.col("days_behind") == 0))
    return (symbols.join(first, "first_date").join(last, "last_date")
            .withColumn("completeness", F.col("complete") / F.col("expected_days"))
            .withColumn("validity", 1 - F.col("faulty") / F.col("bars"))
            .select("symbol", "first_date", "last_date", "expected_days", "completeness", "validity", "days_behind",
                    F.when(passed, "PASS").otherwise("FAIL").alias("status")))


# Reference SQL (DuckDB) of the verdicts over the landed bars.
MARKET_DATA_QUALITY_SQL = f"""
with b as ({LOAD_BARS_SQL}),
days as (select distinct trading_date as day from b),
s as (
  select symbol, min(trading_date) as first_date, max(trading_date) as last_date, count(*) as n,
         count(*) filter (where open_price + high_price + low_price + close_price + volume is not null) as complete,
         count(*) filter (where coalesce(low_price < 0, false) or coalesce(volume < 0, false)
                             or coalesce(low_price > high_price, false)
                             or coalesce(least(open_price, close_price) < low_price, false)
                             or coalesce(greatest(open_price, close_price) > high_price, false)) as faulty
  from b group by symbol),
r as (
  select s.*, (select count(*) from days where day >= first_date) as expected_days,
         (select count(*) from days where day > last_date) as days_behind from s)
select symbol, first_date, last_date, expected_days, complete / expected_days as completeness,
       1 - faulty / n as validity, days_behind,
       case when complete / expected_days > 0.95 and 1 - faulty / n > 0.99 and days_behind = 0
            then 'PASS' else 'FAIL' end as status
from r
"""
