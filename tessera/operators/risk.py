"""Risk figures of every symbol for the review of a portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The value at risk is the return that one in so many is worse than.
TAIL = 20


def market_risk(bars: DataFrame) -> DataFrame:
    """Movement with the market, greatest fall from a peak and value at risk, for symbols with two returns or more.

    ``bars`` has one row for each symbol and date. Bars without a close above 0 are left out, and returns go from one
    bar to the next, whatever lies between. The market's return on a date is the mean over all symbols.
    """
    by_date = Window.partitionBy("symbol").orderBy("trading_date")
    close, peak = F.col("close_price"), F.max("close_price").over(by_date)
    priced = bars.filter((close > 0) & ~F.isnan(close)).select(
        "symbol", "trading_date", (close / F.lag(close).over(by_date) - 1).alias("return"), ((peak - close) / peak).alias("drawdown"))
    market = priced.groupBy("trading_date").agg(F.avg("return").alias("market"))
    ranked = priced.join(market, "trading_date").withColumn(
        "place", F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("return").asc_nulls_last()))
    ).withColumn("returns", F.count("return").over(Window.partitionBy("symbol")))
    # The first bar has no return, so it must not count in the market's variance either.
    own, both = F.col("return"), F.when(F.col("return").isNotNull(), F.col("market"))
    moves, varies = F.min(both) < F.max(both), F.min(own) < F.max(own)
    return ranked.groupBy("symbol").agg(
        F.count(own).alias("returns"),
        F.when(moves, F.covar_pop(own, both) / F.var_pop(both)).alias("beta"),
        F.when(moves & varies, F.covar_pop(own, both) / (F.stddev_pop(own) * F.stddev_pop(both))).alias("market_correlation"),
        F.max("drawdown").alias("max_drawdown"),
        (-F.max(F.when(F.col("place") == F.ceil(F.col("returns") / TAIL), own))).alias("value_at_risk"),
    ).filter("returns >= 2")


MARKET_RISK_SQL_TEMPLATE = """
with priced as (select symbol, trading_date, close_price as c,
                       c / lag(c) over (partition by symbol order by trading_date) - 1 as r,
                       max(c) over (partition by symbol order by trading_date) as peak
                from ({bars}) b where close_price > 0 and not isnan(close_price)),
market as (select trading_date, avg(r) as m from priced group by trading_date),
joined as (select symbol, c, peak, r, case when r is not null then m end as m from priced join market using (trading_date))
select symbol, count(r) as returns, case when min(m) < max(m) then covar_pop(r, m) / var_pop(m) end as beta,
       case when min(m) < max(m) and min(r) < max(r) then corr(r, m) end as market_correlation,
       max((peak - c) / peak) as max_drawdown,
       -(list_sort(list(r) filter (where r is not null)))[cast(ceil(count(r) / 20.0) as int)] as value_at_risk
from joined group by symbol having count(r) >= 2"""
