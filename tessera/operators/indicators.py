"""Technical indicators with full-window semantics (a value needs a complete window of inputs).

These differ from the staging model's partial windows on purpose: moving averages, bands and
volatility are NULL until n rows exist, RSI uses close-to-close moves, and the EMA is the adjusted
(normalised) exponential mean. All fifteen columns are window expressions over one partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from tessera.functions.columns import safe_div

INDICATOR_COLUMNS = ["ma_5", "ma_20", "ma_50", "rsi", "bb_middle", "bb_upper", "bb_lower", "macd", "macd_signal",
                     "macd_histogram", "volume_ma", "volume_ratio", "price_change", "price_change_5d", "volatility"]

# Relative weight an EMA may drop at the far end of its truncated frame; below double precision.
EMA_TOLERANCE = 1e-17
EMA_MAX_FRAME = 4096


def full(fn, x: Column, n: int, w: WindowSpec) -> Column:
    """``fn(x)`` over the trailing n rows, NULL unless all n rows exist and have ``x``."""
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(x).over(frame) == n, fn(x).over(frame))


def ema_frame(span: int) -> int:
    """Rows of a truncated EMA frame whose dropped weight is below ``EMA_TOLERANCE`` (used by the SQL)."""
    r = 1.0 - 2.0 / (span + 1)
    return min(EMA_MAX_FRAME, max(1, math.ceil(math.log(EMA_TOLERANCE) / math.log(r))))


EMA_BLOCK = 128
POSITION, BLOCK, OFFSET = "_pos", "_blk", "_off"


def with_positions(df: DataFrame, key: str, order: str, block: int = EMA_BLOCK) -> DataFrame:
    """Row position in its series, and its block and offset for the block-decomposed EMA."""
    pos = F.row_number().over(Window.partitionBy(key).orderBy(order)) - 1
    return (df.withColumn(POSITION, pos).withColumn(BLOCK, F.floor(F.col(POSITION) / block))
            .withColumn(OFFSET, F.col(POSITION) - F.col(BLOCK) * block))


def add_ema(df: DataFrame, name: str, x: Column, span: int, key: str, order: str,
            block: int = EMA_BLOCK) -> DataFrame:
    """Adds the adjusted EMA ``sum r^i x[t-i] / sum r^i`` of ``x`` as column ``name``.

    Spark has no recursive window function, so the sum is split at fixed blocks of the series
    (``with_positions`` must have run). Inside a block it is ``r^o * running_sum(r^-o * x)`` with o the
    offset in the block, so the exponent never exceeds the block size. The earlier blocks add their
    end-of-block totals, each decayed by ``r^block`` per block, over a range frame of the few blocks
    whose weight is still above ``EMA_TOLERANCE``. That frame only moves at block boundaries, so Spark
    evaluates it once per block: the cost per row is constant, there is no shuffle beyond the series
    partitioning, and the denominator is the closed-form geometric sum.
    """
    r = 1.0 - 2.0 / (span + 1)
    if r <= 0.0:
        return df.withColumn(name, x)
    if r ** -(block - 1) > 1e150:
        raise ValueError(f"span {span} is too short for blocks of {block} rows")
    off, blk = F.col(OFFSET), F.col(BLOCK)
    local = f"_{name}_local"
    in_block = Window.partitionBy(key, BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    keep = max(1, math.ceil(math.log(EMA_TOLERANCE) / (block * math.log(r)))) if r < 1.0 else 1
    earlier = Window.partitionBy(key).orderBy(BLOCK).rangeBetween(-keep, -1)
    out = df.withColumn(local, F.pow(F.lit(r), off) * F.sum(F.pow(F.lit(r), -off) * x).over(in_block))
    ends = F.collect_list(F.when(off == block - 1, F.struct(blk.alias("b"), F.col(local).alias("t")))).over(earlier)
    carry = F.aggregate(ends, F.lit(0.0),
                        lambda acc, e: acc + e["t"] * F.pow(F.lit(r), (blk - 1 - e["b"]) * block))
    num = F.col(local) + F.pow(F.lit(r), off + 1) * carry
    den = (1.0 - F.pow(F.lit(r), F.col(POSITION) + 1)) / (1.0 - r)
    return out.withColumn(name, num / den).drop(local)


def technical_indicators(bars: DataFrame, key: str = "symbol", order: str = "trading_date",
                         close: str = "close_price", volume: str = "volume") -> DataFrame:
    """The fifteen indicators per row of ``bars`` (non-NULL closes), ordered by ``order`` within ``key``."""
    w = Window.partitionBy(key).orderBy(order)
    c, v = F.col(close), F.col(volume)
    prev = F.lag(c, 1).over(w)
    out = (with_positions(bars, key, order)
           .withColumn("ma_5", full(F.avg, c, 5, w))
           .withColumn("ma_20", full(F.avg, c, 20, w))
           .withColumn("ma_50", full(F.avg, c, 50, w))
           .withColumn("_d", F.coalesce(c - prev, F.lit(0.0)))
           .withColumn("_sd20", full(F.stddev_samp, c, 20, w))
           .withColumn("volume_ma", full(F.avg, v.cast("double"), 20, w))
           .withColumn("price_change", safe_div(c, prev) - 1)
           .withColumn("price_change_5d", safe_div(c, F.lag(c, 5).over(w)) - 1))
    out = add_ema(add_ema(out, "_ema12", c, 12, key, order), "_ema26", c, 26, key, order)
    g = full(F.avg, F.greatest(F.col("_d"), F.lit(0.0)), 14, w)
    lo = full(F.avg, F.greatest(-F.col("_d"), F.lit(0.0)), 14, w)
    out = (out.withColumn("_g", g).withColumn("_l", lo)
           .withColumn("rsi", F.when(F.col("_g") + F.col("_l") != 0,
                                     100.0 * F.col("_g") / (F.col("_g") + F.col("_l"))))
           .withColumn("bb_middle", F.col("ma_20"))
           .withColumn("bb_upper", F.col("ma_20") + 2 * F.col("_sd20"))
           .withColumn("bb_lower", F.col("ma_20") - 2 * F.col("_sd20"))
           .withColumn("macd", F.col("_ema12") - F.col("_ema26"))
           .withColumn("volume_ratio", safe_div(v, F.col("volume_ma")))
           .withColumn("volatility", full(F.stddev_samp, F.col("price_change"), 20, w)))
    out = add_ema(out, "macd_signal", F.col("macd"), 9, key, order)
    out = out.withColumn("macd_histogram", F.col("macd") - F.col("macd_signal"))
    return out.drop("_d", "_sd20", "_ema12", "_ema26", "_g", "_l", POSITION, BLOCK, OFFSET)


# ---- reference SQL (DuckDB): the same indicators, with the EMA as an explicit weighted sum --------------

def _full_sql(fn: str, x: str, n: int) -> str:
    frame = f"over (partition by symbol order by trading_date rows between {n - 1} preceding and current row)"
    return f"case when count({x}) {frame} = {n} then {fn}({x}) {frame} end"


def _ema_sql(x: str, span: int) -> str:
    r = 1.0 - 2.0 / (span + 1)
    frame = (f"over (partition by symbol order by trading_date "
             f"rows between {ema_frame(span) - 1} preceding and current row)")
    weights = f"list_transform(list({x}) {frame}, lambda v, i: pow({r!r}, len(list({x}) {frame}) - i))"
    weighted = f"list_transform(list({x}) {frame}, lambda v, i: v * pow({r!r}, len(list({x}) {frame}) - i))"
    return f"list_sum({weighted}) / list_sum({weights})"


def indicators_cte(source: str) -> str:
    """CTE ``ind`` over a relation ``source`` with symbol, trading_date, close_price and volume."""
    lag = "over (partition by symbol order by trading_date)"
    return f"""
base as (select *, coalesce(close_price - lag(close_price) {lag}, 0) as d,
                close_price / nullif(lag(close_price) {lag}, 0) - 1 as price_change,
                close_price / nullif(lag(close_price, 5) {lag}, 0) - 1 as price_change_5d
         from {source} where close_price is not null),
step1 as (select *, {_full_sql('avg', 'close_price', 5)} as ma_5, {_full_sql('avg', 'close_price', 20)} as ma_20,
                 {_full_sql('avg', 'close_price', 50)} as ma_50, {_full_sql('stddev_samp', 'close_price', 20)} as sd20,
                 {_full_sql('avg', 'cast(volume as double)', 20)} as volume_ma,
                 {_full_sql('avg', 'greatest(d, 0)', 14)} as g, {_full_sql('avg', 'greatest(-d, 0)', 14)} as l,
                 {_full_sql('stddev_samp', 'price_change', 20)} as volatility,
                 {_ema_sql('close_price', 12)} - {_ema_sql('close_price', 26)} as macd
          from base),
ind as (select *, case when g + l <> 0 then 100.0 * g / (g + l) end as rsi, ma_20 as bb_middle,
               ma_20 + 2 * sd20 as bb_upper, ma_20 - 2 * sd20 as bb_lower,
               {_ema_sql('macd', 9)} as macd_signal, macd - {_ema_sql('macd', 9)} as macd_histogram,
               volume / nullif(volume_ma, 0) as volume_ratio
        from step1)
"""
