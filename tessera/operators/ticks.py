"""Trade prints: OHLCV resampling, feed checks, quantiles and reconciliation against vendor bars.

Replays are exact copies of a print, so one row per ``tick_id`` is kept first. That dedup shuffles on
``tick_id``, which spreads evenly even when one symbol carries a large share of prints; the OHLCV
aggregate after it is fully partial (``min_by``/``max_by``/``sum``), so a hot symbol is combined
map-side and only one partial row per (symbol, bucket, task) crosses the second shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import safe_div

VENUES = ["XN", "XB", "OTC"]
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def interval_micros(interval: str) -> int:
    """'1 minute', '15 minutes', '1 hour', '1 day' -> microseconds; buckets must divide a day."""
    count, unit = interval.split()
    micros = int(count) * _UNITS[unit.rstrip("s")] * 1_000_000
    if micros <= 0 or 86_400_000_000 % micros:
        raise ValueError(f"interval {interval!r} must divide a day")
    return micros


def bucket_start(ts: Column, interval: str) -> Column:
    """Start of the midnight-aligned bucket of ``ts``: [start, start + interval)."""
    size = interval_micros(interval)
    day = F.date_trunc("DAY", ts).cast("timestamp_ntz")
    offset = F.timestamp_diff("MICROSECOND", day, ts)
    return F.timestamp_add("MICROSECOND", F.floor(offset / size) * size, day).cast("timestamp_ntz")


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """One row per tick_id (replays are identical), priced prints only, NULL size as 0."""
    return (ticks.dropDuplicates(["tick_id"])
            .filter(F.col("price").isNotNull() & (F.col("price") > 0))
            .withColumn("size", F.coalesce(F.col("size"), F.lit(0).cast("bigint"))))


def resample_ticks(ticks: DataFrame, interval: str = "1 minute") -> DataFrame:
    """OHLCV per (symbol, bucket): open/close by (trade_ts, tick_id), high/low, volume, trade count."""
    t = clean_ticks(ticks).withColumn("bucket_start", bucket_start(F.col("trade_ts"), interval))
    order = F.struct("trade_ts", "tick_id")
    return t.groupBy("symbol", "bucket_start").agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum("size").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"))


def feed_check_rules() -> dict[str, Column]:
    price, size = F.col("price"), F.col("size")
    return {
        "price_not_null": price.isNull(),
        "size_not_null": size.isNull(),
        "price_positive": price.isNotNull() & (price <= 0),
        "size_non_negative": size.isNotNull() & (size < 0),
        "venue_accepted": F.col("venue").isNotNull() & ~F.col("venue").isin(VENUES),
        "late_arrival": F.timestamp_diff("MICROSECOND", F.col("trade_ts"), F.col("received_at")) > 60_000_000,
    }


def duplicate_tick_rows(ticks: DataFrame) -> DataFrame:
    """Rows whose tick_id occurs more than once (every copy)."""
    counts = ticks.groupBy("tick_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return ticks.join(counts, "tick_id", "left_semi")


def tick_quantiles(ticks: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate price and size quantiles per symbol (rank error at most 1/accuracy of the count).

    ``percentile_approx`` keeps a mergeable summary per partition, so a hot symbol is combined across
    tasks instead of sorted in one.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    t = clean_ticks(ticks)
    agg = t.groupBy("symbol").agg(F.percentile_approx("price", qs, accuracy).alias("p"),
                                  F.percentile_approx("size", qs, accuracy).alias("s"))
    z = F.arrays_zip(qs.alias("q"), F.col("p").alias("price_q"), F.col("s").alias("size_q"))
    return agg.select("symbol", F.inline(z)).select("symbol", "q", "price_q", F.col("size_q").cast("bigint"))


def daily_reconciliation(tick_bars: DataFrame, vendor: DataFrame) -> DataFrame:
    """Full outer comparison of daily tick bars and vendor bars on days with any tick bar."""
    t = tick_bars.select("symbol", F.to_date("bucket_start").alias("date"), F.col("close").alias("tick_close"),
                         F.col("volume").alias("tick_volume"), F.lit(1).alias("_t"))
    days = t.select("date").distinct()
    v = (vendor.select("symbol", F.col("trading_date").alias("date"), F.col("close_price").alias("vendor_close"),
                       F.col("volume").alias("vendor_volume"), F.lit(1).alias("_v"))
         .join(days, "date", "left_semi"))
    j = t.join(v, ["symbol", "date"], "full_outer")
    tc, vc = F.col("tick_close"), F.col("vendor_close")
    in_t, in_v = F.col("_t").isNotNull(), F.col("_v").isNotNull()
    return j.select(
        "symbol", "date",
        F.when(in_t & in_v, "both").when(in_t, "ticks_only").otherwise("vendor_only").alias("presence"),
        "tick_close", "vendor_close",
        F.when(tc.isNotNull() & vc.isNotNull(), safe_div(tc - vc, F.when(vc != 0, vc)) * 100.0).alias("close_diff_pct"),
        "tick_volume", "vendor_volume")
