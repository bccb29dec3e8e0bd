"""How prices moved after each label of the performance fact, to judge the labelling rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.bars import series

HORIZONS = (1, 5, 20)
LABEL_TYPES = ("trading_signal", "trend_strength", "rsi_signal")


def signal_backtest(fact: DataFrame) -> DataFrame:
    """Number, mean and share of gains of the forward returns that follow each label, per horizon in rows.

    A bar without a bar ``horizon`` rows later has no forward return and is not counted. Bars are first totalled
    per combination of the three labels, of which there are at most a few dozen, so no bar is repeated for
    each label and horizon.
    """
    close = F.col("close_price")
    ahead = fact.select(*LABEL_TYPES, *[
        ((F.lead(close, h).over(series()) - close) / close * 100.0).alias(f"return_{h}") for h in HORIZONS])
    totals = ahead.groupBy(*LABEL_TYPES).agg(*[
        F.struct(F.lit(h).alias("horizon"), F.count(f"return_{h}").alias("bars"), F.sum(f"return_{h}").alias("total"),
                 F.count_if(F.col(f"return_{h}") > 0).alias("gains")).alias(f"horizon_{h}") for h in HORIZONS])
    labels = F.array(*[F.struct(F.lit(t).alias("label_type"), F.col(t).alias("label")) for t in LABEL_TYPES])
    rows = (totals.select(labels.alias("labels"), F.explode(F.array(*[f"horizon_{h}" for h in HORIZONS])).alias("h"))
            .select(F.explode("labels").alias("l"), "h").select("l.*", "h.*").filter("bars > 0"))
    return rows.groupBy("label_type", "label", "horizon").agg(
        F.sum("bars").alias("bars"), (F.sum("total") / F.sum("bars")).alias("mean_return"),
        (F.sum("gains") / F.sum("bars")).alias("hit_rate"))
