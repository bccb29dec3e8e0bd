"""Per-symbol market analysis: latest metrics, alert rules, summaries, advice and reports.

Rules look at each symbol's latest bar only. Indicators are window columns over the symbol partitioning;
the per-symbol reductions that follow (``max_by`` on the date) group by the same key, so Spark reuses
the window's hash partitioning and the whole analysis costs one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.columns import first_match, safe_div
from tessera.operators.indicators import technical_indicators

# Alert thresholds of the monitor.
PRICE_CHANGE_PCT = 5.0
PRICE_CHANGE_HIGH_PCT = 10.0
VOLUME_SPIKE_RATIO = 2.0
RSI_OVERBOUGHT = 70.0
RSI_OVERSOLD = 30.0
VOLATILITY_LIMIT = 0.02
HIGH_VOLATILITY = 0.03

# Advice texts of the analysis report, in the order they are given.
ADVICE_BULLISH = "Consider buying on dips - bullish trend detected"
ADVICE_BEARISH = "Consider selling or shorting - bearish trend detected"
ADVICE_OVERBOUGHT = "RSI indicates overbought condition - consider taking profits"
ADVICE_OVERSOLD = "RSI indicates oversold condition - potential buying opportunity"
ADVICE_VOLUME = "High volume detected - significant price movement expected"
ADVICE_VOLATILITY = "High volatility - use stop-loss orders for risk management"
ADVICE_PRICE_MOVE = "Significant price movement - monitor closely for trend continuation"


def analysed(bars: DataFrame) -> DataFrame:
    """Bars with non-NULL close, the indicators, and the lagged closes the summaries need."""
    w = Window.partitionBy("symbol").orderBy("trading_date")
    ind = technical_indicators(bars.filter(F.col("close_price").isNotNull()))
    return (ind.withColumn("_prev_close", F.lag("close_price", 1).over(w))
            .withColumn("_close_4_back", F.lag("close_price", 4).over(w)))


def _per_symbol(ind: DataFrame, *needed: str) -> DataFrame:
    """One row per symbol: the ``needed`` columns of its latest row (as ``l``), row count, first close and mean volume.

    Spark can't prune a struct's columns ahead of the aggregate, and each indicator that nobody reads may cost another
    sort of the whole series.
    """
    latest = F.struct(*needed)
    return ind.groupBy("symbol").agg(
        F.max_by(latest, "trading_date").alias("l"),
        F.count(F.lit(1)).alias("n"),
        F.min_by("close_price", "trading_date").alias("first_close"),
        F.avg("volume").alias("avg_volume"))


def latest_metrics(ind: DataFrame) -> DataFrame:
    s = _per_symbol(ind, "trading_date", "close_price", "_prev_close", "volume", "volume_ratio", "rsi", "volatility", "ma_20", "ma_50")
    prev = F.coalesce(F.col("l._prev_close"), F.col("l.close_price"))
    return s.select(
        "symbol", F.col("l.trading_date").alias("trading_date"), F.col("l.close_price").alias("current_price"),
        (safe_div(F.col("l.close_price") - prev, prev) * 100.0).alias("price_change_percent"),
        F.col("l.volume").alias("volume"), F.col("l.volume_ratio").alias("volume_ratio"),
        F.col("l.rsi").alias("rsi"), F.col("l.volatility").alias("volatility"),
        F.col("l.ma_20").alias("ma_20"), F.col("l.ma_50").alias("ma_50"))


def _alert(cond: Column, kind: str, severity: Column | str, value: Column, threshold: float) -> Column:
    sev = severity if isinstance(severity, Column) else F.lit(severity)
    return F.when(cond, F.struct(F.lit(kind).alias("alert_type"), sev.alias("severity"),
                                 value.cast("double").alias("value"), F.lit(float(threshold)).alias("threshold")))


def anomaly_array(latest: DataFrame) -> Column:
    pc, vr, rsi, vol = (F.col(c) for c in ("price_change_percent", "volume_ratio", "rsi", "volatility"))
    return F.array_compact(F.array(
        _alert(F.abs(pc) > PRICE_CHANGE_PCT, "price_change",
               F.when(F.abs(pc) > PRICE_CHANGE_HIGH_PCT, "high").otherwise("medium"), pc, PRICE_CHANGE_PCT),
        _alert(vr > VOLUME_SPIKE_RATIO, "volume_spike", "medium", vr, VOLUME_SPIKE_RATIO),
        F.when(rsi > RSI_OVERBOUGHT, _alert(F.lit(True), "rsi_overbought", "medium", rsi, RSI_OVERBOUGHT))
        .otherwise(_alert(rsi < RSI_OVERSOLD, "rsi_oversold", "medium", rsi, RSI_OVERSOLD)),
        _alert(vol > VOLATILITY_LIMIT, "high_volatility", "medium", vol, VOLATILITY_LIMIT)))


def market_anomalies(latest: DataFrame) -> DataFrame:
    """One row per alert raised on a symbol's latest metrics; NULL metrics raise nothing."""
    return (latest.select("symbol", F.explode(anomaly_array(latest)).alias("a"))
            .select("symbol", "a.alert_type", "a.severity", "a.value", "a.threshold"))


def performance_summary(ind: DataFrame) -> DataFrame:
    s = _per_symbol(ind, "close_price", "_prev_close", "_close_4_back", "volume", "volatility", "rsi")
    close, n = F.col("l.close_price"), F.col("n")
    prev = F.col("l._prev_close")
    day = F.when(n > 1, close - prev).otherwise(F.lit(0.0))
    return s.select(
        "symbol", close.alias("current_price"), day.alias("day_change"),
        F.when(n > 1, safe_div(close - prev, prev) * 100.0).otherwise(F.lit(0.0)).alias("day_change_percent"),
        F.when(n > 5, (safe_div(close, F.col("l._close_4_back")) - 1) * 100.0).otherwise(F.lit(0.0))
        .alias("week_change_percent"),
        ((safe_div(close, F.col("first_close")) - 1) * 100.0).alias("month_change_percent"),
        F.col("l.volume").alias("volume"), "avg_volume",
        F.col("l.volatility").alias("volatility"), F.col("l.rsi").alias("rsi"))


def risk_level(vol: Column) -> Column:
    return first_match([(vol > HIGH_VOLATILITY, "high"), (vol > VOLATILITY_LIMIT, "medium")], "low")


def technical_summary(ind: DataFrame) -> DataFrame:
    s = _per_symbol(ind, "close_price", "ma_5", "ma_20", "ma_50", "rsi", "bb_upper", "bb_lower", "macd", "macd_signal", "volatility")
    l5, l20, l50 = F.col("l.ma_5"), F.col("l.ma_20"), F.col("l.ma_50")
    rsi, close = F.col("l.rsi"), F.col("l.close_price")
    return s.select(
        "symbol",
        first_match([((l5 > l20) & (l20 > l50), "bullish")], "bearish").alias("trend"),
        first_match([(rsi > RSI_OVERBOUGHT, "overbought"), (rsi < RSI_OVERSOLD, "oversold")], "neutral")
        .alias("rsi_signal"),
        first_match([(close > F.col("l.bb_upper"), "upper"), (close < F.col("l.bb_lower"), "lower")], "middle")
        .alias("bollinger_position"),
        first_match([(F.col("l.macd") > F.col("l.macd_signal"), "bullish")], "bearish").alias("macd_signal"),
        risk_level(F.col("l.volatility")).alias("risk_level"))


def recommendations(tech: DataFrame, perf: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Ordered advice list per symbol."""
    high_moves = (anomalies.filter((F.col("alert_type") == "price_change") & (F.col("severity") == "high"))
                  .groupBy("symbol").agg(F.count(F.lit(1)).alias("_high_moves")))
    joined = tech.join(perf.select("symbol", "volume", "avg_volume", "volatility"), "symbol") \
        .join(high_moves, "symbol", "left")
    fixed = F.array_compact(F.array(
        F.when(F.col("trend") == "bullish", ADVICE_BULLISH).otherwise(ADVICE_BEARISH),
        F.when(F.col("rsi_signal") == "overbought", ADVICE_OVERBOUGHT)
        .when(F.col("rsi_signal") == "oversold", ADVICE_OVERSOLD),
        F.when(F.col("volume") > F.col("avg_volume") * 1.5, ADVICE_VOLUME),
        F.when(F.col("volatility") > HIGH_VOLATILITY, ADVICE_VOLATILITY)))
    moves = F.array_repeat(F.lit(ADVICE_PRICE_MOVE), F.coalesce(F.col("_high_moves"), F.lit(0)).cast("int"))
    return joined.select("symbol", F.concat(fixed, moves).alias("advice"))


def portfolio_summary(latest: DataFrame, anomalies: DataFrame) -> DataFrame:
    per_symbol_alerts = anomalies.groupBy("symbol").agg(F.count(F.lit(1)).alias("_alerts"))
    s = latest.join(per_symbol_alerts, "symbol", "left")
    agg = s.agg(
        F.count(F.lit(1)).alias("total_symbols"),
        F.coalesce(F.sum("_alerts"), F.lit(0)).cast("bigint").alias("total_alerts"),
        F.count("_alerts").alias("symbols_with_alerts"),
        F.avg("volatility").alias("average_volatility"), F.avg("rsi").alias("average_rsi"),
        F.coalesce(F.min("price_change_percent"), F.lit(0.0)).alias("min_change"),
        F.coalesce(F.max("price_change_percent"), F.lit(0.0)).alias("max_change"),
        F.coalesce(F.avg("price_change_percent"), F.lit(0.0)).alias("avg_change"))
    av, ta = F.col("average_volatility"), F.col("total_alerts")
    return agg.withColumn("risk_assessment", first_match(
        [((av > HIGH_VOLATILITY) | (ta > 3), "high"), ((av > VOLATILITY_LIMIT) | (ta > 1), "medium")], "low"))


def market_alert_records(anomalies: DataFrame, as_of) -> DataFrame:
    """Outbox rows, one per anomaly; the id is a hash of symbol, rule and run time, so reruns replace."""
    created = F.lit(str(as_of)).cast("timestamp_ntz")
    return anomalies.select(
        F.sha2(F.concat_ws("|", "symbol", "alert_type", created.cast("string")), 256).alias("alert_id"),
        F.lit("data_quality").alias("alert_type"),
        F.when(F.col("severity") == "high", "high").otherwise("medium").alias("severity"),
        F.concat(F.lit("Stock Alert - "), F.col("symbol")).alias("title"),
        created.alias("created_at"), "symbol", F.col("alert_type").alias("rule"), "value", "threshold",
        F.format_string("%s: %s value %.4f crossed threshold %.4f", F.col("symbol"), F.col("alert_type"),
                        F.col("value"), F.col("threshold")).alias("message"))


def snapshot_manifest(bars: DataFrame, as_of) -> DataFrame:
    stamp = F.date_format(F.lit(str(as_of)).cast("timestamp_ntz"), "yyyyMMdd_HHmmss")
    return bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("records_count"), F.min("trading_date").alias("start_date"),
        F.max("trading_date").alias("end_date")).select(
        "symbol", F.lit("stock_data").alias("data_type"), stamp.alias("stamp"), "records_count", "start_date",
        "end_date")


def analysis_report(ind: DataFrame, profiles: DataFrame, as_of) -> DataFrame:
    """Nested analysis document per symbol: profile, performance, technical, risk, anomalies, advice."""
    latest = latest_metrics(ind)
    anomalies = market_anomalies(latest)
    perf = performance_summary(ind)
    tech = technical_summary(ind)
    advice = recommendations(tech, perf, anomalies)
    alerts = anomalies.groupBy("symbol").agg(
        F.collect_list(F.struct("alert_type", "severity", "value", "threshold")).alias("anomalies"))
    prof_cols = [c for c in profiles.columns if c != "symbol"]
    return (perf.join(tech, "symbol").join(advice, "symbol").join(alerts, "symbol", "left")
            .join(profiles, "symbol", "left")
            .select("symbol", F.lit(str(as_of)).cast("timestamp_ntz").alias("analysis_time"),
                    F.struct(*[F.col(c) for c in prof_cols]).alias("company_info"),
                    F.struct("current_price", "day_change", "day_change_percent", "week_change_percent",
                             "month_change_percent", "volume", "avg_volume", "volatility", "rsi")
                    .alias("performance"),
                    F.struct("trend", "rsi_signal", "bollinger_position", "macd_signal").alias("technical_analysis"),
                    F.struct(F.col("risk_level").alias("level"), F.col("volatility")).alias("risk_assessment"),
                    F.coalesce("anomalies", F.array()).alias("anomalies"),
                    F.col("advice").alias("recommendations")))


# ---- reference SQL (DuckDB) for the per-symbol analysis --------------------------------------------------

def analysis_sql(source_sql: str, select: str) -> str:
    """Wraps a final ``select`` over CTEs ind, latest, anomalies, perf, tech for bars from ``source_sql``."""
    from tessera.operators.indicators import indicators_cte
    return f"""
with loaded as ({source_sql}), {indicators_cte('loaded')},
ranked as (select *, lag(close_price) over (partition by symbol order by trading_date) as prev_close,
                  lag(close_price, 4) over (partition by symbol order by trading_date) as close_4_back,
                  row_number() over (partition by symbol order by trading_date desc) as rn_desc,
                  count(*) over (partition by symbol) as n,
                  first_value(close_price) over (partition by symbol order by trading_date) as first_close,
                  avg(volume) over (partition by symbol) as avg_volume
           from ind),
last_row as (select * from ranked where rn_desc = 1),
latest as (select symbol, trading_date, close_price as current_price,
                  (close_price - coalesce(prev_close, close_price)) / coalesce(prev_close, close_price) * 100
                    as price_change_percent,
                  volume, volume_ratio, rsi, volatility, ma_20, ma_50 from last_row),
anomalies as (
  select symbol, 'price_change' as alert_type,
         case when abs(price_change_percent) > 10 then 'high' else 'medium' end as severity,
         price_change_percent as value, 5.0 as threshold from latest where abs(price_change_percent) > 5
  union all select symbol, 'volume_spike', 'medium', volume_ratio, 2.0 from latest where volume_ratio > 2
  union all select symbol, 'rsi_overbought', 'medium', rsi, 70.0 from latest where rsi > 70
  union all select symbol, 'rsi_oversold', 'medium', rsi, 30.0 from latest where rsi < 30
  union all select symbol, 'high_volatility', 'medium', volatility, 0.02 from latest where volatility > 0.02),
perf as (select symbol, close_price as current_price,
                case when n > 1 then close_price - prev_close else 0 end as day_change,
                case when n > 1 then (close_price - prev_close) / prev_close * 100 else 0 end as day_change_percent,
                case when n > 5 then (close_price / close_4_back - 1) * 100 else 0 end as week_change_percent,
                (close_price / first_close - 1) * 100 as month_change_percent,
                volume, avg_volume, volatility, rsi from last_row),
tech as (select symbol,
                case when ma_5 > ma_20 and ma_20 > ma_50 then 'bullish' else 'bearish' end as trend,
                case when rsi > 70 then 'overbought' when rsi < 30 then 'oversold' else 'neutral' end as rsi_signal,
                case when close_price > bb_upper then 'upper' when close_price < bb_lower then 'lower'
                     else 'middle' end as bollinger_position,
                case when macd > macd_signal then 'bullish' else 'bearish' end as macd_signal,
                case when volatility > 0.03 then 'high' when volatility > 0.02 then 'medium' else 'low' end
                  as risk_level
         from last_row)
{select}
"""


def technical_indicators_sql(source_sql: str) -> str:
    from tessera.operators.indicators import INDICATOR_COLUMNS
    return analysis_sql(source_sql, f"select symbol, trading_date, {', '.join(INDICATOR_COLUMNS)} from ind")


PORTFOLIO_SELECT = """
select count(*) as total_symbols, coalesce(sum(a), 0) as total_alerts, count(a) as symbols_with_alerts,
       avg(volatility) as average_volatility, avg(rsi) as average_rsi,
       coalesce(min(price_change_percent), 0) as min_change, coalesce(max(price_change_percent), 0) as max_change,
       coalesce(avg(price_change_percent), 0) as avg_change,
       case when avg(volatility) > 0.03 or coalesce(sum(a), 0) > 3 then 'high'
            when avg(volatility) > 0.02 or coalesce(sum(a), 0) > 1 then 'medium' else 'low' end as risk_assessment
from latest left join (select symbol, count(*) as a from anomalies group by symbol) c using (symbol)
"""

RECOMMENDATIONS_SELECT = f"""
select t.symbol, list_filter([
    case when trend = 'bullish' then '{ADVICE_BULLISH}' else '{ADVICE_BEARISH}' end,
    case when t.rsi_signal = 'overbought' then '{ADVICE_OVERBOUGHT}'
         when t.rsi_signal = 'oversold' then '{ADVICE_OVERSOLD}' end,
    case when p.volume > p.avg_volume * 1.5 then '{ADVICE_VOLUME}' end,
    case when p.volatility > 0.03 then '{ADVICE_VOLATILITY}' end], lambda x: x is not null)
  || list_resize(['{ADVICE_PRICE_MOVE}'], coalesce(h.k, 0), '{ADVICE_PRICE_MOVE}') as advice
from tech t join perf p using (symbol)
left join (select symbol, count(*) as k from anomalies where alert_type = 'price_change' and severity = 'high'
           group by symbol) h using (symbol)
"""
