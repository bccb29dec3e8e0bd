"""Error-log analytics over a table of error events.

Records are normalised once (latest write per id, severity and category inferred); every other
operator reads those records. Per-pattern reductions are partial aggregates, so a pattern holding a
large share of events is combined map-side. Positions within a pattern and trailing-hour counts are
computed inside time buckets, so no single task has to order a whole hot pattern or the whole log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.columns import epoch_micros, first_match, none_text

SEVERITIES = ["low", "medium", "high", "critical"]
CATEGORIES = ["system", "data_quality", "network", "database", "authentication", "authorization",
              "configuration", "business_logic", "external_service", "performance"]

# Severity by exception class name when none was given.
CRITICAL_TYPES = ["SystemExit", "KeyboardInterrupt", "MemoryError"]
HIGH_TYPES = ["ConnectionError", "TimeoutError", "PermissionError", "FileNotFoundError"]
MEDIUM_TYPES = ["ValueError", "TypeError", "KeyError", "AttributeError"]

# Category by the first keyword found in the lower-cased message, in this order.
CATEGORY_KEYWORDS = [
    (("connection", "network"), "network"),
    (("database", "sql"), "database"),
    (("auth", "login"), "authentication"),
    (("permission", "access"), "authorization"),
    (("config", "setting"), "configuration"),
    (("data", "quality"), "data_quality"),
    (("performance", "timeout"), "performance"),
    (("external", "api"), "external_service"),
]

RATE_LIMITS = {"critical": 5, "high": 20, "medium": 50}
NOTIFY_REPEAT = 5
# Characters of a stack trace that an alert shows.
TRACE_CHARS = 500
RECORD_COLUMNS = ["error_id", "logged_at", "severity", "category", "error_type", "message", "component",
                  "operation", "resolution", "resolved_at", "assigned_to", "ingested_at"]


def inferred_severity(error_type: Column) -> Column:
    return first_match([(error_type.isin(CRITICAL_TYPES), "critical"), (error_type.isin(HIGH_TYPES), "high"),
                        (error_type.isin(MEDIUM_TYPES), "medium")], "low")


def inferred_category(message: Column) -> Column:
    text = F.lower(message)
    rules = [(F.coalesce(F.greatest(*[text.contains(k) for k in words]), F.lit(False)), cat)
             for words, cat in CATEGORY_KEYWORDS]
    return first_match(rules, "system")


def latest_writes(events: DataFrame) -> DataFrame:
    """One row per error_id: greatest ingested_at, then greatest resolved_at (NULL lowest)."""
    payload = F.struct(*[F.col(c) for c in events.columns if c != "error_id"])
    return (events.groupBy("error_id").agg(F.max_by(payload, F.struct("ingested_at", "resolved_at")).alias("e"))
            .select("error_id", "e.*"))


def normalise(events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Flatten context and fill missing severity and category (``extra`` raw columns are kept too)."""
    return events.select(*extra,
        "error_id", "logged_at",
        F.coalesce("severity", inferred_severity(F.col("error_type"))).alias("severity"),
        F.coalesce("category", inferred_category(F.col("message"))).alias("category"),
        "error_type", "message", F.col("context.component").alias("component"),
        F.col("context.operation").alias("operation"), "resolution", "resolved_at", "assigned_to", "ingested_at")


def needed_columns(events: DataFrame, extra: tuple[str | Column, ...] = ()) -> DataFrame:
    """Only the raw columns the error table needs (plus ``extra``), with context cut to its two used fields.

    The latest-write aggregate packs every column into one struct, which Catalyst cannot prune through,
    so the projection comes first; the scan then skips traces, payloads and the unused context leaves.
    """
    plain = ["error_id", "logged_at", "severity", "category", "error_type", "message", "resolution",
             "resolved_at", "assigned_to", "ingested_at"]
    context = F.struct(F.col("context.component").alias("component"), F.col("context.operation").alias("operation"))
    return events.select(*extra, *plain, context.alias("context"))


def error_records(events: DataFrame) -> DataFrame:
    return normalise(latest_writes(needed_columns(events)))


def alert_sources(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The error table twice: with the columns that counts need, and with those and the texts that an alert shows.

    Texts are long, and an aggregate of whole writes takes all their columns along. They are looked up in an aggregate of
    their own, which Spark leaves out where no text is read, so that sorts and joins of errors hold short rows.
    """
    trace = F.substring("stack_trace", 1, TRACE_CHARS).alias("stack_trace")
    writes, order = normalise(events, extra=(trace,)), ["ingested_at", "resolved_at"]
    plain = latest_writes(writes.select("error_id", "logged_at", "severity", "category", "error_type", *order))
    texts = latest_writes(writes.select("error_id", "message", "stack_trace", *order)).drop(*order)
    return plain, plain.join(texts, "error_id", "left")


def with_pattern(records: DataFrame) -> DataFrame:
    return records.withColumn("pattern", F.concat_ws("_", none_text("category"), none_text("error_type")))


def error_patterns(records: DataFrame) -> DataFrame:
    first = F.struct("logged_at", "error_id")
    return with_pattern(records).groupBy("pattern").agg(
        F.min("category").alias("category"), F.min("error_type").alias("error_type"),
        F.count(F.lit(1)).alias("count"), F.min("logged_at").alias("first_seen"),
        F.max("logged_at").alias("last_seen"), F.min_by("severity", first).alias("severity"))


def error_contexts(records: DataFrame) -> DataFrame:
    """Per pattern, counts per component_operation, ordered by each context's first (logged_at, id)."""
    r = with_pattern(records).withColumn("context", F.concat_ws("_", none_text("component"), none_text("operation")))
    per_ctx = r.groupBy("pattern", "context").agg(F.count(F.lit(1)).alias("count"),
                                                  F.min(F.struct("logged_at", "error_id")).alias("first"))
    items = F.array_sort(F.collect_list(F.struct("first", "context", "count")))
    return per_ctx.groupBy("pattern").agg(items.alias("_items")).select(
        "pattern", F.transform("_items", lambda s: F.struct(s["context"].alias("context"),
                                                               s["count"].alias("count"))).alias("contexts"))


def positions_in_group(df: DataFrame, key: str, ts: str, tiebreak: str, bucket: str = "HOUR") -> DataFrame:
    """Adds ``position`` (1, 2, ...) within ``key`` by (ts, tiebreak), skew-safe.

    The position is the count of the key's rows in earlier time buckets (a small per-bucket aggregate
    with a running sum) plus the row number inside the bucket, so a key with a huge share of rows is
    ordered bucket by bucket in many tasks rather than in one.
    """
    b = df.withColumn("_bucket", F.date_trunc(bucket, F.col(ts)))
    per_bucket = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = per_bucket.withColumn(
        "_before", F.coalesce(F.sum("_n").over(Window.partitionBy(key).orderBy("_bucket")
                                               .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inside = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak))
    return (b.withColumn("_inside", inside).join(before.drop("_n"), [key, "_bucket"])
            .withColumn("position", (F.col("_before") + F.col("_inside")).cast("bigint"))
            .drop("_bucket", "_inside", "_before"))


def errors_to_notify(records: DataFrame, repeat: int = NOTIFY_REPEAT) -> DataFrame:
    """High or critical records, and every record from a pattern's (repeat+1)-th occurrence on."""
    r = positions_in_group(with_pattern(records), "pattern", "logged_at", "error_id")
    severe = F.col("severity").isin("high", "critical")
    return r.filter(severe | (F.col("position") > repeat)).select(
        "error_id", "pattern", F.col("position").alias("occurrence"), "severity",
        F.when(severe, F.col("severity")).otherwise("repeat").alias("reason"))


def error_rate_breaches(records: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """At every record, per limited severity, the count in the trailing hour (open lower bound).

    Counts per minute tell in which minutes a limit can be reached at all; only their records are evaluated. The
    count at a record is that of the sixty minutes before its own, plus those of its own minute up to it, less
    those of the minute an hour earlier up to the same moment. So no task orders more than one minute of records.
    A record asks once for all severities, and each minute has a row with the counts before it, so the ordered rows are few and short.
    """
    limits = list((limits or RATE_LIMITS).items())
    hour, minute = 3_600_000_000, F.floor(F.col("at") / 60_000_000)
    timed = records.select("error_id", F.col("severity").alias("s"), epoch_micros("logged_at").alias("at")).withColumn("minute", minute)
    limited = timed.filter(F.col("s").isin([s for s, _ in limits]))
    after = F.explode(F.sequence(F.lit(0), F.lit(60))).alias("after")
    per_minute = limited.groupBy("s", "minute").agg(F.count(F.lit(1)).alias("n")).select("s", "minute", "n", after)
    # Per severity, the count of the sixty minutes before, or NULL where the limit can't be reached.
    most = [F.coalesce(F.sum(F.when(F.col("s") == s, F.col("n"))), F.lit(0)) for s, _ in limits]
    before = [F.coalesce(F.sum(F.when((F.col("s") == s) & (F.col("after") > 0), F.col("n"))), F.lit(0)) for s, _ in limits]
    busy = (per_minute.groupBy((F.col("minute") + F.col("after")).alias("minute"))
            .agg(*[F.when(most[i] >= n, before[i]).alias(f"before_{i}") for i, (_, n) in enumerate(limits)])
            .filter(F.coalesce(*[F.col(f"before_{i}") for i in range(len(limits))]).isNotNull()))
    evaluated = timed.join(busy.select("minute"), "minute", "left_semi")
    moments = F.explode(F.array(F.struct(F.col("at").alias("moment"), F.lit(1).alias("sign")),
                                F.struct((F.col("at") - hour).alias("moment"), F.lit(-1).alias("sign")))).alias("m")
    asked = evaluated.select("error_id", moments).select("error_id", F.col("m.moment").alias("at"), F.col("m.sign").alias("sign"))
    earlier = busy.select((F.col("minute") * 60_000_000).alias("at"), F.lit(0).alias("sign"), *[f"before_{i}" for i in range(len(limits))])
    placed = (limited.select("s", "at", F.lit(0).alias("sign")).unionByName(asked, allowMissingColumns=True)
              .unionByName(earlier, allowMissingColumns=True))
    w = Window.partitionBy(minute).orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    own = F.col("sign") > 0
    reached = placed.select("error_id", "sign", F.when(own, F.col("at")).otherwise(F.col("at") + hour).alias("at"), *[
        (F.count_if(F.col("s") == s).over(w) + F.when(own, F.max(f"before_{i}").over(w)).otherwise(0)).alias(f"reached_{i}")
        for i, (s, _) in enumerate(limits)])
    counts = F.array(*[F.struct(F.lit(s).alias("severity"), F.col(f"count_{i}").alias("count"), F.lit(int(n)).cast("bigint").alias("threshold"))
                       for i, (s, n) in enumerate(limits)])
    return (reached.filter(F.col("sign") != 0).groupBy("error_id", "at")
            .agg(*[F.sum(F.col("sign") * F.col(f"reached_{i}")).alias(f"count_{i}") for i in range(len(limits))])
            .select("error_id", "at", F.explode(counts).alias("c")).filter(F.col("c.count") >= F.col("c.threshold"))
            .select("error_id", F.timestamp_add("MICROSECOND", "at", F.lit("1970-01-01").cast("timestamp_ntz")).alias("logged_at"), "c.*"))


def error_alert_records(records: DataFrame, notify: DataFrame, breaches: DataFrame) -> DataFrame:
    """System alerts: notified errors (trace cut to 500 characters) and rate breaches (always high).

    ``records`` must carry ``stack_trace`` next to the normalised columns.
    """
    notified = notify.select("error_id").join(records, "error_id").select(
        F.col("error_id").alias("ref"), F.lit("system").alias("alert_type"), "severity",
        F.concat(F.lit("Error: "), none_text("error_type")).alias("title"), "message",
        F.col("logged_at").alias("created_at"), F.substring("stack_trace", 1, TRACE_CHARS).alias("trace"))
    return notified.unionByName(breaches.select(
        F.concat_ws(":", "error_id", "severity").alias("ref"), F.lit("system").alias("alert_type"),
        F.lit("high").alias("severity"), F.lit("Error threshold exceeded").alias("title"),
        F.format_string("Error threshold exceeded: %d %s errors in the last hour (threshold: %d)",
                        "count", "severity", "threshold").alias("message"),
        F.col("logged_at").alias("created_at"), F.lit(None).cast("string").alias("trace")))


def retain_errors(records: DataFrame, as_of, days: int = 30) -> DataFrame:
    cutoff = F.lit(str(as_of)).cast("timestamp_ntz") - F.expr(f"make_dt_interval({int(days)})")
    return records.filter(F.col("logged_at") >= cutoff)


def error_recency(records: DataFrame, as_of) -> DataFrame:
    now = F.lit(str(as_of)).cast("timestamp_ntz")
    ts = F.col("logged_at")
    return records.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(ts > now - F.expr("INTERVAL 1 HOUR")).alias("last_hour"),
        F.count_if(ts > now - F.expr("INTERVAL 1 DAY")).alias("last_day"),
        F.count_if(ts > now - F.expr("INTERVAL 7 DAYS")).alias("last_week"))


def error_breakdown(records: DataFrame) -> DataFrame:
    """Counts for every severity and category value (zeros included) in a single aggregate pass."""
    dims = [("severity", v) for v in SEVERITIES] + [("category", v) for v in CATEGORIES]
    counts = records.agg(*[F.count_if(F.col(d) == v).alias(f"c{i}") for i, (d, v) in enumerate(dims)])
    stack = ", ".join(f"'{d}', '{v}', c{i}" for i, (d, v) in enumerate(dims))
    return counts.selectExpr(f"stack({len(dims)}, {stack}) as (dimension, value, count)")


def top_error_patterns(patterns: DataFrame, k: int = 10) -> DataFrame:
    ranked = patterns.orderBy(F.col("count").desc(), F.col("first_seen").asc(), F.col("pattern").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("first_seen").asc(), F.col("pattern").asc())
    return ranked.select(F.row_number().over(w).alias("rank"), "pattern", "count", "severity", "category")


def resolve_errors(records: DataFrame, resolutions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the latest resolution per id; returns (records, resolutions for unknown ids)."""
    latest = resolutions.groupBy("error_id").agg(
        F.max_by(F.struct("resolution", "resolved_at", "assigned_to"), "resolved_at").alias("r"))
    applied = records.join(latest, "error_id", "left").select(
        *[F.when(F.col("r").isNotNull(), F.col(f"r.{c}")).otherwise(F.col(c)).alias(c)
          if c in ("resolution", "resolved_at", "assigned_to") else F.col(c) for c in RECORD_COLUMNS])
    unknown = latest.join(records.select("error_id"), "error_id", "left_anti")
    return applied, unknown


def approx_reach(records_with_context: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct users and sessions per pattern from mergeable HLL sketches (exact in small counts)."""
    r = with_pattern(records_with_context)
    return r.groupBy("pattern").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_k)).alias("sessions"))
