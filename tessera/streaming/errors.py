"""Streaming error-log jobs: ingest with quarantine, pattern counters with notifications, hourly rates.

Events arrive as landed files read with the declared schema. Each micro-batch merges its events into a
keyed record table (latest write per error id wins, as in the batch error table), which tells the records
that changed and what they were before. Pattern counters and notifications are worked out again for the
patterns those records belong or belonged to, so a rewrite of an old record moves it exactly.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tessera.functions.columns import epoch_micros, first_match
from tessera.operators import errors as er
from tessera.operators.ticks import bucket_start, interval_micros
from tessera.plans.errors import ERROR_PATTERNS_SQL, error_records_sql, severity_sql
from tessera.sources.schemas import ERROR_EVENTS
from tessera.streaming.tables import EpochLog, KeyedTable, keyed_join, run_available

S, L, B, TS = T.StringType(), T.LongType(), T.BooleanType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


RECORD_SCHEMA = _schema(("error_id", S), ("logged_at", TS), ("severity", S), ("category", S), ("error_type", S),
                        ("message", S), ("component", S), ("operation", S), ("resolution", S),
                        ("resolved_at", TS), ("assigned_to", S), ("ingested_at", TS))
# What the pattern counters need of a record.
PATTERN_RECORD = _schema(("error_id", S), ("logged_at", TS), ("severity", S), ("category", S), ("error_type", S), ("pattern", S),
                         ("resolved_at", TS), ("ingested_at", TS))
QUARANTINE_SCHEMA = _schema(("error_id", S), ("logged_at", TS), ("ingested_at", TS), ("reason", S), ("raw", S))
PATTERN_SCHEMA = _schema(("pattern", S), ("category", S), ("error_type", S), ("count", L), ("first_seen", TS),
                         ("last_seen", TS), ("severity", S))
HEAD_ENTRY = T.StructType([T.StructField("logged_at", TS), T.StructField("error_id", S),
                           T.StructField("severity", S)])
# The pattern table keeps, next to the counters, the pattern's first records (its notification head). A pattern that lost
# all its records stays with a count of 0.
PATTERN_STATE_SCHEMA = T.StructType(PATTERN_SCHEMA.fields + [T.StructField("head", T.ArrayType(HEAD_ENTRY))])
NOTIFIED_SCHEMA = _schema(("error_id", S), ("pattern", S), ("severity", S), ("reason", S))
# The windows that hold an event: the starts of the oldest and the newest, in microseconds since 1970, and the step between them.
RATE_EVENT = _schema(("error_id", S), ("severity", S), ("logged_at", TS), ("oldest", L), ("newest", L), ("step", L))
RATE_SCHEMA = _schema(("window_start", TS), ("severity", S), ("count", L), ("breach", B))


def event_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed error-event files as a stream, oldest first, with the declared schema."""
    return (spark.readStream.schema(ERROR_EVENTS).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def record_table(spark: SparkSession, out: str) -> KeyedTable:
    return KeyedTable(spark, f"{out}/error_records", ["error_id"], RECORD_SCHEMA)


def merge_records(records: KeyedTable, incoming: DataFrame, epoch: int) -> DataFrame:
    """Merge writes into ``records``, the latest one per error winning, in one pass over stored and new rows.

    Returns the winners that changed, each with the earlier winner as ``old`` (NULL for a new error). Exact repeats and
    replays of an older write leave the winner unchanged, so they change nothing. Both the batch and the changes are stored
    and read back: Spark fits the number of tasks to the data neither in plans that read a stream nor in cached ones.
    """
    order = ["ingested_at", "resolved_at"]
    rest = T.StructType([records.schema[c] for c in (*order, *[c for c in records.schema.fieldNames() if c not in ("error_id", *order)])])
    row = F.struct(*rest.fieldNames())
    landed = EpochLog(records.spark, f"{records.path}_landed", records.schema)
    changes = EpochLog(records.spark, f"{records.path}_changes", T.StructType(records.schema.fields + [T.StructField("old", rest)]))
    landed.append(epoch, incoming)
    both = (records.log(before=epoch).select("error_id", row.alias("row"), F.lit(False).alias("landed"))
            .unionByName(landed.written(epoch).select("error_id", row.alias("row"), F.lit(True).alias("landed"))))
    merged = both.groupBy("error_id").agg(F.max("row").alias("row"), F.max(F.when(~F.col("landed"), F.col("row"))).alias("old"),
                                          F.max("landed").alias("landed"))
    changes.append(epoch, merged.filter(F.col("landed") & ~F.col("row").eqNullSafe(F.col("old"))).select("error_id", "row.*", "old"))
    records.write(epoch, changes.written(epoch))
    return changes.written(epoch)


def moved_records(changed: DataFrame, counted: list[str]) -> DataFrame:
    """Changed records that differ in a column that is ``counted``: a new resolution, say, moves nothing."""
    return changed.filter(~F.struct(*counted).eqNullSafe(F.struct(*[F.col(f"old.{c}").alias(c) for c in counted])))


def touched_groups(moved: DataFrame, keys: list[str]) -> DataFrame:
    """The groups by ``keys`` that moved records belong or belonged to."""
    groups = F.array(*[F.struct(*[F.col(row + k).alias(k) for k in keys]) for row in ("", "old.")])
    return moved.select(F.explode(groups).alias("group")).select("group.*").filter(F.col(keys[0]).isNotNull()).distinct()


# ---- ingest ------------------------------------------------------------------------------------------


def quarantine_reason(events: DataFrame):
    """Why a raw event cannot be merged, or NULL. Allowed values are compared as exact text."""
    sev, cat = F.col("severity"), F.col("category")
    return first_match([
        (F.col("error_id").isNull(), "missing error_id"),
        (F.col("logged_at").isNull(), "missing logged_at"),
        (sev.isNotNull() & ~sev.isin(er.SEVERITIES), "severity not allowed"),
        (cat.isNotNull() & ~cat.isin(er.CATEGORIES), "category not allowed"),
    ], F.lit(None).cast("string"))


def ingest_batch(records: KeyedTable, quarantine: EpochLog):
    def handle(batch: DataFrame, epoch: int) -> None:
        checked = batch.withColumn("_reason", quarantine_reason(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        bad = checked.filter(F.col("_reason").isNotNull())
        quarantine.append(epoch, bad.select("error_id", "logged_at", "ingested_at", F.col("_reason").alias("reason"),
                                            F.to_json(F.struct(*[F.col(c) for c in batch.columns])).alias("raw")))
        good = er.normalise(checked.filter(F.col("_reason").isNull()).drop("_reason"))
        merge_records(records, good, epoch)
        checked.unpersist()
    return handle


def error_log_ingest(spark: SparkSession, landing: str, out: str, files_per_trigger: int = 1) -> DataFrame:
    """Ingest landed error events into the error table; returns the table after the last landed file.

    Invalid rows go to ``<out>/error_quarantine`` with a reason. Progress is kept in
    ``<out>/_checkpoints/error_log_ingest``; a rerun only reads files landed since.
    """
    records = record_table(spark, out)
    quarantine = EpochLog(spark, f"{out}/error_quarantine", QUARANTINE_SCHEMA)
    run_available(event_stream(spark, landing, files_per_trigger), f"{out}/_checkpoints/error_log_ingest",
                  ingest_batch(records, quarantine))
    return records.current()


# ---- pattern counters and notifications ------------------------------------------------------------------


def first_k(entries: DataFrame, k: int) -> DataFrame:
    """Per pattern, the k first entries by (logged_at, error_id) as a sorted array.

    ``row_number() <= k`` lets Spark cut each group to k rows before the shuffle (a partial window
    group limit), so a pattern with a huge share of records ships at most k rows per task.
    """
    w = Window.partitionBy("pattern").orderBy("logged_at", "error_id")
    top = entries.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    return top.groupBy("pattern").agg(
        F.array_sort(F.collect_list(F.struct("logged_at", "error_id", "severity"))).alias("head"))


def pattern_batch(spark: SparkSession, out: str, repeat: int = er.NOTIFY_REPEAT):
    records = KeyedTable(spark, f"{out}/error_pattern_records", ["error_id"], PATTERN_RECORD)
    patterns = KeyedTable(spark, f"{out}/error_patterns", ["pattern"], PATTERN_STATE_SCHEMA)
    notified = KeyedTable(spark, f"{out}/errors_notified", ["error_id"], NOTIFIED_SCHEMA)
    emitted = EpochLog(spark, f"{out}/error_notifications", NOTIFIED_SCHEMA)
    counted = ["pattern", "logged_at", "severity", "category", "error_type"]

    def members(heads: DataFrame, rank: int) -> DataFrame:
        """The first records of patterns, ranked by how recent the knowledge of them is."""
        return heads.select("pattern", F.explode("head").alias("h")).select(
            "h.error_id", F.struct(F.lit(rank).alias("rank"), "pattern", "h.severity").alias("known"), F.lit(rank == 1).alias("in_head"))

    def handle(batch: DataFrame, epoch: int) -> None:
        changed = merge_records(records, er.with_pattern(er.normalise(batch)), epoch)
        moved = moved_records(changed, ["pattern", "logged_at", "severity", "category", "error_type"])
        touched = touched_groups(moved, ["pattern"])
        now = records.current(before=epoch + 1).join(touched, "pattern", "left_semi")
        state = er.error_patterns(now).join(first_k(now, repeat), "pattern")
        patterns.write(epoch, touched.join(state, "pattern", "left").fillna(0, ["count"]))

        # Notifications can change for the records that moved and for those that are or were among a pattern's first.
        fresh = moved.select("error_id", F.struct(F.lit(2).alias("rank"), "pattern", "severity").alias("known"), F.lit(False).alias("in_head"))
        judged = (members(patterns.rows_for(touched, epoch), 0).unionByName(members(patterns.written(epoch), 1)).unionByName(fresh)
                  .groupBy("error_id").agg(F.max("known").alias("known"), F.max("in_head").alias("in_head"))
                  .select("error_id", "known.pattern", "known.severity", "in_head"))
        severe = F.coalesce(F.col("severity").isin("high", "critical"), F.lit(False))
        judged = (judged.withColumn("notify", severe | ~F.col("in_head"))
                  .withColumn("reason", F.when(severe, F.col("severity")).otherwise("repeat")))
        notified.write(epoch, judged.filter("notify"), deletes=judged.filter("not notify"))
        emitted.append(epoch, keyed_join(notified.written(epoch), emitted.read(before=epoch).select("error_id"), ["error_id"], "left_anti"))

    return handle, patterns, notified


def stream_error_patterns(spark: SparkSession, landing: str, out: str, files_per_trigger: int = 1) -> DataFrame:
    """Pattern counters after the last landed file; the notified set is kept in ``<out>/errors_notified``."""
    handle, patterns, _ = pattern_batch(spark, out)
    run_available(event_stream(spark, landing, files_per_trigger), f"{out}/_checkpoints/stream_error_patterns",
                  handle)
    return patterns.current().filter("count > 0").select(*PATTERN_SCHEMA.fieldNames())


def notified_errors(spark: SparkSession, out: str) -> DataFrame:
    """The current set of records that warrant a notification (ids, pattern, severity and reason)."""
    return KeyedTable(spark, f"{out}/errors_notified", ["error_id"], NOTIFIED_SCHEMA).current()


# ---- hourly rates per severity ----------------------------------------------------------------------------


def holding_windows(moment: Column, slide: str, length: str) -> Column:
    """Starts of the sliding windows [start, start + length) that hold ``moment``."""
    step, size = interval_micros(slide), interval_micros(length)
    base = bucket_start(moment, slide)
    starts = F.transform(F.sequence(F.lit(0), F.lit(-(-size // step) - 1)),
                         lambda k: F.timestamp_add("MICROSECOND", -k * F.lit(step).cast("bigint"), base))
    return F.filter(starts, lambda start: F.timestamp_diff("MICROSECOND", start, moment) < size)


def window_starts(records: DataFrame, slide: str, length: str) -> DataFrame:
    """One row per (record, window) for the sliding windows [start, start + length) holding logged_at."""
    return records.select("*", F.explode(holding_windows(F.col("logged_at"), slide, length)).alias("window_start"))


def error_rates(events: DataFrame, slide: str, length: str, lateness: str) -> DataFrame:
    """Distinct errors and moments with the range of windows that hold them, over a stream of events in ingestion order.

    Events ingested more than ``lateness`` after they were logged don't count. The state has one row for each event,
    which Spark drops once no event can share a window with it.
    """
    late, keep = interval_micros(lateness), interval_micros(lateness) + interval_micros(length)
    on_time = er.normalise(events).filter(epoch_micros("ingested_at") - epoch_micros("logged_at") <= late)
    timed = on_time.select("error_id", "severity", "logged_at", F.timestamp_micros(epoch_micros("logged_at")).alias("moment"))
    once = timed.withWatermark("moment", f"{keep} microseconds").dropDuplicates(["error_id", "severity", "moment"])
    step, moment = F.lit(interval_micros(slide)).cast("bigint"), epoch_micros("logged_at")
    ended = moment - F.lit(interval_micros(length)).cast("bigint")
    return once.select("error_id", "severity", "logged_at", (ended - F.pmod(ended, step) + step).alias("oldest"),
                       (moment - F.pmod(moment, step)).alias("newest"), step.alias("step"))


def at_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz"))


def window_gains(fresh: DataFrame, known: DataFrame) -> DataFrame:
    """By how many distinct errors ``fresh`` events raise each window and severity, given the events ``known`` before.

    An error counts in a window with its first event there. Windows are intervals, so only the neighbours in time among
    an error's events can have counted it, and those left are a range again. Events with the same range are counted
    before it is spread over its windows. Events without an id give their windows a row but count as no error.
    """
    rows = fresh.withColumn("known", F.lit(False)).unionByName(known.withColumn("known", F.lit(True)))
    # Events without an id needn't meet, so they are spread by their time.
    error = Window.partitionBy("error_id", "severity", F.when(F.col("error_id").isNull(), F.col("logged_at")))
    before = F.lag("newest").over(error.orderBy("logged_at", F.desc("known")))
    after = F.last(F.when(F.col("known"), F.col("oldest")), True).over(
        error.orderBy(F.desc("logged_at"), "known").rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.withColumn("_before", before).withColumn("_after", after).filter(~F.col("known"))
    # greatest and least pass over a neighbour that doesn't exist.
    ranges = (placed.select("error_id", "severity", "step", F.greatest("oldest", F.col("_before") + F.col("step")).alias("first"),
                            F.least("newest", F.col("_after") - F.col("step")).alias("last"))
              .filter(F.col("first") <= F.col("last")).groupBy("severity", "step", "first", "last").agg(F.count("error_id").alias("n")))
    return (ranges.select("severity", "n", F.explode(F.sequence("first", "last", "step")).alias("start"))
            .groupBy(at_micros(F.col("start")).alias("window_start"), "severity").agg(F.sum("n").alias("gain")))


def rate_batch(spark: SparkSession, out: str, limits: dict[str, int] | None = None):
    seen = EpochLog(spark, f"{out}/error_rate_events", RATE_EVENT)
    rates = KeyedTable(spark, f"{out}/error_rates", ["window_start", "severity"], RATE_SCHEMA)
    outbox = EpochLog(spark, f"{out}/error_rate_alerts", RATE_SCHEMA)
    limit_of = F.create_map(*[x for s, n in (limits or er.RATE_LIMITS).items() for x in (F.lit(s), F.lit(int(n)).cast("bigint"))])

    def handle(batch: DataFrame, epoch: int) -> None:
        # Stored and read back, so that Spark fits the number of tasks to the data.
        seen.append(epoch, batch)
        fresh = seen.written(epoch)
        oldest = fresh.agg(F.min("oldest")).first()[0]
        if oldest is None:
            return
        # No earlier event, count or alert matters to this batch unless it is as young as the batch's oldest window.
        known = seen.read(before=epoch).filter(F.col("newest") >= oldest)
        recent = F.col("window_start") >= at_micros(F.lit(oldest).cast("bigint"))
        earlier = rates.current(before=epoch).filter(recent).select("window_start", "severity", "count")
        grown = window_gains(fresh, known).join(earlier, ["window_start", "severity"], "left").select(
            "window_start", "severity", (F.col("gain") + F.coalesce("count", F.lit(0))).alias("count"))
        rates.write(epoch, grown.withColumn("breach", F.coalesce(F.col("count") >= F.element_at(limit_of, F.col("severity")), F.lit(False))))
        sent = outbox.read(before=epoch).filter(recent).select("window_start", "severity")
        outbox.append(epoch, rates.written(epoch).filter(recent & F.col("breach")).join(sent, ["window_start", "severity"], "left_anti"))

    return handle, rates


def stream_error_rates(spark: SparkSession, landing: str, out: str, files_per_trigger: int = 1, slide: str = "5 minutes",
                       length: str = "1 hour", lateness: str = "1 hour", limits: dict[str, int] | None = None) -> DataFrame:
    """Hourly counts per severity after the last landed file; first breaches go to ``error_rate_alerts``.

    Counts only grow: neither a late event nor a later write of an error takes anything back.
    """
    handle, rates = rate_batch(spark, out, limits)
    run_available(error_rates(event_stream(spark, landing, files_per_trigger), slide, length, lateness),
                  f"{out}/_checkpoints/stream_error_rates", handle, output_mode="update")
    return rates.current()


# ---- reference SQL (DuckDB) of the final tables, over the whole landed event table ----------------------

def _ingest_sql() -> str:
    valid = (f"(select * from error_events where error_id is not null and logged_at is not null"
             f" and (severity is null or severity in {tuple(er.SEVERITIES)})"
             f" and (category is null or category in {tuple(er.CATEGORIES)}))")
    return error_records_sql(valid)


def _rates_sql(slide_minutes: int = 5, length_minutes: int = 60, lateness_minutes: int = 60) -> str:
    limits = " ".join(f"when '{s}' then {n}" for s, n in er.RATE_LIMITS.items())
    n = -(-length_minutes // slide_minutes)
    return f"""
with ok as (select error_id, logged_at, coalesce(severity, {severity_sql('error_type')}) as severity
            from error_events where ingested_at - logged_at <= to_minutes({lateness_minutes})),
w as (select error_id, severity, logged_at,
             time_bucket(to_minutes({slide_minutes}), logged_at) - to_minutes(cast({slide_minutes} * k as bigint))
                 as window_start
      from ok cross join range({n}) t(k))
select window_start, severity, count(distinct error_id) as count,
       coalesce(count(distinct error_id) >= case severity {limits} end, false) as breach
from w where logged_at >= window_start and logged_at < window_start + to_minutes({length_minutes})
group by window_start, severity
"""


ERROR_LOG_INGEST_SQL = _ingest_sql()
STREAM_ERROR_RATES_SQL = _rates_sql()
STREAM_ERROR_PATTERNS_SQL = ERROR_PATTERNS_SQL
