"""Data-quality checks and the reports built from stored check results.

Declared tests return their failing rows (no rows means pass). Verdict tables fuse every row-level rule
on one table into a single aggregate pass; only key checks (uniqueness, relationships) add a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import col_


# ---- declared tests: failing rows ---------------------------------------------------------------

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values seen more than once, with their counts."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    return (child.filter(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("_parent_key"), "left_anti"))


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Distinct non-NULL values outside the accepted set, with counts (exact, case-sensitive)."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n")))


def range_violation(col: str | Column, lo=None, hi=None) -> Column:
    """True for a non-NULL value outside the inclusive, optional bounds."""
    c = col_(col)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    return c.isNotNull() & cond


def check_accepted_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    return df.filter(range_violation(col, lo, hi))


# ---- verdict tables --------------------------------------------------------------------------------

@dataclass(frozen=True)
class Test:
    """A declared test: its name, severity and how its failures are counted."""

    name: str
    failures: DataFrame  # one row with a single bigint column ``failures``
    severity: str = "error"


def row_rule_failures(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Counts of rows matching each failure condition, all in one aggregate pass: (test_name, failures)."""
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, cond in enumerate(rules.values())]
    counted = df.agg(*aggs)
    stack = ", ".join(f"'{name}', r{i}" for i, name in enumerate(rules))
    return counted.selectExpr(f"stack({len(rules)}, {stack}) as (test_name, failures)")


def failing_row_tags(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows failing any rule, one row per (row, failed test), tagged with ``test_name`` - one scan."""
    tags = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules.items()]))
    return (df.withColumn("_failed", tags).filter(F.size("_failed") > 0)
            .withColumn("test_name", F.explode("_failed")).drop("_failed"))


def count_as_failures(failing: DataFrame) -> DataFrame:
    return failing.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def verdicts(tests: list[Test], with_severity: bool = True) -> DataFrame:
    """One row per test: failures, and pass / fail (error severity) / warn (warn severity)."""
    parts = [t.failures.select(F.lit(t.name).alias("test_name"), F.lit(t.severity).alias("severity"),
                               F.col("failures").cast("bigint").alias("failures")) for t in tests]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _status(out, with_severity)


def _status(df: DataFrame, with_severity: bool) -> DataFrame:
    status = (F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail"))
    df = df.withColumn("status", status)
    return df.select("test_name", "severity", "failures", "status") if with_severity else \
        df.select("test_name", "failures", "status")


def rule_verdicts(rule_counts: DataFrame, severities: dict[str, str] | None = None,
                  with_severity: bool = True) -> DataFrame:
    """Verdicts for a (test_name, failures) table, with optional per-test severities (default error)."""
    sev = F.lit("error")
    for name, s in (severities or {}).items():
        sev = F.when(F.col("test_name") == name, F.lit(s)).otherwise(sev)
    return _status(rule_counts.withColumn("severity", sev), with_severity)


# ---- monitoring checks -----------------------------------------------------------------------------

def check_freshness(df: DataFrame, col: str, max_hours: int, as_of, check_name: str) -> DataFrame:
    """Latest value of a time column and its age in whole hours (both sides truncated to the hour)."""
    latest = F.max(F.col(col).cast("timestamp_ntz")).alias("latest")
    as_of_ts = F.lit(str(as_of)).cast("timestamp_ntz")
    hours = F.expr("timestampdiff(HOUR, date_trunc('HOUR', latest), date_trunc('HOUR', _as_of))")
    return (df.agg(latest).withColumn("_as_of", as_of_ts)
            .select(F.lit(check_name).alias("check_name"), "latest", hours.cast("bigint").alias("hours_old"),
                    F.lit(max_hours).cast("int").alias("max_hours"))
            .withColumn("status", F.when(F.col("latest").isNull(), "ERROR")
                        .when(F.col("hours_old") <= F.col("max_hours"), "PASS").otherwise("FAIL")))


def check_volume(df: DataFrame, check_name: str, lo: int = 1000, hi: int = 1_000_000) -> DataFrame:
    """Row count (repeats included) within inclusive bounds."""
    return (df.agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(check_name).alias("check_name"), "row_count", F.lit(lo).cast("bigint").alias("lo"),
                    F.lit(hi).cast("bigint").alias("hi"))
            .withColumn("status", F.when(F.col("row_count").between(F.col("lo"), F.col("hi")), "PASS")
                        .otherwise("FAIL")))


STATUS_SET = ["P", "O", "F"]


def expectation_suite(stg: DataFrame, key: str = "order_key", status_col: str = "status_code",
                      price_col: str = "total_price", statuses=STATUS_SET, lo=0, hi=1_000_000) -> DataFrame:
    """Five-rule suite over all rows: key exists, key not NULL, key unique, status in set, price in range.

    Uniqueness counts every row of a duplicate group. Row rules are pre-aggregated per key inside the
    same grouping, so the whole suite costs one shuffle of per-key partial counts. Without a key column the
    first rule fails, and every row counts as one without a key.
    """
    exists = key in stg.columns
    if not exists:
        stg = stg.withColumn(key, F.lit(None).cast("string"))
    per_key = stg.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(status_col).isNotNull() & ~F.col(status_col).isin(list(statuses))).alias("bad_status"),
        F.count_if(range_violation(price_col, lo, hi)).alias("bad_price"),
    )
    totals = per_key.agg(
        F.sum("n").alias("element_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("dup_rows"),
        F.coalesce(F.sum("bad_status"), F.lit(0)).alias("bad_status"),
        F.coalesce(F.sum("bad_price"), F.lit(0)).alias("bad_price"),
    )
    rows = totals.selectExpr(
        "coalesce(element_count, 0) as element_count",
        f"stack(5, '{key}_exists', 0L, '{key}_not_null', null_keys, '{key}_unique', dup_rows, "
        f"'{status_col}_in_set', bad_status, '{price_col}_between', bad_price) as (rule, unexpected_count)")
    met = (F.col("unexpected_count") == 0) & (F.lit(exists) | (F.col("rule") != f"{key}_exists"))
    return rows.select("rule", met.alias("success"),
                       F.col("element_count").cast("bigint"), F.col("unexpected_count").cast("bigint"))


# ---- reports over stored check results --------------------------------------------------------------

def _outcome(df: DataFrame) -> DataFrame:
    passed = (F.col("status") == "PASS") | (F.col("success") == F.lit(True))
    failed = (F.col("status") == "FAIL") | (F.col("success") == F.lit(False))
    return df.withColumn("_outcome", F.when(F.coalesce(passed, F.lit(False)), "pass")
                         .when(F.coalesce(failed, F.lit(False)), "fail").otherwise("error"))


def distinct_results(results: DataFrame) -> DataFrame:
    """Rows identical in every column count once."""
    return results.dropDuplicates()


def run_checks(checks: DataFrame, fail_on_error: bool = False) -> DataFrame:
    """Adds ``overall``: FAIL on every row if any check has status FAIL or success false."""
    bad = (F.col("status") == "FAIL") | (F.col("success") == F.lit(False))
    if fail_on_error:
        bad = bad | (F.col("status") == "ERROR")
    flag = checks.agg(F.max(F.coalesce(bad, F.lit(False)).cast("int")).alias("_bad")).withColumn("_one", F.lit(1))
    return (checks.withColumn("_one", F.lit(1)).join(F.broadcast(flag), "_one").drop("_one")
            .withColumn("overall", F.when(F.col("_bad") == 1, "FAIL").otherwise("PASS")).drop("_bad"))


def quality_summary(results: DataFrame) -> DataFrame:
    r = _outcome(distinct_results(results))
    return (r.groupBy("run_id").agg(
        F.max("run_ts").alias("run_ts"),
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("_outcome") == "pass").alias("passed"),
        F.count_if(F.col("_outcome") == "fail").alias("failed"),
        F.count_if(F.col("_outcome") == "error").alias("errors"))
        .withColumn("pass_rate", F.when(F.col("total_checks") > 0,
                                        F.col("passed") / F.col("total_checks") * 100.0).otherwise(0.0))
        .withColumn("overall_status", F.when(F.col("failed") > 0, "FAIL").otherwise("PASS")))


def quality_by_category(results: DataFrame) -> DataFrame:
    r = distinct_results(results)
    passed = F.coalesce((F.col("status") == "PASS") | (F.col("success") == F.lit(True)), F.lit(False))
    failed = F.coalesce((F.col("status") == "FAIL") | (F.col("success") == F.lit(False)), F.lit(False))
    return r.groupBy("run_id", "category").agg(
        F.count_if(passed).alias("passed"), F.count_if(failed).alias("failed"),
        F.count_if(F.coalesce(F.col("status") == "ERROR", F.lit(False))).alias("errors"))


def failed_checks(results: DataFrame) -> DataFrame:
    r = distinct_results(results)
    failed = F.coalesce((F.col("status") == "FAIL") | (F.col("success") == F.lit(False)), F.lit(False))
    cat = F.concat(F.upper(F.substring("category", 1, 1)), F.lower(F.expr("substring(category, 2)")))
    return r.filter(failed).select(
        "run_id", cat.alias("category"), "check_name",
        F.coalesce("status", F.lit("FAIL")).alias("status"),
        F.coalesce("error", "details").alias("details"))


def quality_trend(results: DataFrame, as_of, days: int = 7) -> DataFrame:
    as_of_ts = F.lit(str(as_of)).cast("timestamp_ntz")
    r = _outcome(distinct_results(results)).filter(
        (F.col("run_ts") >= as_of_ts - F.expr(f"make_dt_interval({int(days)})")) & (F.col("run_ts") <= as_of_ts))
    return (r.groupBy(F.to_date("run_ts").alias("day")).agg(
        F.count_distinct("run_id").alias("runs"), F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("_outcome") == "pass").alias("passed"))
        .withColumn("pass_rate", F.col("passed") / F.col("checks") * 100.0))


CATEGORY_ORDER = ["freshness", "volume", "quality"]


def quality_alert_records(results: DataFrame) -> DataFrame:
    """One outbox alert per run listing its failing checks; severity by failure count."""
    r = _outcome(distinct_results(results))
    rank = F.coalesce(F.array_position(F.array(*[F.lit(c) for c in CATEGORY_ORDER]), F.col("category")),
                      F.lit(len(CATEGORY_ORDER) + 1))
    item = F.when(F.col("_outcome") == "fail", F.struct(
        rank.alias("r"), F.col("category").alias("c"), F.col("check_name").alias("n"),
        F.concat_ws(": ", F.coalesce("category", F.lit("None")), F.coalesce("check_name", F.lit("None"))).alias("line")))
    per_run = r.groupBy("run_id").agg(F.count_if(F.col("_outcome") == "fail").alias("failures"),
                                      F.array_sort(F.collect_list(item)).alias("_items"))
    lines = F.transform("_items", lambda s: F.concat(F.lit("\n- "), s["line"]))
    n = F.col("failures")
    return per_run.select(
        "run_id", F.lit("data_quality").alias("alert_type"),
        F.when(n > 3, "high").when(n >= 1, "medium").otherwise("low").alias("severity"),
        "failures",
        F.when(n > 0, F.format_string("Data Quality Issues Detected (%d failures)", n))
        .otherwise("Data Quality Checks Passed").alias("title"),
        F.when(n > 0, F.concat(F.lit("The following data quality checks failed:"), F.array_join(lines, "")))
        .otherwise("All data quality checks completed successfully").alias("message"))


_OUTCOME_SQL = """case when status = 'PASS' or success then 'pass'
                      when status = 'FAIL' or not success then 'fail' else 'error' end"""

QUALITY_SUMMARY_SQL = f"""
with r as (select distinct * from check_results), o as (select *, {_OUTCOME_SQL} as outcome from r)
select run_id, max(run_ts) as run_ts, count(*) as total_checks,
       count(*) filter (where outcome = 'pass') as passed,
       count(*) filter (where outcome = 'fail') as failed,
       count(*) filter (where outcome = 'error') as errors,
       case when count(*) > 0 then count(*) filter (where outcome = 'pass') / count(*) * 100.0 else 0 end as pass_rate,
       case when count(*) filter (where outcome = 'fail') > 0 then 'FAIL' else 'PASS' end as overall_status
from o group by run_id
"""

QUALITY_BY_CATEGORY_SQL = """
with r as (select distinct * from check_results)
select run_id, category,
       count(*) filter (where coalesce(status = 'PASS' or success, false)) as passed,
       count(*) filter (where coalesce(status = 'FAIL' or not success, false)) as failed,
       count(*) filter (where coalesce(status = 'ERROR', false)) as errors
from r group by run_id, category
"""

FAILED_CHECKS_SQL = """
with r as (select distinct * from check_results)
select run_id, upper(substr(category, 1, 1)) || lower(substr(category, 2)) as category, check_name,
       coalesce(status, 'FAIL') as status, coalesce(error, details) as details
from r where coalesce(status = 'FAIL' or not success, false)
"""

QUALITY_TREND_SQL_TEMPLATE = """
with r as (select distinct * from check_results), o as (select *, {_OUTCOME_SQL} as outcome from r)
select cast(run_ts as date) as day, count(distinct run_id) as runs, count(*) as checks,
       count(*) filter (where outcome = 'pass') as passed,
       count(*) filter (where outcome = 'pass') / count(*) * 100.0 as pass_rate
from o where run_ts >= timestamp '{as_of}' - interval 7 day and run_ts <= timestamp '{as_of}'
group by 1
""".replace("{_OUTCOME_SQL}", _OUTCOME_SQL)

QUALITY_ALERT_RECORDS_SQL = f"""
with r as (select distinct * from check_results), o as (select *, {_OUTCOME_SQL} as outcome from r),
g as (
  select run_id, count(*) filter (where outcome = 'fail') as failures,
         string_agg(chr(10) || '- ' || coalesce(category, 'None') || ': ' || coalesce(check_name, 'None'), ''
                    order by coalesce(list_position(['freshness','volume','quality'], category), 4), category,
                             check_name) filter (where outcome = 'fail') as lines
  from o group by run_id)
select run_id, 'data_quality' as alert_type,
       case when failures > 3 then 'high' when failures >= 1 then 'medium' else 'low' end as severity,
       failures,
       case when failures > 0 then 'Data Quality Issues Detected (' || failures || ' failures)'
            else 'Data Quality Checks Passed' end as title,
       case when failures > 0 then 'The following data quality checks failed:' || lines
            else 'All data quality checks completed successfully' end as message
from g
"""
