"""Outcome of scheduled runs from the log of task attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import first_match, seconds_between

FAILED_STATES = ("failed", "upstream_failed")
FINISHED_STATES = ("success", "skipped")
# States of a task that broke by itself, not because of a task before it.
BROKEN_STATES = ("failed", "up_for_retry")


def schedule_run_summary(attempts: DataFrame) -> DataFrame:
    """One row per (dag_id, run_id): counts, outcome, duration and the first task that broke a failed run.

    The last attempt of a task decides its state. Attempts are totalled per task and tasks per run, so a run
    with very many attempts is combined before each shuffle.
    """
    tasks = attempts.groupBy("dag_id", "run_id", "task_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("start_ts").alias("started_at"), F.max("end_ts").alias("ended_at"),
        F.max_by(F.struct("state", "end_ts"), F.struct("try_number", "attempt_id")).alias("last"))
    state, end = F.col("last.state"), F.col("last.end_ts")
    broken = F.when(state.isin(*BROKEN_STATES), F.struct(end.isNull().alias("open"), end.alias("end_ts"), "task_id"))
    runs = tasks.groupBy("dag_id", "run_id").agg(
        F.count("task_id").alias("tasks"), F.sum("attempts").alias("attempts"),
        F.count_if(F.col("attempts") > 1).alias("retried_tasks"),
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.count_if(state.isin(*FAILED_STATES)).alias("failed"),
        F.count_if(~F.coalesce(state.isin(*FINISHED_STATES), F.lit(False))).alias("unfinished"),
        F.min(broken).alias("broken"))
    outcome = first_match([(F.col("failed") > 0, "failed"), (F.col("unfinished") == 0, "success")], "open")
    return runs.select(
        "dag_id", "run_id", "tasks", "attempts", "retried_tasks", outcome.alias("outcome"), "started_at", "ended_at",
        seconds_between("started_at", "ended_at").alias("duration_seconds"),
        F.when(F.col("failed") > 0, F.col("broken.task_id")).alias("broken_by"))


# Reference SQL (DuckDB) of the run summary.
SCHEDULE_RUN_SUMMARY_SQL = """
with last as (
  select dag_id, run_id, task_id, state, end_ts,
         row_number() over (partition by dag_id, run_id, task_id order by try_number desc, attempt_id desc) as rn
  from task_runs),
first_broken as (
  select dag_id, run_id, task_id,
         row_number() over (partition by dag_id, run_id order by end_ts nulls last, task_id) as rn
  from last where rn = 1 and state in ('failed', 'up_for_retry')),
states as (
  select dag_id, run_id, count(*) filter (where state in ('failed', 'upstream_failed')) as failed,
         count(*) filter (where state in ('success', 'skipped')) as finished, count(*) as n
  from last where rn = 1 group by all),
counts as (select dag_id, run_id, task_id, count(*) as n from task_runs group by all),
retried as (select dag_id, run_id, count(*) filter (where n > 1) as retried_tasks from counts group by all),
runs as (
  select dag_id, run_id, count(distinct task_id) as tasks, count(*) as attempts, min(start_ts) as started_at,
         max(end_ts) as ended_at
  from task_runs group by all)
select dag_id, run_id, tasks, attempts, retried_tasks,
       case when failed > 0 then 'failed' when finished = n then 'success' else 'open' end as outcome,
       started_at, ended_at, epoch_us(ended_at - started_at) / 1000000.0 as duration_seconds,
       case when failed > 0 then b.task_id end as broken_by
from runs join states using (dag_id, run_id) join retried using (dag_id, run_id)
left join (select * from first_broken where rn = 1) b using (dag_id, run_id)
"""
