"""The history of the order fact, extended by one build a day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import order_changes as oc
from tessera.operators import order_history as oh
from tessera.session import run_folder
from tessera.sources import store
from tessera.sources.tables import read_source

STATES = "fct_orders_states"


def stored_states(spark: SparkSession, warehouse: str, before: date | None = None) -> DataFrame | None:
    """The changed states of all days, or of those ``before`` one, each day as it was built last."""
    root = f"{warehouse}/{STATES}"
    days = [d for d in store.list_subfolders(spark, root) if before is None or d < f"day={before}"]
    newest = [f"{root}/{d}/{store.list_subfolders(spark, f'{root}/{d}')[-1]}" for d in days]
    return spark.read.parquet(*newest) if newest else None


def build_order_history(spark: SparkSession, root: str, day: date, warehouse: str) -> None:
    """Store the orders that ``day`` changed. Only these are computed, and no earlier day is written again.

    Building a day again changes nothing. If more of an earlier day's changes have landed since, build that day and
    all later ones again, in order.
    """
    written = F.to_date("changed_at")
    orders, lines = (read_source(spark, root, t).filter(written <= F.lit(day)) for t in ("order_changes", "line_changes"))
    touched = oc.change_days(orders.filter(written == F.lit(day)), lines.filter(written == F.lit(day))).select("order_key")
    changed = oh.changed_states(stored_states(spark, warehouse, day), touched, orders, lines)
    store.publish(changed.withColumn("valid_from", F.lit(day)), f"{warehouse}/{STATES}", f"day={day}")


def order_fact_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Build all days with changes that aren't stored yet; returns every version of every order."""
    out = warehouse or run_folder(spark, "order_fact_history")
    logs = [read_source(spark, root, t).select(F.to_date("changed_at").alias("day")) for t in ("order_changes", "line_changes")]
    built = set(store.list_subfolders(spark, f"{out}/{STATES}"))
    for row in logs[0].unionByName(logs[1]).filter("day is not null").distinct().orderBy("day").collect():
        if f"day={row.day}" not in built:
            build_order_history(spark, root, row.day, out)
    states = stored_states(spark, out)
    if states is None:  # Both logs are empty.
        nothing = oc.order_fact(read_source(spark, root, "order_changes"), read_source(spark, root, "line_changes"))
        states = nothing.select("order_key", F.struct(*oh.VALUES).alias("state"), F.col("build_date").alias("valid_from"))
    return oh.order_versions(states)
