"""Nightly builds of the order fact from the write logs of orders and lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import order_changes as oc
from tessera.session import run_folder
from tessera.sources import store
from tessera.sources.tables import read_source

MART = "fct_orders_current"
BUILDS = "fct_orders_builds"


def last_build(spark: SparkSession, warehouse: str) -> date | None:
    """The latest day that a finished build took in."""
    builds = store.read_log(spark, warehouse, BUILDS)
    return None if builds is None else builds.agg(F.max("day")).first()[0]


def build_order_mart(spark: SparkSession, root: str, day: date, warehouse: str) -> DataFrame:
    """Take the changes of ``day`` into the stored fact and publish it as its newest version.

    An order that changed on that day is computed from all its changes up to the latest day built, so building a
    day again, also an earlier one, changes nothing unless more of its changes have landed. The first build
    takes in everything up to ``day``.
    """
    newest = max(day, last_build(spark, warehouse) or day)
    on_day, known = F.to_date("changed_at") == F.lit(day), F.to_date("changed_at") <= F.lit(newest)
    orders, lines = read_source(spark, root, "order_changes"), read_source(spark, root, "line_changes")
    stored = store.read_latest(spark, warehouse, MART)
    if stored is None:
        fact = oc.order_fact(orders.filter(known), lines.filter(known))
    else:
        touched = oc.change_days(orders.filter(on_day), lines.filter(on_day)).select("order_key")
        fact = oc.update_order_fact(stored, touched, orders.filter(known), lines.filter(known))
    version = store.publish(fact, warehouse, MART)
    store.append(spark.createDataFrame([(day,)], "day date"), warehouse, BUILDS)
    return spark.read.parquet(version)


def order_mart_incremental(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Run one build for every day with changes since the last build; returns the stored fact."""
    out = warehouse or run_folder(spark, "order_mart_incremental")
    logs = read_source(spark, root, "order_changes").select("changed_at").unionByName(
        read_source(spark, root, "line_changes").select("changed_at"))
    days = logs.select(F.to_date("changed_at").alias("day")).filter("day is not null").distinct()
    built = last_build(spark, out)
    if built is not None:
        days = days.filter(F.col("day") > F.lit(built))
    for row in days.orderBy("day").collect():
        build_order_mart(spark, root, row.day, out)
    stored = store.read_latest(spark, out, MART)
    if stored is None:
        return oc.order_fact(read_source(spark, root, "order_changes"), read_source(spark, root, "line_changes"))
    return stored
