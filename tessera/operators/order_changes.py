"""The order fact kept up to date from write logs of order headers and lines.

Both logs hold whole rows with a ``change_id``: per key the row with the greatest one counts, and a deleting row
leaves nothing. Only orders that a batch of changes touches are computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import orders as om


def current_rows(changes: DataFrame, *key: str) -> DataFrame:
    """The latest write of every key, without keys whose latest write deletes them."""
    rest = [c for c in changes.columns if c not in key]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*rest), "change_id").alias("latest"))
    return latest.select(*key, "latest.*").filter(~F.coalesce("deleted", F.lit(False)))


def change_days(order_changes: DataFrame, line_changes: DataFrame) -> DataFrame:
    """Latest day on which each order or one of its lines was written."""
    day = F.to_date("changed_at").alias("build_date")
    written = order_changes.select(F.col("o_orderkey").alias("order_key"), day).unionByName(
        line_changes.select(F.col("l_orderkey").alias("order_key"), day))
    return written.groupBy("order_key").agg(F.max("build_date").alias("build_date"))


def order_fact(order_changes: DataFrame, line_changes: DataFrame) -> DataFrame:
    """The order fact over all current headers and lines, with the day of each order's latest change."""
    headers = om.stg_orders(current_rows(order_changes, "o_orderkey"))
    lines = om.stg_line_items(current_rows(line_changes, "l_orderkey", "l_linenumber"))
    return om.fct_orders(headers, lines).join(change_days(order_changes, line_changes), "order_key")


def update_order_fact(fact: DataFrame, touched: DataFrame, order_changes: DataFrame,
                      line_changes: DataFrame) -> DataFrame:
    """``fact`` with the ``touched`` orders computed again from both logs; all other rows stay as they are.

    An order that lost its header or its last line leaves the fact. ``touched`` has one column, ``order_key``.
    """
    headers = order_changes.join(touched, F.col("o_orderkey") == F.col("order_key"), "left_semi")
    lines = line_changes.join(touched, F.col("l_orderkey") == F.col("order_key"), "left_semi")
    return fact.join(touched, "order_key", "left_anti").unionByName(order_fact(headers, lines))


# Reference SQL (DuckDB): the order fact over the current rows of both logs.
ORDER_MART_SQL = f"""
with orders as (
  select * from (select *, row_number() over (partition by o_orderkey order by change_id desc) as rn
                 from order_changes) c where rn = 1 and deleted is distinct from true),
lineitem as (
  select * from (select *, row_number() over (partition by l_orderkey, l_linenumber order by change_id desc) as rn
                 from line_changes) c where rn = 1 and deleted is distinct from true),
days as (
  select order_key, max(day) as build_date
  from (select o_orderkey as order_key, cast(changed_at as date) as day from order_changes
        union all select l_orderkey, cast(changed_at as date) from line_changes) w group by 1)
select f.*, build_date from ({om.FCT_ORDERS_SQL}) f join days using (order_key)
"""
