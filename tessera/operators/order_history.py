"""Every version that each order of the fact has had, from one set of changed orders for each build day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import order_changes as oc
from tessera.operators import orders as om

VALUES = ["customer_key", "status_code", "total_price", "order_date", "gross_item_sales_amount", "item_discount_amount"]


def changed_states(states: DataFrame | None, touched: DataFrame, order_changes: DataFrame, line_changes: DataFrame) -> DataFrame:
    """(order_key, state) of the ``touched`` orders that aren't as they were; ``state`` is NULL for an order that left the fact.

    ``states`` has the changed states of all earlier days with their ``valid_from``, and the logs end with the day itself.
    """
    headers = order_changes.join(touched, F.col("o_orderkey") == F.col("order_key"), "left_semi")
    lines = line_changes.join(touched, F.col("l_orderkey") == F.col("order_key"), "left_semi")
    fact = oc.order_fact(headers, lines).select("order_key", F.struct(*VALUES).alias("state"))
    now = touched.join(fact, "order_key", "left")
    if states is None:
        return now.filter("state is not null")
    # The state is wrapped, because max_by would pass over a NULL one.
    last = states.join(touched, "order_key", "left_semi").groupBy("order_key").agg(F.max_by(F.struct("state"), "valid_from").alias("last"))
    return now.join(last, "order_key", "left").filter(~F.col("state").eqNullSafe(F.col("last.state"))).select("order_key", "state")


def order_versions(states: DataFrame) -> DataFrame:
    """One row for each version: it is valid until the order's next state, or still, with a NULL ``valid_to``."""
    following = F.lead("valid_from").over(Window.partitionBy("order_key").orderBy("valid_from"))
    versions = states.withColumn("valid_to", following).filter("state is not null")
    return versions.select("order_key", "state.*", "valid_from", "valid_to")


_KEYS = 10**12  # Above all order keys: one order fact holds the orders of every day, told apart by their keys.

_BUILD_DAYS_SQL = """select day, row_number() over (order by day) as n
from (select cast(changed_at as date) as day from order_changes union select cast(changed_at as date) from line_changes) d where day is not null"""


def _rows_by_day_sql(log: str, order_key: str, key: str) -> str:
    return f"""select * exclude (n, rn) replace (n * {_KEYS} + {order_key} as {order_key})
from (select c.*, n, row_number() over (partition by n, {key} order by change_id desc) as rn
      from {log} c join days on cast(changed_at as date) <= day) r where rn = 1 and deleted is distinct from true"""


# Reference SQL (DuckDB): the whole order fact as of every build day, and its unbroken runs of equal rows.
ORDER_HISTORY_SQL = f"""
with days as ({_BUILD_DAYS_SQL}),
orders as ({_rows_by_day_sql("order_changes", "o_orderkey", "o_orderkey")}),
lineitem as ({_rows_by_day_sql("line_changes", "l_orderkey", "l_orderkey, l_linenumber")}),
fact as (select order_key % {_KEYS} as order_key, order_key // {_KEYS} as n, {", ".join(VALUES)} from ({om.FCT_ORDERS_SQL}) f),
runs as (select *, n - row_number() over (partition by order_key, {", ".join(VALUES)} order by n) as run from fact),
versions as (select order_key, {", ".join(VALUES)}, min(n) as first, max(n) as last from runs group by order_key, {", ".join(VALUES)}, run)
select order_key, {", ".join(VALUES)}, a.day as valid_from, b.day as valid_to
from versions join days a on a.n = first left join days b on b.n = last + 1
"""
