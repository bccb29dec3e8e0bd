"""Order mart: staging views, line discounts, per-order totals and the order fact table.

Money arrives as doubles and is cast to ``decimal(12,2)`` in staging, so every later sum is exact and
the per-line discount is rounded once, before summing.

The fact is planned as aggregate-then-join: line items are reduced to one row per ``order_key``
(partial aggregation before the shuffle), then joined once to orders on the same key. The aggregate's
hash partitioning on ``order_key`` is reused by the join, so lineitem is shuffled once, as partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import discounted_amount, money, surrogate_key


def stg_orders(orders: DataFrame) -> DataFrame:
    """Five renamed, typed columns per order; nothing filtered, status kept as stored."""
    return orders.select(
        F.col("o_orderkey").alias("order_key"),
        F.col("o_custkey").alias("customer_key"),
        F.col("o_orderstatus").alias("status_code"),
        money("o_totalprice").alias("total_price"),
        F.to_date("o_orderdate").alias("order_date"),
    )


def stg_line_items(lineitem: DataFrame) -> DataFrame:
    """One row per line with a hashed ``order_item_key`` of order key and line number (not unique)."""
    return lineitem.select(
        surrogate_key("l_orderkey", "l_linenumber").alias("order_item_key"),
        F.col("l_orderkey").alias("order_key"),
        F.col("l_partkey").alias("part_key"),
        F.col("l_linenumber").alias("line_number"),
        money("l_quantity").alias("quantity"),
        money("l_extendedprice").alias("extended_price"),
        money("l_discount").alias("discount_percentage"),
        money("l_tax").alias("tax_rate"),
    )


def order_items(stg_o: DataFrame, stg_l: DataFrame) -> DataFrame:
    """Lines inner-joined to their orders, with the negative per-line discount amount."""
    return stg_l.join(stg_o, "order_key", "inner").select(
        "order_item_key", "order_key", "order_date", "customer_key", "part_key", "line_number",
        "extended_price",
        discounted_amount("extended_price", "discount_percentage").alias("item_discount_amount"),
    )


def _line_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_key").agg(
        F.sum("extended_price").alias("gross_item_sales_amount"),
        F.sum("item_discount_amount").alias("item_discount_amount"),
    )


def order_items_summary(items: DataFrame) -> DataFrame:
    """Per order: sum of line prices and of the already rounded line discounts."""
    return _line_totals(items)


def fct_orders(stg_o: DataFrame, stg_l: DataFrame) -> DataFrame:
    """Order fact: staged order columns plus both line totals; orders without lines drop out.

    Lines are totalled per order before the join. Because ``order_key`` is unique in orders, joining
    the totals equals totalling the joined lines, and lines without an order vanish in the inner join.
    """
    lines = stg_l.select(
        "order_key", "extended_price",
        discounted_amount("extended_price", "discount_percentage").alias("item_discount_amount"),
    )
    return stg_o.join(_line_totals(lines), "order_key", "inner").select(
        "order_key", "customer_key", "status_code", "total_price", "order_date",
        "gross_item_sales_amount", "item_discount_amount",
    )


def discount_violations(fct: DataFrame) -> DataFrame:
    """Singular test: fact orders whose discount total is positive (NULL totals pass)."""
    return fct.filter(F.col("item_discount_amount") > 0)


def date_violations(fct: DataFrame, as_of, lo: str = "1990-01-01") -> DataFrame:
    """Singular test: fact orders dated after ``as_of`` or before ``lo`` (NULL dates pass)."""
    d = F.col("order_date")
    return fct.filter((d > F.to_date(F.lit(str(as_of)))) | (d < F.to_date(F.lit(lo))))


# Reference SQL of the order fact, used to test the DataFrame plan against DuckDB.
FCT_ORDERS_SQL = """
with o as (
  select o_orderkey as order_key, o_custkey as customer_key, o_orderstatus as status_code,
         cast(o_totalprice as decimal(12,2)) as total_price, cast(o_orderdate as date) as order_date
  from orders),
l as (
  select l_orderkey as order_key,
         cast(l_extendedprice as decimal(12,2)) as extended_price,
         cast(-(cast(l_extendedprice as decimal(12,2)) * cast(l_discount as decimal(12,2))) as decimal(16,2)) as disc
  from lineitem)
select o.order_key, o.customer_key, o.status_code, o.total_price, o.order_date,
       cast(sum(l.extended_price) as decimal(22,2)) as gross_item_sales_amount,
       cast(sum(l.disc) as decimal(26,2)) as item_discount_amount
from o join l on o.order_key = l.order_key
group by all
"""

STG_ORDERS_SQL = """
select o_orderkey as order_key, o_custkey as customer_key, o_orderstatus as status_code,
       cast(o_totalprice as decimal(12,2)) as total_price, cast(o_orderdate as date) as order_date
from orders
"""

STG_LINE_ITEMS_SQL = """
select md5(coalesce(cast(l_orderkey as varchar), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(cast(l_linenumber as varchar), '_dbt_utils_surrogate_key_null_')) as order_item_key,
       l_orderkey as order_key, l_partkey as part_key, l_linenumber as line_number,
       cast(l_quantity as decimal(12,2)) as quantity, cast(l_extendedprice as decimal(12,2)) as extended_price,
       cast(l_discount as decimal(12,2)) as discount_percentage, cast(l_tax as decimal(12,2)) as tax_rate
from lineitem
"""

ORDER_ITEMS_SQL = """
select md5(coalesce(cast(l_orderkey as varchar), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(cast(l_linenumber as varchar), '_dbt_utils_surrogate_key_null_')) as order_item_key,
       l_orderkey as order_key, cast(o_orderdate as date) as order_date, o_custkey as customer_key,
       l_partkey as part_key, l_linenumber as line_number,
       cast(l_extendedprice as decimal(12,2)) as extended_price,
       cast(-(cast(l_extendedprice as decimal(12,2)) * cast(l_discount as decimal(12,2))) as decimal(16,2))
         as item_discount_amount
from lineitem join orders on l_orderkey = o_orderkey
"""

ORDER_ITEMS_SUMMARY_SQL = """
select l_orderkey as order_key,
       cast(sum(cast(l_extendedprice as decimal(12,2))) as decimal(22,2)) as gross_item_sales_amount,
       cast(sum(cast(-(cast(l_extendedprice as decimal(12,2)) * cast(l_discount as decimal(12,2)))
                     as decimal(16,2))) as decimal(26,2)) as item_discount_amount
from lineitem join orders on l_orderkey = o_orderkey
group by l_orderkey
"""

DISCOUNT_VIOLATIONS_SQL = f"select * from ({FCT_ORDERS_SQL}) f where item_discount_amount > 0"

DATE_VIOLATIONS_SQL = (f"select * from ({FCT_ORDERS_SQL}) f "
                       "where order_date > date '2001-08-02' or order_date < date '1990-01-01'")

DUPLICATE_LINE_KEYS_SQL = f"""
select order_item_key, count(*) as n from ({STG_LINE_ITEMS_SQL}) s group by 1 having count(*) > 1
"""

ORPHAN_LINE_ITEMS_SQL = """
select * from lineitem l
where l_orderkey is not null and not exists (select 1 from orders o where o.o_orderkey = l.l_orderkey)
"""
