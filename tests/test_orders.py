from decimal import Decimal

from pyspark.sql import functions as F

from comparing import assert_matches_sql, duck_for
from tessera.operators import orders as om
from tessera.plans import orders as jobs


def test_fct_orders_totals(spark, root_mid):
    fct = jobs.fct_orders(spark, root_mid)
    assert fct.schema["gross_item_sales_amount"].dataType.simpleString() == "decimal(22,2)"
    assert fct.schema["item_discount_amount"].dataType.simpleString() == "decimal(26,2)"
    totals = fct.agg(F.count("*"), F.sum("gross_item_sales_amount"), F.sum("item_discount_amount")).first()
    assert totals[0] == 14743
    assert totals[1] == Decimal("3183256271.63")
    assert totals[2] == Decimal("-159247548.54")


def test_order_models_match_sql(spark, root_small):
    con = duck_for(root_small)
    assert_matches_sql(jobs.fct_orders(spark, root_small), con, om.FCT_ORDERS_SQL)
    assert_matches_sql(jobs.stg_orders(spark, root_small), con, om.STG_ORDERS_SQL)
    assert_matches_sql(jobs.stg_line_items(spark, root_small), con, om.STG_LINE_ITEMS_SQL)
    assert_matches_sql(jobs.order_items(spark, root_small), con, om.ORDER_ITEMS_SQL)
    assert_matches_sql(jobs.order_items_summary(spark, root_small), con, om.ORDER_ITEMS_SUMMARY_SQL)
    assert_matches_sql(jobs.duplicate_line_keys(spark, root_small), con, om.DUPLICATE_LINE_KEYS_SQL)


def test_half_cent_discount_and_orphans(spark):
    # Hand-made orders and lines: a half-cent discount, an order without lines, an orphan line.
    orders = spark.createDataFrame(
        [(1, 10, "O", 100.0, "1996-01-01"), (2, 11, "F", 50.0, "1996-01-02")],
        "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate string")
    lines = spark.createDataFrame(
        [(1, 5, 1, 1.0, 10.05, 0.05, 0.0), (1, 6, 2, 1.0, 0.10, 0.05, 0.0), (3, 7, 1, 1.0, 9.0, 0.1, 0.0)],
        "l_orderkey long, l_partkey long, l_linenumber int, l_quantity double, l_extendedprice double, "
        "l_discount double, l_tax double")
    fct = om.fct_orders(om.stg_orders(orders), om.stg_line_items(lines)).collect()
    assert len(fct) == 1
    # 10.05 * 0.05 = 0.5025 -> 0.50 and 0.10 * 0.05 = 0.005 -> 0.01, rounded per line before summing.
    assert fct[0].item_discount_amount == Decimal("-0.51")
    assert fct[0].gross_item_sales_amount == Decimal("10.15")


def test_surrogate_key_null_part(spark):
    df = spark.createDataFrame([(None, 1)], "l_orderkey long, l_linenumber int")
    key = df.select(om.surrogate_key("l_orderkey", "l_linenumber").alias("k")).first().k
    import hashlib
    assert key == hashlib.md5(b"_dbt_utils_surrogate_key_null_-1").hexdigest()
