"""Warehouse build of the order mart and its declared tests, as jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import orders as om
from tessera.operators import quality as dq
from tessera.session import run_folder
from tessera.sources import store
from tessera.sources.tables import read_source

# Run date of the nightly build over the shared order tables (orders end on 2001-08-01).
ORDERS_AS_OF = "2001-08-02"


class DataQualityError(RuntimeError):
    """An error-severity test returned rows."""


def staged(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (om.stg_orders(read_source(spark, root, "orders")),
            om.stg_line_items(read_source(spark, root, "lineitem")))


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    return staged(spark, root)[0]


def stg_line_items(spark: SparkSession, root: str) -> DataFrame:
    return staged(spark, root)[1]


def order_items(spark: SparkSession, root: str) -> DataFrame:
    return om.order_items(*staged(spark, root))


def order_items_summary(spark: SparkSession, root: str) -> DataFrame:
    return om.order_items_summary(order_items(spark, root))


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    return om.fct_orders(*staged(spark, root))


def discount_violations(spark: SparkSession, root: str) -> DataFrame:
    return om.discount_violations(fct_orders(spark, root))


def date_violations(spark: SparkSession, root: str, as_of: str = ORDERS_AS_OF) -> DataFrame:
    return om.date_violations(fct_orders(spark, root), as_of)


def duplicate_line_keys(spark: SparkSession, root: str) -> DataFrame:
    return dq.check_unique(stg_line_items(spark, root), "order_item_key")


def orphan_line_items(spark: SparkSession, root: str) -> DataFrame:
    return dq.check_relationships(read_source(spark, root, "lineitem"), "l_orderkey",
                                  read_source(spark, root, "orders"), "o_orderkey")


def _order_tests(orders: DataFrame, lineitem: DataFrame, stg_o: DataFrame, fct: DataFrame):
    """The seven declared tests of the order sources and fact: (name, severity, failing rows, counter)."""
    rows = dq.count_as_failures
    distinct = dq.count_as_failures
    return [
        ("orders_o_orderkey_not_null", "error", dq.check_not_null(orders, "o_orderkey"), rows),
        ("orders_o_orderkey_unique", "error", dq.check_unique(orders, "o_orderkey"), distinct),
        ("lineitem_l_orderkey_relationships", "error",
         dq.check_relationships(lineitem, "l_orderkey", orders, "o_orderkey"), rows),
        ("fct_orders_order_key_unique", "error", dq.check_unique(fct, "order_key"), distinct),
        ("fct_orders_order_key_not_null", "error", dq.check_not_null(fct, "order_key"), rows),
        ("fct_orders_order_key_relationships", "warn",
         dq.check_relationships(fct, "order_key", stg_o, "order_key"), rows),
        ("fct_orders_status_code_accepted_values", "error",
         dq.check_accepted_values(fct, "status_code", dq.STATUS_SET), distinct),
    ]


def order_source_tests(spark: SparkSession, root: str, keep_failures_in: str | None = None) -> DataFrame:
    """Verdict per declared test; failing rows of each test are written for inspection."""
    orders, lineitem = read_source(spark, root, "orders"), read_source(spark, root, "lineitem")
    stg_o = om.stg_orders(orders)
    fct = om.fct_orders(stg_o, om.stg_line_items(lineitem))
    tests = _order_tests(orders, lineitem, stg_o, fct)
    out = keep_failures_in or run_folder(spark, "order_source_tests")
    for name, _, failing, _ in tests:
        failing.write.mode("errorifexists").parquet(f"{out}/failures/{name}")
    return dq.verdicts([dq.Test(name, counter(spark.read.parquet(f"{out}/failures/{name}")), sev)
                        for name, sev, _, counter in tests])


def build_fct_orders(spark: SparkSession, root: str, as_of: str = ORDERS_AS_OF,
                     warehouse: str | None = None, fail_on_error: bool = True) -> DataFrame:
    """Nightly build: stage, publish the fact as a new full version, then run all tests.

    Staging is exposed as temporary views; the fact is rebuilt in full on every run and written as a new
    immutable version, so readers never see a half-replaced table. Error-severity failures raise after
    the verdicts are written; warn-severity failures only report.
    """
    orders, lineitem = read_source(spark, root, "orders"), read_source(spark, root, "lineitem")
    stg_o, stg_l = om.stg_orders(orders), om.stg_line_items(lineitem)
    stg_o.createOrReplaceTempView("stg_orders")
    stg_l.createOrReplaceTempView("stg_line_items")
    out = warehouse or run_folder(spark, "build_fct_orders")
    version = store.publish(om.fct_orders(stg_o, stg_l), out, "fct_orders")
    fct = spark.read.parquet(version)
    fct.createOrReplaceTempView("fct_orders")

    tests = _order_tests(orders, lineitem, stg_o, fct)
    tests.append(("fct_orders_discount", "error", om.discount_violations(fct), dq.count_as_failures))
    tests.append(("fct_orders_date_valid", "error", om.date_violations(fct, as_of), dq.count_as_failures))
    verdict = dq.verdicts([dq.Test(n, c(f), s) for n, s, f, c in tests])
    verdict_path = store.publish(verdict, out, "test_results")
    failed = spark.read.parquet(verdict_path).filter(F.col("status") == "fail").select("test_name").collect()
    if failed and fail_on_error:
        raise DataQualityError("error-severity tests failed: " + ", ".join(r.test_name for r in failed))
    return fct
