"""The order fact built day by day from write logs, against a full rebuild and hand-made changes."""

from __future__ import annotations

import datetime as dt

import pytest

from comparing import assert_matches_sql, data_root, duck_for, rows_of
from tessera.operators import order_changes as oc
from tessera.operators import order_history as oh
from tessera.plans import order_changes as jobs
from tessera.plans import order_history as history_jobs
from tessera.sources.schemas import LINE_CHANGES, ORDER_CHANGES


def order(change_id, day, key, total=10.0, deleted=False):
    return change_id, dt.datetime(2025, 3, day, 12), deleted, key, 7, "O", total, dt.datetime(2025, 3, 1)


def line(change_id, day, key, number, price=10.0, deleted=False):
    return change_id, dt.datetime(2025, 3, day, 13), deleted, key, number, 5, 1.0, price, 0.1, 0.0


# Made-up changes: order 1 gets a new total, 2 loses its last line, 3 its header, 4 comes back, 5 has no lines, and
# order 6 is only written on the first day. Change 3 lands on day 2 although change 9 of the same line is newer.
ORDERS = [order(1, 1, 1), order(2, 1, 2), order(3, 1, 3), order(4, 1, 4), order(5, 2, 1, 99.0),
          order(6, 2, 3, deleted=True), order(7, 2, 4, deleted=True), order(8, 3, 4, 44.0), order(9, 3, 5), order(10, 1, 6)]
LINES = [line(1, 1, 1, 1), line(2, 1, 2, 1), line(4, 1, 3, 1), line(5, 1, 4, 1), line(9, 1, 1, 1, 20.0),
         line(3, 2, 1, 1, 5.0), line(10, 3, 2, 1, deleted=True), line(11, 1, 6, 1), line(11, 1, 6, 1)]


@pytest.fixture()
def landed(spark, tmp_path):
    spark.createDataFrame(ORDERS, ORDER_CHANGES).write.parquet(f"{tmp_path}/order_changes.parquet")
    spark.createDataFrame(LINES, LINE_CHANGES).write.parquet(f"{tmp_path}/line_changes.parquet")
    return str(tmp_path)


def brief(df):
    return {r.order_key: (float(r.total_price), float(r.gross_item_sales_amount), r.build_date.day) for r in df.collect()}


def test_daily_builds_follow_the_logs(spark, landed):
    out = f"{landed}/warehouse"
    first = jobs.build_order_mart(spark, landed, dt.date(2025, 3, 1), out)
    assert brief(first) == {1: (10, 20, 1), 2: (10, 10, 1), 3: (10, 10, 1), 4: (10, 10, 1), 6: (10, 10, 1)}
    second = jobs.build_order_mart(spark, landed, dt.date(2025, 3, 2), out)
    assert brief(second) == {1: (99, 20, 2), 2: (10, 10, 1), 6: (10, 10, 1)}
    last = {1: (99, 20, 2), 4: (44, 10, 3), 6: (10, 10, 1)}
    assert brief(jobs.order_mart_incremental(spark, landed, out)) == last
    assert brief(jobs.build_order_mart(spark, landed, dt.date(2025, 3, 2), out)) == last
    assert brief(jobs.order_mart_incremental(spark, landed, out)) == last


def test_builds_without_changes(spark, tmp_path):
    spark.createDataFrame([], ORDER_CHANGES).write.parquet(f"{tmp_path}/order_changes.parquet")
    spark.createDataFrame([], LINE_CHANGES).write.parquet(f"{tmp_path}/line_changes.parquet")
    assert rows_of(jobs.order_mart_incremental(spark, str(tmp_path))) == []
    assert rows_of(history_jobs.order_fact_history(spark, str(tmp_path))) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_builds_equal_a_full_rebuild(spark, folder):
    con = duck_for(data_root(folder))
    assert_matches_sql(jobs.order_mart_incremental(spark, data_root(folder)), con, oc.ORDER_MART_SQL)


def test_history_keeps_every_version(spark, landed):
    out = f"{landed}/warehouse"
    versions = {(1, 10, 20, 1, 2), (1, 99, 20, 2, None), (2, 10, 10, 1, 3), (3, 10, 10, 1, 2), (4, 10, 10, 1, 2), (4, 44, 10, 3, None), (6, 10, 10, 1, None)}

    def found():
        return {(r.order_key, float(r.total_price), float(r.gross_item_sales_amount), r.valid_from.day, r.valid_to and r.valid_to.day)
                for r in history_jobs.order_fact_history(spark, landed, out).collect()}

    history_jobs.build_order_history(spark, landed, dt.date(2025, 3, 1), out)
    assert found() == versions
    history_jobs.build_order_history(spark, landed, dt.date(2025, 3, 2), out)
    assert found() == versions


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_the_fact_of_every_day(spark, folder):
    history = history_jobs.order_fact_history(spark, data_root(folder))
    assert_matches_sql(history, duck_for(data_root(folder)), oh.ORDER_HISTORY_SQL)
    current = jobs.order_mart_incremental(spark, data_root(folder)).drop("build_date")
    assert rows_of(history.filter("valid_to is null").select(current.columns)) == rows_of(current)
