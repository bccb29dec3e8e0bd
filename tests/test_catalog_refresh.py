"""Catalog entries measured while tables are written, and backups that give every value back."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comparing import assert_matches_sql, data_root, duck_for
from tessera.operators import backup
from tessera.plans import catalog_refresh as cr


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_refresh_matches_sql(spark, tmp_path, sf):
    found = cr.catalog_refresh(spark, data_root(sf), str(tmp_path))
    assert_matches_sql(found.drop("column_names"), duck_for(data_root(sf)), cr.CATALOG_REFRESH_SQL)


def test_refresh_measures_and_records(spark, tmp_path):
    orders = spark.createDataFrame([(1, "a", None), (1, "a", 2), (3, None, None), (4, "b", 4)], "id int, name string, n int")
    assets = [cr.Asset("copy", ("orders",), ("id",), lambda x: x), cr.Asset("none", ("copy",), ("id", "n"), lambda x: x.limit(0))]
    out = str(tmp_path)
    found = cr.refresh_assets({"orders": orders}.__getitem__, assets, out)
    assert [tuple(r) for r in found.collect()] == [
        ("copy", ["id", "name", "n"], ["orders"], 4, 0.75, 0.75, 0.75, "fair"), ("none", ["id", "name", "n"], ["copy"], 0, 0.0, 0.0, 0.0, "poor")]
    cr.record_refresh(found, out)
    metrics = spark.read.parquet(f"{out}/asset_metric_writes")
    assert {(r.asset_id, r.metric_name, r.metric_value) for r in metrics.collect()} == {(a, m, v) for a, v in (("copy", 0.75), ("none", 0.0)) for m in ("completeness", "uniqueness")}
    assert {(r.source, r.target) for r in spark.read.parquet(f"{out}/lineage_edge_writes").collect()} == {("orders", "copy"), ("copy", "none")}
    assert {(r.id, r.quality_level) for r in spark.read.parquet(f"{out}/catalog_asset_writes").collect()} == {("copy", "fair"), ("none", "poor")}


def test_backups_give_every_value_back(spark, tmp_path):
    texts = [None, "", " ", "  outer ", "NULL", r"\N", r"\E", r"\s\n", "\\", 'quo"te,d""', "line\nbreak\r\n", "tab\t", "ÄÖ 日本 😀", "#x", "null", "'"]
    numbers = [None, 0.1 + 0.2, -0.0, 1e-310, float("inf"), float("nan"), 5e300]
    rows = [(text, numbers[i % 7], dt.datetime(2025, 1, 2, 3, 4, 5, i) if i % 3 else None, dt.date(1, 1, 1 + i), Decimal(i) / 100, [text, "x"] if i % 4 else None, i % 2 == 0)
            for i, text in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[0]], "`a.b` string, n double, at timestamp_ntz, day date, price decimal(12,2), tags array<string>, flag boolean")
    found = backup.round_trips({"all": table, "none": table.limit(0)}, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {(name, fmt, n, n, 7, True) for name, n in (("all", 17), ("none", 0)) for fmt in ("json", "csv")}
    for fmt in backup.FORMATS:
        back = backup.restore(spark, f"{tmp_path}/{fmt}/all", fmt, table.schema)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))


def test_fingerprints_tell_tables_apart(spark):
    table = spark.createDataFrame([("a", None), (None, "a"), ("b", "")], "x string, y string")
    same = table.orderBy("y").repartition(3)
    assert backup.fingerprint(table) == backup.fingerprint(same)
    for other in (table.fillna(""), table.select(F.col("y").alias("x"), F.col("x").alias("y")), table.union(table)):
        assert backup.fingerprint(table) != backup.fingerprint(other)
    with pytest.raises(ValueError):
        backup.back_up(table, "unused", "xml")
