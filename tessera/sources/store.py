"""Append-only table store on shared storage.

A published table is a folder of immutable versions, ``<root>/<name>/version=<stamp>-<id>``. Publishing
writes a new version and readers take the newest, so "replace in full" never deletes anything and a
failed write never leaves a half-replaced table. Logs (outboxes, check results, quarantines) are folders
of immutable batches; readers deduplicate by key, which makes reruns idempotent.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _stamp() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def publish(df: DataFrame, root: str, name: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as the newest version of table ``name``; returns the version folder."""
    path = f"{root}/{name}/version={_stamp()}"
    df.write.format(fmt).options(**options).save(path)
    return path


def read_latest(spark: SparkSession, root: str, name: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """Newest version of a published table, or None when nothing was published."""
    versions = [v for v in list_subfolders(spark, f"{root}/{name}") if v.startswith("version=")]
    if not versions:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{root}/{name}/{versions[-1]}")


def append(df: DataFrame, root: str, name: str, fmt: str = "parquet", folders: list[str] | None = None, **options) -> str:
    """Add ``df`` as a new immutable batch of log ``name``, in folders by the columns ``folders``; returns the batch folder."""
    batch = _stamp()
    path = f"{root}/{name}/batch={batch}"
    df.write.format(fmt).options(**options).save(path, partitionBy=folders)
    return path


def read_log(spark: SparkSession, root: str, name: str, key: list[str] | None = None) -> DataFrame | None:
    """All batches of a log; with ``key``, only the newest batch's row per key (idempotent reruns)."""
    if not list_subfolders(spark, f"{root}/{name}"):
        return None
    df = spark.read.parquet(f"{root}/{name}")
    if key:
        rest = [c for c in df.columns if c not in key]
        df = df.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch").alias("_r")).select(*key, "_r.*")
    return df
