"""Declared schemas of the text tables and their reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def add_result(df: DataFrame, result, *fields: str) -> DataFrame:
    """Append the fields of the struct column ``result``; columns that already bear a field's name give way."""
    kept = [f"`{c}`" for c in df.columns if c not in fields]
    return df.withColumn("_result", result).select(*kept, *[f"_result.{f}" for f in fields])
