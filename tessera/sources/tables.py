"""Reading landed tables by logical name, always with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Resolve a logical source name under ``root`` to a DataFrame with its declared schema.

    The schema is declared, not inferred, so a file with a drifted type fails at read time instead of
    silently changing downstream arithmetic. Column pruning and filters still reach the Parquet scan.
    """
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))
