"""Backups of whole tables as JSON or CSV, from which every value comes back as it was.

Each value is written as text that no format changes: NULL and empty text have marks of their own, and backslashes and line
breaks are spelled out. Doubles and times keep all their digits. Tables are compared by their number of rows and two sums of row hashes,
which don't depend on the order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK, EMPTY_MARK = r"\N", r"\E"
#: Spellings of characters that a format might change. The backslash comes first when writing and last when reading.
_SPELLED = [("\\", r"\s"), ("\n", r"\n"), ("\r", r"\r"), ("\0", r"\0")]
_CSV = {"header": "true", "quoteAll": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
FORMATS = {"json": {}, "csv": _CSV}


def _is_nested(kind: T.DataType) -> bool:
    return isinstance(kind, (T.ArrayType, T.MapType, T.StructType))


def written(column: Column, kind: T.DataType) -> Column:
    """A value as text; nested ones as JSON."""
    text = F.to_json(column, {"ignoreNullFields": "false"}) if _is_nested(kind) else column.cast("string")
    for char, spelling in _SPELLED:
        text = F.replace(text, F.lit(char), F.lit(spelling))
    return F.when(text.isNull(), NULL_MARK).when(text == "", EMPTY_MARK).otherwise(text)


def read_back(text: Column, kind: T.DataType) -> Column:
    plain = F.when(text != EMPTY_MARK, text).otherwise("")
    for char, spelling in reversed(_SPELLED):
        plain = F.replace(plain, F.lit(spelling), F.lit(char))
    value = F.from_json(plain, kind) if _is_nested(kind) else plain.cast(kind)
    return F.when(text != NULL_MARK, value)


def back_up(table: DataFrame, path: str, fmt: str) -> None:
    """Write all columns of ``table`` below ``path``, which must not exist yet, as ``json`` or ``csv``."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported backup format {fmt!r}; use one of {sorted(FORMATS)}")
    table.select(*[written(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in table.schema]).write.format(fmt).options(**FORMATS[fmt]).save(path)


def restore(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """The table that was written below ``path``, with the columns of ``schema``."""
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    rows = spark.read.schema(texts).format(fmt).options(**FORMATS[fmt]).load(path)
    return rows.select(*[read_back(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema])


def fingerprint(table: DataFrame) -> tuple:
    """Number of rows and two sums of row hashes: equal for tables with the same rows in any order."""
    texts = [written(F.col(f"`{f.name}`"), f.dataType) for f in table.schema]
    sums = [F.sum(F.xxhash64(F.lit(seed), *texts).cast("decimal(38,0)")) for seed in (0, 1)]
    return tuple(table.agg(F.count(F.lit(1)), *sums).first())


def round_trips(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Back up every table in both formats, rebuild it from each backup and compare."""
    spark = next(iter(tables.values())).sparkSession
    found = []
    for name, table in tables.items():
        own = fingerprint(table)
        for fmt in FORMATS:
            back_up(table, f"{folder}/{fmt}/{name}", fmt)
            back = restore(spark, f"{folder}/{fmt}/{name}", fmt, table.schema)
            theirs = fingerprint(back)
            found.append((name, fmt, own[0], theirs[0], len(back.columns), own == theirs))
    return spark.createDataFrame(found, "catalog_table string, fmt string, exported bigint, restored bigint, column_count int, identical boolean")
