"""Company profiles from landed vendor JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Vendor payload keys and the profile fields they fill.
TEXT_FIELDS = {"longName": "name", "sector": "sector", "industry": "industry", "website": "website",
               "longBusinessSummary": "description", "country": "country", "currency": "currency",
               "exchange": "exchange"}
NUMBER_FIELDS = {"marketCap": "market_cap", "fullTimeEmployees": "employees"}

PAYLOAD = T.StructType([T.StructField(k, T.StringType()) for k in TEXT_FIELDS]
                       + [T.StructField(k, T.DecimalType(38, 0)) for k in NUMBER_FIELDS])
PROFILE_COLUMNS = ["symbol", "name", "sector", "industry", "market_cap", "employees", "website", "description",
                   "country", "currency", "exchange", "fetched_at"]


def readable(payload: str = "payload"):
    """True when the payload is a JSON object (``json_object_keys`` is NULL for anything else)."""
    return F.json_object_keys(F.col(payload)).isNotNull()


def company_profiles(docs: DataFrame) -> DataFrame:
    """Latest readable document per symbol (greatest fetched_at, then doc_id), with field defaults."""
    ok = docs.filter(readable())
    latest = ok.groupBy("symbol").agg(F.max_by(F.struct("payload", "fetched_at"),
                                               F.struct("fetched_at", "doc_id")).alias("d"))
    parsed = latest.select("symbol", F.col("d.fetched_at").alias("fetched_at"),
                           F.from_json("d.payload", PAYLOAD).alias("p"))
    cols = {v: F.coalesce(F.col(f"p.{k}"), F.lit("N/A")) for k, v in TEXT_FIELDS.items()}
    cols.update({v: F.coalesce(F.col(f"p.{k}").cast("bigint"), F.lit(0).cast("bigint")) for k, v in NUMBER_FIELDS.items()})
    return parsed.select("symbol", *[cols[c].alias(c) for c in PROFILE_COLUMNS[1:-1]], "fetched_at")


def unreadable_documents(docs: DataFrame) -> DataFrame:
    return docs.filter(~readable() | F.col("payload").isNull())
