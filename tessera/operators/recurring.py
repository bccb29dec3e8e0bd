"""Frequent error messages of any period, from one small summary for each day.

A day's summary has its number of records and the counts of all messages above a small share of them. The summaries of a
period add up: what a message lacks is at most that share of the period's records, because it was left out only on
days on which it was rarer. A summary has at most 1 / (share * TOLERANCE) messages, however many errors a day brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least share of a period's records that a message needs to be reported.
SHARE = 0.002
#: Most that a count may lack, in parts of the least one that is reported.
TOLERANCE = 0.1
PERIODS = ("week", "month")


def daily_summaries(records: DataFrame, share: float = SHARE) -> DataFrame:
    """(day, records, messages) with the messages above ``share * TOLERANCE`` of the day's records and their counts.

    Messages are compared without regard to case and outer spaces. A NULL message counts as a record alone.
    """
    counts = records.groupBy(F.to_date("logged_at").alias("day"), F.trim(F.lower("message")).alias("message")).agg(F.count("*").alias("occurrences"))
    totals = counts.groupBy("day").agg(F.sum("occurrences").alias("records"))
    frequent = F.col("message").isNotNull() & (F.col("occurrences") > share * TOLERANCE * F.col("records"))
    entry = F.when(frequent, F.struct("message", "occurrences"))
    return counts.join(F.broadcast(totals), "day").groupBy("day", "records").agg(F.collect_list(entry).alias("messages"))


def recurring_errors(summaries: DataFrame, share: float = SHARE) -> DataFrame:
    """Messages with at least ``share`` of the records of a calendar week (from Monday) or month.

    ``occurrences`` lacks at most ``share * TOLERANCE`` of the period's ``records``, so the limit is lower by as much
    and no message that reaches ``share`` is missed.
    """
    starts = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in PERIODS]))
    days = summaries.select(starts.alias("p"), "records", "messages").select("p.*", "records", "messages")
    key = ["period", "period_start"]
    totals = days.groupBy(*key).agg(F.sum("records").alias("records"))
    counts = days.select(*key, F.inline("messages")).groupBy(*key, "message").agg(F.sum("occurrences").alias("occurrences"))
    reported = counts.join(F.broadcast(totals), key).filter(F.col("occurrences") >= share * (1 - TOLERANCE) * F.col("records"))
    return reported.select(*key, "message", "occurrences", "records")
