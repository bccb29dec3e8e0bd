"""Alert outbox: alert records from every source, routing to channels, payloads and delivery summary.

Sending is outside the library: alerts are rows in an outbox, routing is a join against small channel
and recipient configuration tables, and delivery receipts are rows that come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import none_text

CHANNELS = ["email", "chat", "chat_alt", "pager"]
PAGED_SEVERITIES = ["high", "critical"]

# Colour of each severity in chat payloads.
SEVERITY_COLOURS = {"low": "#36a64f", "medium": "#ff9900", "high": "#ff0000", "critical": "#8b0000"}

# Colour of each severity in chat messages about market alerts.
MARKET_COLOURS = {"medium": "#ffaa00", "high": "#ff6600"}

OUTBOX_COLUMNS = ["alert_ref", "alert_type", "severity", "title", "message", "created_at", "recipients", "metadata"]


def failure_alert_records(task_runs: DataFrame) -> DataFrame:
    """One high-severity pipeline_failure alert per failed task attempt."""
    return task_runs.filter(F.col("state") == "failed").select(
        "attempt_id", F.lit("pipeline_failure").alias("alert_type"), F.lit("high").alias("severity"),
        F.concat(F.lit("Pipeline Failure: "), none_text("dag_id")).alias("title"),
        F.concat(F.lit("Task '"), none_text("task_id"), F.lit("' failed with error: "),
                 none_text("error_message")).alias("message"),
        "dag_id", "task_id", "error_message", F.coalesce("end_ts", "start_ts").alias("created_at"))


def _meta(*pairs) -> F.Column:
    return F.create_map(*[x for k, v in pairs for x in (F.lit(k), v.cast("string"))])


def outbox(market: DataFrame | None = None, quality: DataFrame | None = None, failures: DataFrame | None = None,
           errors: DataFrame | None = None) -> DataFrame:
    """Union of alert records from every source in the common outbox shape (recipients not set)."""
    parts = []
    no_recipients = F.lit(None).cast("array<string>")
    if market is not None:
        parts.append(market.select(
            F.col("alert_id").alias("alert_ref"), "alert_type", "severity", "title", "message", "created_at",
            no_recipients.alias("recipients"),
            _meta(("symbol", F.col("symbol")), ("rule", F.col("rule")), ("value", F.col("value")),
                  ("threshold", F.col("threshold"))).alias("metadata")))
    if quality is not None:
        parts.append(quality.select(
            F.concat(F.lit("quality:"), F.col("run_id").cast("string")).alias("alert_ref"), "alert_type", "severity",
            "title", "message", F.col("run_ts").alias("created_at"), no_recipients.alias("recipients"),
            _meta(("run_id", F.col("run_id")), ("failures", F.col("failures"))).alias("metadata")))
    if failures is not None:
        parts.append(failures.select(
            F.concat(F.lit("task:"), F.col("attempt_id").cast("string")).alias("alert_ref"), "alert_type",
            "severity", "title", "message", "created_at", no_recipients.alias("recipients"),
            _meta(("dag_id", F.col("dag_id")), ("task_id", F.col("task_id")),
                  ("error_message", F.col("error_message"))).alias("metadata")))
    if errors is not None:
        parts.append(errors.select(
            F.concat(F.lit("error:"), F.col("ref")).alias("alert_ref"), "alert_type", "severity", "title", "message",
            "created_at", no_recipients.alias("recipients"), _meta(("trace", F.col("trace"))).alias("metadata")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recipient_table(spark: SparkSession, recipients: dict[str, str]) -> DataFrame:
    """Severity -> list of trimmed, non-blank addresses from comma-separated configuration text."""
    rows = [(sev, text) for sev, text in recipients.items()]
    cfg = spark.createDataFrame(rows, "severity string, text string")
    return cfg.select("severity", F.filter(F.transform(F.split(F.coalesce("text", F.lit("")), ","),
                                                       lambda x: F.trim(x)),
                                           lambda x: x != "").alias("severity_recipients"))


def route_alerts(alerts: DataFrame, channels: list[str], recipients: DataFrame) -> DataFrame:
    """One row per delivery: per email recipient, one per chat channel, one page for high and critical.

    The recipient table has one row per severity, so its broadcast size is fixed by configuration.
    """
    unknown = set(channels) - set(CHANNELS)
    if unknown:
        raise ValueError(f"unknown channels: {sorted(unknown)}")
    none = F.lit(None).cast("string")

    def delivery(channel: str, recipient: F.Column = none, dedup_key: F.Column = none) -> F.Column:
        return F.struct(F.lit(channel).alias("channel"), recipient.alias("recipient"), dedup_key.alias("dedup_key"))

    nobody, nothing = F.array().cast("array<string>"), F.array().cast("array<struct<channel:string,recipient:string,dedup_key:string>>")
    own = F.filter(F.coalesce("recipients", nobody), lambda x: F.trim(x) != "")
    to = F.when(F.size(own) > 0, own).otherwise(F.coalesce("severity_recipients", nobody))
    page = F.array(delivery("pager", dedup_key=F.concat_ws("_", "alert_type", "severity")))
    deliveries = {
        "email": F.transform(to, lambda x: delivery("email", x)),
        "chat": F.array(delivery("chat")),
        "chat_alt": F.array(delivery("chat_alt")),
        "pager": F.when(F.col("severity").isin(PAGED_SEVERITIES), page).otherwise(nothing),
    }
    sent = F.concat(nothing, *[deliveries[c] for c in CHANNELS if c in channels])
    return (alerts.join(F.broadcast(recipients), "severity", "left")
            .select("alert_ref", F.explode(sent).alias("delivery")).select("alert_ref", "delivery.*"))


def alert_payloads(routed: DataFrame, alerts: DataFrame) -> DataFrame:
    """Body of every delivery as its channel's JSON, with subject, colour, formatted time and metadata fields.

    Email has a plain text, ``chat`` a coloured attachment, ``chat_alt`` a card with facts, and the pager an event.
    """
    colours = F.create_map(*[x for k, v in SEVERITY_COLOURS.items() for x in (F.lit(k), F.lit(v))])
    fields = F.transform(F.map_entries(F.coalesce("metadata", F.create_map().cast("map<string,string>"))),
                         lambda e: F.struct(F.initcap(F.replace(e["key"], F.lit("_"), F.lit(" "))).alias("title"),
                                            e["value"].alias("value")))
    j = routed.join(alerts, "alert_ref").select(
        "*", F.concat(F.lit("["), F.upper("severity"), F.lit("] "), F.col("title")).alias("subject"),
        F.element_at(colours, F.col("severity")).alias("colour"),
        F.date_format("created_at", "yyyy-MM-dd HH:mm:ss").alias("formatted_time"), fields.alias("fields"))
    lines = F.transform("fields", lambda f: F.concat(f["title"], F.lit(": "), none_text(f["value"])))
    text = F.concat_ws("\n", "subject", "message", F.concat(F.lit("Time: "), F.col("formatted_time")), lines)
    attachment = F.struct(F.col("colour").alias("color"), "title", F.col("message").alias("text"), "fields",
                          F.col("formatted_time").alias("footer"))
    facts = F.transform("fields", lambda f: F.struct(f["title"].alias("name"), f["value"].alias("value")))
    section = F.struct(F.col("formatted_time").alias("activitySubtitle"), F.col("message").alias("text"), facts.alias("facts"))
    body = (F.when(F.col("channel") == "email", F.to_json(F.struct(F.col("recipient").alias("to"), "subject", text.alias("text"))))
            .when(F.col("channel") == "chat", F.to_json(F.struct(F.col("subject").alias("text"), F.array(attachment).alias("attachments"))))
            .when(F.col("channel") == "chat_alt", F.to_json(F.struct(
                F.col("subject").alias("title"), F.ltrim("colour", F.lit("#")).alias("themeColor"), F.array(section).alias("sections"))))
            .otherwise(F.to_json(F.struct("dedup_key", F.col("subject").alias("summary"), "severity", F.col("message").alias("details"),
                                          F.col("metadata").alias("custom_details")))))
    return j.select("alert_ref", "channel", "recipient", "subject", "colour", "formatted_time", "fields", body.alias("body"))


def market_messages(routed: DataFrame, alerts: DataFrame) -> DataFrame:
    """Message of every delivery of market alerts: headline, colour, names of its labelled values, and whole body."""
    shown = {"Type": F.col("alert_type"), "Severity": F.upper("severity"), "Timestamp": F.date_format("created_at", "yyyy-MM-dd HH:mm:ss"),
             "Symbol": F.col("symbol"), "Alert Type": F.col("rule"), "Value": F.col("value").cast("string"),
             "Threshold": F.col("threshold").cast("string")}
    labelled = F.array(*[F.struct(F.lit(k).alias("title"), v.alias("value")) for k, v in shown.items()])
    channel, colours = F.col("channel"), F.create_map(*[F.lit(x) for pair in MARKET_COLOURS.items() for x in pair])
    colour = F.element_at(colours, F.col("severity"))
    j = routed.join(alerts.withColumnRenamed("alert_id", "alert_ref"), "alert_ref").select(
        "*", F.when(channel == "email", F.concat(F.lit("["), F.upper("severity"), F.lit("] "), F.col("title"))).otherwise(F.col("title")).alias("headline"),
        F.when(channel == "chat", colour).when(channel == "chat_alt", F.ltrim(colour, F.lit("#"))).alias("colour"),
        F.when(channel == "chat_alt", F.slice(labelled, 3, len(shown) - 2)).otherwise(labelled).alias("labelled"))
    lines = F.transform("labelled", lambda f: F.concat(f["title"], F.lit(": "), none_text(f["value"])))
    facts = F.transform("labelled", lambda f: F.struct(f["title"].alias("name"), f["value"].alias("value")))
    attachment = F.struct(F.col("colour").alias("color"), F.col("message").alias("text"), F.col("labelled").alias("fields"))
    body = (F.when(channel == "email", F.concat_ws("\n", "headline", "message", lines))
            .when(channel == "chat", F.to_json(F.struct(F.col("headline").alias("text"), F.array(attachment).alias("attachments"))))
            .when(channel == "chat_alt", F.to_json(F.struct(
                F.col("headline").alias("title"), F.col("colour").alias("themeColor"),
                F.array(F.struct(F.col("message").alias("text"), facts.alias("facts"))).alias("sections"))))
            .otherwise(F.to_json(F.struct("dedup_key", F.col("headline").alias("summary"), "severity", F.col("message").alias("details"),
                                          F.col("labelled").alias("custom_details")))))
    fields = F.when(channel.isin("chat", "chat_alt"), F.transform("labelled", lambda f: f["title"]))
    return j.select("symbol", "rule", "severity", "channel", "recipient", "headline", "colour", fields.alias("fields"), body.alias("body"))


def delivery_summary(receipts: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per alert: sorted distinct channels with a successful receipt; a page of a low or medium alert
    is not a delivery."""
    r = receipts.join(alerts.select("alert_ref", "severity"), "alert_ref", "left")
    ok = F.col("success") & ~((F.col("channel") == "pager") & ~F.coalesce(
        F.col("severity").isin(PAGED_SEVERITIES), F.lit(False)))
    return r.groupBy("alert_ref").agg(F.array_sort(F.collect_set(F.when(ok, F.col("channel")))).alias("delivered_channels")) \
        .withColumn("delivered", F.size("delivered_channels") > 0)
