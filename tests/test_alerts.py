"""Alert routing, payloads, delivery summary and error resolutions over hand-built rows."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest

from comparing import data_root
from tessera.operators import alerts as al
from tessera.operators import errors as er
from tessera.plans import alerts as alert_jobs
from tessera.plans.market import market_alert_outbox
from tessera.sources.schemas import ERROR_EVENTS

OUTBOX = ("alert_ref string, alert_type string, severity string, title string, message string, "
          "created_at timestamp_ntz, recipients array<string>, metadata map<string,string>")


@pytest.fixture()
def outbox(spark):
    at = dt.datetime(2025, 12, 31, 9, 5, 7)
    # Made-up alerts and addresses: own recipients (one blank), none, and a low alert.
    return spark.createDataFrame([
        ("a1", "system", "critical", "Disk full", "disk at 99%", at, ["ops@x.example", " "], {"host_name": "db1"}),
        ("a2", "data_quality", "medium", "Stock Alert - AAA", "price moved", at, None, None),
        ("a3", "system", "low", "Note", "fyi", at, [], {}),
    ], OUTBOX)


def test_routing_fans_out_by_channel_and_severity(spark, outbox):
    cfg = al.recipient_table(spark, {"critical": "oncall@x.example, lead@x.example", "medium": "team@x.example, ,",
                                     "low": ""})
    routed = {(r.alert_ref, r.channel, r.recipient) for r in
              al.route_alerts(outbox, ["email", "chat", "pager"], cfg).collect()}
    assert routed == {("a1", "email", "ops@x.example"), ("a2", "email", "team@x.example"),
                      ("a1", "chat", None), ("a2", "chat", None), ("a3", "chat", None), ("a1", "pager", None)}
    with pytest.raises(ValueError):
        al.route_alerts(outbox, ["fax"], cfg)


def test_payloads_and_delivery_summary(spark, outbox):
    cfg = al.recipient_table(spark, {"critical": "oncall@x.example"})
    routed = al.route_alerts(outbox, ["email", "chat", "pager"], cfg)
    pay = {(r.alert_ref, r.channel): r for r in al.alert_payloads(routed, outbox).collect()}
    chat = pay[("a1", "chat")]
    assert chat.subject == "[CRITICAL] Disk full"
    assert chat.colour == "#8b0000" and chat.formatted_time == "2025-12-31 09:05:07"
    assert [(f.title, f.value) for f in chat.fields] == [("Host Name", "db1")]
    assert '"dedup_key":"system_critical"' in pay[("a1", "pager")].body
    receipts = spark.createDataFrame([("a1", "email", False), ("a1", "chat", True), ("a2", "pager", True),
                                      ("a3", "chat", False)], "alert_ref string, channel string, success boolean")
    got = {r.alert_ref: (list(r.delivered_channels), r.delivered)
           for r in al.delivery_summary(receipts, outbox).collect()}
    assert got == {"a1": (["chat"], True), "a2": ([], False), "a3": ([], False)}


def test_resolutions_apply_latest_and_report_unknown_ids(spark):
    t = dt.datetime(2025, 12, 1, 10)
    records = spark.createDataFrame(
        [("E1", t, "low", "system", "KeyError", "m", "api", "read", None, None, None, t)],
        "error_id string, logged_at timestamp_ntz, severity string, category string, error_type string, "
        "message string, component string, operation string, resolution string, resolved_at timestamp_ntz, "
        "assigned_to string, ingested_at timestamp_ntz")
    resolutions = spark.createDataFrame(
        [("E1", "first fix", "ann", t + dt.timedelta(hours=1)), ("E1", "final fix", "bob", t + dt.timedelta(hours=2)),
         ("E9", "ghost", "cid", t)], "error_id string, resolution string, assigned_to string, resolved_at timestamp_ntz")
    applied, unknown = er.resolve_errors(records, resolutions)
    row = applied.first()
    assert (row.resolution, row.assigned_to) == ("final fix", "bob")
    assert [r.error_id for r in unknown.collect()] == ["E9"]
    assert applied.count() == 1


def test_each_channel_has_its_own_body(spark, outbox):
    routed = al.route_alerts(outbox, al.CHANNELS, al.recipient_table(spark, {"critical": "oncall@x.example"}))
    bodies = {r.channel: json.loads(r.body) for r in al.alert_payloads(routed, outbox).filter("alert_ref = 'a1'").collect()}
    assert bodies["email"]["to"] == "ops@x.example" and "Host Name: db1" in bodies["email"]["text"]
    assert bodies["chat"]["attachments"][0]["color"] == "#8b0000"
    assert bodies["chat_alt"]["themeColor"] == "8b0000"
    assert bodies["chat_alt"]["sections"][0]["facts"] == [{"name": "Host Name", "value": "db1"}]
    assert bodies["pager"]["severity"] == "critical"


def test_trailing_hour_counts_match_brute_force(spark):
    start, rng = dt.datetime(2025, 12, 1, 9, 59, 30), random.Random(3)
    steps = [0, 0, 3600, 3600, 60, 3660] + [rng.randrange(9000) for _ in range(150)]
    rows = [(f"e{i}", rng.choice(["critical", "high", "low"]), start + dt.timedelta(seconds=s)) for i, s in enumerate(steps)]
    limits = {"critical": 9, "high": 25}
    hour = dt.timedelta(hours=1)
    expected = {(e, s): n for e, _, t in rows for s, least in limits.items()
                if (n := sum(x == s and t - hour < u <= t for _, x, u in rows)) >= least}
    records = spark.createDataFrame(rows, "error_id string, severity string, logged_at timestamp_ntz")
    found = er.error_rate_breaches(records, limits).collect()
    assert expected and len(found) == len(expected)
    assert {(r.error_id, r.severity): r["count"] for r in found} == expected


def test_records_are_ordered_once_for_all_severities(spark):
    records = spark.createDataFrame([("e1", "high", dt.datetime(2025, 12, 1))], "error_id string, severity string, logged_at timestamp_ntz")
    plan = er.error_rate_breaches(records)._jdf.queryExecution().optimizedPlan().toString()
    # Busy minutes only filter the records; an inner join would repeat each for every severity with a limit.
    assert "Join LeftSemi" in plan and "Join Inner" not in plan


def test_routing_reads_no_texts_of_errors(spark):
    at = dt.datetime(2025, 12, 1, 10)
    # Made-up errors: the second is written again with another message and trace.
    write = lambda eid, message, trace, minute: (eid, at, "high", None, "KeyError", message, trace, ("u", "s", "r", "api", "read", "prod", "1"), None, [], None,
                                                 None, None, None, at + dt.timedelta(minutes=minute))
    events = spark.createDataFrame([write("E1", "one", "x" * 600, 1), write("E2", "old", "t1", 1), write("E2", "new", None, 2)], ERROR_EVENTS)
    plain, records = er.alert_sources(events)
    alerts = al.outbox(errors=er.error_alert_records(records, er.errors_to_notify(plain), er.error_rate_breaches(plain)))
    shown = {r.alert_ref: (r.message, r.metadata["trace"]) for r in alerts.collect()}
    assert shown == {"error:E1": ("one", "x" * 500), "error:E2": ("new", None)}
    routed = al.route_alerts(alerts, ["chat"], al.recipient_table(spark, {}))
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "substring(stack_trace" in plan(alerts) and "substring(stack_trace" not in plan(routed)
    assert routed.count() == 2


def test_a_run_delivers_its_own_alerts_once(spark, tmp_path):
    wh = str(tmp_path / "wh")
    for _ in range(2):
        sent = alert_jobs.deliver_market_alerts(spark, data_root("sf0.01"), recipients={"medium": "desk@x.example"}, warehouse=wh)
    raised = market_alert_outbox(spark, wh).collect()
    expected = Counter((r.symbol, r.rule, c) for r in raised for c in ("chat", "chat_alt", "pager", "email")
                       if c.startswith("chat") or (c == "pager") == (r.severity == "high"))
    rows = sent.collect()
    assert rows and Counter((r.symbol, r.rule, r.channel) for r in rows) == expected
    labels = ["Type", "Severity", "Timestamp", "Symbol", "Alert Type", "Value", "Threshold"]
    colours = {"medium": "ffaa00", "high": "ff6600"}
    for r in rows:
        assert r.fields == {"chat": labels, "chat_alt": labels[2:]}.get(r.channel)
        assert r.colour == {"chat": "#" + colours[r.severity], "chat_alt": colours[r.severity]}.get(r.channel)
        assert r.headline.startswith(f"[{r.severity.upper()}] ") == (r.channel == "email")
        assert r.channel == "email" or json.loads(r.body)
