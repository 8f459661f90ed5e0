"""Tracing of made-up events through arrival, the worker's log and storage."""

import datetime as dt

from test_monitoring import LOGS
from tradelake.operators.outcomes import TRADE_SOURCE
from tradelake.operators.tracing import trace_events

T0 = dt.datetime(2026, 3, 2, 10)


def test_events_are_followed_to_their_furthest_point(spark):
    arrived = spark.createDataFrame(
        [("a", TRADE_SOURCE, "ok", T0), ("a", "push", "ok", T0 - dt.timedelta(hours=1)), ("b", "push", "ok", T0),
         ("c", "push", "ok", T0), (None, "push", "error", T0), ("d", TRADE_SOURCE, "error", T0)],
        "event_id string, source string, status string, received_at timestamp",
    )

    def log(event_id, status, service="trade-push-worker"):
        return (T0, service, "c", "process_message", status, event_id, None, None, 1.0, None, None)

    logs = spark.createDataFrame(
        [log("b", "ok"), log("b", "ok"), log("c", "error"), log("A", "ok"), log(None, "error"), log("x", "ok", "other")], LOGS
    )
    stored = spark.createDataFrame([("a", T0), ("old", T0)], "event_id string, ingested_at timestamp")
    found = {r["event_id"]: tuple(r)[1:] for r in trace_events(arrived, logs, stored).collect()}
    assert found == {
        "a": (1, 1, 0, 0, T0 - dt.timedelta(hours=1), T0, "stored"),
        "b": (0, 1, 1, 0, T0, None, "processed"),
        "c": (0, 1, 0, 1, T0, None, "failed"),
        "A": (0, 0, 1, 0, None, None, "processed"),
        "old": (0, 0, 0, 0, None, T0, "stored"),
    }
