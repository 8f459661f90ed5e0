"""Log counters and alerts on made-up log records with repeats and disorder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tradelake.operators import monitoring as M
from tradelake.operators.logs import Counter

LOGS = ("timestamp_utc timestamp, service string, component string, operation string, status string, "
        "event_id string, symbol string, source_topic string, processing_time_ms double, error_type string, "
        "error_message string")
T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def _log(seconds, service="trade-push-worker", status="error", operation="process_message"):
    ts = T0 + dt.timedelta(seconds=seconds)
    return (ts, service, "c", operation, status, None, None, None, 10.0, None if status == "ok" else "x", None)


def test_sliding_error_alerts_match_brute_force(spark):
    # Made-up records, out of time order, one repeated exactly.
    times = [30, 250, 290, 301, 900, 10, 610]
    rows = [_log(t) for t in times] + [_log(250), _log(100, service="rollup-refresh-job")]
    df = spark.createDataFrame(rows, LOGS)
    got = {(r["rule"], r["period_start"]): r["error_count"] for r in M.error_alerts(df, 300, 0, 60).collect()}
    distinct = sorted(set(rows), key=str)
    want = {}
    for r in distinct:
        rule = "ingest_errors" if r[1] == "trade-push-worker" else "refresh_errors"
        t = int((r[0] - dt.datetime(1970, 1, 1)).total_seconds())
        start = (t // 60) * 60
        for s in range(start - 240, start + 1, 60):
            if s <= t < s + 300:
                key = (rule, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s))
                want[key] = want.get(key, 0) + 1
    assert got == want


def test_counters_of_the_caller(spark):
    df = spark.createDataFrame([_log(5), _log(5), _log(65), _log(70, status="ok")], LOGS)
    mine = [Counter("all", F.lit(True)), Counter("failed", F.col("status") == "error"), Counter("none", F.lit(False))]
    assert {r["counter"]: r["total"] for r in M.log_counters(df, mine).collect()} == {"all": 3, "failed": 2, "none": 0}
    deltas = {(r["counter"], r["period_start"].minute): r["count"] for r in M.counter_deltas(df, counters=mine).collect()}
    assert deltas == {("all", 0): 1, ("all", 1): 2, ("failed", 0): 1, ("failed", 1): 1, ("none", 0): 0, ("none", 1): 0}


def test_tumbling_alerts_and_counters(spark):
    rows = [_log(5), _log(5), _log(301), _log(302, status="ok"), _log(700, service="rollup-refresh-job", status="ok")]
    df = spark.createDataFrame(rows, LOGS)
    alerts = {(r["rule"], r["period_start"]): r["error_count"] for r in M.error_alerts(df).collect()}
    assert alerts == {("ingest_errors", T0): 1, ("ingest_errors", T0 + dt.timedelta(seconds=300)): 1}
    totals = {r["counter"]: r["total"] for r in M.log_counters(df).collect()}
    assert totals == {"worker_message_processed_count": 1, "worker_message_error_count": 2,
                      "silver_refresh_success_count": 1, "silver_refresh_error_count": 0}
    deltas = M.counter_deltas(df).collect()
    assert len(deltas) == 4 * 12  # 4 counters x minutes 10:00 .. 10:11
    assert sum(r["count"] for r in deltas) == 4
