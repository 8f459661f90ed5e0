"""Reports without an SQL statement, against brute force or stated tolerances."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

import brute
from tradelake.operators import reads as Q
from tradelake.operators.rollups import MEASURES, minute_aggregates
from tradelake.plans import analytics, ingest, monitoring, refresh, rollups


def _rank_ok(values, v, p, tolerance_share=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
    return bool(ranks) and min(abs(k - target) for k in ranks) <= math.ceil(tolerance_share * n)


def test_approx_distinct_ids_within_five_percent(spark, medium_dir):
    got = analytics.approx_distinct_ids_per_day(spark, medium_dir).toPandas()
    raw = pd.read_parquet(f"{medium_dir}/trade_messages.parquet").drop_duplicates(["topic", "partition", "offset"])
    v = raw.join(pd.DataFrame([brute.validate(x) for x in raw["value"]], index=raw.index))
    ok = v[v.status == "ok"].assign(day=lambda d: d.received_at.dt.date)
    exact = ok.groupby(["day", "topic"]).agg(messages=("event_id", "size"), ids=("event_id", "nunique"))
    assert len(got) == len(exact)
    for r in got.itertuples():
        e = exact.loc[(r.day, r.topic)]
        assert r.messages == e.messages and abs(r.distinct_ids - e.ids) <= 0.05 * e.ids


def test_price_quantiles_and_latency_percentiles_within_rank_tolerance(spark, medium_dir):
    q = analytics.approx_price_quantiles(spark, medium_dir).toPandas()
    stored = pd.read_parquet(f"{medium_dir}/stored_events.parquet")
    stored["day"] = stored.event_timestamp.dt.date
    groups = {k: [float(x) for x in g.price] for k, g in stored.groupby(["symbol", "day"])}
    assert len(q) == len(groups)
    for r in q.itertuples():
        values = groups[(r.symbol, r.day)]
        assert r.trades == len(values)
        assert all(_rank_ok(values, v, p) for v, p in ((r.p05, 0.05), (r.p50, 0.5), (r.p95, 0.95)))
    t = monitoring.processing_time_percentiles(spark, medium_dir).toPandas()
    logs = pd.read_parquet(f"{medium_dir}/worker_logs.parquet").drop_duplicates()
    logs["period"] = logs.timestamp_utc.dt.floor("h").dt.tz_localize(None)
    groups = {k: list(g.processing_time_ms) for k, g in logs.groupby(["service", "period"])}
    assert len(t) == len(groups)
    for r in t.itertuples():
        values = groups[(r.service, pd.Timestamp(r.period_start))]
        assert r.records == len(values)
        assert all(_rank_ok(values, v, p) for v, p in ((r.p50_ms, 0.5), (r.p95_ms, 0.95), (r.p99_ms, 0.99)))


def test_gauge_text_escapes_names_and_keeps_values(spark):
    # Made-up metric samples with awkward names.
    rows = [(1, 'a"b', 10.0, dt.datetime(2026, 3, 2)), (2, "back\\slash", -3.25, dt.datetime(2026, 3, 2)),
            (3, "new\nline", 1e15, dt.datetime(2026, 3, 2)), (4, "a\"b", 11.0, dt.datetime(2026, 3, 3)),
            (5, "tiny", 1e-7, dt.datetime(2026, 3, 1))]
    metrics = spark.createDataFrame(rows, "metric_id bigint, metric_name string, metric_value double, measured_at timestamp")
    lines = [r["line"] for r in Q.gauge_lines(Q.latest_metric_values(metrics), "fam").orderBy("line_no").collect()]
    assert lines[0] == "# HELP fam Latest observed pipeline metric value." and lines[1] == "# TYPE fam gauge"
    body = {line.rsplit(" ", 1)[0]: float(line.rsplit(" ", 1)[1]) for line in lines[2:]}
    assert body == {'fam{metric_name="a\\"b"}': 11.0, 'fam{metric_name="back\\\\slash"}': -3.25,
                    'fam{metric_name="new\\nline"}': 1e15, 'fam{metric_name="tiny"}': 1e-7}
    names = [line.split('"', 1)[1] for line in lines[2:]]
    assert names == sorted(names, key=lambda x: x.encode())


def test_dated_and_incremental_refresh(spark, small_dir):
    dates = (dt.date(2026, 3, 3), dt.date(2026, 3, 9))
    dated = rollups.refresh_rollups_for_dates(spark, small_dir, dates)
    full = minute_aggregates(spark.read.parquet(f"{small_dir}/stored_events.parquet"), F.current_timestamp())
    want = full.filter(F.to_date("window_start").isin(list(dates)))
    cols = ["symbol", "window_start", *MEASURES]
    assert sorted(map(tuple, dated.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
    inc = refresh.incremental_rollup_refresh(spark, small_dir)
    bronze = ingest.ingest_trade_messages(spark, small_dir)
    want = minute_aggregates(bronze, F.current_timestamp())
    assert sorted(map(tuple, inc.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
    stamps = inc.groupBy("refreshed").agg(F.countDistinct("updated_at").alias("n")).collect()
    assert all(r["n"] == 1 for r in stamps)


def test_dead_letters_and_push_metric_samples(spark, medium_dir):
    dead = ingest.quarantine_dead_letters(spark, medium_dir).toPandas()
    raw = pd.read_parquet(f"{medium_dir}/trade_messages.parquet").drop_duplicates(["topic", "partition", "offset"])
    stages = [brute.validate(x)["stage"] for x in raw["value"]]
    push = pd.read_parquet(f"{medium_dir}/push_requests.parquet").sort_values(["received_at", "request_id"])
    push_stage = []
    for body in push.body:
        data, error = brute.unwrap(body)
        push_stage.append("envelope" if error else brute.validate(data)["stage"])
    assert (dead.source == "trade_messages").sum() == sum(s is not None for s in stages)
    assert (dead.source == "push_requests").sum() == sum(s is not None for s in push_stage)
    assert dead.set_index(["source", "source_ref"]).index.is_unique
    samples = ingest.push_metric_samples(spark, medium_dir).toPandas()
    counts = samples[samples.metric_name == "events_processed_total"].sort_values("seq")
    oks = [i + 1 for i, s in enumerate(push_stage) if s is None]
    assert list(counts.seq) == oks and list(counts.metric_value) == list(range(1, len(oks) + 1))
    errors = samples[samples.metric_name == "consumer_errors_total"]
    assert sorted(errors.seq) == [i + 1 for i, s in enumerate(push_stage) if s is not None]
