"""Ingest, metric samples and ordered numbering against Python brute force."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from tradelake.operators.positions import nearest_rank, number_rows
from tradelake.plans import ingest, rollups


@pytest.fixture(scope="module")
def verdicts(medium_dir):
    raw = pd.read_parquet(f"{medium_dir}/trade_messages.parquet")
    raw = raw.drop_duplicates(["topic", "partition", "offset"])
    v = pd.DataFrame([brute.validate(x) for x in raw["value"]], index=raw.index)
    return raw.join(v)


def _winners(verdicts, stored_ids):
    ok = verdicts[verdicts.status == "ok"].sort_values(["received_at", "topic", "partition", "offset"])
    first = ok.drop_duplicates("event_id", keep="first")
    return first[~first.event_id.isin(stored_ids)]


def test_ingest_trade_messages(spark, medium_dir, verdicts):
    stored = pd.read_parquet(f"{medium_dir}/stored_events.parquet")
    want = _winners(verdicts, set(stored.event_id))
    bronze = ingest.ingest_trade_messages(spark, medium_dir).toPandas()
    assert len(bronze) == len(stored) + len(want)
    assert bronze.event_id.is_unique
    new = bronze[~bronze.event_id.isin(stored.event_id)].set_index("event_id").sort_index()
    w = want.set_index("event_id").sort_index()
    assert list(new.index) == list(w.index)
    assert (new.symbol == w.symbol).all() and (new.price == w.price).all() and (new.quantity == w.quantity).all()
    assert (new.source_topic == w.topic).all() and (new.event_type == "trade").all()
    assert (pd.to_datetime(new.event_timestamp) == pd.to_datetime(w.event_timestamp)).all()


def test_flagship_rollups_match_brute_force(spark, medium_dir, verdicts):
    want_rows = _winners(verdicts, set())
    groups = brute.minute_rollups(
        (r.symbol, r.price, r.quantity, pd.Timestamp(r.event_timestamp).to_pydatetime()) for r in want_rows.itertuples()
    )
    top = sorted(groups.items(), key=lambda kv: (-kv[0][1].timestamp(), kv[0][0].encode()))[:20]
    got = rollups.recent_rollups_from_messages(spark, medium_dir).orderBy("position").collect()
    assert [(r["symbol"], r["window_start"]) for r in got] == [k for k, _ in top]
    for r, (_, (n, avg, qty, first, last)) in zip(got, top):
        assert (r["event_count"], r["avg_price"], r["total_quantity"]) == (n, avg, qty)
        assert (r["first_event_timestamp"], r["last_event_timestamp"]) == (first, last)


def test_consumer_metric_samples(spark, medium_dir, verdicts):
    now = dt.datetime(2026, 3, 20)
    got = ingest.consumer_metric_samples(spark, medium_dir, now).toPandas()
    ordered = verdicts.sort_values(["received_at", "topic", "partition", "offset"]).reset_index(drop=True)
    ordered["seq"] = ordered.index + 1
    ordered["processed"] = (ordered.status == "ok").cumsum()
    ok = ordered[ordered.status == "ok"]
    counts = got[got.metric_name == "events_processed_total"].set_index("seq").metric_value
    assert (counts.sort_index().to_numpy() == ok.set_index("seq").processed.sort_index().to_numpy()).all()
    offsets = got[got.metric_name == "latest_processed_offset"].set_index("seq").metric_value.sort_index()
    assert (offsets.to_numpy() == ok.set_index("seq").offset.sort_index().to_numpy()).all()
    errors = got[got.metric_name == "consumer_errors_total"]
    assert set(errors.seq) == set(ordered[ordered.status != "ok"].seq) and (errors.metric_value == 1.0).all()
    assert got.metric_id.is_unique
    merged = got.sort_values("metric_id")
    assert merged.seq.is_monotonic_increasing
    lag = got[got.metric_name == "processing_lag_seconds"].set_index("seq").metric_value.sort_index()
    ts = pd.to_datetime(ok.set_index("seq").event_timestamp.sort_index())
    want_lag = (pd.Timestamp(now) - ts).dt.total_seconds().to_numpy()
    assert abs(lag.to_numpy() - want_lag).max() < 1e-6


def test_number_rows_with_a_hot_group(spark):
    # Made-up rows: one group holds most rows, and lead values repeat.
    rows = [("hot", i // 3, i) for i in range(3000)] + [(f"g{i % 7}", i % 50, i) for i in range(700)]
    df = spark.createDataFrame(rows, "g string, lead long, tie long")
    got = number_rows(df, [F.col("lead"), F.col("tie")], F.col("lead"), group=("g",),
                      flags={"odd": (F.col("tie") % 2) == 1}, name="pos", subranges=16, group_size="n").toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "lead", "tie"]).sort_values(["g", "lead", "tie"])
    pdf["pos"] = pdf.groupby("g").cumcount() + 1
    pdf["odd"] = (pdf.tie % 2 == 1).astype(int).groupby(pdf.g).cumsum()
    pdf["n"] = pdf.groupby("g").g.transform("size")
    m = got.merge(pdf, on=["g", "lead", "tie"], suffixes=("", "_want"))
    assert len(m) == len(rows)
    assert (m.pos == m.pos_want).all() and (m.odd == m.odd_want).all() and (m.n == m.n_want).all()


def test_nearest_rank(spark):
    # Made-up values with a skewed group and exact ties.
    rows = [("a", float(v)) for v in [5, 1, 3, 3, 9, 7, 2, 8, 6, 4] * 10] + [("b", 1.0), ("b", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in nearest_rank(df, "v", ("g",), 0.95, "p95").collect()}
    a = sorted(v for g, v in rows if g == "a")
    assert got["a"]["p95"] == a[95 - 1] and got["a"]["n"] == 100
    assert got["b"]["p95"] == 2.0


def test_ingest_lag_percentiles_within_rank_error(spark, medium_dir):
    import math

    from tradelake.plans import analytics

    got = analytics.ingest_lag_percentiles(spark, medium_dir).toPandas()
    stored = pd.read_parquet(f"{medium_dir}/stored_events.parquet")
    stored["lag"] = (stored.ingested_at - stored.event_timestamp).dt.total_seconds()
    stored["hour"] = stored.ingested_at.dt.floor("h").dt.tz_localize(None)
    groups = {k: sorted(g.lag) for k, g in stored.groupby(["hour", "source_topic"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        values = groups[(pd.Timestamp(r.hour_start), r.source_topic)]
        n = len(values)
        assert r.events == n
        for p, v in ((0.5, r.p50_lag_seconds), (0.95, r.p95_lag_seconds), (0.99, r.p99_lag_seconds)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)


def test_full_refresh_matches_brute_force(spark, small_dir):
    got = {(r["symbol"], r["window_start"]): r for r in rollups.refresh_minute_rollups(spark, small_dir).collect()}
    stored = pd.read_parquet(f"{small_dir}/stored_events.parquet")
    want = brute.minute_rollups(
        (r.symbol, r.price, r.quantity, r.event_timestamp.tz_localize(None).to_pydatetime()) for r in stored.itertuples()
    )
    assert set(got) == set(want)
    for key, (n, avg, qty, first, last) in want.items():
        r = got[key]
        assert (r["event_count"], r["avg_price"], r["total_quantity"]) == (n, avg, qty)
        assert (r["first_event_timestamp"], r["last_event_timestamp"]) == (first, last)
    assert len({r["updated_at"] for r in got.values()}) == 1


def test_processing_log_records(spark, small_dir):
    logs = ingest.processing_log_records(spark, small_dir).toPandas()
    outcomes = ingest.classify_push_outcomes(spark, small_dir).toPandas().set_index("request_id")
    raw = pd.read_parquet(f"{small_dir}/push_requests.parquet")
    assert len(logs) == len(raw) and logs.request_id.is_unique
    merged = logs.set_index("request_id").join(outcomes, rsuffix="_o")
    env = merged.stage == "envelope"
    assert (merged.operation[env] == "unwrap_envelope").all() and (merged.operation[~env] == "process_message").all()
    assert (merged.status == merged.status_o).all()
    assert merged.error_type.isna().eq(merged.status == "ok").all()
    assert (merged.service == "trade-push-worker").all() and (merged.source_topic == "trades-raw-push").all()
    filled = merged.stage.isna() | (merged.stage == "storage")
    assert merged.event_id.notna().eq(filled).all()
    # No record carries the delivery body or its base64 data.
    bodies = raw.set_index("request_id").body
    text_cols = ["service", "component", "operation", "status", "event_id", "symbol", "source_topic",
                 "error_type", "error_message"]
    for request_id, row in merged.iterrows():
        body = bodies[request_id]
        for col in text_cols:
            value = row[col]
            if isinstance(value, str) and len(value) > 20:
                assert value not in body and body not in value
        assert '"data"' not in " ".join(str(row[c]) for c in text_cols)


def test_replaying_a_batch_changes_no_table(spark, small_dir):
    from tradelake.operators.outcomes import push_outcomes, trade_outcomes
    from tradelake.plans.jobs import Pipeline, ingest_batch
    from tradelake.session import new_run_folder
    from tradelake.sources.tables import read_table, table_path

    p = Pipeline.at(new_run_folder(spark, "replay-test"), bronze_base=table_path(small_dir, "stored_events"))
    outcomes = trade_outcomes(read_table(spark, small_dir, "trade_messages")).unionByName(
        push_outcomes(read_table(spark, small_dir, "push_requests")))
    clock = dt.datetime(2026, 3, 20)

    def snapshot():
        tables = {"bronze": p.bronze.read(spark), "dead": p.dead_letters.read(spark),
                  "metrics": p.metrics.read(spark), "logs": p.logs.read(spark).drop("processing_time_ms")}
        return {k: sorted(map(tuple, v.collect()), key=repr) for k, v in tables.items()}

    first = ingest_batch(spark, outcomes, p, batch_id=7, clock=clock)
    before = snapshot()
    again = ingest_batch(spark, outcomes, p, batch_id=7, clock=clock)
    assert again.new_rows == 0 and first.new_rows > 0
    assert snapshot() == before


def test_number_rows_with_many_cut_points(spark):
    # Made-up rows; enough sub-ranges to switch to the bucketizer path.
    rows = [(i % 7, i) for i in range(5000)]
    df = spark.createDataFrame(rows, "g long, lead long")
    got = number_rows(df, [F.col("lead")], F.col("lead"), name="pos", subranges=600).toPandas()
    assert sorted(got["pos"]) == list(range(1, 5001))
    assert (got.sort_values("lead")["pos"].to_numpy() == range(1, 5001)).all()


def test_dead_letter_reasons_daily(spark, medium_dir, verdicts):
    import json as _json

    from tradelake.plans import analytics

    got = analytics.dead_letter_reasons_daily(spark, medium_dir).toPandas()
    trade = got[got.source == "trade_messages"]
    # Each contract rejection counts once per broken rule; others once under their stage.
    contract = trade[trade.stage == "contract"].rejected.sum()
    n_contract = (verdicts.stage == "contract").sum()
    assert contract >= n_contract
    for stage in ("decode", "storage"):
        assert trade[trade.stage == stage].rejected.sum() == (verdicts.stage == stage).sum()
        assert set(trade[trade.stage == stage].rule) <= {stage}
    versions = sum(1 for v in verdicts[verdicts.stage == "contract"]["value"]
                   if _json.loads(bytes(v)).get("schema_version", "1.0") != "1.0")
    assert trade[trade.rule == "schema_version"].rejected.sum() == versions
