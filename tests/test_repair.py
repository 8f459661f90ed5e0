"""Redriving, restating and daily runs against Python brute force."""

import json
from collections import Counter

import brute
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tradelake.functions.contract import TRADE_CONTRACT, Contract, DecimalRule, TextRule, TimeRule
from tradelake.operators.rollups import minute_aggregates
from tradelake.operators.validate import validate_payloads
from tradelake.plans import ingest, repair, runs
from tradelake.plans.common import run_clock
from tradelake.plans.jobs import Pipeline
from tradelake.session import new_run_folder
from tradelake.sources.tables import table_path


def current_version(value):
    """The message with version 2.0 replaced by 1.0."""
    try:
        event = json.loads(value.decode())
    except (AttributeError, ValueError):
        return value
    if isinstance(event, dict) and event.get("schema_version") == "2.0":
        return json.dumps(event | {"schema_version": "1.0"}).encode()
    return value


@pytest.fixture(scope="module")
def arrivals(small_dir):
    """Every delivery of both transports once, in order of arrival, with its verdicts under both contracts."""
    trades = pd.read_parquet(f"{small_dir}/trade_messages.parquet").drop_duplicates(["topic", "partition", "offset"])
    pushed = pd.read_parquet(f"{small_dir}/push_requests.parquet")
    rows = [(r.received_at, 0, (r.topic, r.partition, r.offset), "trade_messages", f"{r.topic}/{r.partition}/{r.offset}", r.value, None) for r in trades.itertuples()]
    for r in pushed.itertuples():
        value, error = brute.unwrap(r.body)
        rows.append((r.received_at, 1, (r.request_id,), "push_requests", str(r.request_id), value, error))
    out = []
    for received_at, _, _, source, ref, value, error in sorted(rows, key=lambda row: row[:3]):
        failed = {"status": "error", "stage": "envelope", "event_id": None}
        old, new = (failed, failed) if error else (brute.validate(value), brute.validate(current_version(value)))
        out.append((received_at, source, ref, old, new))
    return out


@pytest.fixture(scope="module")
def stored_ids(small_dir):
    return set(pd.read_parquet(f"{small_dir}/stored_events.parquet", columns=["event_id"]).event_id)


def test_redriven_messages_are_stored_once(spark, small_dir, arrivals, stored_ids):
    pipeline = Pipeline.at(new_run_folder(spark, "test"), bronze_base=table_path(small_dir, "stored_events"))
    ingest.ingest_batch(spark, ingest.both_transports(ingest.tables(spark, small_dir)), pipeline, 0, run_clock(spark))
    before = pipeline.bronze.read(spark).count()
    unchanged = repair.redrive(spark, pipeline, TRADE_CONTRACT, run_clock(spark)).collect()
    assert {r.outcome for r in unchanged} == {"rejected"} and pipeline.bronze.read(spark).count() == before
    known = stored_ids | {old["event_id"] for *_, old, _ in arrivals if old["status"] == "ok"}
    expected = {}
    for _, source, ref, old, new in arrivals:
        if old["status"] == "ok":
            continue
        if new["status"] != "ok":
            expected[source, ref] = ("rejected", new["stage"], None)
        else:
            expected[source, ref] = ("duplicate" if new["event_id"] in known else "stored", None, new["event_id"])
            known.add(new["event_id"])
    found = repair.redrive(spark, pipeline, repair.NEXT_VERSION_CONTRACT, run_clock(spark)).collect()
    assert {(r.source, r.source_ref): (r.outcome, r.stage, r.event_id) for r in found} == expected
    outcomes = Counter(row[0] for row in expected.values())
    assert outcomes["stored"] and len(found) == len(expected)
    assert pipeline.bronze.read(spark).count() == before + outcomes["stored"]
    assert repair.quarantined(spark, pipeline).count() == outcomes["rejected"]
    again = repair.redrive(spark, pipeline, repair.NEXT_VERSION_CONTRACT, run_clock(spark)).collect()
    assert {r.outcome for r in again} == {"rejected"} and pipeline.bronze.read(spark).count() == before + outcomes["stored"]


def test_restated_events_follow_the_changed_rule(spark, small_dir):
    stored = pd.read_parquet(f"{small_dir}/stored_events.parquet").set_index("event_id")
    found = repair.restate_stored_events(spark, small_dir).collect()
    assert len(found) == len(stored)
    for row in found:
        was = stored.loc[row.event_id]
        symbol = "".join(c.upper() if "a" <= c <= "z" else c for c in json.loads(was.raw_payload)["symbol"].strip(" "))
        if row.outcome == "rejected":
            assert not symbol or row.symbol == was.symbol
        else:
            assert row.symbol == symbol and ("symbol" in row.changed_columns) == (symbol != was.symbol)
            assert (row.outcome == "changed") == bool(row.changed_columns)
    again = repair.restated_events(spark.createDataFrame([(
        "a", " abc ", "trade", "1", "2", "2026-03-02", "2026-03-02", "t", '{"event_id": "a", "symbol": " abc ", "price": 1, "quantity": 2, "event_timestamp": "2026-03-02"}',
    )], "event_id string, symbol string, event_type string, price string, quantity string, event_timestamp string, ingested_at string, source_topic string, raw_payload string")
        .withColumns({"price": F.col("price").cast("decimal(18,8)"), "quantity": F.col("quantity").cast("decimal(18,8)"),
                      "event_timestamp": F.col("event_timestamp").cast("timestamp"), "ingested_at": F.col("ingested_at").cast("timestamp")}), repair.TIDY_SYMBOL_CONTRACT)
    assert again.first()["changed_columns"] == ["symbol"]
    assert repair.restated_events(again, repair.TIDY_SYMBOL_CONTRACT).first()["outcome"] == "unchanged"


def test_rules_of_the_caller_decide(spark):
    contract = Contract(
        symbol=TextRule(allowed=("AAA",), default="AAA"), price=DecimalRule(below=100), event_timestamp=TimeRule(since="2026-01-01T00:00:00", until="2026-02-01T00:00:00")
    )
    event = {"event_id": "a", "price": 5, "quantity": 1, "event_timestamp": "2026-01-31T23:59:59Z"}
    changes = [({}, None), ({"symbol": "BBB"}, ["symbol"]), ({"symbol": None}, ["symbol"]), ({"price": "100"}, ["price"]),
               ({"event_timestamp": "2026-02-01"}, ["event_timestamp"]), ({"event_timestamp": "2025-12-31T23:59:59+00:00", "price": 99.5}, ["event_timestamp"])]
    rows = [(n, json.dumps(event | change).encode()) for n, (change, _) in enumerate(changes)]
    found = validate_payloads(spark.createDataFrame(rows, "n int, value binary"), contract=contract).orderBy("n").collect()
    assert [row.failed_rules for row in found] == [failed for _, failed in changes] and found[0].symbol == "AAA"


def test_daily_runs_report_each_day_and_repeat_without_change(spark, small_dir, arrivals, stored_ids):
    folder = new_run_folder(spark, "test")
    pipeline, ledger = Pipeline.at(folder, bronze_base=table_path(small_dir, "stored_events")), runs.RunLedger.at(folder)
    runs.run_all_days(spark, small_dir, pipeline, ledger)
    found = {row.run_date: row.asDict() for row in runs.run_report(spark, pipeline, ledger).collect()}
    known, processed, push = set(stored_ids), 0, Counter()
    days = sorted({row[0].date() for row in arrivals})
    assert sorted(found) == days
    for number, day in enumerate(days, 1):
        own = [row for row in arrivals if row[0].date() == day]
        accepted = [old for *_, old, _ in own if old["status"] == "ok"]
        new = {old["event_id"] for old in accepted} - known
        known |= new
        processed += len(accepted)
        push.update(old["status"] for _, source, _, old, _ in own if source == "push_requests" and old["stage"] != "envelope")
        row = found[day]
        assert (row["received"], row["accepted"], row["rejected"], row["new_events"]) == (len(own), len(accepted), len(own) - len(accepted), len(new))
        assert row["touched_dates"] == len({pd.Timestamp(old["event_timestamp"]).date() for old in accepted})
        assert (row["processed_total"], row["push_ok_total"], row["push_error_total"], row["refresh_ok_total"]) == (processed, push["ok"], push["error"], number)
    tables = (pipeline.bronze, pipeline.silver, pipeline.metrics, pipeline.logs, pipeline.dead_letters)
    before = [sorted(map(str, table.read(spark).collect())) for table in tables]
    # The last run stops after its ingest and is repeated; the others are done and stay as they are.
    run = (days[-1] - runs.EPOCH).days
    ledger.note(spark, run, days[-1], ledger.find(spark, run)[0])
    runs.run_all_days(spark, small_dir, pipeline, ledger)
    assert {row.run_date: row.asDict() for row in runs.run_report(spark, pipeline, ledger).collect()} == found
    timed = lambda rows: [row.split("processing_time_ms")[0] for row in rows]
    assert [timed(sorted(map(str, table.read(spark).collect()))) for table in tables] == [timed(rows) for rows in before]
    # The rollup states hold every event once, and silver is what the events give.
    assert runs.rollup_states(pipeline).read(spark).agg({"event_count": "sum"}).first()[0] == pipeline.bronze.read(spark).count()
    silver, events = pipeline.silver.read(spark), minute_aggregates(pipeline.bronze.read(spark), F.lit(None))
    assert silver.drop("updated_at").exceptAll(events.drop("updated_at")).isEmpty()
