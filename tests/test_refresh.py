"""Rollups after an ingest, replays after a stop, and counts that continue across batches."""

import datetime as dt

import brute
import pytest
from pyspark.sql import functions as F

from tradelake.operators.outcomes import trade_outcomes
from tradelake.plans import ingest, reads, refresh
from tradelake.plans.jobs import Pipeline, ingest_batch, reached_counts
from tradelake.session import new_run_folder
from tradelake.sources.tables import read_table

FIXED = ("event_id", "symbol", "event_type", "price", "quantity", "event_timestamp", "source_topic", "raw_payload")
MEASURES = ("event_count", "avg_price", "total_quantity", "first_event_timestamp", "last_event_timestamp")


@pytest.fixture(scope="module")
def bronze(spark, small_dir):
    return ingest.ingest_trade_messages(spark, small_dir).collect()


def rollups(rows):
    return brute.minute_rollups((r["symbol"], r["price"], r["quantity"], r["event_timestamp"]) for r in rows)


def test_rollups_after_ingest_cover_all_of_bronze(spark, small_dir, bronze):
    found = refresh.refresh_rollups_after_ingest(spark, small_dir).collect()
    assert {(r["symbol"], r["window_start"]): tuple(r[m] for m in MEASURES) for r in found} == rollups(bronze)


def test_replay_after_a_stop_stores_what_one_ingest_stores(spark, small_dir, bronze):
    found = refresh.replay_ingest_after_stop(spark, small_dir, chunks=3, stop_after=(2,)).collect()
    rows = lambda table: sorted(tuple(r[c] for c in FIXED) for r in table)
    assert rows(found) == rows(bronze)


def test_counts_continue_across_batches(spark, small_dir):
    outcomes = trade_outcomes(read_table(spark, small_dir, "trade_messages"))
    middle = outcomes.select(F.percentile_approx("offset", 0.5)).first()[0]
    tables = Pipeline.at(new_run_folder(spark, "counts-test"))
    for batch, part in enumerate((F.col("offset") <= middle, F.col("offset") > middle)):
        start = reached_counts(spark, tables.metrics, batch)
        ingest_batch(spark, outcomes.where(part), tables, batch, dt.datetime(2026, 3, 20), start=start)
    accepted = outcomes.where("status = 'ok'").dropDuplicates(["source_ref"]).count()
    counts = tables.metrics.read(spark).where("metric_name = 'events_processed_total'").select("metric_value").collect()
    assert sorted(r[0] for r in counts) == list(range(1, accepted + 1))


def test_newest_rollups(spark, small_dir):
    stored = rollups(read_table(spark, small_dir, "stored_events").collect())
    newest = sorted(stored, key=lambda key: (-key[1].timestamp(), key[0].encode()))[:200]
    found = reads.recent_minute_rollups(spark, small_dir).orderBy("position").collect()
    assert [(r["symbol"], r["window_start"]) for r in found] == newest
    for row, key in zip(found, newest, strict=True):
        assert (row["event_count"], row["avg_price"], row["total_quantity"]) == (stored[key][0], *map(float, stored[key][1:3]))
