"""Mergeable summaries, candles, and reads that skip old partitions, against plain versions."""

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from tradelake.operators.reads import gauge_lines
from tradelake.operators.rollups import price_candles
from tradelake.operators.silver import SilverTable
from tradelake.operators.summaries import LatencySummaries
from tradelake.plans import monitoring, reads, rollups
from tradelake.session import new_run_folder
from tradelake.sources.tables import read_table


def test_spans_are_answered_within_the_stated_error(spark, medium_dir):
    logs = pd.read_parquet(f"{medium_dir}/worker_logs.parquet").drop_duplicates()
    day = logs.timestamp_utc.dt.floor("D")
    spans = {"day": day, "week": day - pd.to_timedelta(day.dt.weekday, unit="D")}
    found = {(r.service, r.span, r.span_start): r for r in monitoring.maintain_latency_summaries(spark, medium_dir).collect()}
    expected = {(service, span, start.tz_localize(None).to_pydatetime()): own for span, starts in spans.items() for (service, start), own in logs.groupby([logs.service, starts])}
    assert found.keys() == expected.keys()
    for key, own in expected.items():
        row, times = found[key], sorted(own.processing_time_ms)
        assert row.records == len(own) and abs(row.distinct_events - own.event_id.nunique()) <= 0.05 * own.event_id.nunique()
        for p, value in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            ranks = [n for n, time in enumerate(times, 1) if time == value]
            assert min(abs(n - math.ceil(p * len(own))) for n in ranks) <= math.ceil(0.01 * len(own))


def test_late_records_change_their_own_hours_only(spark, medium_dir):
    logs, table = read_table(spark, medium_dir, "worker_logs"), LatencySummaries(new_run_folder(spark, "test"))
    hour = dt.datetime(2026, 3, 5, 12)
    table.update(spark, logs.filter("event_id is null or hash(event_id) % 2 = 0"))
    before = {(row.service, row.hour): row for row in table.read(spark).collect()}
    table.update(spark, logs, [hour])
    after = {(row.service, row.hour): row for row in table.read(spark).collect()}
    assert {key[1] for key in after if after[key] != before.get(key)} == {hour}
    assert {row.hour for row in table.read(spark, hour, hour + dt.timedelta(hours=2)).collect()} <= {hour, hour + dt.timedelta(hours=1)}


def test_candles_match_a_plain_version(spark, medium_dir):
    events = pd.read_parquet(f"{medium_dir}/stored_events.parquet").sort_values(["event_timestamp", "event_id"])
    found = {(r.candle_interval, r.symbol, r.period_start): r[3:] for r in rollups.build_price_candles(spark, medium_dir).collect()}
    expected = {}
    for name, width in (("1 minute", "min"), ("5 minutes", "5min"), ("1 hour", "h"), ("1 day", "D")):
        for (symbol, start), own in events.groupby(["symbol", events.event_timestamp.dt.floor(width)]):
            volume, value = own.quantity.sum(), (own.price * own.quantity).sum()
            expected[name, symbol, start.tz_localize(None).to_pydatetime()] = (
                len(own), own.price.iloc[0], own.price.max(), own.price.min(), own.price.iloc[-1], volume, float(value / volume) if volume else None
            )
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key][:-1] == row[:-1] and math.isclose(found[key][-1], row[-1], rel_tol=1e-12)
    assert price_candles(read_table(spark, medium_dir, "stored_events").limit(0)).count() == 0


def test_a_page_of_rollups_reads_the_newest_dates_only(spark, medium_dir):
    table = SilverTable(new_run_folder(spark, "test"))
    assert table.newest(spark, 5).count() == 0
    table.overwrite(rollups.refresh_minute_rollups(spark, medium_dir))
    page = reads.stored_minute_rollups(spark, table, 50)
    assert page.drop("updated_at").collect() == reads.recent_minute_rollups(spark, medium_dir, 50).drop("updated_at").collect()
    dates = table.newest(spark, 50).select(F.to_date("window_start").alias("day")).distinct().count()
    assert dates < table.read(spark).select(F.to_date("window_start").alias("day")).distinct().count() / 2


def test_gauge_lines_follow_the_names(spark):
    names = ["b", "a\n", "", "é", "aaaaaaaz", "aaaaaaab", "a"]
    lines = gauge_lines(spark.createDataFrame([(name, 1.5) for name in names], "metric_name string, metric_value double"), "g").orderBy("line_no").collect()
    assert [row.line_no for row in lines] == list(range(1, 10))
    assert [row.line for row in lines[2:]] == ['g{metric_name="%s"} 1.5' % name.replace("\n", "\\n") for name in sorted(names, key=str.encode)]


def test_gold_tables_without_events_are_empty(spark, tmp_path):
    spark.createDataFrame([], "event_id string, symbol string, event_type string, price decimal(18,8), quantity decimal(18,8), event_timestamp timestamp, "
                          "ingested_at timestamp, source_topic string, raw_payload string").write.parquet(f"{tmp_path}/stored_events.parquet")
    for job in (rollups.daily_symbol_rollups, rollups.weekly_symbol_rollups, rollups.build_price_candles):
        assert job(spark, str(tmp_path)).count() == 0
