"""Spark queries against their DuckDB SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest
from tradelake.plans import analytics, audit, ingest, monitoring, reads, rollups
from tradelake.plans.expected_sql import load_expected_sql

QUERIES = {
    "daily_throughput": analytics.daily_throughput,
    "volume_by_symbol": analytics.volume_by_symbol,
    "late_events_per_window": analytics.late_events_per_window,
    "lag_history_hourly": analytics.lag_history_hourly,
    "processing_lag_per_event": analytics.processing_lag_per_event,
    "top_busiest_minutes": analytics.top_busiest_minutes,
    "top_symbols_per_day": analytics.top_symbols_per_day,
    "lag_metric_hourly": analytics.lag_metric_hourly,
    "consumer_restarts_from_metrics": analytics.consumer_restarts_from_metrics,
    "refresh_success_rate_daily": monitoring.refresh_success_rate_daily,
    "log_counters": monitoring.log_counters,
    "counter_deltas_per_minute": monitoring.counter_deltas_per_minute,
    "error_alerts": monitoring.error_alerts,
    "log_metrics_from_definitions": monitoring.log_metrics_from_definitions,
    "stale_rollup_dates": monitoring.stale_rollup_dates,
    "error_ratio_per_period": monitoring.error_ratio_per_period,
    "slow_processing_alerts": monitoring.slow_processing_alerts,
    "inactivity_alerts": monitoring.inactivity_alerts,
    "filter_logs": monitoring.filter_logs,
    "recent_events_page": reads.recent_events_page,
    "recent_metric_samples": reads.recent_metric_samples,
    "latest_metric_values": reads.latest_metric_values,
    "daily_symbol_rollups": rollups.daily_symbol_rollups,
    "weekly_symbol_rollups": rollups.weekly_symbol_rollups,
    "reconcile_load_runs": audit.reconcile_load_runs,
    "run_processing_rate": audit.run_processing_rate,
    "run_processing_time_stats": audit.run_processing_time_stats,
    "number_nonblank_lines": audit.number_nonblank_lines,
    "duplicate_run_ids": audit.duplicate_run_ids,
    "sequence_breaks": audit.sequence_breaks,
    "validate_trade_messages": ingest.validate_trade_messages,
    "new_event_candidates": ingest.new_event_candidates,
    "recent_rollups_from_messages": rollups.recent_rollups_from_messages,
    "redelivery_counts": analytics.redelivery_counts,
    "conflicting_redeliveries": analytics.conflicting_redeliveries,
    "decode_push_envelopes": ingest.decode_push_envelopes,
    "classify_push_outcomes": ingest.classify_push_outcomes,
    "rejection_summary": analytics.rejection_summary,
    "symbol_activity_gaps": analytics.symbol_activity_gaps,
    "audit_line_findings": audit.audit_line_findings,
    "audit_load_runs": audit.audit_load_runs,
    "dead_letter_reasons_daily": analytics.dead_letter_reasons_daily,
}
EXPECTED = load_expected_sql()


def test_negative_offset_page_is_empty_with_the_page_schema(spark, small_dir):
    page = reads.recent_events_page(spark, small_dir, limit=10, offset=-1)
    assert page.count() == 0
    full = reads.recent_events_page(spark, small_dir, limit=10, offset=0)
    assert [(f.name, f.dataType) for f in page.schema] == [(f.name, f.dataType) for f in full.schema]


def test_refresh_writes_one_log_record(spark, small_dir):
    from tradelake.plans.jobs import Pipeline, run_refresh
    from tradelake.session import new_run_folder
    from tradelake.sources.tables import table_path

    p = Pipeline.at(new_run_folder(spark, "refresh-test"), bronze_base=table_path(small_dir, "stored_events"))
    rows = run_refresh(spark, p.bronze, p.silver, p.logs)
    assert rows == p.silver.read(spark).count() > 0
    run_refresh(spark, p.bronze, p.silver, p.logs)
    logs = p.logs.read(spark).collect()
    assert len(logs) == 2 and logs[0]["status"] == "ok" and logs[0]["service"] == "rollup-refresh-job"
    assert logs[0]["error_message"] is None and logs[0]["event_id"] is None
