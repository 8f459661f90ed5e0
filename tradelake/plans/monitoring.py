"""Dashboard and alert jobs over the processing logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import logs as L
from tradelake.operators import monitoring as M
from tradelake.operators import summaries as S
from tradelake.operators.outcomes import push_outcomes, trade_outcomes, without_copies
from tradelake.operators.tracing import trace_events
from tradelake.plans.common import tables
from tradelake.session import new_run_folder

# Default selection of the log filter job: the push worker's successful
# records of the 1000-event load tests in the first week of March 2026.
DEFAULT_FILTER = dict(
    service="trade-push-worker", status="ok", id_prefix="loadtest-1000-",
    start=dt.datetime(2026, 3, 2), end=dt.datetime(2026, 3, 9),
)


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir)("worker_logs")


def filter_logs(spark: SparkSession, tables_dir: str, **criteria) -> DataFrame:
    """Log records matching service, operation, status, id prefix and time range."""
    chosen = criteria or DEFAULT_FILTER
    return L.filter_logs(_logs(spark, tables_dir), **chosen)


def log_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.log_counters(_logs(spark, tables_dir))


def counter_deltas_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.counter_deltas(_logs(spark, tables_dir), 60, 0)


def log_metrics_from_definitions(spark: SparkSession, tables_dir: str,
                                 definitions: list[L.LogMetric] | None = None) -> DataFrame:
    """Counters and latencies per minute and labels, as the definitions ask."""
    return M.log_metrics(_logs(spark, tables_dir), definitions)


def stale_rollup_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event dates and the stored events that their rollups do not reflect yet."""
    return M.stale_dates(tables(spark, tables_dir)("stored_events"), _logs(spark, tables_dir))


def trace_events_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event from arrival through the worker's log to bronze, to find those acknowledged but never stored."""
    t = tables(spark, tables_dir)
    arrived = without_copies(trade_outcomes(t("trade_messages"))).unionByName(push_outcomes(t("push_requests")))
    return trace_events(arrived, _logs(spark, tables_dir), t("stored_events"))


def error_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.error_alerts(_logs(spark, tables_dir))


def error_ratio_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.error_ratio_per_period(_logs(spark, tables_dir))


def processing_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.processing_time_percentiles(_logs(spark, tables_dir))


def slow_processing_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.slow_processing_alerts(_logs(spark, tables_dir))


def inactivity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.inactivity_alerts(_logs(spark, tables_dir))


def refresh_success_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.refresh_success_rate_daily(_logs(spark, tables_dir))


def maintain_latency_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write hourly summaries of the worker logs, and answer days and weeks from them alone."""
    summaries = S.LatencySummaries(new_run_folder(spark, "latency-summaries"))
    summaries.update(spark, tables(spark, tables_dir)("worker_logs"))
    spans = summaries.read(spark).withColumn("_span", S.day_and_week_spans())
    return S.merged(spans, F.col("_span.span"), F.col("_span.span_start"))
