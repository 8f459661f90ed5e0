"""Load-test audit jobs over the batch files, processing logs and bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import audit as AU
from tradelake.operators.logs import PUSH_SERVICE, distinct_records
from tradelake.plans.common import checkpointed, tables


def number_nonblank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines of every load-test file, numbered from 1 in file order."""
    t = tables(spark, tables_dir)
    return AU.number_nonblank_lines(t("batch_lines")).select("path", "line_no", "seq", "line")


def _audited(t):
    runs = t("load_runs")
    parsed = AU.audited_lines(runs, t("batch_lines"))
    return runs, parsed


def audit_line_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-line findings of every run's file under stable rule codes."""
    _, parsed = _audited(tables(spark, tables_dir))
    return AU.line_findings(parsed).select("path", "seq", "line_no", "rule")


def sequence_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, parsed = _audited(tables(spark, tables_dir))
    return AU.sequence_breaks(parsed)


def duplicate_run_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.duplicate_run_ids(tables(spark, tables_dir)("batch_lines"))


def audit_load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit report per load-test run."""
    runs, parsed = _audited(tables(spark, tables_dir))
    parsed = checkpointed(parsed)  # for the findings and for the counts
    return AU.audit_reports(runs, parsed, AU.line_findings(parsed))


def _push_logs(t) -> DataFrame:
    return distinct_records(t("worker_logs").filter(F.col("service") == PUSH_SERVICE))


def reconcile_load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceptance verdict per run: published count against logs and stored rows."""
    t = tables(spark, tables_dir)
    return AU.reconcile_runs(t("load_runs"), _push_logs(t), t("stored_events").select("event_id"))


def run_processing_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return AU.run_processing_rate(t("load_runs"), _push_logs(t).filter(F.col("status") == "ok"))


def run_processing_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return AU.run_processing_time_stats(t("load_runs"), _push_logs(t).filter(F.col("status") == "ok"))
