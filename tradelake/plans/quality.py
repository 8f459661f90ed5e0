"""Data tests of the lake's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators.table_rules import TableRule, check_rules
from tradelake.plans.common import tables
from tradelake.session import new_run_folder

LAKE_RULES = (
    TableRule("stored_events", "event_id", "unique"),
    TableRule("stored_events", "event_type", "accepted", values=("trade",)),
    TableRule("stored_events", "price", "positive"),
    TableRule("stored_events", "quantity", "positive"),
    TableRule("event_embeddings", "content", "not_null"),
    TableRule("event_embeddings", "event_id", "references", target="stored_events.event_id"),
    TableRule("worker_logs", "status", "accepted", values=("ok", "error")),
    TableRule("worker_logs", "event_id", "references", target="stored_events.event_id"),
    TableRule("pipeline_metrics", "metric_id", "unique"),
    TableRule("load_runs", "published_count", "not_null"),
    TableRule("load_runs", "path", "references", target="batch_lines.path"),
    TableRule("batch_lines", "path", "references", target="load_runs.path"),
)


def check_table_rules(spark: SparkSession, tables_dir: str, rules: tuple[TableRule, ...] = LAKE_RULES) -> DataFrame:
    """Run the declared tests, write the failing rows of each, and report how many there are."""
    return check_rules(spark, tables(spark, tables_dir), rules, new_run_folder(spark, "table-rules"))
