"""Report jobs over the stored tables and the raw trade topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import analytics as A
from tradelake.operators.outcomes import push_outcomes, trade_outcomes, without_copies
from tradelake.plans.common import checkpointed, tables

# Columns of validated trade records the redelivery reports read.
_REPORT_COLUMNS = ("event_id", "topic", "received_at", "arrival", "status", "symbol", "price", "quantity",
                   "event_timestamp")


def daily_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_throughput(tables(spark, tables_dir)("stored_events"))


def volume_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.volume_by_symbol(tables(spark, tables_dir)("stored_events"))


def late_events_per_window(spark: SparkSession, tables_dir: str, late_after_seconds: float = 60.0) -> DataFrame:
    return A.late_events_per_window(tables(spark, tables_dir)("stored_events"), late_after_seconds)


def lag_history_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.lag_history_hourly(tables(spark, tables_dir)("stored_events"))


def ingest_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly ingest-lag percentiles per source topic, from stored events."""
    return A.ingest_lag_percentiles(tables(spark, tables_dir)("stored_events"))


def processing_lag_per_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.processing_lag_per_event(tables(spark, tables_dir)("stored_events"))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_price_quantiles(tables(spark, tables_dir)("stored_events"))


def top_busiest_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_busiest_minutes(tables(spark, tables_dir)("stored_events"))


def top_symbols_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_symbols_per_day(tables(spark, tables_dir)("stored_events"))


def lag_metric_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.lag_metric_hourly(tables(spark, tables_dir)("pipeline_metrics"))


def consumer_restarts_from_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.consumer_restarts(tables(spark, tables_dir)("pipeline_metrics"))


def _accepted_trades(t) -> DataFrame:
    return without_copies(trade_outcomes(t("trade_messages"))).filter(F.col("status") == "ok")


def approx_distinct_ids_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return A.approx_distinct_ids_per_day(_accepted_trades(t))


def _validated_once(t) -> DataFrame:
    """Distinct validated trade records, narrowed and materialised once.

    The reports read them in several branches; materialising keeps the JSON
    parsing to one pass.
    """
    distinct = without_copies(trade_outcomes(t("trade_messages")))
    return checkpointed(distinct.select(*_REPORT_COLUMNS))


def redelivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return A.redelivery_counts(_validated_once(t), t("stored_events").select("event_id"))


def conflicting_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    accepted = _validated_once(t).filter(F.col("status") == "ok")
    return A.conflicting_redeliveries(accepted, t("stored_events"))


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    both = trade_outcomes(t("trade_messages")).unionByName(push_outcomes(t("push_requests")))
    narrow = without_copies(both).select("source", "received_at", "status", "stage")
    return A.rejection_summary(checkpointed(narrow))


def symbol_activity_gaps(spark: SparkSession, tables_dir: str, min_gap_seconds: int = 3600) -> DataFrame:
    """Per symbol, silences of more than an hour between consecutive stored trades."""
    return A.symbol_activity_gaps(tables(spark, tables_dir)("stored_events"), min_gap_seconds)


def dead_letter_reasons_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rejections of both transports per stage and failing rule."""
    t = tables(spark, tables_dir)
    both = trade_outcomes(t("trade_messages")).unionByName(push_outcomes(t("push_requests")))
    return A.dead_letter_reasons_daily(without_copies(both).select("source", "received_at", "status", "stage", "failed_rules"))


def profile_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and value types that producers really send, to see drift from the contract early."""
    return A.payload_fields(tables(spark, tables_dir)("trade_messages"))
