"""Rollup jobs: silver minute rollups and gold daily and weekly tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import rollups as R
from tradelake.operators.bronze import BronzeTable, earliest_per_event
from tradelake.operators.outcomes import trade_outcomes
from tradelake.operators.reads import top_rollups
from tradelake.operators.silver import SilverTable, refresh_silver
from tradelake.plans.common import clock_column, run_clock, tables
from tradelake.session import new_run_folder
from tradelake.sources.tables import table_path

# Event dates refreshed by the repair job when no list is given.
DEFAULT_REPAIR_DATES = (dt.date(2026, 3, 3), dt.date(2026, 3, 9), dt.date(2026, 3, 15))


def recent_rollups_from_messages(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """The newest per-symbol minute rollups computed straight from raw trade records.

    Validate every record, keep the earliest accepted arrival per event id,
    roll up per symbol and UTC minute, and return the ``limit`` newest windows.
    One narrow stage parses and validates, one shuffle picks the winners, one
    shuffle aggregates, and a top-k finishes.
    """
    t = tables(spark, tables_dir)
    outcomes = trade_outcomes(t("trade_messages"))
    accepted = outcomes.filter(F.col("status") == "ok")
    winners = earliest_per_event(accepted, "arrival", ("symbol", "price", "quantity", "event_timestamp"))
    rollups = R.rollup(winners, R.utc_minute(F.col("event_timestamp")), "window_start")
    return top_rollups(rollups, limit).select(
        "position", "symbol", "window_start", "event_count", "avg_price", "total_quantity",
        "first_event_timestamp", "last_event_timestamp",
    )


def refresh_minute_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full silver refresh over all stored events; returns the silver table written.

    The run also writes one refresh log record (status and duration) and
    raises when the refresh fails.
    """
    from tradelake.plans.jobs import Pipeline, run_refresh

    tables(spark, tables_dir)
    p = Pipeline.at(new_run_folder(spark, "full-refresh"), bronze_base=table_path(tables_dir, "stored_events"))
    run_refresh(spark, p.bronze, p.silver, p.logs)
    return p.silver.read(spark)


def refresh_rollups_for_dates(spark: SparkSession, tables_dir: str,
                              dates: tuple[dt.date, ...] = DEFAULT_REPAIR_DATES) -> DataFrame:
    """Recompute silver for the listed event dates only (backfills and repairs)."""
    tables(spark, tables_dir)
    bronze = BronzeTable(root=new_run_folder(spark, "bronze"), base=table_path(tables_dir, "stored_events"))
    silver = SilverTable(new_run_folder(spark, "silver"))
    refresh_silver(spark, bronze, silver, clock_column(run_clock(spark)), dates=list(dates))
    return silver.read(spark)


def daily_symbol_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold daily rollup per symbol, written partitioned by day and read back."""
    t = tables(spark, tables_dir)
    out = new_run_folder(spark, "gold-daily")
    R.daily_rollups(t("stored_events")).write.mode("overwrite").partitionBy("day").parquet(out)
    return _read_gold(spark, out, "day")


def weekly_symbol_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold weekly rollup per symbol and ISO week (Monday start)."""
    t = tables(spark, tables_dir)
    out = new_run_folder(spark, "gold-weekly")
    R.weekly_rollups(t("stored_events")).write.mode("overwrite").partitionBy("week_start").parquet(out)
    return _read_gold(spark, out, "week_start")


def _read_gold(spark: SparkSession, path: str, day: str) -> DataFrame:
    """A gold table by its own schema, which a table without rows does not show."""
    schema = ("symbol string, event_count bigint, avg_price decimal(18,8), total_quantity decimal(18,8), "
              f"first_event_timestamp timestamp, last_event_timestamp timestamp, {day} date")
    return spark.read.schema(schema).parquet(path).select(day, "symbol", *R.MEASURES)


def build_price_candles(spark: SparkSession, tables_dir: str, intervals: tuple[str, ...] = R.CANDLE_INTERVALS) -> DataFrame:
    """Gold price candles per symbol at several intervals, written partitioned by interval and read back."""
    t = tables(spark, tables_dir)
    out = new_run_folder(spark, "gold-candles")
    candles = R.price_candles(t("stored_events"), intervals)
    candles.write.partitionBy("candle_interval").parquet(out)
    return spark.read.schema(candles.schema).parquet(out).select(candles.columns)
