"""Read jobs over stored tables: pages, latest values and gauge text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import reads as Q
from tradelake.operators.rollups import minute_aggregates
from tradelake.operators.silver import SilverTable
from tradelake.plans.common import clock_column, run_clock, tables


def recent_events_page(spark: SparkSession, tables_dir: str, limit: int = 100, offset: int = 250) -> DataFrame:
    """One page of stored events, newest ingest first."""
    t = tables(spark, tables_dir)
    return Q.recent_events_page(t("stored_events"), limit, offset)


def recent_metric_samples(spark: SparkSession, tables_dir: str, limit: int = 200) -> DataFrame:
    t = tables(spark, tables_dir)
    return Q.recent_metric_samples(t("pipeline_metrics"), limit)


def recent_minute_rollups(spark: SparkSession, tables_dir: str, limit: int = 200) -> DataFrame:
    """Newest silver rows, with silver computed from the stored events."""
    t = tables(spark, tables_dir)
    silver = minute_aggregates(t("stored_events"), clock_column(run_clock(spark)))
    return Q.recent_minute_rollups(silver, limit)


def stored_minute_rollups(spark: SparkSession, silver: SilverTable, limit: int = 200) -> DataFrame:
    """The same page from a stored silver table, of which only the newest dates are read."""
    return Q.recent_minute_rollups(silver.newest(spark, Q.clamp(limit, 1, Q.ROLLUPS_PAGE_MAX)), limit)


def latest_metric_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return Q.latest_metric_values(t("pipeline_metrics"))


def render_gauge_text(spark: SparkSession, tables_dir: str, family: str = Q.DEFAULT_GAUGE_FAMILY) -> DataFrame:
    t = tables(spark, tables_dir)
    return Q.gauge_lines(Q.latest_metric_values(t("pipeline_metrics")), family)
