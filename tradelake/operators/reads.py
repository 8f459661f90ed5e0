"""Fixed read queries: recent pages, latest metric values and gauge text.

Pages are top-k reads: ``orderBy(...).offset(o).limit(n)`` plans as
``TakeOrderedAndProject``, where each task keeps only its best ``o + n`` rows
and the final merge sees ``tasks x (o + n)`` rows, never the whole table.
Positions are numbered on that bounded result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.positions import number_rows
from tradelake.plans.common import checkpointed

EVENTS_PAGE_MAX = 100
METRICS_PAGE_MAX = 200
ROLLUPS_PAGE_MAX = 200
DEFAULT_GAUGE_FAMILY = "pipeline_metric_value"


def clamp(value: int, low: int, high: int) -> int:
    """Page sizes are clamped into range, never rejected."""
    return max(low, min(high, int(value)))


def _numbered(page: DataFrame, order_cols, first_position: int = 1) -> DataFrame:
    # The page holds at most a few hundred rows, so one ordered window is cheap.
    w = Window.orderBy(*order_cols)
    return page.withColumn("position", (F.row_number().over(w) + F.lit(first_position - 1)).cast("bigint"))


def recent_events_page(bronze: DataFrame, limit: int = 20, offset: int = 0) -> DataFrame:
    """One page of stored events, newest ingest first, without the raw payload."""
    n = clamp(limit, 1, EVENTS_PAGE_MAX)
    order = [F.col("ingested_at").desc(), F.col("event_id").desc()]
    cols = ["event_id", "symbol", "event_type", "price", "quantity", "event_timestamp", "ingested_at", "source_topic"]
    if offset < 0:
        # A negative offset is rejected: the page is empty.
        page = bronze.select(F.lit(None).cast("bigint").alias("position"), *cols).limit(0)
    else:
        page = _numbered(bronze.select(*cols).orderBy(*order).offset(offset).limit(n), order, offset + 1)
    return page.select(
        "position", "event_id", "symbol", "event_type",
        F.col("price").cast("double").alias("price"), F.col("quantity").cast("double").alias("quantity"),
        "event_timestamp", "ingested_at", "source_topic",
    )


def recent_metric_samples(metrics: DataFrame, limit: int = 50) -> DataFrame:
    n = clamp(limit, 1, METRICS_PAGE_MAX)
    order = [F.col("measured_at").desc(), F.col("metric_id").desc()]
    page = metrics.orderBy(*order).limit(n)
    return _numbered(page, order).select(
        "position", "metric_id", "metric_name", F.col("metric_value").cast("double").alias("metric_value"), "measured_at"
    )


def recent_minute_rollups(silver: DataFrame, limit: int = 20) -> DataFrame:
    n = clamp(limit, 1, ROLLUPS_PAGE_MAX)
    order = [F.col("window_start").desc(), F.col("symbol").asc()]
    page = silver.orderBy(*order).limit(n)
    return _numbered(page, order).select(
        "position", "symbol", "window_start", "event_count",
        F.col("avg_price").cast("double").alias("avg_price"),
        F.col("total_quantity").cast("double").alias("total_quantity"),
        "first_event_timestamp", "last_event_timestamp", "updated_at",
    )


def top_rollups(rollups: DataFrame, limit: int = 20) -> DataFrame:
    """Newest rollup rows with their decimal measures, numbered from 1."""
    order = [F.col("window_start").desc(), F.col("symbol").asc()]
    page = rollups.orderBy(*order).limit(limit)
    return _numbered(page, order)


def latest_metric_values(metrics: DataFrame) -> DataFrame:
    """Newest sample per metric name (ties on time broken by the larger id).

    ``max_by`` is a partial aggregate: each task keeps one candidate per name.
    """
    latest = metrics.groupBy("metric_name").agg(
        F.max_by(
            F.struct("metric_value", "measured_at", "metric_id"), F.struct("measured_at", "metric_id")
        ).alias("_s")
    )
    return latest.select(
        "metric_name",
        F.col("_s.metric_value").alias("metric_value"),
        F.col("_s.measured_at").alias("measured_at"),
        F.col("_s.metric_id").alias("metric_id"),
    ).orderBy("metric_name")


def _escape_label(name):
    escaped = F.replace(name, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit('"'), F.lit('\\"'))
    return F.replace(escaped, F.lit("\n"), F.lit("\\n"))


def gauge_lines(latest: DataFrame, family: str = DEFAULT_GAUGE_FAMILY) -> DataFrame:
    """Gauge exposition text, one row per line in the order of the metric names."""
    spark = latest.sparkSession
    header = spark.createDataFrame(
        [(1, f"# HELP {family} Latest observed pipeline metric value."), (2, f"# TYPE {family} gauge")],
        "line_no bigint, line string",
    )
    body = latest.select(
        "metric_name",
        F.concat(
            F.lit(family + '{metric_name="'), _escape_label(F.col("metric_name")), F.lit('"} '),
            F.col("metric_value").cast("string"),
        ).alias("line"),
    )
    # The first six bytes of a name, as a number, deal the names into ranges.
    start = F.rpad(F.hex(F.substring(F.encode("metric_name", "UTF-8"), 1, 6)), 12, "0")
    body = number_rows(checkpointed(body), [F.col("metric_name")], F.conv(start, 16, 10).cast("bigint"), name="line_no")
    return header.unionByName(body.select((F.col("line_no") + 2).alias("line_no"), "line"))
