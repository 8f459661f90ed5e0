"""Hourly summaries of processing time and distinct events that can be merged over any span.

A summary holds a record count and two sketches of bounded size: one of the latencies' quantiles
and one of the distinct event ids.  Late log records change the summaries of their own hours only.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.times import iso_week_monday, utc_date, utc_hour, utc_literal
from tradelake.operators.logs import distinct_records
from tradelake.session import path_exists

SUMMARIES = "service string, hour timestamp, records bigint, events binary, latencies binary"
# Sizes of the sketches: ranks are off by less than 0.5 % of the records, distinct counts by about 1 %.
LATENCY_ITEMS = 800
EVENT_REGISTERS_LOG2 = 14
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def hourly_summaries(logs: DataFrame) -> DataFrame:
    """One summary per service and UTC hour; identical repeated records count once."""
    return distinct_records(logs).groupBy("service", utc_hour(F.col("timestamp_utc")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_agg("event_id", EVENT_REGISTERS_LOG2).alias("events"),
        F.kll_sketch_agg_double("processing_time_ms", LATENCY_ITEMS).alias("latencies"),
    )


def merged(summaries: DataFrame, *span: Column) -> DataFrame:
    """Counts and percentiles per service and ``span``, from the summaries alone."""
    together = summaries.groupBy("service", *span).agg(
        F.sum("records").alias("records"), F.hll_sketch_estimate(F.hll_union_agg("events")).alias("distinct_events"),
        F.kll_merge_agg_double("latencies").alias("_latencies"),
    )
    quantiles = [F.kll_sketch_get_quantile_double("_latencies", F.lit(p)).alias(name) for name, p in PERCENTILES.items()]
    return together.select("*", *quantiles).drop("_latencies")


@dataclass(frozen=True)
class LatencySummaries:
    """Stored summaries, one partition per hour."""

    root: str

    def update(self, spark: SparkSession, logs: DataFrame, hours: list[dt.datetime] | None = None) -> None:
        """Summarise ``logs`` anew: all hours, or only the listed ones, whose records are then read alone."""
        if hours is not None:
            within = F.lit(False)
            for hour in hours:
                within |= (F.col("timestamp_utc") >= utc_literal(hour)) & (F.col("timestamp_utc") < utc_literal(hour + dt.timedelta(hours=1)))
            logs = logs.filter(within)
        parted = hourly_summaries(logs).withColumn("part", F.unix_seconds("hour")).hint("rebalance", "part")
        parted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self.root)

    def read(self, spark: SparkSession, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
        """Summaries of the hours from ``start`` up to ``end`` (UTC, whole hours); other hours' files are not read."""
        if not path_exists(spark, self.root):
            return spark.createDataFrame([], SUMMARIES)
        rows = spark.read.schema(SUMMARIES + ", part bigint").parquet(self.root)
        for bound, keep in ((start, Column.__ge__), (end, Column.__lt__)):
            if bound is not None:
                rows = rows.filter(keep(F.col("part"), int(bound.replace(tzinfo=dt.timezone.utc).timestamp())))
        return rows.drop("part")


def day_and_week_spans() -> Column:
    """Both spans that hold an hour: its UTC date, and the week from Monday, each with its first midnight."""
    midnight = lambda date: F.timestamp_micros(F.unix_date(date).cast("bigint") * 86_400_000_000)
    hour = F.col("hour")
    return F.explode(F.array(*[
        F.struct(F.lit(name).alias("span"), midnight(first(hour)).alias("span_start")) for name, first in (("day", utc_date), ("week", iso_week_monday))
    ]))
