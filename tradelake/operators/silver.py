"""The silver table: per-symbol minute rollups, partitioned by window date.

A full refresh recomputes every group from bronze and overwrites the table.  A
dated refresh reads only the bronze partitions of the listed event dates
(partition pruning on ``event_date``) and overwrites only the matching
``window_date`` partitions (dynamic partition overwrite), leaving every other
date's rows and update times as they were.  The rows written are counted with
``DataFrame.observe`` in the same job as the write.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.times import utc_date
from tradelake.operators.bronze import BRONZE_COLUMNS, BronzeTable
from tradelake.operators.rollup_states import RollupStates
from tradelake.operators.rollups import SILVER_COLUMNS, minute_aggregates
from tradelake.session import path_exists
from tradelake.sources.tables import BRONZE, SILVER


def _write_counted(df: DataFrame, writer) -> int:
    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer(observed)
    return int(obs.get.get("rows", 0))


def bronze_for_dates(spark: SparkSession, bronze: BronzeTable, dates: list[dt.date]) -> DataFrame:
    """Bronze rows whose UTC event date is listed, pruning partitions of ``root``."""
    date_values = [F.lit(d) for d in dates]
    parts = []
    if bronze.base:
        base = spark.read.schema(BRONZE).parquet(bronze.base).select(*BRONZE_COLUMNS)
        parts.append(base.filter(utc_date(F.col("event_timestamp")).isin(date_values)))
    own = bronze._read_root(spark)
    if own is not None:
        rooted = spark.read.schema(BRONZE + ", event_date date").parquet(bronze.root)
        parts.append(rooted.filter(F.col("event_date").isin(date_values)).select(*BRONZE_COLUMNS))
    out = parts[0] if parts else spark.createDataFrame([], BRONZE)
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class SilverTable:
    root: str

    def read(self, spark: SparkSession) -> DataFrame:
        """All rollups; none before the first refresh."""
        if not path_exists(spark, self.root):
            return spark.createDataFrame([], SILVER).select(*SILVER_COLUMNS)
        return spark.read.schema(SILVER + ", window_date date").parquet(self.root).select(*SILVER_COLUMNS)

    def newest(self, spark: SparkSession, rows: int) -> DataFrame:
        """The newest date partitions that hold at least ``rows`` rollups together; older ones are not read.

        The counts per date come from the files' footers, one per calendar day.
        """
        if not path_exists(spark, self.root):
            return self.read(spark)
        table = spark.read.schema(SILVER + ", window_date date").parquet(self.root)
        dates, held = [], 0
        for row in sorted(table.groupBy("window_date").count().collect(), reverse=True):
            if held >= rows:
                break
            dates.append(row["window_date"])
            held += row["count"]
        return table.filter(F.col("window_date").isin(dates)).select(*SILVER_COLUMNS)

    def overwrite(self, rows: DataFrame) -> int:
        """Replace the whole table; returns the rows written."""
        return _write_counted(
            rows.select(*SILVER_COLUMNS).withColumn("window_date", utc_date(F.col("window_start"))),
            lambda d: d.write.mode("overwrite").partitionBy("window_date").parquet(self.root),
        )

    def overwrite_dates(self, rows: DataFrame) -> int:
        """Replace only the window dates present in ``rows``; returns the rows written."""
        return _write_counted(
            rows.select(*SILVER_COLUMNS).withColumn("window_date", utc_date(F.col("window_start"))),
            lambda d: d.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("window_date")
            .parquet(self.root),
        )


def refresh_silver(spark: SparkSession, bronze: BronzeTable, silver: SilverTable, updated_at: Column,
                   dates: list[dt.date] | None = None, states: RollupStates | None = None) -> int:
    """Recompute silver from bronze, or from ``states`` if given; all dates when ``dates`` is None.

    With ``dates``, only those window dates are recomputed and rewritten.
    Dynamic overwrite replaces the dates that have fresh rows; a listed date
    without events is left as it is (bronze only grows, so a date with silver
    rows always still has events).
    """
    if dates is None:
        return silver.overwrite(states.rollups(spark, updated_at) if states else minute_aggregates(bronze.read(spark), updated_at))
    if not dates:
        return 0
    fresh = states.rollups(spark, updated_at, dates) if states else minute_aggregates(bronze_for_dates(spark, bronze, dates), updated_at)
    return silver.overwrite_dates(fresh)
