"""Stored states of the minute rollups, to which each batch adds its new events.

A refresh merges the small states of the dates it renews instead of reading their events again.
Every batch keeps the states of its own new events in a folder of its own.  They are written once,
before the events reach bronze, and a repeated batch leaves them: its events may be stored by
then, so that it would no longer count them as new.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.times import utc_date, utc_minute
from tradelake.operators.rollups import SILVER_COLUMNS, STATE_MEASURES, finished, merged_states, rollup_states
from tradelake.session import path_exists

STATES = "symbol string, window_start timestamp, " + STATE_MEASURES
# The batch of the events that were stored before any batch.
BASE_BATCH = -1


@dataclass(frozen=True)
class RollupStates:
    root: str

    def add(self, new_events: DataFrame, batch_id: int) -> None:
        """Write the states of a batch's new events, unless a first run of the batch has finished this step."""
        path = f"{self.root}/batch_id={batch_id}"
        if path_exists(new_events.sparkSession, f"{path}/_SUCCESS"):
            return
        states = rollup_states(new_events, utc_minute(F.col("event_timestamp")), "window_start")
        parted = states.withColumn("window_date", utc_date(F.col("window_start"))).hint("rebalance", "window_date")
        parted.write.mode("overwrite").partitionBy("window_date").parquet(path)

    def read(self, spark: SparkSession, dates: list[dt.date] | None = None) -> DataFrame:
        """States of all batches; with ``dates``, those of the listed window dates only."""
        if not path_exists(spark, self.root):
            return spark.createDataFrame([], STATES)
        rows = spark.read.schema(STATES + ", batch_id bigint, window_date date").parquet(self.root)
        if dates is not None:
            rows = rows.filter(F.col("window_date").isin(dates))
        return rows.drop("batch_id", "window_date")

    def rollups(self, spark: SparkSession, updated_at: Column, dates: list[dt.date] | None = None) -> DataFrame:
        """Silver rows from the states."""
        merged = finished(merged_states(self.read(spark, dates), "window_start"), "window_start")
        return merged.withColumn("updated_at", updated_at.cast("timestamp")).select(*SILVER_COLUMNS)
