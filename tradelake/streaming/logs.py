"""Dashboard counters and error alerts maintained over the log stream.

Log records arrive out of time order.  Identical repeated records are dropped
with streaming ``dropDuplicates`` over every column and no watermark, because a
record of any age still updates its period; the state store keeps the seen
records in the checkpoint, so restarts neither lose nor double-count.  Counts
per (counter, period) are a streaming aggregation in update mode: each
micro-batch emits the keys it changed, which are appended per batch id; the
current value of a key is its largest count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelake.functions.times import floor_to_period
from tradelake.operators.logs import LOG_COLUMNS, counted
from tradelake.operators.monitoring import error_rule, fill_counter_periods
from tradelake.sources.sinks import BatchTable
from tradelake.sources.tables import WORKER_LOGS

COUNTS = "counter string, period_start timestamp, count bigint"
ALERTS = "rule string, period_start timestamp, error_count bigint"


def read_log_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(WORKER_LOGS).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _distinct(logs: DataFrame) -> DataFrame:
    return logs.select(*LOG_COLUMNS).dropDuplicates()


def _append_updates(table: BatchTable):
    def run(batch_df: DataFrame, batch_id: int) -> None:
        table.write_batch(batch_df, batch_id)
    return run


def start_counter_deltas(logs: DataFrame, root: str, checkpoint: str, seconds: int = 60,
                         trigger: dict | None = None) -> StreamingQuery:
    counts = counted(_distinct(logs)).groupBy(
        "counter", floor_to_period(F.col("timestamp_utc"), seconds).alias("period_start")
    ).agg(F.count(F.lit(1)).alias("count"))
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_append_updates(BatchTable(root, COUNTS)))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_counter_deltas(spark: SparkSession, root: str, seconds: int = 60) -> DataFrame:
    """Latest count per (counter, period), idle periods filled with 0."""
    updates = BatchTable(root, COUNTS).read(spark)
    latest = updates.groupBy("counter", "period_start").agg(F.max("count").alias("count"))
    return fill_counter_periods(latest, seconds)


def start_error_alerts(logs: DataFrame, root: str, checkpoint: str, seconds: int = 300,
                       trigger: dict | None = None) -> StreamingQuery:
    errors = counted(_distinct(logs)).select(error_rule().alias("rule"), "timestamp_utc").filter(F.col("rule").isNotNull())
    counts = errors.groupBy("rule", floor_to_period(F.col("timestamp_utc"), seconds).alias("period_start")).agg(
        F.count(F.lit(1)).alias("error_count")
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_append_updates(BatchTable(root, ALERTS)))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_error_alerts(spark: SparkSession, root: str, threshold: int = 0) -> DataFrame:
    """Every alert fired so far with its latest error count."""
    updates = BatchTable(root, ALERTS).read(spark)
    latest = updates.groupBy("rule", "period_start").agg(F.max("error_count").alias("error_count"))
    return latest.filter(F.col("error_count") > threshold)
