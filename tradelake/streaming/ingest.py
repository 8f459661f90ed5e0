"""Continuous ingest with Structured Streaming.

Each micro-batch runs the batch ingest (:func:`tradelake.plans.jobs.ingest_batch`)
inside ``foreachBatch``, with the micro-batch id as batch id.  The source
offsets live in the stream checkpoint; every table write is idempotent per
batch id (bronze through the anti join with stored ids, the rest through
partition overwrite), so a micro-batch replayed after a failure or restart
changes nothing.

Running counts continue across micro-batches and restarts: each batch records
where its numbering ended in a small progress table, and the next batch seeds
from the latest earlier entry.

Silver maintenance: touched dates are stored with each batch; whenever the
running count of accepted messages crosses a multiple of ``every_n``, silver
is refreshed for all dates pending since the last refresh, and once more when
a bounded run ends.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelake.operators.outcomes import push_outcomes, trade_outcomes
from tradelake.plans.jobs import Pipeline, ingest_batch, run_refresh
from tradelake.sources.sinks import BatchTable
from tradelake.sources.tables import PUSH_REQUESTS, TRADE_MESSAGES

DEFAULT_REFRESH_EVERY = 25
PROGRESS = "source string, seq_end bigint, processed_end bigint"
PENDING = "day date"
REFRESHED = "refreshed boolean"


def parse_refresh_interval(value) -> int:
    """Refresh interval from a setting: a positive integer, else the default of 25."""
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return DEFAULT_REFRESH_EVERY
    return n if n > 0 else DEFAULT_REFRESH_EVERY


def read_trade_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Raw trade records landed as Parquet files, read in landing order."""
    return (
        spark.readStream.schema(TRADE_MESSAGES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def read_push_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Archived push bodies landed as Parquet files, read in landing order."""
    return (
        spark.readStream.schema(PUSH_REQUESTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


@dataclass(frozen=True)
class StreamTables:
    """The pipeline tables plus the stream's own bookkeeping tables."""

    pipeline: Pipeline
    root: str

    @property
    def progress(self) -> BatchTable:
        return BatchTable(f"{self.root}/progress", PROGRESS)

    @property
    def pending(self) -> BatchTable:
        return BatchTable(f"{self.root}/pending_dates", PENDING)

    @property
    def refreshes(self) -> BatchTable:
        return BatchTable(f"{self.root}/refreshes", REFRESHED)


def _start_counts(spark: SparkSession, tables: StreamTables, batch_id: int) -> DataFrame:
    """Per source, the position and ok count reached by the latest earlier batch."""
    prior = tables.progress.read(spark, with_batch=True).filter(F.col("batch_id") < batch_id)
    latest = prior.groupBy("source").agg(
        F.max_by(F.struct("seq_end", "processed_end"), F.col("batch_id")).alias("_p")
    )
    return latest.select("source", F.col("_p.seq_end").alias("start_seq"), F.col("_p.processed_end").alias("start_count"))


def _pending_dates(spark: SparkSession, tables: StreamTables, upto_batch: int) -> list[dt.date]:
    """Dates stored by batches after the last refresh, up to ``upto_batch``."""
    refreshed = tables.refreshes.read(spark, with_batch=True).filter(F.col("batch_id") <= upto_batch)
    last = refreshed.agg(F.max("batch_id").alias("b")).first()["b"]
    pending = tables.pending.read(spark, with_batch=True).filter(F.col("batch_id") <= upto_batch)
    if last is not None:
        pending = pending.filter(F.col("batch_id") > last)
    # One row per calendar day: a bounded list.
    return sorted({r["day"] for r in pending.select("day").distinct().collect()})


def process_batch(spark: SparkSession, outcomes: DataFrame, tables: StreamTables, batch_id: int,
                  every_n: int | None) -> None:
    """One micro-batch: ingest, record progress and pending dates, refresh when due."""
    clock = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    start = _start_counts(spark, tables, batch_id)
    seeds = {r["source"]: (r["start_seq"], r["start_count"]) for r in start.collect()}  # one row per transport
    report = ingest_batch(spark, outcomes, tables.pipeline, batch_id, clock, start=start)
    metrics = tables.pipeline.metrics.read(spark, with_batch=True).filter(F.col("batch_id") == batch_id)
    ends = metrics.groupBy("source").agg(
        F.max("seq").alias("seq_end"),
        F.max(F.when(F.col("metric_name") == "events_processed_total", F.col("metric_value"))).cast("bigint").alias("_p"),
    )
    rows = []
    for r in ends.collect():  # one row per transport
        before = seeds.get(r["source"], (0, 0))
        rows.append((r["source"], r["seq_end"], r["_p"] if r["_p"] is not None else before[1]))
    for source, (s, c) in seeds.items():
        if source not in {row[0] for row in rows}:
            rows.append((source, s, c))
    tables.progress.write_batch(spark.createDataFrame(rows, PROGRESS), batch_id)
    tables.pending.write_batch(spark.createDataFrame([(d,) for d in report.touched_dates], PENDING), batch_id)
    if every_n:
        before = sum(c for _, c in seeds.values())
        after = sum(row[2] for row in rows)
        if after // every_n > before // every_n:
            refresh_pending(spark, tables, batch_id)


def refresh_pending(spark: SparkSession, tables: StreamTables, batch_id: int) -> int:
    """Refresh the dates stored since the last refresh; the first refresh covers all of bronze."""
    earlier = tables.refreshes.read(spark, with_batch=True).filter(F.col("batch_id") < batch_id)
    dates = None if earlier.isEmpty() else _pending_dates(spark, tables, batch_id)
    rows = run_refresh(spark, tables.pipeline.bronze, tables.pipeline.silver, tables.pipeline.logs,
                       dates=dates, batch_id=batch_id) if dates is None or dates else 0
    tables.refreshes.write_batch(spark.createDataFrame([(True,)], REFRESHED), batch_id)
    return rows


def start_ingest(spark: SparkSession, outcomes_stream: DataFrame, tables: StreamTables, checkpoint: str,
                 every_n: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start the ingest stream over a streaming DataFrame of outcomes."""
    def run(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df.sparkSession, batch_df, tables, batch_id, every_n)

    return (
        outcomes_stream.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def trade_stream_outcomes(stream: DataFrame) -> DataFrame:
    """Outcomes of a trade record stream, with identical repeated records dropped.

    A record of any age counts, and its copy may come at any time, so the positions seen
    stay in the stream's state without a time limit.
    """
    return trade_outcomes(stream.dropDuplicates(["topic", "partition", "offset"]))


def push_stream_outcomes(stream: DataFrame) -> DataFrame:
    return push_outcomes(stream)


def finish_bounded_run(spark: SparkSession, tables: StreamTables) -> int:
    """Final refresh of dates still pending when a bounded run has ended."""
    last = tables.progress.read(spark, with_batch=True).agg(F.max("batch_id").alias("b")).first()["b"]
    if last is None:
        return 0
    return refresh_pending(spark, tables, last)
