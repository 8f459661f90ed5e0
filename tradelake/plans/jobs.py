"""The ingest and refresh jobs shared by batch runs and stream micro-batches.

``ingest_batch`` takes the outcomes of one batch of messages (either or both
transports) and writes, in this order:

1. the touched event dates are taken from *all* accepted messages, including
   ids already stored, so a replay after a crash still refreshes them;
2. new bronze rows: the earliest accepted arrival per id, minus stored ids;
3. dead letters of rejected messages, overwritten per batch id;
4. metric samples and processing log records, overwritten per batch id;
5. optionally the silver rollups of the touched dates.

The batch is validated once and materialised in the shared checkpoint folder
before these writes, so each write reads it instead of parsing again.

Bronze appends are idempotent through the anti join, and every other table is
overwritten per batch id, so replaying a batch leaves every table unchanged.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.times import utc_date
from tradelake.operators.bronze import BronzeTable, new_bronze_rows
from tradelake.operators.event_ids import EventIdLookup
from tradelake.operators.logs import (
    CONSUMER_COMPONENT, CONSUMER_SERVICE, LOG_COLUMNS, processing_log_records, refresh_log_record,
)
from tradelake.operators.metrics import consumer_samples, number_messages
from tradelake.operators.outcomes import PUSH_SOURCE, TRADE_SOURCE, without_copies
from tradelake.operators.rollup_states import RollupStates
from tradelake.operators.silver import SilverTable, refresh_silver, _write_counted
from tradelake.plans.common import checkpointed, clock_column
from tradelake.sources.sinks import BatchTable
from tradelake.sources.tables import DEAD_LETTERS, WORKER_LOGS

METRIC_SAMPLES = "source string, seq bigint, metric_id bigint, metric_name string, metric_value double, measured_at timestamp"
REDRIVEN = "source string, source_ref string, outcome string, redriven_at timestamp"
LOG_RECORDS = "source string, source_ref string, " + WORKER_LOGS


@dataclass(frozen=True)
class Pipeline:
    """The tables one ingest pipeline writes, all under one root folder."""

    bronze: BronzeTable
    silver: SilverTable
    metrics: BatchTable
    logs: BatchTable
    dead_letters: BatchTable
    redriven: BatchTable

    @staticmethod
    def at(root: str, bronze_base: str | None = None) -> "Pipeline":
        return Pipeline(
            bronze=BronzeTable(f"{root}/bronze", base=bronze_base),
            silver=SilverTable(f"{root}/silver"),
            metrics=BatchTable(f"{root}/metrics", METRIC_SAMPLES),
            logs=BatchTable(f"{root}/logs", LOG_RECORDS),
            dead_letters=BatchTable(f"{root}/dead_letters", DEAD_LETTERS),
            redriven=BatchTable(f"{root}/redriven", REDRIVEN),
        )


@dataclass
class IngestReport:
    batch_id: int
    new_rows: int = 0
    touched_dates: list[dt.date] = field(default_factory=list)
    messages: int = 0
    accepted: int = 0
    silver_rows: int | None = None


def batch_summary(outcomes: DataFrame) -> tuple[int, int, list[dt.date]]:
    """Row count, accepted rows and touched UTC event dates of a batch, in one aggregate.

    The date set holds at most one value per calendar day.
    """
    ok = F.col("status") == "ok"
    row = outcomes.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(ok).alias("accepted"),
        F.collect_set(F.when(ok, utc_date(F.col("event_timestamp")))).alias("dates"),
    ).first()
    return row["n"], row["accepted"], sorted(row["dates"] or [])


def dead_letter_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("status") != "ok").select(
        "source", "source_ref", "received_at", "stage", "payload", "reason"
    )


def metric_rows(numbered: DataFrame, now) -> DataFrame:
    """Samples of both transports: trade records carry offsets, push deliveries do not."""
    return consumer_samples(numbered, now, with_offset=F.col("source") == TRADE_SOURCE)


def number_by_source(distinct: DataFrame, start: DataFrame | None = None, rows_bound: int | None = None) -> DataFrame:
    """Arrival position and running ok count per transport, in one pass.

    ``start`` (columns ``source, start_seq, start_count``), when given, holds
    the position and count reached by earlier batches, so counts continue
    across micro-batches and restarts.
    """
    numbered = number_messages(distinct, [F.col("arrival")], F.unix_micros(F.col("received_at")), group=("source",),
                               rows_bound=rows_bound)
    if start is None:
        return numbered
    s = F.broadcast(start)  # one row per transport
    joined = numbered.join(s, "source", "left")
    return joined.withColumn("seq", F.col("seq") + F.coalesce("start_seq", F.lit(0))).withColumn(
        "processed", F.col("processed") + F.coalesce("start_count", F.lit(0))
    ).drop("start_seq", "start_count")


def reached_counts(spark: SparkSession, metrics: BatchTable, batch_id: int) -> DataFrame:
    """Position and running count per transport after the batches before ``batch_id``, to continue from."""
    earlier = metrics.read(spark, with_batch=True).filter(F.col("batch_id").between(0, batch_id - 1))
    processed = F.max(F.when(F.col("metric_name") == "events_processed_total", F.col("metric_value"))).cast("bigint")
    reached = earlier.groupBy("source").agg(F.max("seq"), F.coalesce(processed, F.lit(0)))
    # One row per transport, fixed before the batch writes to the same table.
    return spark.createDataFrame(reached.collect(), "source string, start_seq bigint, start_count bigint")


def ingest_batch(spark: SparkSession, outcomes: DataFrame, pipeline: Pipeline, batch_id: int,
                 clock: dt.datetime, start: DataFrame | None = None,
                 refresh: bool = False, write_side_tables: bool = True,
                 lookup: EventIdLookup | None = None, states: RollupStates | None = None) -> IngestReport:
    """Store one batch of outcomes; see the module doc for the write order.

    With ``lookup``, stored ids are found in it, and it covers the new rows afterwards.  With
    ``states``, the new rows are added to the rollup states, from which a refresh then reads.
    """
    started = time.monotonic()
    now = clock_column(clock)
    # Validated once and written to the shared checkpoint folder: every write
    # below reads it, and a lost executor never re-runs the parsing.
    batch = checkpointed(without_copies(outcomes))
    report = IngestReport(batch_id=batch_id)
    # The count is a proven bound on the batch's ids for the stored-id check.
    report.messages, report.accepted, report.touched_dates = batch_summary(batch)
    if lookup is None:
        stored = pipeline.bronze.ids(spark)
    else:
        lookup.update(spark, pipeline.bronze)
        stored = lookup.find(spark, batch.filter(F.col("status") == "ok"))
    rows = new_bronze_rows(batch, stored, now, batch_rows=report.messages)
    if states is not None:
        rows = checkpointed(rows)
        states.add(rows, batch_id)
    report.new_rows = _write_counted(rows, pipeline.bronze.append)
    if lookup is not None:
        lookup.update(spark, pipeline.bronze)
    if write_side_tables:
        pipeline.dead_letters.write_batch(dead_letter_rows(batch), batch_id)
        numbered = number_by_source(batch, start, rows_bound=report.messages)
        pipeline.metrics.write_batch(metric_rows(numbered, now), batch_id)
        elapsed_ms = (time.monotonic() - started) * 1000.0
        trade_logs = processing_log_records(
            batch.filter(F.col("source") == TRADE_SOURCE), now, F.lit(elapsed_ms),
            service=CONSUMER_SERVICE, component=CONSUMER_COMPONENT,
        )
        push_logs = processing_log_records(batch.filter(F.col("source") == PUSH_SOURCE), now, F.lit(elapsed_ms))
        logs = trade_logs.withColumn("source", F.lit(TRADE_SOURCE)).unionByName(
            push_logs.withColumn("source", F.lit(PUSH_SOURCE))
        )
        pipeline.logs.write_batch(logs.select("source", "source_ref", *LOG_COLUMNS), batch_id)
    if refresh and report.touched_dates:
        report.silver_rows = run_refresh(spark, pipeline.bronze, pipeline.silver, pipeline.logs,
                                         dates=report.touched_dates, clock=clock, batch_id=batch_id, states=states)
    return report


def run_refresh(spark: SparkSession, bronze: BronzeTable, silver: SilverTable, log_root: BatchTable | None,
                dates: list[dt.date] | None = None, clock: dt.datetime | None = None,
                batch_id: int = 0, log_batch: int | None = None, states: RollupStates | None = None) -> int:
    """Refresh silver (all dates, or the listed ones) and log one refresh record.

    The record holds status and duration only, never connection details.  A
    failed refresh is logged with status ``error`` and the error is raised, so
    the calling job ends with a failure status.  A repeated refresh adds another
    record, unless ``log_batch`` names a log partition of its own, which it replaces.
    """
    clock = clock or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    started = time.monotonic()
    try:
        rows = refresh_silver(spark, bronze, silver, clock_column(clock), dates=dates, states=states)
    except Exception as err:
        if log_root is not None:
            record = refresh_log_record(spark, clock, "error", (time.monotonic() - started) * 1000.0, None,
                                        type(err).__name__)
            _write_refresh_log(log_root, record, batch_id, log_batch)
        raise
    if log_root is not None:
        record = refresh_log_record(spark, clock, "ok", (time.monotonic() - started) * 1000.0, rows, None)
        _write_refresh_log(log_root, record, batch_id, log_batch)
    return rows


def _write_refresh_log(logs: BatchTable, record: DataFrame, batch_id: int, log_batch: int | None) -> None:
    """Write the record to the log table of the ingest."""
    record = record.select(F.lit("refresh").alias("source"), F.lit(str(batch_id)).alias("source_ref"), *LOG_COLUMNS)
    if log_batch is None:
        logs.append(record)
    else:
        logs.write_batch(record, log_batch)
