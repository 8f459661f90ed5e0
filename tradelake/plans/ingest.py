"""Ingest jobs: validate raw messages, store new events, quarantine the rest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators.bronze import drop_known
from tradelake.operators.envelopes import push_envelopes
from tradelake.operators.event_ids import EventIdLookup
from tradelake.operators.logs import LOG_COLUMNS
from tradelake.operators.outcomes import (
    PUSH_SOURCE, TRADE_SOURCE, push_outcomes, response_code, trade_outcomes, without_copies,
)
from tradelake.operators.metrics import SAMPLE_COLUMNS
from tradelake.operators.validate import validate_messages
from tradelake.plans.common import run_clock, tables
from tradelake.plans.jobs import Pipeline, dead_letter_rows, ingest_batch
from tradelake.session import new_run_folder
from tradelake.sources.tables import table_path

# Clock of the metric sample runs when none is given.
DEFAULT_METRICS_CLOCK = dt.datetime(2026, 3, 20, 0, 0, 0)


def encode_stored_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events as contract JSON Lines, written as text files and read back."""
    from tradelake.operators.encode import encode_events

    t = tables(spark, tables_dir)
    folder = new_run_folder(spark, "encoded")
    encode_events(t("stored_events")).select("line").write.mode("overwrite").text(folder)
    lines = spark.read.text(folder).withColumnRenamed("value", "line")
    return lines.select(F.get_json_object("line", "$.event_id").alias("event_id"), "line")


def validate_trade_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict and typed event for every raw trade record, repeats included."""
    t = tables(spark, tables_dir)
    return validate_messages(t("trade_messages"))


def decode_push_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message bytes of every push body, or the first envelope failure."""
    t = tables(spark, tables_dir)
    return push_envelopes(t("push_requests"))


def classify_push_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome and response code (200/400/500) of every push delivery."""
    t = tables(spark, tables_dir)
    o = push_outcomes(t("push_requests"))
    return o.select(
        "request_id", "status", "stage", response_code("stage").cast("int").alias("response_code"), "event_id"
    )


def new_event_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid event id not yet stored: earliest valid arrival and copy counts."""
    t = tables(spark, tables_dir)
    accepted = without_copies(trade_outcomes(t("trade_messages"))).filter(F.col("status") == "ok")
    fields = ("topic", "partition", "offset", "received_at", "symbol", "price", "quantity", "event_timestamp")
    per_id = accepted.groupBy("event_id").agg(
        F.min_by(F.struct(*fields), F.col("arrival")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct("symbol", "price", "quantity", "event_timestamp")).alias("distinct_payloads"),
    )
    fresh = drop_known(per_id, t("stored_events"))
    return fresh.select("event_id", *[F.col(f"_first.{c}").alias(c) for c in fields], "copies", "distinct_payloads")


def _ingest(spark: SparkSession, tables_dir: str, outcomes: DataFrame, job: str) -> tuple[Pipeline, object]:
    pipeline = Pipeline.at(new_run_folder(spark, job), bronze_base=table_path(tables_dir, "stored_events"))
    report = ingest_batch(spark, outcomes, pipeline, batch_id=0, clock=run_clock(spark))
    return pipeline, report


def ingest_trade_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch ingest of the trade topic; returns the bronze table after the run."""
    t = tables(spark, tables_dir)
    pipeline, _ = _ingest(spark, tables_dir, trade_outcomes(t("trade_messages")), "ingest-trades")
    return pipeline.bronze.read(spark)


def ingest_push_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch ingest of archived push deliveries; returns the bronze table after the run."""
    t = tables(spark, tables_dir)
    pipeline, _ = _ingest(spark, tables_dir, push_outcomes(t("push_requests")), "ingest-push")
    return pipeline.bronze.read(spark)


def both_transports(t) -> DataFrame:
    return trade_outcomes(t("trade_messages")).unionByName(push_outcomes(t("push_requests")))


def ingest_both_transports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both transports into one bronze table and one event id space (one writer)."""
    t = tables(spark, tables_dir)
    pipeline, _ = _ingest(spark, tables_dir, both_transports(t), "ingest-both")
    return pipeline.bronze.read(spark)


def maintain_event_id_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date partition and topic of every stored event, kept current while both transports are ingested."""
    t = tables(spark, tables_dir)
    folder = new_run_folder(spark, "event-ids")
    pipeline = Pipeline.at(folder, bronze_base=table_path(tables_dir, "stored_events"))
    lookup = EventIdLookup(f"{folder}/event_ids")
    ingest_batch(spark, both_transports(t), pipeline, batch_id=0, clock=run_clock(spark), lookup=lookup)
    return lookup.read(spark)


def quarantine_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected message of both transports, once, with payload, stage and reason."""
    t = tables(spark, tables_dir)
    pipeline = Pipeline.at(new_run_folder(spark, "dead-letters"))
    rows = dead_letter_rows(without_copies(both_transports(t)))
    pipeline.dead_letters.write_batch(rows, 0)
    return pipeline.dead_letters.read(spark)


def _metric_samples(spark: SparkSession, outcomes: DataFrame, now: dt.datetime, job: str, source: str) -> DataFrame:
    from tradelake.plans.common import checkpointed, clock_column
    from tradelake.plans.jobs import metric_rows, number_by_source

    pipeline = Pipeline.at(new_run_folder(spark, job))
    columns = ("source", "source_ref", "arrival", "received_at", "status", "offset", "event_timestamp")
    distinct = checkpointed(without_copies(outcomes).select(*columns))
    numbered = number_by_source(distinct, rows_bound=distinct.count())
    pipeline.metrics.write_batch(metric_rows(numbered, clock_column(now)), 0)
    return pipeline.metrics.read(spark).filter(F.col("source") == source).select(*SAMPLE_COLUMNS)


def consumer_metric_samples(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_METRICS_CLOCK) -> DataFrame:
    """Consumer samples over the trade topic: running count, offset and lag per success,
    one error sample per failure."""
    t = tables(spark, tables_dir)
    return _metric_samples(spark, trade_outcomes(t("trade_messages")), now, "consumer-metrics", TRADE_SOURCE)


def push_metric_samples(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_METRICS_CLOCK) -> DataFrame:
    """The same samples for the push path (no offsets on that transport)."""
    t = tables(spark, tables_dir)
    return _metric_samples(spark, push_outcomes(t("push_requests")), now, "push-metrics", PUSH_SOURCE)


def processing_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One log record per push delivery, written to the log table (overwritten per
    batch id) and read back."""
    from tradelake.operators.logs import processing_log_records as log_records
    from tradelake.plans.common import clock_column

    t = tables(spark, tables_dir)
    pipeline = Pipeline.at(new_run_folder(spark, "push-logs"))
    started = run_clock(spark)
    records = log_records(push_outcomes(t("push_requests")), clock_column(started), F.lit(0.0))
    pipeline.logs.write_batch(records.select(F.lit(PUSH_SOURCE).alias("source"), "source_ref", *LOG_COLUMNS), 0)
    logs = pipeline.logs.read(spark).filter(F.col("source") == PUSH_SOURCE)
    return logs.select(F.col("source_ref").cast("bigint").alias("request_id"), *LOG_COLUMNS)
