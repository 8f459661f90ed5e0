"""Structured processing logs, log filters and log-based counters.

Log records never carry a payload, body or credentials.  Counters are
predicates over records; every counter reads the same scan, and identical
repeated records (the same record delivered twice by the log router) count
once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.times import utc_literal

LOG_COLUMNS = (
    "timestamp_utc", "service", "component", "operation", "status", "event_id", "symbol",
    "source_topic", "processing_time_ms", "error_type", "error_message",
)

PUSH_SERVICE = "trade-push-worker"
PUSH_COMPONENT = "push-worker"
CONSUMER_SERVICE = "trade-consumer"
CONSUMER_COMPONENT = "consumer"
REFRESH_SERVICE = "rollup-refresh-job"
REFRESH_COMPONENT = "refresh-job"
PROCESS_OPERATION = "process_message"
UNWRAP_OPERATION = "unwrap_envelope"
REFRESH_OPERATION = "refresh_minute_rollups"


def processing_log_records(outcomes: DataFrame, timestamp: Column, processing_time_ms: Column,
                           service: str = PUSH_SERVICE, component: str = PUSH_COMPONENT) -> DataFrame:
    """One record per outcome.  Envelope failures log under ``unwrap_envelope``."""
    ok = F.col("status") == "ok"
    enveloped = F.col("stage") == "envelope"
    return outcomes.select(
        "source_ref",
        timestamp.cast("timestamp").alias("timestamp_utc"),
        F.lit(service).alias("service"),
        F.lit(component).alias("component"),
        F.when(F.coalesce(enveloped, F.lit(False)), F.lit(UNWRAP_OPERATION)).otherwise(F.lit(PROCESS_OPERATION)).alias("operation"),
        F.col("status"),
        F.col("event_id"),
        F.col("symbol"),
        F.col("source_topic"),
        processing_time_ms.cast("double").alias("processing_time_ms"),
        F.when(~ok, F.col("stage")).alias("error_type"),
        F.when(~ok, F.col("reason")).alias("error_message"),
    )


def refresh_log_record(spark, timestamp, status: str, duration_ms: float, rows: int | None, error: str | None) -> DataFrame:
    """The single log record of one rollup refresh run."""
    return spark.createDataFrame(
        [(timestamp.replace(tzinfo=dt.timezone.utc), REFRESH_SERVICE, REFRESH_COMPONENT, REFRESH_OPERATION, status, None, None, None,
          float(duration_ms), None if status == "ok" else "refresh", error)],
        "timestamp_utc timestamp, service string, component string, operation string, status string, "
        "event_id string, symbol string, source_topic string, processing_time_ms double, "
        "error_type string, error_message string",
    )


def filter_logs(logs: DataFrame, service: str | None = None, operation: str | None = None,
                status: str | None = None, id_prefix: str | None = None, start=None, end=None) -> DataFrame:
    """Records matching every given field; ``start`` inclusive, ``end`` exclusive, both in UTC.

    The predicates are plain comparisons, so they reach the Parquet scan.
    """
    cond = F.lit(True)
    for col, value in (("service", service), ("operation", operation), ("status", status)):
        if value is not None:
            cond = cond & (F.col(col) == F.lit(value))
    if id_prefix is not None:
        cond = cond & F.col("event_id").startswith(id_prefix)
    if start is not None:
        cond = cond & (F.col("timestamp_utc") >= utc_literal(start))
    if end is not None:
        cond = cond & (F.col("timestamp_utc") < utc_literal(end))
    return logs.filter(cond)


@dataclass(frozen=True)
class Counter:
    name: str
    predicate: Column


def default_counters() -> list[Counter]:
    """The four log-based counters of the pipeline dashboard and alerts."""
    push = (F.col("service") == PUSH_SERVICE) & (F.col("operation") == PROCESS_OPERATION)
    refresh = F.col("service") == REFRESH_SERVICE
    return [
        Counter("worker_message_processed_count", push & (F.col("status") == "ok")),
        Counter("worker_message_error_count", push & (F.col("status") == "error")),
        Counter("silver_refresh_success_count", refresh & (F.col("status") == "ok")),
        Counter("silver_refresh_error_count", refresh & (F.col("status") == "error")),
    ]


@dataclass(frozen=True)
class LogMetric:
    """A metric defined as configuration: records whose fields equal ``where``, split by ``labels``.

    ``value`` names a numeric field whose distribution is reported too.
    """

    name: str
    where: dict[str, str]
    labels: tuple[str, ...] = ()
    value: str | None = None

    @property
    def predicate(self) -> Column:
        condition = F.lit(True)
        for field, wanted in self.where.items():
            condition = condition & (F.col(field) == F.lit(wanted))
        return condition


def default_log_metrics() -> list[LogMetric]:
    """Counts and latencies of the push worker and of the rollup refresh."""
    push = {"service": PUSH_SERVICE, "operation": PROCESS_OPERATION}
    refresh = {"service": REFRESH_SERVICE}
    return [
        LogMetric("worker_message_processed_count", push | {"status": "ok"}, ("symbol", "source_topic")),
        LogMetric("worker_message_error_count", push | {"status": "error"}, ("error_type", "source_topic")),
        LogMetric("worker_processing_latency_ms", push, ("symbol", "source_topic"), "processing_time_ms"),
        LogMetric("silver_refresh_success_count", refresh | {"status": "ok"}),
        LogMetric("silver_refresh_error_count", refresh | {"status": "error"}, ("error_type",)),
        LogMetric("silver_refresh_latency_ms", refresh, value="processing_time_ms"),
    ]


def distinct_records(logs: DataFrame) -> DataFrame:
    """Identical repeated records once (a hash aggregate, combined map-side)."""
    return logs.select(*LOG_COLUMNS).dropDuplicates()


def counted(logs: DataFrame, counters: list[Counter] | None = None) -> DataFrame:
    """Records that match a counter, with the counter's name in ``counter``.

    A record matches at most one of the default counters; with overlapping
    definitions a record is counted under each counter it matches.
    """
    counters = counters or default_counters()
    names = F.array_compact(F.array(*[F.when(c.predicate, F.lit(c.name)) for c in counters]))
    return logs.withColumn("counter", F.explode(names))


def counted_once(logs: DataFrame, counters: list[Counter] | None = None) -> DataFrame:
    """``counted`` over distinct records; only records that some counter needs are shuffled."""
    wanted = F.lit(False)
    for counter in counters or default_counters():
        wanted = wanted | counter.predicate
    return counted(distinct_records(logs.filter(wanted)), counters)


def counter_names(counters: list[Counter] | None = None) -> list[str]:
    return [c.name for c in (counters or default_counters())]
