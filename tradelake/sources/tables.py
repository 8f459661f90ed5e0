"""Explicit schemas and readers for the pipeline's tables.

Every table is read with a fixed schema, never inferred, so column pruning and
filter pushdown reach the Parquet scan and a schema drift fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRADE_MESSAGES = (
    "topic string, partition int, offset bigint, received_at timestamp, key binary, value binary"
)
PUSH_REQUESTS = "request_id bigint, received_at timestamp, body string"
BRONZE = (
    "event_id string, symbol string, event_type string, price decimal(18,8), "
    "quantity decimal(18,8), event_timestamp timestamp, ingested_at timestamp, "
    "source_topic string, raw_payload string"
)
SILVER = (
    "symbol string, window_start timestamp, event_count bigint, avg_price decimal(18,8), "
    "total_quantity decimal(18,8), first_event_timestamp timestamp, "
    "last_event_timestamp timestamp, updated_at timestamp"
)
METRICS = "metric_id bigint, metric_name string, metric_value double, measured_at timestamp"
WORKER_LOGS = (
    "timestamp_utc timestamp, service string, component string, operation string, status string, "
    "event_id string, symbol string, source_topic string, processing_time_ms double, "
    "error_type string, error_message string"
)
LOAD_RUNS = (
    "path string, expected_size bigint, run_stamp string, published_count bigint, "
    "started_at timestamp, topic string"
)
BATCH_LINES = "path string, line_no bigint, line string"
EVENT_EMBEDDINGS = "id bigint, event_id string, content string, embedding array<float>, created_at timestamp"
EVENT_TEXT_MODEL = "token string, vector array<float>"
DEAD_LETTERS = (
    "source string, source_ref string, received_at timestamp, stage string, payload binary, reason string"
)

SCHEMAS = {
    "trade_messages": TRADE_MESSAGES,
    "push_requests": PUSH_REQUESTS,
    "stored_events": BRONZE,
    "pipeline_metrics": METRICS,
    "worker_logs": WORKER_LOGS,
    "load_runs": LOAD_RUNS,
    "batch_lines": BATCH_LINES,
    "event_embeddings": EVENT_EMBEDDINGS,
    "event_text_model": EVENT_TEXT_MODEL,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry heavy per-row work (JSON parsing, vector arithmetic).
PARSED_TABLES = frozenset({"trade_messages", "push_requests", "batch_lines", "event_embeddings"})


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables.

    Tables with heavy per-row work are spread over the cores (see :func:`spread`);
    the others go straight into partial aggregation, where a few input tasks
    cost nothing.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return spread(df) if name in PARSED_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per available core.

    A table stored as a few large row groups yields fewer input splits than
    there are cores, and every narrow stage after the scan (JSON parsing and
    validation) would run on those few tasks.  Such a scan is spread round-robin
    over the default parallelism.  A large table already yields many splits
    and is returned untouched, so at scale this adds no shuffle.
    """
    wanted = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
