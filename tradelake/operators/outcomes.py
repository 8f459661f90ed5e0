"""One outcome per delivered message, for both transports.

The trade topic yields broker records; the push endpoint yields archived HTTP
bodies.  Both become the same *outcome* shape so that deduplication, bronze
writes, dead letters, metrics and logs are written once for both:

``source, source_ref, source_rank, topic, partition, offset, request_id,
received_at, arrival, payload, status, stage, event_id, symbol, price,
quantity, event_timestamp, payload_text, reason, source_topic``

``payload`` (the raw bytes, kept for dead letters) is filled on rejected
messages only and ``payload_text`` (the accepted JSON, kept for bronze) on
accepted ones, so each message's text travels through shuffles once.

``arrival`` is a struct that orders messages the way they arrived: by
``received_at``, then trade records before push deliveries on equal times,
then ``(topic, partition, offset)`` or ``request_id`` within a source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.contract import TRADE_CONTRACT, Contract
from tradelake.operators.envelopes import PUSH_SOURCE_TOPIC, decode_envelopes
from tradelake.operators.validate import validate_payloads

TRADE_SOURCE = "trade_messages"
PUSH_SOURCE = "push_requests"

OUTCOME_COLUMNS = (
    "source", "source_ref", "source_rank", "topic", "partition", "offset", "request_id",
    "received_at", "arrival", "payload", "status", "stage", "event_id", "symbol", "price",
    "quantity", "event_timestamp", "payload_text", "reason", "failed_rules", "source_topic",
)


def _arrival(source_rank: int):
    return F.struct(
        F.col("received_at").alias("received_at"),
        F.lit(source_rank).alias("source_rank"),
        F.col("topic").alias("topic"),
        F.col("partition").alias("partition"),
        F.col("offset").alias("offset"),
        F.col("request_id").alias("request_id"),
    )


def trade_outcomes(messages: DataFrame, contract: Contract = TRADE_CONTRACT) -> DataFrame:
    """Outcomes of raw trade records (``topic, partition, offset, received_at, value``) under ``contract``."""
    v = validate_payloads(messages.select("topic", "partition", "offset", "received_at", "value"), contract=contract)
    v = v.withColumn("request_id", F.lit(None).cast("bigint"))
    return v.select(
        F.lit(TRADE_SOURCE).alias("source"),
        F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("source_ref"),
        F.lit(0).alias("source_rank"),
        "topic", "partition", "offset", "request_id", "received_at",
        _arrival(0).alias("arrival"),
        F.when(F.col("status") != "ok", F.col("value")).alias("payload"),
        "status", "stage", "event_id", "symbol", "price", "quantity", "event_timestamp",
        F.when(F.col("status") == "ok", F.col("payload_text")).alias("payload_text"),
        "reason", "failed_rules",
        F.col("topic").alias("source_topic"),
    )


def push_outcomes(requests: DataFrame, contract: Contract = TRADE_CONTRACT) -> DataFrame:
    """Outcomes of archived push bodies (``request_id, received_at, body``).

    An envelope failure gets stage ``'envelope'``; otherwise the decoded data
    bytes go through the same contract as trade records.
    """
    env = decode_envelopes(requests.select("request_id", "received_at", "body"))
    v = validate_payloads(env.withColumnRenamed("data_bytes", "value"), contract=contract)
    enveloped = F.col("envelope_error").isNotNull()
    v = (
        v.withColumn("topic", F.lit(None).cast("string"))
        .withColumn("partition", F.lit(None).cast("int"))
        .withColumn("offset", F.lit(None).cast("bigint"))
    )
    return v.select(
        F.lit(PUSH_SOURCE).alias("source"),
        F.col("request_id").cast("string").alias("source_ref"),
        F.lit(1).alias("source_rank"),
        "topic", "partition", "offset", "request_id", "received_at",
        _arrival(1).alias("arrival"),
        F.when(F.col("status").isNull() | (F.col("status") != "ok") | enveloped,
               F.encode(F.col("body"), "UTF-8")).alias("payload"),
        F.when(enveloped, F.lit("error")).otherwise(F.col("status")).alias("status"),
        F.when(enveloped, F.lit("envelope")).otherwise(F.col("stage")).alias("stage"),
        F.when(~enveloped, F.col("event_id")).alias("event_id"),
        F.when(~enveloped, F.col("symbol")).alias("symbol"),
        F.when(~enveloped, F.col("price")).alias("price"),
        F.when(~enveloped, F.col("quantity")).alias("quantity"),
        F.when(~enveloped, F.col("event_timestamp")).alias("event_timestamp"),
        F.when(~enveloped & (F.col("status") == "ok"), F.col("payload_text")).alias("payload_text"),
        F.when(enveloped, F.concat(F.lit("envelope rejected: "), F.col("envelope_error")))
        .otherwise(F.col("reason")).alias("reason"),
        F.when(enveloped, F.array(F.col("envelope_error"))).otherwise(F.col("failed_rules")).alias("failed_rules"),
        F.lit(PUSH_SOURCE_TOPIC).alias("source_topic"),
    )


def without_copies(outcomes: DataFrame) -> DataFrame:
    """Drop identical repeated records: a source position counts once.

    ``dropDuplicates`` is a hash aggregate with map-side combine, so a record
    copied many times is collapsed before the shuffle.
    """
    return outcomes.dropDuplicates(["source", "source_ref"])


def response_code(stage_col: str = "stage"):
    """HTTP status the push endpoint answers: 200 ok, 400 envelope, 500 other."""
    stage = F.col(stage_col)
    return F.when(stage.isNull(), F.lit(200)).when(stage == "envelope", F.lit(400)).otherwise(F.lit(500))
