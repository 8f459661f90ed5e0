"""Where each event got to on its way from arrival to the bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators.logs import PUSH_SERVICE, distinct_records
from tradelake.operators.outcomes import TRADE_SOURCE


def trace_events(outcomes: DataFrame, logs: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per event id seen on arrival, in the worker's log or in bronze.

    ``outcomes`` holds the messages of both transports, each source position
    once.  An id that was ``processed`` but not ``stored`` was acknowledged
    and lost.  All sources are stacked and counted in a single aggregate.
    """
    def seen(df: DataFrame, **columns) -> DataFrame:
        empty = {
            "topic": F.lit(False), "push": F.lit(False), "log_status": F.lit(None).cast("string"),
            "received_at": F.lit(None).cast("timestamp"), "stored_at": F.lit(None).cast("timestamp"),
        }
        return df.select("event_id", *[column.alias(name) for name, column in (empty | columns).items()])

    arrived = outcomes.filter(F.col("status") == "ok")
    from_topic = F.col("source") == TRADE_SOURCE
    logged = distinct_records(logs.filter((F.col("service") == PUSH_SERVICE) & F.col("event_id").isNotNull()))
    steps = (
        seen(arrived, topic=from_topic, push=~from_topic, received_at=F.col("received_at"))
        .unionByName(seen(logged, log_status=F.col("status")))
        .unionByName(seen(stored, stored_at=F.col("ingested_at")))
    )
    events = steps.groupBy("event_id").agg(
        F.count_if("topic").alias("topic_messages"),
        F.count_if("push").alias("push_deliveries"),
        F.count_if(F.col("log_status") == "ok").alias("ok_logs"),
        F.count_if(F.col("log_status") == "error").alias("error_logs"),
        F.min("received_at").alias("first_received_at"),
        F.max("stored_at").alias("stored_at"),
    )
    reached = (
        F.when(F.col("stored_at").isNotNull(), "stored").when(F.col("ok_logs") > 0, "processed")
        .when(F.col("error_logs") > 0, "failed").otherwise("received")
    )
    return events.withColumn("reached", reached)
