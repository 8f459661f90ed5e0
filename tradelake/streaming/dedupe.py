"""Streaming deduplication of valid trade events with no time limit.

Each micro-batch keeps the earliest accepted arrival per id and drops ids
already known: stored in bronze, or emitted by an earlier micro-batch.  The
emitted table is overwritten per batch id, so a replayed micro-batch emits the
same rows again in place of the old ones, never twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelake.operators.bronze import drop_known, earliest_per_event
from tradelake.sources.sinks import BatchTable

EMITTED = (
    "event_id string, topic string, partition int, offset bigint, received_at timestamp, symbol string, "
    "price decimal(18,8), quantity decimal(18,8), event_timestamp timestamp"
)
FIELDS = ("topic", "partition", "offset", "received_at", "symbol", "price", "quantity", "event_timestamp")


def start_dedupe(outcomes_stream: DataFrame, stored_ids: DataFrame, root: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    emitted = BatchTable(root, EMITTED)

    def run(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        accepted = batch_df.filter(F.col("status") == "ok").persist()
        try:
            bound = accepted.count()  # micro-batch size: a checked bound for the broadcast path
            winners = earliest_per_event(accepted, "arrival", FIELDS)
            earlier = emitted.read(spark, with_batch=True).filter(F.col("batch_id") < batch_id).select("event_id")
            fresh = drop_known(drop_known(winners, stored_ids, bound), earlier, bound)
            emitted.write_batch(fresh.select("event_id", *FIELDS), batch_id)
        finally:
            accepted.unpersist()

    return (
        outcomes_stream.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def emitted_events(spark: SparkSession, root: str) -> DataFrame:
    return BatchTable(root, EMITTED).read(spark)
