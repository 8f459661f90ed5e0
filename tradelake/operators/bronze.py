"""The bronze table: every accepted event stored once, first valid write wins.

Deduplication has no time limit.  A batch is reduced to the earliest accepted
arrival per ``event_id`` (a hash aggregate, combined map-side, so a hot id
costs nothing extra), then ids already stored are removed with a left anti
join against the stored ids.  Both sides are unique per ``event_id`` at that
point, so the join cannot be skewed by a repeated id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.times import utc_date
from tradelake.session import path_exists
from tradelake.sources.tables import BRONZE

BRONZE_COLUMNS = (
    "event_id", "symbol", "event_type", "price", "quantity", "event_timestamp",
    "ingested_at", "source_topic", "raw_payload",
)
EVENT_FIELDS = ("symbol", "price", "quantity", "event_timestamp")


def earliest_per_event(accepted: DataFrame, order: str = "arrival", carry: tuple[str, ...] = ()) -> DataFrame:
    """Earliest row per ``event_id`` by the orderable column ``order``.

    ``carry`` lists the columns kept from the winning row.  ``min_by`` is a
    partial aggregate, so each task keeps one candidate per id before the
    shuffle.
    """
    keep = tuple(dict.fromkeys((order, *carry)))
    best = accepted.groupBy("event_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in keep]), F.col(order)).alias("_best")
    )
    return best.select("event_id", *[F.col(f"_best.{c}").alias(c) for c in keep])


# A batch with at most this many distinct ids is broadcast to filter the stored
# ids (about 100 bytes per id, so tens of MB at the limit).
BROADCAST_BATCH_IDS = 500_000


def drop_known(batch: DataFrame, known_ids: DataFrame, batch_ids_bound: int | None = None) -> DataFrame:
    """Rows of ``batch`` whose ``event_id`` is not in ``known_ids`` (exact match).

    A left anti join can only broadcast its right side, the stored ids, which
    grow without bound.  When the caller has checked that the batch holds at
    most ``BROADCAST_BATCH_IDS`` ids, the stored ids are first semi-joined
    with the broadcast batch ids (a scan of one column, no shuffle of the
    history), and the batch is anti-joined with that small result.
    """
    stored = known_ids.select("event_id")
    if batch_ids_bound is not None and batch_ids_bound <= BROADCAST_BATCH_IDS:
        ids = F.broadcast(batch.select("event_id").distinct())
        seen = stored.join(ids, "event_id", "left_semi")
        return batch.join(F.broadcast(seen), "event_id", "left_anti")
    return batch.join(stored, "event_id", "left_anti")


def to_bronze(winners: DataFrame, ingested_at: Column) -> DataFrame:
    """Bronze rows from winning outcomes; the raw payload is the JSON text."""
    return winners.select(
        "event_id",
        "symbol",
        F.lit("trade").alias("event_type"),
        "price",
        "quantity",
        "event_timestamp",
        ingested_at.cast("timestamp").alias("ingested_at"),
        "source_topic",
        F.trim(F.col("payload_text"), F.lit(" \t\r\n")).alias("raw_payload"),
    )


def new_bronze_rows(outcomes: DataFrame, known_ids: DataFrame, ingested_at: Column,
                    batch_rows: int | None = None) -> DataFrame:
    """Bronze rows to append for a batch of outcomes (both transports allowed).

    ``batch_rows``, when the caller has counted the batch, bounds its ids.
    """
    accepted = outcomes.filter(F.col("status") == "ok")
    winners = earliest_per_event(
        accepted, "arrival", ("symbol", "price", "quantity", "event_timestamp", "source_topic", "payload_text")
    )
    return to_bronze(drop_known(winners, known_ids, batch_rows), ingested_at)


@dataclass(frozen=True)
class BronzeTable:
    """A Parquet bronze table partitioned by ``event_date``.

    ``root`` receives appends.  ``base``, when given, is a read-only snapshot
    (for example an existing table being migrated) that counts as stored
    rows; it is never rewritten.
    """

    root: str
    base: str | None = None

    def _read_root(self, spark: SparkSession) -> DataFrame | None:
        if not path_exists(spark, self.root):
            return None
        return spark.read.schema(BRONZE + ", event_date date").parquet(self.root).select(*BRONZE_COLUMNS)

    def read(self, spark: SparkSession) -> DataFrame:
        parts = []
        if self.base:
            parts.append(spark.read.schema(BRONZE).parquet(self.base).select(*BRONZE_COLUMNS))
        own = self._read_root(spark)
        if own is not None:
            parts.append(own)
        if not parts:
            return spark.createDataFrame([], BRONZE)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def ids(self, spark: SparkSession) -> DataFrame:
        return self.read(spark).select("event_id")

    def append(self, rows: DataFrame) -> None:
        (
            rows.select(*BRONZE_COLUMNS)
            .withColumn("event_date", utc_date(F.col("event_timestamp")))
            .write.mode("append")
            .partitionBy("event_date")
            .parquet(self.root)
        )
