"""A lookup from event id to the date partition of its bronze row.

Ids are dealt into buckets by a hash, so finding a few events reads a few
buckets of narrow rows and then the dates they name, not all of bronze.  The
lookup notes which bronze files it covers.  ``update`` adds the rows of all
others, so it also catches up with writes whose run stopped before it came to
the lookup; an update that stopped halfway is written anew by the next one.
One writer at a time is assumed, as for bronze.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.times import utc_date
from tradelake.operators.bronze import BronzeTable
from tradelake.operators.silver import bronze_for_dates
from tradelake.session import path_exists
from tradelake.sources.tables import BRONZE

LOOKUP = "event_id string, event_date date, source_topic string"
LOOKUP_COLUMNS = ("event_id", "event_date", "source_topic")


@dataclass(frozen=True)
class EventIdLookup:
    root: str
    buckets: int = 32

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("event_id"), F.lit(self.buckets)).cast("int")

    def _covered(self, spark: SparkSession) -> DataFrame:
        schema = "file string, update int"
        path = f"{self.root}/covered"
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    def read(self, spark: SparkSession, buckets: list[int] | None = None) -> DataFrame:
        """One row per stored event; with ``buckets``, those of the listed buckets only."""
        path = f"{self.root}/ids"
        if not path_exists(spark, path):
            return spark.createDataFrame([], LOOKUP)
        rows = spark.read.schema(LOOKUP + ", update int, bucket int").parquet(path)
        if buckets is not None:
            rows = rows.filter(F.col("bucket").isin(buckets))
        return rows.select(*LOOKUP_COLUMNS)

    def update(self, spark: SparkSession, bronze: BronzeTable) -> None:
        """Cover every bronze file that the lookup lacks."""
        # File names only, which Spark's own listing of the table holds as well.
        covered = {r["file"]: r["update"] for r in self._covered(spark).collect()}
        stored = bronze.read(spark)
        new = sorted(set(stored.inputFiles()) - set(covered))
        if not new:
            return
        if covered:
            stored = spark.read.schema(BRONZE).parquet(*map(unquote, new))
        number = F.lit(max(covered.values(), default=0) + 1)
        rows = stored.select("event_id", utc_date(F.col("event_timestamp")).alias("event_date"), "source_topic")
        self._write(rows.withColumns({"update": number, "bucket": self._bucket()}).hint("rebalance", "bucket"), "ids", "bucket")
        self._write(spark.createDataFrame([(file,) for file in new], "file string").withColumn("update", number), "covered")

    def _write(self, rows: DataFrame, table: str, *parts: str) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("update", *parts).parquet(f"{self.root}/{table}")

    def find(self, spark: SparkSession, ids: DataFrame) -> DataFrame:
        """Lookup rows of the ``event_id`` values in ``ids``, read from their buckets only."""
        wanted = ids.select("event_id").filter(F.col("event_id").isNotNull())
        buckets = [r[0] for r in wanted.select(self._bucket()).distinct().collect()]
        return self.read(spark, buckets).join(wanted, "event_id", "left_semi")

    def events(self, spark: SparkSession, bronze: BronzeTable, ids: DataFrame) -> DataFrame:
        """Bronze rows of the ``event_id`` values in ``ids``, read from the dates that hold them."""
        dates = [r[0] for r in self.find(spark, ids).select("event_date").distinct().collect()]
        return bronze_for_dates(spark, bronze, dates).join(ids.select("event_id"), "event_id", "left_semi")
