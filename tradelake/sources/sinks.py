"""Append-style tables that are idempotent per batch.

Metric samples, processing logs and dead letters are written into a
``batch_id`` partition with dynamic partition overwrite: replaying a batch
rewrites its own partition and leaves every other batch untouched, so a retry
after a failure never duplicates rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.session import path_exists

# Partition of the rows that belong to no batch.
NO_BATCH = -1


@dataclass(frozen=True)
class BatchTable:
    root: str
    schema: str

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        (
            rows.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.root)
        )

    def append(self, rows: DataFrame) -> None:
        """Add rows that belong to no batch; no later write replaces them."""
        rows.withColumn("batch_id", F.lit(NO_BATCH).cast("bigint")).write.mode("append").partitionBy("batch_id").parquet(self.root)

    def read(self, spark: SparkSession, with_batch: bool = False) -> DataFrame:
        if path_exists(spark, self.root):
            df = spark.read.schema(self.schema + ", batch_id bigint").parquet(self.root)
        else:
            df = spark.createDataFrame([], self.schema + ", batch_id bigint")
        return df if with_batch else df.drop("batch_id")
