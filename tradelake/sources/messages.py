"""Message sources and sinks: broker topics and JSON Lines files.

Every message source yields the raw record columns the operators expect:
``topic, partition, offset, received_at, key, value``.  The Kafka reader and
writer need the Spark Kafka connector on the classpath; the file forms work
with plain Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators.positions import number_rows


def read_kafka_messages(spark: SparkSession, servers: str, topic: str, streaming: bool = True,
                        options: dict | None = None) -> DataFrame:
    """A topic from its earliest offset, as raw record columns (needs the Kafka connector)."""
    reader = spark.readStream if streaming else spark.read
    df = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .options(**(options or {}))
        .load()
    )
    return df.select(
        "topic", F.col("partition").cast("int"), F.col("offset").cast("bigint"),
        F.col("timestamp").alias("received_at"), "key", "value",
    )


def write_kafka_messages(lines: DataFrame, servers: str, topic: str, key_col: str | None = None) -> None:
    """Publish ``line`` (UTF-8 JSON) to a topic (needs the Kafka connector)."""
    out = lines.select(
        (F.col(key_col).cast("binary") if key_col else F.lit(None).cast("binary")).alias("key"),
        F.encode("line", "UTF-8").alias("value"),
    )
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def write_jsonl(lines: DataFrame, folder: str) -> None:
    """Write ``line`` as JSON Lines text files."""
    lines.select("line").write.mode("overwrite").text(folder)


def read_jsonl_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line of the JSON Lines files under ``path`` with its 1-based
    line number in its file: ``path, line_no, line`` (blank lines included).

    A file may be split across tasks.  Lines are ordered by (split start
    offset, position in the split) and numbered with the skew-safe numbering,
    so no file is read by a single task.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    # The positions above depend on the scan's partitioning; pin them once.
    pinned = raw.checkpoint()
    numbered = number_rows(pinned, [F.col("_block"), F.col("_pos")], F.col("_block"), group=("path",), name="line_no")
    return numbered.select("path", "line_no", "line")
