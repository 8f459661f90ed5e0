"""Pipeline metric samples written while ingesting.

Per accepted message the consumer records its running processed count, the
latest processed offset and the processing lag; per failed message one error
sample of 1.0 (not cumulative).  The running count is a prefix sum over the
arrival order, computed with :func:`tradelake.operators.positions.number_rows`
so no single task sees every message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.times import seconds_between
from tradelake.operators.positions import number_rows

PROCESSED_TOTAL = "events_processed_total"
LATEST_OFFSET = "latest_processed_offset"
LAG_SECONDS = "processing_lag_seconds"
ERRORS_TOTAL = "consumer_errors_total"

# Batches up to this many rows are numbered without splitting groups.
SINGLE_RANGE_ROWS = 200_000

SAMPLE_COLUMNS = ("seq", "metric_id", "metric_name", "metric_value", "measured_at")
# Ids per position: metric ids rise with seq, then in the order of the samples.  Transports
# number their messages alike; the one without offsets has the upper half of the ids.
SLOTS = 8


def number_messages(outcomes: DataFrame, order: list[Column], lead: Column, group: tuple[str, ...] = (),
                    start_seq: Column | None = None, start_count: Column | None = None,
                    rows_bound: int | None = None) -> DataFrame:
    """Add ``seq`` (1-based arrival position) and ``processed`` (running ok count).

    ``start_seq`` / ``start_count`` offset both, so counts can continue from
    earlier batches.
    """
    # A batch of checked small size is numbered in one sub-range per group,
    # which skips the quantile pass.
    subranges = 1 if rows_bound is not None and rows_bound <= SINGLE_RANGE_ROWS else None
    numbered = number_rows(
        outcomes, order, lead, group=group, flags={"processed": F.col("status") == "ok"}, name="seq",
        subranges=subranges,
    )
    if start_seq is not None:
        numbered = numbered.withColumn("seq", F.col("seq") + start_seq)
    if start_count is not None:
        numbered = numbered.withColumn("processed", F.col("processed") + start_count)
    return numbered


def _sample(name: str, value: Column, ordinal: int) -> Column:
    return F.struct(
        F.lit(name).alias("metric_name"), value.cast("double").alias("metric_value"), F.lit(ordinal).alias("ordinal")
    )


def consumer_samples(numbered: DataFrame, now: Column, with_offset: Column | bool = True,
                     id_base: Column | None = None) -> DataFrame:
    """Metric rows for numbered outcomes (columns ``seq``, ``processed``,
    ``status``, ``offset``, ``event_timestamp``), all from one ``explode``.

    ``with_offset`` says (per row, when a column) whether the transport has
    offsets to report.
    """
    base = id_base if id_base is not None else F.lit(0)
    offsets = with_offset if isinstance(with_offset, Column) else F.lit(bool(with_offset))
    lag = seconds_between(F.col("event_timestamp"), now)
    ok_with_offset = F.array(
        _sample(PROCESSED_TOTAL, F.col("processed"), 0),
        _sample(LATEST_OFFSET, F.col("offset"), 1),
        _sample(LAG_SECONDS, lag, 2),
    )
    ok_without_offset = F.array(_sample(PROCESSED_TOTAL, F.col("processed"), 0), _sample(LAG_SECONDS, lag, 2))
    error = F.array(_sample(ERRORS_TOTAL, F.lit(1.0), 0))
    samples = (
        F.when(F.col("status") != "ok", error).when(offsets, ok_with_offset).otherwise(ok_without_offset)
    )
    out = numbered.select(*[c for c in ("source",) if c in numbered.columns], "seq",
                          F.when(offsets, 0).otherwise(SLOTS // 2).alias("_upper"), F.explode(samples).alias("_s"))
    return out.select(
        *[c for c in ("source",) if c in numbered.columns],
        "seq",
        (base + F.col("seq") * F.lit(SLOTS) + F.col("_upper") + F.col("_s.ordinal")).cast("bigint").alias("metric_id"),
        F.col("_s.metric_name").alias("metric_name"),
        F.col("_s.metric_value").alias("metric_value"),
        now.cast("timestamp").alias("measured_at"),
    )
