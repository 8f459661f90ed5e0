"""Dashboards and alerts computed from processing logs.

Counters are exact counts of log records matching a predicate; identical
repeated records count once.  Periods are epoch-aligned buckets computed from
microseconds, so results do not depend on the session time zone.  Idle
periods are filled from a distributed ``spark.range`` of period numbers, never
from a list built on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.times import MICROS_PER_SECOND, floor_to_period, seconds_between, utc_date
from tradelake.operators.logs import (
    LOG_COLUMNS, PUSH_SERVICE, REFRESH_SERVICE, Counter, LogMetric, counted_once, counter_names, default_log_metrics,
    distinct_records,
)
from tradelake.operators.positions import nearest_rank, number_rows, previous_row
from tradelake.plans.common import checkpointed

ALERT_RULES = (("ingest_errors", "worker_message_error_count"), ("refresh_errors", "silver_refresh_error_count"))
SLOW_RULES = (("slow_messages", PUSH_SERVICE, 2000.0), ("slow_refresh", REFRESH_SERVICE, 5000.0))
SILENCE_RULES = (("no_messages", 15 * 60), ("no_refresh", 30 * 60))


def log_counters(logs: DataFrame, counters: list[Counter] | None = None) -> DataFrame:
    """Total of every counter (the pipeline's own by default); counters without records show 0."""
    spark = logs.sparkSession
    totals = counted_once(logs, counters).groupBy("counter").agg(F.count(F.lit(1)).alias("total"))
    names = spark.createDataFrame([(n,) for n in counter_names(counters)], "counter string")
    return names.join(totals, "counter", "left").select("counter", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"))


def period_grid(spark, first, last, seconds: int, offset_seconds: int = 0) -> DataFrame:
    """Every period start from ``first`` to ``last`` (inclusive), as a distributed range."""
    width = seconds * MICROS_PER_SECOND
    start = int(first.timestamp() * 1_000_000) if hasattr(first, "timestamp") else int(first)
    end = int(last.timestamp() * 1_000_000) if hasattr(last, "timestamp") else int(last)
    count = (end - start) // width + 1
    return spark.range(0, count).select(F.timestamp_micros(F.lit(start) + F.col("id") * F.lit(width)).alias("period_start"))


def _bounds(df: DataFrame, col: str):
    row = df.agg(F.min(F.unix_micros(col)).alias("lo"), F.max(F.unix_micros(col)).alias("hi")).first()
    return (row["lo"], row["hi"]) if row and row["lo"] is not None else (None, None)


def counter_deltas(logs: DataFrame, seconds: int = 60, offset_seconds: int = 0,
                   counters: list[Counter] | None = None) -> DataFrame:
    """Count of each counter per period, idle periods as 0, first to last counted period."""
    counts = counted_once(logs, counters).groupBy(
        "counter", floor_to_period(F.col("timestamp_utc"), seconds, offset_seconds).alias("period_start")
    ).agg(F.count(F.lit(1)).alias("count"))
    # The counts are small and read twice: for their first and last period, and to be filled.
    return fill_counter_periods(checkpointed(counts), seconds, offset_seconds, counters)


def log_metrics(logs: DataFrame, definitions: list[LogMetric] | None = None, seconds: int = 60) -> DataFrame:
    """Count and value distribution of each defined metric per period and combination of its labels.

    Identical repeated records count once, and a record may feed several
    metrics.  There is a column for every label that some definition names;
    those that are not a metric's own labels are null.
    """
    definitions = definitions or default_log_metrics()
    labels = [c for c in LOG_COLUMNS if any(c in d.labels for d in definitions)]
    wanted = F.lit(False)
    for d in definitions:
        wanted = wanted | d.predicate
    fed = F.array_compact(F.array(*[
        F.when(d.predicate, F.struct(
            F.lit(d.name).alias("metric"),
            *[(F.col(c) if c in d.labels else F.lit(None)).cast("string").alias(c) for c in labels],
            (F.col(d.value) if d.value else F.lit(None)).cast("double").alias("value"),
        )) for d in definitions
    ]))
    records = distinct_records(logs.filter(wanted)).select(
        floor_to_period(F.col("timestamp_utc"), seconds).alias("period_start"), F.explode(fed).alias("_fed")
    ).select("period_start", "_fed.*")
    return records.groupBy("metric", "period_start", *labels).agg(
        F.count(F.lit(1)).alias("count"), F.min("value").alias("min_value"), F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )


def stale_dates(stored: DataFrame, logs: DataFrame) -> DataFrame:
    """Per event date, how many stored events the rollups do not reflect yet.

    Rollups reflect the successful refresh that began last, with all events
    ingested up to its start.
    """
    began = F.unix_micros("timestamp_utc") - F.round(F.col("processing_time_ms") * 1000).cast("bigint")
    refreshes = logs.filter((F.col("service") == REFRESH_SERVICE) & (F.col("status") == "ok"))
    last = refreshes.agg(F.max(began)).first()[0]
    reflected = F.lit(False) if last is None else F.unix_micros("ingested_at") <= F.lit(last)
    dates = stored.groupBy(utc_date(F.col("event_timestamp")).alias("window_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.max(F.when(reflected, F.col("ingested_at"))).alias("reflected_ingested_at"),
        F.max("ingested_at").alias("latest_ingested_at"),
        F.count_if(~reflected).alias("pending_events"),
    )
    return dates.withColumn("stale", F.col("pending_events") > 0)


def fill_counter_periods(counts: DataFrame, seconds: int = 60, offset_seconds: int = 0,
                         counters: list[Counter] | None = None) -> DataFrame:
    """Every counter and period from the first to the last counted period; missing counts as 0."""
    spark = counts.sparkSession
    lo, hi = _bounds(counts, "period_start")
    if lo is None:
        return counts.select("counter", "period_start", F.col("count").cast("bigint"))
    names = F.array(*[F.lit(n) for n in counter_names(counters)])
    grid = period_grid(spark, lo, hi, seconds, offset_seconds).select("period_start", F.explode(names).alias("counter"))
    out = grid.join(counts, ["counter", "period_start"], "left")
    return out.select("counter", "period_start", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def _lookup(pairs, key):
    """Value of ``key`` in a literal map built from ``(key, value)`` pairs; null when absent."""
    return F.create_map(*[F.lit(x) for pair in pairs for x in pair])[key]


def error_rule(counter_col: str = "counter"):
    """Alert rule of an error counter, null for other counters."""
    return _lookup([(counter, name) for name, counter in ALERT_RULES], F.col(counter_col))


def error_alerts(logs: DataFrame, seconds: int = 300, threshold: int = 0, slide_seconds: int | None = None) -> DataFrame:
    """One row per rule and period whose error count exceeds ``threshold``.

    Periods are tumbling and epoch-aligned; with ``slide_seconds`` they
    overlap, starting every ``slide_seconds`` (each record then counts in
    ``seconds / slide_seconds`` periods).
    """
    errors = counted_once(logs).select(error_rule().alias("rule"), "timestamp_utc").filter(F.col("rule").isNotNull())
    if slide_seconds:
        period = F.window("timestamp_utc", f"{seconds} seconds", f"{slide_seconds} seconds").start
    else:
        period = floor_to_period(F.col("timestamp_utc"), seconds)
    counts = errors.groupBy("rule", period.alias("period_start")).agg(F.count(F.lit(1)).alias("error_count"))
    return counts.filter(F.col("error_count") > threshold)


def error_ratio_per_period(logs: DataFrame, seconds: int = 3600, service: str = PUSH_SERVICE) -> DataFrame:
    spark = logs.sparkSession
    records = distinct_records(logs.filter(F.col("service") == service))
    counts = records.groupBy(floor_to_period(F.col("timestamp_utc"), seconds).alias("period_start")).agg(
        F.count_if(F.col("status") == "ok").alias("ok"), F.count_if(F.col("status") == "error").alias("errors")
    )
    lo, hi = _bounds(counts, "period_start")
    if lo is None:
        return counts.withColumn("error_ratio", F.lit(None).cast("double"))
    out = period_grid(spark, lo, hi, seconds).join(counts, "period_start", "left").fillna(0, ["ok", "errors"])
    total = F.col("ok") + F.col("errors")
    return out.select(
        "period_start", F.col("ok").cast("bigint"), F.col("errors").cast("bigint"),
        F.when(total > 0, F.col("errors") / total).alias("error_ratio"),
    )


def processing_time_percentiles(logs: DataFrame, seconds: int = 3600, accuracy: int = 10_000) -> DataFrame:
    records = distinct_records(logs)
    q = F.percentile_approx("processing_time_ms", [0.5, 0.95, 0.99], accuracy)
    agg = records.groupBy("service", floor_to_period(F.col("timestamp_utc"), seconds).alias("period_start")).agg(
        F.count(F.lit(1)).alias("records"), q.alias("_q")
    )
    return agg.select("service", "period_start", "records",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50_ms", "p95_ms", "p99_ms"))])


def slow_processing_alerts(logs: DataFrame, seconds: int = 300) -> DataFrame:
    """Periods whose exact nearest-rank 95th percentile exceeds the rule's threshold."""
    records = distinct_records(logs)
    rule = _lookup([(service, name) for name, service, _ in SLOW_RULES], F.col("service"))
    tagged = records.select(
        rule.alias("rule"), floor_to_period(F.col("timestamp_utc"), seconds).alias("period_start"),
        "processing_time_ms",
    ).filter(F.col("rule").isNotNull())
    p95 = nearest_rank(tagged, "processing_time_ms", ("rule", "period_start"), 0.95, "p95_ms")
    limits = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(lim).alias("limit")) for n, _, lim in SLOW_RULES])
    rules = tagged.sparkSession.range(1).select(F.inline(limits))
    out = p95.join(F.broadcast(rules), "rule").filter(F.col("p95_ms") > F.col("limit"))
    return out.select("rule", "period_start", F.col("n").alias("records"), "p95_ms")


def inactivity_alerts(logs: DataFrame) -> DataFrame:
    """Gaps between consecutive distinct record times longer than the rule allows."""
    push_ok = (F.col("service") == PUSH_SERVICE) & (F.col("status") == "ok")
    refresh = F.col("service") == REFRESH_SERVICE
    rule = F.when(push_ok, F.lit("no_messages")).when(refresh, F.lit("no_refresh"))
    times = logs.select(rule.alias("rule"), "timestamp_utc").filter(F.col("rule").isNotNull()).distinct()
    numbered = number_rows(times, [F.col("timestamp_utc")], F.unix_micros(F.col("timestamp_utc")), group=("rule",),
                           name="_pos")
    paired = previous_row(numbered, "_pos", group=("rule",), cols=("timestamp_utc",))
    limits = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(s).alias("limit_s")) for n, s in SILENCE_RULES])
    rules = logs.sparkSession.range(1).select(F.inline(limits))
    gap = seconds_between(F.col("prev_timestamp_utc"), F.col("timestamp_utc"))
    out = paired.join(F.broadcast(rules), "rule").filter(gap > F.col("limit_s"))
    return out.select(
        "rule", F.col("prev_timestamp_utc").alias("silent_from"), F.col("timestamp_utc").alias("silent_until"),
        gap.alias("gap_seconds"),
    )


def refresh_success_rate_daily(logs: DataFrame) -> DataFrame:
    records = distinct_records(logs.filter(F.col("service") == REFRESH_SERVICE))
    agg = records.groupBy(utc_date(F.col("timestamp_utc")).alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "error").alias("failures"),
        F.avg("processing_time_ms").alias("mean_ms"),
        F.max("processing_time_ms").alias("max_ms"),
    )
    return agg.select("day", "runs", "failures", ((F.col("runs") - F.col("failures")) / F.col("runs")).alias("success_rate"),
                      "mean_ms", "max_ms")
