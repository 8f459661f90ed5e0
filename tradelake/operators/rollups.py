"""Per-symbol rollups of stored trades: silver minutes, gold days and weeks.

One ``groupBy`` per rollup: Spark aggregates partially in each task, shuffles
one small row per (symbol, bucket) and task, and finishes the aggregate, so a
symbol holding a large share of trades is combined map-side.

The mean is exact.  The price sum is taken in units of 1e-8 as an integer
decimal, and the mean is ``(2S + n) div (2n)`` units: the half-up rounding of
``S / n`` for positive sums, with no intermediate rounding.  A total quantity
that does not fit ``decimal(18,8)`` fails the job, as the stored column would.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.times import floor_to_period, iso_week_monday, utc_date, utc_minute

SILVER_COLUMNS = (
    "symbol", "window_start", "event_count", "avg_price", "total_quantity",
    "first_event_timestamp", "last_event_timestamp", "updated_at",
)
MEASURES = ("event_count", "avg_price", "total_quantity", "first_event_timestamp", "last_event_timestamp")

_UNITS = 100_000_000  # price units per 1.0 at 8 decimal places
_LIMIT = 10**10


def exact_mean(sum_units: str, count: str) -> Column:
    """Half-up mean of a positive integer sum of 1e-8 units, as ``decimal(18,8)``.

    ``div`` is integral division, so no decimal rescaling rounds the quotient.
    """
    return F.expr(
        f"cast(cast((2 * {sum_units} + {count}) div (2 * {count}) as decimal(18,0)) * 0.00000001BD "
        "as decimal(18,8))"
    )


def _fits_or_fail(total: Column, what: str) -> Column:
    return F.when(
        F.abs(total) >= F.lit(_LIMIT),
        F.raise_error(F.lit(f"{what} does not fit decimal(18,8)")).cast("decimal(18,8)"),
    ).otherwise(total.cast("decimal(18,8)"))


STATE_MEASURES = "event_count bigint, sum_units decimal(38,0), sum_quantity decimal(38,8), first_event_timestamp timestamp, last_event_timestamp timestamp"


def rollup_states(events: DataFrame, bucket: Column, bucket_name: str) -> DataFrame:
    """Count, exact sums and first/last time per (symbol, bucket): states that add up over disjoint sets of events."""
    units = (F.col("price") * F.lit(_UNITS)).cast("decimal(38,0)")
    return events.groupBy(F.col("symbol"), bucket.alias(bucket_name)).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum(units).alias("sum_units"),
        F.sum(F.col("quantity")).cast("decimal(38,8)").alias("sum_quantity"),
        F.min("event_timestamp").alias("first_event_timestamp"),
        F.max("event_timestamp").alias("last_event_timestamp"),
    )


def merged_states(states: DataFrame, bucket_name: str) -> DataFrame:
    """One state per (symbol, bucket) from the states of several sets of events."""
    return states.groupBy("symbol", bucket_name).agg(
        F.sum("event_count").alias("event_count"), F.sum("sum_units").alias("sum_units"), F.sum("sum_quantity").alias("sum_quantity"),
        F.min("first_event_timestamp").alias("first_event_timestamp"), F.max("last_event_timestamp").alias("last_event_timestamp"),
    )


def finished(states: DataFrame, bucket_name: str) -> DataFrame:
    """Measures of states: count, exact mean price, total quantity and first/last time."""
    return states.select(
        "symbol",
        bucket_name,
        "event_count",
        exact_mean("sum_units", "event_count").alias("avg_price"),
        _fits_or_fail(F.col("sum_quantity"), "total_quantity").alias("total_quantity"),
        "first_event_timestamp",
        "last_event_timestamp",
    )


def rollup(events: DataFrame, bucket: Column, bucket_name: str) -> DataFrame:
    """Count, exact mean price, total quantity and first/last time per (symbol, bucket)."""
    return finished(rollup_states(events, bucket, bucket_name), bucket_name)


def minute_aggregates(bronze: DataFrame, updated_at: Column) -> DataFrame:
    """Silver rows: one per symbol and UTC minute with at least one event."""
    r = rollup(bronze, utc_minute(F.col("event_timestamp")), "window_start")
    return r.withColumn("updated_at", updated_at.cast("timestamp")).select(*SILVER_COLUMNS)


def daily_rollups(bronze: DataFrame) -> DataFrame:
    r = rollup(bronze, utc_date(F.col("event_timestamp")), "day")
    return r.select("day", "symbol", *MEASURES)


def weekly_rollups(bronze: DataFrame) -> DataFrame:
    r = rollup(bronze, iso_week_monday(F.col("event_timestamp")), "week_start")
    return r.select("week_start", "symbol", *MEASURES)


def upsert_aggregates(existing: DataFrame, fresh: DataFrame, keys=("symbol", "window_start")) -> DataFrame:
    """Fresh rows replace every measure of matching keys; other keys stay; nothing is deleted."""
    kept = existing.join(fresh.select(*keys), list(keys), "left_anti")
    return kept.unionByName(fresh.select(*existing.columns))


CANDLE_INTERVALS = ("1 minute", "5 minutes", "1 hour", "1 day")
_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86_400}


def interval_seconds(interval: str) -> int:
    """Seconds of an interval such as ``5 minutes``."""
    found = re.fullmatch(r"([1-9]\d*) (second|minute|hour|day)s?", interval)
    if not found:
        raise ValueError(f"not a number of seconds, minutes, hours or days: {interval!r}")
    return int(found[1]) * _SECONDS[found[2]]


def price_candles(events: DataFrame, intervals: tuple[str, ...] = CANDLE_INTERVALS) -> DataFrame:
    """Open, high, low and close price, volume and volume-weighted price per interval, symbol and period.

    Events are first reduced to candles of the longest period that divides all intervals; only these
    are repeated for each interval and merged, so the events are shuffled once however many there are.
    """
    unit = math.gcd(*map(interval_seconds, intervals))
    trade = F.struct("event_timestamp", "event_id", "price")
    small = events.groupBy("symbol", floor_to_period(F.col("event_timestamp"), unit).alias("start")).agg(
        F.count(F.lit(1)).alias("trades"), F.min(trade).alias("first"), F.max(trade).alias("last"),
        F.max("price").alias("high"), F.min("price").alias("low"), F.sum("quantity").alias("volume"),
        F.sum(F.col("price") * F.col("quantity")).alias("value"),
    )
    periods = F.explode(F.array(*[
        F.struct(F.lit(name).alias("candle_interval"), floor_to_period(F.col("start"), interval_seconds(name)).alias("period_start")) for name in intervals
    ]))
    merged = small.withColumn("_period", periods).groupBy("_period.candle_interval", "symbol", "_period.period_start").agg(
        F.sum("trades").alias("trades"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.max("high").alias("high_price"), F.min("low").alias("low_price"), F.sum("volume").alias("volume"), F.sum("value").alias("value"),
    )
    vwap = F.col("value").cast("double") / F.nullif(F.col("volume").cast("double"), F.lit(0.0))
    return merged.select(
        "candle_interval", "symbol", "period_start", "trades", F.col("first.price").alias("open_price"), "high_price", "low_price",
        F.col("last.price").alias("close_price"), F.col("volume").cast("decimal(28,8)").alias("volume"), vwap.alias("vwap"),
    )
