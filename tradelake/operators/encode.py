"""Serialise stored events as trade-contract JSON Lines.

Decimals are written as strings with their 8 stored places and the event time
as ISO-8601 UTC with 6 fractional digits, both built from exact values (no
floating point, no session time zone), so decoding a line with the contract
gives back the stored row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.contract import CONTRACT_VERSION, EVENT_TYPE
from tradelake.functions.times import MICROS_PER_DAY


def iso_utc(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffffZ`` of a timestamp, independent of the session zone."""
    micros = F.unix_micros(ts)
    rest = F.pmod(micros, F.lit(MICROS_PER_DAY))
    day = ((micros - rest) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.concat(
        F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd"),
        F.format_string(
            "T%02d:%02d:%02d.%06dZ",
            (rest / F.lit(3_600_000_000)).cast("int"),
            ((rest / F.lit(60_000_000)) % 60).cast("int"),
            ((rest / F.lit(1_000_000)) % 60).cast("int"),
            (rest % F.lit(1_000_000)).cast("int"),
        ),
    )


def decimal_text(d: Column) -> Column:
    """A non-negative ``decimal(18,8)`` as plain text with exactly 8 places."""
    units = (d * F.lit(100_000_000)).cast("long")
    return F.format_string("%d.%08d", F.call_function("div", units, F.lit(100_000_000)), units % F.lit(100_000_000))


def encode_events(events: DataFrame) -> DataFrame:
    """``event_id`` and ``line``: one JSON object with the seven contract fields."""
    body = F.struct(
        F.lit(CONTRACT_VERSION).alias("schema_version"),
        F.col("event_id"),
        F.col("symbol"),
        F.lit(EVENT_TYPE).alias("event_type"),
        decimal_text(F.col("price")).alias("price"),
        decimal_text(F.col("quantity")).alias("quantity"),
        iso_utc(F.col("event_timestamp")).alias("event_timestamp"),
    )
    return events.select("event_id", F.to_json(body).alias("line"))
