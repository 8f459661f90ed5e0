"""Decode raw message bytes and check them against the trade contract.

One narrow projection per message: UTF-8 check, one JSON parse into a
VARIANT, and the field rules of :mod:`tradelake.functions.contract`.  Bad
data never raises; every message gets a verdict:

* ``stage`` ``'decode'``   - not UTF-8, not JSON, or not a single JSON object
* ``stage`` ``'contract'`` - a field rule failed (``violations`` names them)
* ``stage`` ``'storage'``  - valid, but price or quantity reaches 10^10
  once rounded to ``decimal(18,8)``
* ``stage`` null           - accepted; ``status`` is ``'ok'``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions import contract as C
from tradelake.functions import json as J
from tradelake.operators.fence import fence

VERDICT_COLUMNS = (
    "status",
    "stage",
    "event_id",
    "symbol",
    "price",
    "quantity",
    "event_timestamp",
    "payload_text",
    "reason",
    "failed_rules",
)


def utf8_text(value: Column) -> Column:
    """Bytes as a string when they are valid UTF-8, else null."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def validate_payloads(df: DataFrame, value_col: str = "value", contract: C.Contract = C.TRADE_CONTRACT) -> DataFrame:
    """Add the verdict columns to ``df`` for the message bytes in ``value_col``, under the rules of ``contract``.

    Added: ``status``, ``stage``, ``event_id``, ``symbol``, ``price``,
    ``quantity``, ``event_timestamp`` (typed; see module doc for which are
    null per stage), ``payload_text`` (the decoded JSON text), ``reason`` and
    ``failed_rules`` (the failed contract rules, or the failing stage).

    The work is staged so each step runs once per message: decode and parse,
    extract every field's type and text, apply the rules.  The verdict is
    emitted through a one-row generator, which later filters (``status =
    'ok'``) cannot be pushed through; otherwise the optimizer would inline the
    whole parse into the filter condition.
    """
    keep = [c for c in df.columns if c not in VERDICT_COLUMNS]
    staged = df.select(*keep, utf8_text(F.col(value_col)).alias("payload_text"))
    staged = staged.select(
        "*", F.when(J.starts_object(F.col("payload_text")), J.wrapped_document(F.col("payload_text"))).alias("_wrapped")
    )
    staged = staged.select(*keep, "payload_text", J.sole_document(F.col("_wrapped"), F.col("payload_text")).alias("_obj"))
    staged = staged.select(*keep, "payload_text", F.col("_obj").isNotNull().alias("_parsed"),
                           *[c.alias(n) for n, c in C.field_columns(F.col("_obj"))])
    staged = staged.select(*keep, "payload_text", "_parsed", *[c.alias(n) for n, c in C.value_columns(contract)])
    cols = C.contract_columns()
    staged = staged.select(
        *keep, "payload_text", "_parsed",
        cols.violations.alias("_violations"),
        cols.event_id.alias("_event_id"),
        cols.symbol.alias("_symbol"),
        cols.price.alias("_price"),
        cols.quantity.alias("_quantity"),
        cols.event_timestamp.alias("_event_timestamp"),
    )
    parsed = F.col("_parsed")
    stage = (
        F.when(~parsed, F.lit("decode"))
        .when(F.size("_violations") > 0, F.lit("contract"))
        .when(F.col("_price").isNull() | F.col("_quantity").isNull(), F.lit("storage"))
    )
    ok = stage.isNull()
    validated = parsed & (F.size("_violations") == 0)
    reason = (
        F.when(F.col(value_col).isNull(), F.lit("empty message"))
        .when(F.col("payload_text").isNull(), F.lit("message is not valid UTF-8"))
        .when(~parsed, F.lit("message is not a single JSON object"))
        .when(F.size("_violations") > 0, F.concat(F.lit("contract rules failed: "), F.array_join("_violations", ", ")))
        .when(~ok, F.lit("price or quantity does not fit decimal(18,8)"))
    )
    verdict = F.struct(
        F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        stage.alias("stage"),
        F.when(validated, F.col("_event_id")).alias("event_id"),
        F.when(validated, F.col("_symbol")).alias("symbol"),
        F.when(ok, F.col("_price")).alias("price"),
        F.when(ok, F.col("_quantity")).alias("quantity"),
        F.when(ok, F.col("_event_timestamp")).alias("event_timestamp"),
        F.col("payload_text").alias("payload_text"),
        reason.alias("reason"),
        # Contract rules that failed; for other failures the failing stage.
        F.when(stage == "contract", F.col("_violations")).when(~ok, F.array(stage)).alias("failed_rules"),
    )
    return fence(staged.select(*keep, verdict.alias("_verdict")), keep=keep).select(*keep, "_verdict.*")


def validate_messages(messages: DataFrame, contract: C.Contract = C.TRADE_CONTRACT) -> DataFrame:
    """Verdict per raw trade record, keeping its source position columns.

    Columns: topic, partition, offset, received_at, status, stage, event_id,
    symbol, price, quantity, event_timestamp.
    """
    v = validate_payloads(messages.select("topic", "partition", "offset", "received_at", "value"), contract=contract)
    return v.select(
        "topic", "partition", "offset", "received_at", "status", "stage",
        "event_id", "symbol", "price", "quantity", "event_timestamp",
    )
