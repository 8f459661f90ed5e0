"""Unwrap archived push-delivery bodies.

A push body looks like ``{"message": {"data": <base64>, "messageId": ...,
"publishTime": ...}, "subscription": ...}``.  Checks run in order and the first
failure names the envelope error:

1. ``invalid_json``    - the body is not one JSON document
2. ``missing_message`` - not an object, or no object-valued ``message``
3. ``missing_data``    - ``message.data`` absent or null
4. ``invalid_base64``  - ``data`` is not a string of strict base64

Strict base64 uses only ``A-Z a-z 0-9 + /``, has a length divisible by 4 and
allows ``=`` only as final padding; empty data is valid (empty bytes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions import json as J
from tradelake.operators.fence import fence

STRICT_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

PUSH_SOURCE_TOPIC = "trades-raw-push"


def decode_envelopes(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``message_id``, ``data_bytes`` and ``envelope_error`` to ``requests``."""
    staged = requests.withColumn("_doc", J.json_document(F.col(body_col)))
    staged = staged.withColumn("_message", J.field(F.col("_doc"), "message"))
    staged = staged.withColumn("_data", J.field(F.col("_message"), "data")).withColumn(
        "_message_id", J.field(F.col("_message"), "messageId")
    )
    is_object = J.starts_object(F.col(body_col))
    message_ok = is_object & F.coalesce(J.kind(F.col("_message")).startswith("OBJECT"), F.lit(False))
    data_kind = J.kind(F.col("_data"))
    data_present = F.col("_data").isNotNull() & (data_kind != F.lit("VOID"))
    data_text = F.when(data_kind == F.lit("STRING"), J.as_text(F.col("_data")))
    base64_ok = F.coalesce(data_text.rlike(STRICT_BASE64), F.lit(False))
    error = (
        F.when(F.col("_doc").isNull(), F.lit("invalid_json"))
        .when(~message_ok, F.lit("missing_message"))
        .when(~data_present, F.lit("missing_data"))
        .when(~base64_ok, F.lit("invalid_base64"))
    )
    return fence(staged.select(
        *[c for c in requests.columns],
        F.when(J.kind(F.col("_message_id")) == F.lit("STRING"), J.as_text(F.col("_message_id"))).alias("message_id"),
        F.when(error.isNull(), F.unbase64(data_text)).alias("data_bytes"),
        error.alias("envelope_error"),
    ), keep=list(requests.columns))


def push_envelopes(requests: DataFrame) -> DataFrame:
    """Columns: request_id, received_at, message_id, data_bytes, envelope_error."""
    d = decode_envelopes(requests.select("request_id", "received_at", "body"))
    return d.select("request_id", "received_at", "message_id", "data_bytes", "envelope_error")
