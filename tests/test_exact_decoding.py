"""Decoding rules against Python's own parsers: json, base64, datetime and Decimal.

All events, bodies and log times are made up for the tests.
"""

import base64
import binascii
import datetime as dt
import json
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradelake.functions import contract as C
from tradelake.functions.json import json_document
from tradelake.operators.audit import _falsy
from tradelake.operators.encode import decimal_text
from tradelake.operators.envelopes import decode_envelopes
from tradelake.operators.logs import filter_logs
from tradelake.operators.validate import validate_payloads

UTC = dt.timezone.utc


def test_a_message_is_parsed_and_judged_once(spark):
    messages = spark.createDataFrame([], "value binary")
    plan = validate_payloads(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
    assert plan.count(C.USUAL_TIMESTAMP) == 1


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_usual_timestamps_are_read_as_all_others(spark, zone):
    times = ["2026-03-02T10:20:30", "1582-10-10 00:00:00.5", "0002-01-01T00:00:00.123456", "9998-12-31T23:59:59", "2026-02-30T00:00:00",
             "2026-03-02T24:00:00", "2026-03-02T10:20:60", "0001-01-01T00:00:00", "9999-12-31T23:59:59", "0000-05-01T00:00:00"]
    rows = spark.createDataFrame([(time + own,) for time in times for own in ("Z", "+00:00", "-17:59", "+05:30", "+18:30")], "text string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = rows.select("text", F.unix_micros(C.parse_event_timestamp(F.lit("STRING"), F.col("text"))).alias("one"),
                            F.unix_micros(C._iso_timestamp(F.col("text"))).alias("other")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [row.one for row in found] == [row.other for row in found] and sum(row.one is not None for row in found) > 20


def test_only_one_json_document_passes(spark):
    texts = ['{"a": 1}', ' {"a": 1}\n', '{"a": 1},0', '{"a": 1},0]', '{"a": 1},0] junk', '{"a": 1}]', '{"a": 1} x', "[1,2]", "1,2", "", "{", "7"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", json_document(F.col("text")).isNotNull().alias("ok"))

    def parses(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    assert {row.n: row.ok for row in rows.collect()} == {n: parses(text) for n, text in enumerate(texts)}


@pytest.mark.parametrize("text", [
    "2026-03-04T05:06:07.123456789Z", "2026-03-04T05:06:07.123456+19:00", "2026-03-04 05:06:07-23:59", "2026-03-04T05:06+0130",
    "2026-03-04", "2026-03-04T05:06:07.5", "2026-03-04T05:06:07Z\n", "0000-01-01T00:00:00Z", "0001-01-01T00:00:00+01:00",
    "9999-12-31T23:59:59-01:00", "2026-02-30T00:00:00Z", "2026-03-04T25:00:00Z", "2026-03-04T05:06:07+24:00", "soon", "12345\n",
])
def test_event_times_match_pythons_parser(spark, text):
    try:
        if not text.strip() == text:
            raise ValueError(text)
        expected = dt.datetime.fromisoformat(text)
        expected = (expected if expected.tzinfo else expected.replace(tzinfo=UTC)).astimezone(UTC)
        expected = (expected - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)
    except (ValueError, OverflowError):
        expected = None
    column = F.unix_micros(C.parse_event_timestamp(F.lit("STRING"), F.col("text")))
    assert spark.createDataFrame([(text,)], "text string").select(column).first()[0] == expected


def test_base64_is_strict(spark):
    data = ["YQ==", "YQ==\n", "YQ", "YWI=", "", "Y Q=", "YWJj", "YWJj\r\n", "Y-_="]
    bodies = [(n, json.dumps({"message": {"data": text}})) for n, text in enumerate(data)]
    rows = decode_envelopes(spark.createDataFrame(bodies, "n int, body string")).collect()

    def decoded(text):
        try:
            return base64.b64decode(text, validate=True)
        except binascii.Error:
            return None

    assert {row.n: row.data_bytes and bytes(row.data_bytes) for row in rows} == {n: decoded(text) for n, text in enumerate(data)}


def test_large_decimals_keep_every_digit(spark):
    values = [Decimal(x) for x in ("123456789.99999999", "9999999999.99999999", "0.00000001", "1.00000000", "4503599627.37049611")]
    rows = spark.createDataFrame([(x,) for x in values], "x decimal(18,8)").select("x", decimal_text(F.col("x")).alias("text"))
    assert all(row.text == f"{row.x:.8f}" for row in rows.collect())


def test_empty_containers_count_as_missing_times(spark):
    values = ["[]", "{}", "[0]", '{"a":1}', '""', '"x"', "0", "5", "false", "true", "null"]
    rows = spark.createDataFrame([(n, f'{{"event_timestamp":{v}}}') for n, v in enumerate(values)], "n int, text string")
    rows = rows.select("n", *[c.alias(name) for name, c in C.field_columns(json_document(F.col("text")))])
    found = rows.select("n", F.coalesce(_falsy(F.col("_k_event_timestamp"), F.col("_s_event_timestamp")), F.lit(False)).alias("empty"))
    assert {row.n: row.empty for row in found.collect()} == {n: not json.loads(v) for n, v in enumerate(values)}


def test_log_times_do_not_depend_on_the_clock_zone(spark, monkeypatch):
    logs = spark.range(48).select(F.timestamp_seconds(F.lit(1772409600) + F.col("id") * 3600).alias("timestamp_utc"))
    day = {"start": dt.datetime(2026, 3, 2), "end": dt.datetime(2026, 3, 3)}
    before = os.environ.get("TZ")
    try:
        monkeypatch.setenv("TZ", "America/New_York")
        time.tzset()
        found = filter_logs(logs, **day).agg(F.count("*"), F.min(F.unix_seconds("timestamp_utc"))).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert os.environ.get("TZ") == before and tuple(found) == (24, 1772409600)
