"""The trade contract against its plain version, on messages around its limits and on whole tables."""

from __future__ import annotations

import base64
import datetime as dt
import json
import random

import pandas as pd
import pytest

import brute
from tradelake.operators.envelopes import push_envelopes
from tradelake.operators.validate import validate_payloads

# Values tried in every field: each JSON type, and texts and numbers on both sides of the contract's limits.
TRIED = (
    None, True, False, [], {}, [1], 0, -1, 7, 1.5, 0.0, 10**10, 9999999999, 1_700_000_000, 1_700_000_000_000, "", " ", "x", "é",
    "0", "-0.5", "+3", ".5", "5.", "1e3", "1E-3", " 2.5 ", "1_000", "0x1", "NaN", "Infinity", "0.000000001", "0.000000005", "0.000000025",
    "9999999999.99999999", "9999999999.999999996", "10000000000", "1.0", "2.0", "1", "trade", "TRADE", "quote", "now", "1700000000", "2026-02-28", "2026-02-30",
    "2026-2-3", "2026-05-06T07:08", "2026-05-06T07:08:09", "2026-05-06 07:08:09.123456789Z", "2026-05-06T07:08:09+05:30", "2026-05-06T07:08:09-2359", "2026-05-06T25:00:00Z",
)
# Values that pass, from which the other fields of a message are drawn.
PASSING = {
    "event_id": ("n-1", " ", "ñ"), "symbol": ("QQQ", "q q"), "price": (3, "0.25", 1e3), "quantity": ("12", 0.5),
    "event_timestamp": ("2026-04-01", 1_750_000_000, "2026-04-01T10:11:12.5Z"), "schema_version": ("1.0", brute._MISSING), "event_type": ("trade", brute._MISSING),
}


def messages_around_the_limits():
    """Made-up messages: every tried value in every field of a passing message, and several at once."""
    chance = random.Random(12)

    def message(changes):
        event = {name: chance.choice(values) for name, values in PASSING.items()} | changes
        return json.dumps({name: value for name, value in event.items() if value is not brute._MISSING}).encode()

    out = [message({name: value}) for name in PASSING for value in (*TRIED, brute._MISSING)]
    out += [message({name: chance.choice(TRIED) for name in chance.sample(list(PASSING), 2)}) for _ in range(300)]
    whole = message({})
    out += [None, b"", b" ", whole[:-1], whole + whole, whole + b" \n", b"[" + whole + b"]", b'"' + whole.replace(b'"', b"'") + b'"', b"\xfe" + whole, b"null", b"17"]
    # Of a repeated key, the last value counts.
    return [*out, whole[:-1] + b', "symbol": 1}', whole[:-1] + b', "symbol": "Z", "price": 2}']


def test_verdicts_around_the_limits(spark):
    values = messages_around_the_limits()
    found = validate_payloads(spark.createDataFrame(list(enumerate(values)), "n int, value binary")).orderBy("n").collect()
    stages = set()
    for row, value in zip(found, values, strict=True):
        want = brute.validate(value)
        assert {name: row[name] for name in want} == want, value
        stages.add(row["stage"])
    assert stages == {None, "decode", "contract", "storage"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_brute_force_on_messages(spark, scale):
    from data_folders import data_dir
    from tradelake.operators.validate import validate_messages
    from tradelake.sources.tables import read_table

    medium_dir = data_dir(scale)
    got = validate_messages(read_table(spark, medium_dir, "trade_messages")).toPandas()
    raw = pd.read_parquet(f"{medium_dir}/trade_messages.parquet")
    assert len(got) == len(raw)
    expected = raw.assign(**pd.DataFrame([brute.validate(v) for v in raw["value"]]))
    key = ["topic", "partition", "offset"]
    merged = got.drop_duplicates(key).merge(expected.drop_duplicates(key), on=key, suffixes=("", "_want"))
    assert len(merged) == len(raw.drop_duplicates(key))
    for col in ("status", "stage", "event_id", "symbol"):
        a = merged[col].fillna("<null>")
        b = merged[f"{col}_want"].fillna("<null>")
        assert (a == b).all(), merged.loc[a != b, [*key, col, f"{col}_want"]].head()
    ok = merged[merged["status"] == "ok"]
    assert (ok["price"] == ok["price_want"]).all()
    assert (ok["quantity"] == ok["quantity_want"]).all()
    assert (pd.to_datetime(ok["event_timestamp"]) == pd.to_datetime(ok["event_timestamp_want"])).all()


def test_envelopes(spark):
    chance, bodies = random.Random(13), ["", "{", "3", "[{}]", "{}", '{"message": null}', '{"message": []}', '{"message": {}}', '{"message": {"data": null}}', '{"message": {"data": {}}}']
    for size in range(40):
        data = base64.b64encode(chance.randbytes(size)).decode()
        at = chance.randrange(len(data) + 1)
        for text in (data, data.rstrip("="), data[:at] + chance.choice("*-_ \n=") + data[at:], data[:at] + data[at + 1 :]):
            bodies.append(json.dumps({"message": {"data": text}}))
    df = spark.createDataFrame([(n, dt.datetime(2026, 1, 1), body) for n, body in enumerate(bodies)], "request_id bigint, received_at timestamp, body string")
    errors = set()
    for row, body in zip(push_envelopes(df).orderBy("request_id").collect(), bodies, strict=True):
        data, error = brute.unwrap(body)
        assert (row["envelope_error"], row["data_bytes"] and bytes(row["data_bytes"])) == (error, data), body
        errors.add(error)
    assert errors == {None, "invalid_json", "missing_message", "missing_data", "invalid_base64"}


def test_encode_round_trip(spark, small_dir):
    from pyspark.sql import functions as F

    from tradelake.operators.encode import encode_events
    from tradelake.sources.tables import read_table

    stored = read_table(spark, small_dir, "stored_events")
    lines = encode_events(stored)
    decoded = validate_payloads(lines.select(F.col("event_id").alias("key"), F.encode("line", "UTF-8").alias("value")))
    cols = ["event_id", "symbol", "price", "quantity", "event_timestamp"]
    got = decoded.filter(F.col("status") == "ok").select(*cols)
    assert decoded.filter(F.col("status") != "ok").count() == 0
    assert got.exceptAll(stored.select(*cols)).count() == 0
    assert stored.select(*cols).exceptAll(got).count() == 0
    for row in lines.limit(20).collect():
        obj = json.loads(row["line"])
        assert set(obj) == {"schema_version", "event_id", "symbol", "event_type", "price", "quantity", "event_timestamp"}
        assert len(obj["price"].split(".")[1]) == 8 and obj["event_timestamp"].endswith("Z")


def test_push_outcomes_match_brute_force(spark):
    from data_folders import data_dir
    from tradelake.operators.outcomes import push_outcomes
    from tradelake.sources.tables import read_table

    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        got = {r["request_id"]: r for r in push_outcomes(read_table(spark, folder, "push_requests")).collect()}
        raw = pd.read_parquet(f"{folder}/push_requests.parquet")
        for row in raw.itertuples():
            data, error = brute.unwrap(row.body)
            want = "envelope" if error else (brute.validate(data)["stage"] or "ok")
            assert (got[row.request_id]["stage"] or "ok") == want, (scale, row.request_id, row.body[:200])
