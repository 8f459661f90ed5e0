"""The lookup from event id to bronze date, and the profile of payload fields."""

import datetime as dt
import json
from collections import Counter

import brute
import pandas as pd
from pyspark.sql import functions as F

from tradelake.operators.bronze import BronzeTable
from tradelake.operators.event_ids import EventIdLookup
from tradelake.plans import analytics, ingest
from tradelake.session import new_run_folder
from tradelake.sources.tables import BRONZE


def test_lookup_matches_bronze_of_a_plain_ingest(spark, small_dir):
    found = ingest.maintain_event_id_lookup(spark, small_dir).toPandas()
    bronze = ingest.ingest_both_transports(spark, small_dir).toPandas()
    assert found.event_id.is_unique
    want = {r.event_id: (r.event_timestamp.date(), r.source_topic) for r in bronze.itertuples()}
    assert {r.event_id: (r.event_date, r.source_topic) for r in found.itertuples()} == want


def test_lookup_catches_up_and_finds_events(spark):
    # Made-up events, two of whose ids differ in case only.
    def events(*ids):
        rows = [(i, "AB", "trade", None, None, dt.datetime(2026, 3, day), dt.datetime(2026, 3, 9), "t", "{}") for i, day in ids]
        return spark.createDataFrame(rows, BRONZE)

    folder = new_run_folder(spark, "lookup-test")
    bronze, lookup = BronzeTable(f"{folder}/bronze"), EventIdLookup(f"{folder}/ids", buckets=4)
    lookup.update(spark, bronze)
    assert lookup.read(spark).count() == 0
    bronze.append(events(("a", 1), ("A", 2), ("b", 2)))
    lookup.update(spark, bronze)
    bronze.append(events(("c", 3)))
    # An update that stopped after its ids and before its list of files.
    stopped = spark.createDataFrame([("c", dt.date(2026, 3, 3), "t")], "event_id string, event_date date, source_topic string")
    lookup._write(stopped.withColumns({"update": F.lit(2), "bucket": lookup._bucket()}), "ids", "bucket")
    bronze.append(events(("d", 1)))
    for _ in range(2):
        lookup.update(spark, bronze)
        assert sorted((r["event_id"], r["event_date"].day) for r in lookup.read(spark).collect()) == [
            ("A", 2), ("a", 1), ("b", 2), ("c", 3), ("d", 1)]
    asked = spark.createDataFrame([("A",), ("d",), ("none",), (None,), ("d",)], "event_id string")
    assert sorted(r["event_id"] for r in lookup.events(spark, bronze, asked).collect()) == ["A", "d"]


def test_payload_fields_match_a_count_in_python(spark, medium_dir):
    raw = pd.read_parquet(f"{medium_dir}/trade_messages.parquet").drop_duplicates(["topic", "partition", "offset"])
    names = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    messages, accepted = Counter(), Counter()
    for topic, value in zip(raw["topic"], raw["value"], strict=True):
        verdict = brute.validate(value)
        if verdict["stage"] != "decode":
            for field, content in json.loads(bytes(value)).items():
                key = topic, field, names[type(content)]
                messages[key] += 1
                accepted[key] += verdict["status"] == "ok"
    found = analytics.profile_payload_fields(spark, medium_dir).collect()
    assert {tuple(r)[:3]: (r["messages"], r["accepted"]) for r in found} == {key: (n, accepted[key]) for key, n in messages.items()}
    assert len(found) == len(messages)
    assert {r["field"] for r in found if r["in_contract"]} == {
        "schema_version", "event_id", "symbol", "event_type", "price", "quantity", "event_timestamp"}
