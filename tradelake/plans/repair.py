"""Repair jobs: stored data and quarantined messages under contract rules that the caller has changed."""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.contract import Contract, TextRule
from tradelake.operators.bronze import BRONZE_COLUMNS, EVENT_FIELDS, BronzeTable, drop_known, earliest_per_event, to_bronze
from tradelake.operators.outcomes import PUSH_SOURCE, TRADE_SOURCE, push_outcomes, trade_outcomes
from tradelake.operators.silver import SilverTable, refresh_silver
from tradelake.operators.validate import validate_payloads
from tradelake.plans.common import checkpointed, clock_column, run_clock, tables
from tradelake.plans.ingest import both_transports
from tradelake.plans.jobs import Pipeline, ingest_batch
from tradelake.session import new_run_folder
from tradelake.sources.tables import spread, table_path

# Lets messages of the next contract version pass, whose fields are those of the current one.
NEXT_VERSION_CONTRACT = Contract(schema_version=TextRule(allowed=("1.0", "2.0"), default="1.0"))


def tidy_symbol(symbol: Column) -> Column:
    """A symbol without spaces around it, its letters a to z in upper case."""
    return F.translate(F.trim(symbol), string.ascii_lowercase, string.ascii_uppercase)


TIDY_SYMBOL_CONTRACT = Contract(symbol=TextRule(cleaned=tidy_symbol))


def quarantined(spark: SparkSession, pipeline: Pipeline) -> DataFrame:
    """Dead letters that no redrive has settled."""
    settled = pipeline.redriven.read(spark).select("source", "source_ref").distinct()
    return pipeline.dead_letters.read(spark).join(settled, ["source", "source_ref"], "left_anti")


def letter_outcomes(letters: DataFrame, contract: Contract) -> DataFrame:
    """Outcomes of dead letters, validated again from their raw payload."""
    place = [F.regexp_extract("source_ref", r"(?s)\A(.*)/(-?\d+)/(-?\d+)\z", n) for n in (1, 2, 3)]
    messages = letters.filter(F.col("source") == TRADE_SOURCE).select(
        place[0].alias("topic"), place[1].cast("int").alias("partition"), place[2].cast("bigint").alias("offset"),
        "received_at", F.col("payload").alias("value"),
    )
    requests = letters.filter(F.col("source") == PUSH_SOURCE).select(
        F.col("source_ref").cast("bigint").alias("request_id"), "received_at", F.col("payload").cast("string").alias("body")
    )
    return trade_outcomes(messages, contract).unionByName(push_outcomes(requests, contract))


def redrive(spark: SparkSession, pipeline: Pipeline, contract: Contract, clock: dt.datetime) -> DataFrame:
    """Send the quarantined messages through ingest again under ``contract``.

    Messages that pass go to bronze, the earliest of an event id only and none whose id is
    stored; then all that passed leave the quarantine.  A run that stops between the two
    steps has stored its events, so the next one settles the same messages as duplicates.
    Returns one row per quarantined message: source, source_ref, outcome (stored, duplicate
    or rejected), stage and event_id.
    """
    again = checkpointed(letter_outcomes(spread(quarantined(spark, pipeline)), contract))
    accepted = again.filter(F.col("status") == "ok")
    winners = earliest_per_event(accepted, "arrival", ("source", "source_ref", *EVENT_FIELDS, "source_topic", "payload_text"))
    fresh = checkpointed(drop_known(winners, pipeline.bronze.ids(spark), accepted.count()))
    pipeline.bronze.append(to_bronze(fresh, clock_column(clock)))
    stored = fresh.select("source", "source_ref", F.lit("stored").alias("stored"))
    passed = F.coalesce("stored", F.lit("duplicate"))
    report = checkpointed(again.join(stored, ["source", "source_ref"], "left").select(
        "source", "source_ref", F.when(F.col("status") == "ok", passed).otherwise("rejected").alias("outcome"), "stage",
        F.when(F.col("status") == "ok", F.col("event_id")).alias("event_id"),
    ))
    settled = report.filter(F.col("outcome") != "rejected")
    pipeline.redriven.append(settled.select("source", "source_ref", "outcome", clock_column(clock).alias("redriven_at")))
    return report


def redrive_dead_letters(spark: SparkSession, tables_dir: str, contract: Contract = NEXT_VERSION_CONTRACT) -> DataFrame:
    """Ingest both transports, then send what was quarantined through ingest again under ``contract``."""
    t = tables(spark, tables_dir)
    pipeline = Pipeline.at(new_run_folder(spark, "redrive"), bronze_base=table_path(tables_dir, "stored_events"))
    ingest_batch(spark, both_transports(t), pipeline, batch_id=0, clock=run_clock(spark))
    return redrive(spark, pipeline, contract, run_clock(spark))


def restated_events(stored: DataFrame, contract: Contract) -> DataFrame:
    """Stored events read again from their raw payload under ``contract``.

    Adds ``outcome`` (rejected, changed or unchanged) and ``changed_columns`` to the bronze columns,
    which hold the new values; a rejected event keeps its stored ones.
    """
    rows = stored.select(F.struct(*BRONZE_COLUMNS).alias("was"), F.encode("raw_payload", "UTF-8").alias("value"))
    checked = validate_payloads(rows, contract=contract)
    ok = (F.col("status") == "ok") & F.col("event_id").eqNullSafe(F.col("was.event_id"))
    differs = [F.when(~F.col(name).eqNullSafe(F.col(f"was.{name}")), F.lit(name)) for name in EVENT_FIELDS]
    changed = F.when(ok, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    values = {name: F.when(ok, F.col(name)).otherwise(F.col(f"was.{name}")) if name in EVENT_FIELDS else F.col(f"was.{name}")
              for name in BRONZE_COLUMNS}
    outcome = F.when(~ok, "rejected").when(F.size(changed) > 0, "changed").otherwise("unchanged")
    return checked.select(outcome.alias("outcome"), changed.alias("changed_columns"), *[value.alias(name) for name, value in values.items()])


def restate_stored_events(spark: SparkSession, tables_dir: str, contract: Contract = TIDY_SYMBOL_CONTRACT) -> DataFrame:
    """Write bronze and silver anew from the stored payloads under ``contract``; returns what changed for each event.

    The new tables lie beside the old ones, which stay as they are.
    """
    t = tables(spark, tables_dir)
    folder = new_run_folder(spark, "restated")
    restated = checkpointed(restated_events(spread(t("stored_events")), contract))
    bronze = BronzeTable(f"{folder}/bronze")
    bronze.append(restated)
    refresh_silver(spark, bronze, SilverTable(f"{folder}/silver"), clock_column(run_clock(spark)))
    return restated.select("event_id", "outcome", "changed_columns", *EVENT_FIELDS)
