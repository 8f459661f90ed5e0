"""The whole platform as a daily batch, with a ledger of its runs.

Each run ingests one day's arrivals of both transports, refreshes the silver dates they touch and
notes its totals in the ledger.  The ledger first notes a run's clock.  A run that stopped is
repeated with the same clock, so the events that it had stored already still count as its own, and
every other table holds one partition per run that is replaced.  A finished run is not done again.

Refreshes merge rollup states, which are kept beside the silver table, so that the events stored
before are read for them once and not on every day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelake.functions.times import utc_date, utc_literal
from tradelake.operators.logs import default_counters
from tradelake.operators.outcomes import push_outcomes, trade_outcomes
from tradelake.operators.rollup_states import BASE_BATCH, RollupStates
from tradelake.operators.silver import bronze_for_dates
from tradelake.plans.common import clock_column, run_clock, tables
from tradelake.plans.jobs import Pipeline, ingest_batch, reached_counts, run_refresh
from tradelake.session import new_run_folder
from tradelake.sources.sinks import NO_BATCH, BatchTable
from tradelake.sources.tables import table_path

TOTALS = ("received", "accepted", "rejected", "new_events", "touched_dates", "silver_rows")
RUNS = "run_date date, clock timestamp, finished boolean, " + ", ".join(f"{name} bigint" for name in TOTALS)
EPOCH = dt.date(1970, 1, 1)


def refresh_log_batch(run: int) -> int:
    """Log partition of a run's refresh record; those of the ingest have the run's own number."""
    return NO_BATCH - 1 - run


@dataclass(frozen=True)
class RunLedger:
    """One partition per run: its clock from the start on, its totals once it has finished."""

    table: BatchTable

    @staticmethod
    def at(root: str) -> RunLedger:
        return RunLedger(BatchTable(f"{root}/runs", RUNS))

    def note(self, spark: SparkSession, run: int, day: dt.date, clock: dt.datetime, totals: dict[str, int] | None = None) -> None:
        rows = spark.createDataFrame([(day, totals is not None, *((totals or {}).get(name) for name in TOTALS))],
                                     RUNS.replace("clock timestamp, ", ""))
        self.table.write_batch(rows.withColumn("clock", clock_column(clock)), run)

    def find(self, spark: SparkSession, run: int) -> tuple[dt.datetime, bool] | None:
        """Clock of a run and whether it has finished."""
        row = self.table.read(spark, with_batch=True).filter(F.col("batch_id") == run).select(
            F.unix_micros("clock").alias("micros"), "finished"
        ).first()
        return row and (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=row["micros"]), row["finished"])


def arrivals_of(df: DataFrame, day: dt.date) -> DataFrame:
    """Rows received on a UTC date; the range reaches the scan."""
    midnight = dt.datetime.combine(day, dt.time())
    return df.filter((F.col("received_at") >= utc_literal(midnight)) & (F.col("received_at") < utc_literal(midnight + dt.timedelta(days=1))))


def rollup_states(pipeline: Pipeline) -> RollupStates:
    return RollupStates(f"{pipeline.silver.root}_states")


def run_day(spark: SparkSession, pipeline: Pipeline, ledger: RunLedger, day: dt.date, messages: DataFrame, requests: DataFrame) -> None:
    """Ingest one day's arrivals and refresh what they touch; a day that is done stays as it is."""
    run = (day - EPOCH).days
    found = ledger.find(spark, run)
    clock, finished = found or (run_clock(spark), False)
    if finished:
        return
    if found is None:
        ledger.note(spark, run, day, clock)
    states = rollup_states(pipeline)
    outcomes = trade_outcomes(arrivals_of(messages, day)).unionByName(push_outcomes(arrivals_of(requests, day)))
    report = ingest_batch(spark, outcomes, pipeline, batch_id=run, clock=clock, start=reached_counts(spark, pipeline.metrics, run),
                          states=states)
    silver_rows = run_refresh(spark, pipeline.bronze, pipeline.silver, pipeline.logs, dates=report.touched_dates, clock=clock,
                              batch_id=run, log_batch=refresh_log_batch(run), states=states)
    new = 0
    if report.touched_dates:
        appended = replace(pipeline.bronze, base=None)  # runs never add to the base
        new = bronze_for_dates(spark, appended, report.touched_dates).filter(F.col("ingested_at") == clock_column(clock)).count()
    ledger.note(spark, run, day, clock, {
        "received": report.messages, "accepted": report.accepted, "rejected": report.messages - report.accepted,
        "new_events": new, "touched_dates": len(report.touched_dates), "silver_rows": silver_rows,
    })


def run_report(spark: SparkSession, pipeline: Pipeline, ledger: RunLedger) -> DataFrame:
    """One row per finished run: its totals, and counts that go on from run to run."""
    processed, failed, refreshed, _ = default_counters()
    run = F.when(F.col("batch_id") < NO_BATCH, refresh_log_batch(0) - F.col("batch_id")).otherwise(F.col("batch_id"))
    counts = pipeline.logs.read(spark, with_batch=True).groupBy(run.alias("batch_id")).agg(
        *[F.count_if(counter.predicate).alias(name)
          for name, counter in (("push_ok", processed), ("push_error", failed), ("refresh_ok", refreshed))]
    )
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    runs = ledger.table.read(spark, with_batch=True).filter("finished").join(counts, "batch_id", "left")
    return runs.select(
        "run_date", *TOTALS, F.sum("accepted").over(so_far).alias("processed_total"),
        *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(f"{name}_total") for name in ("push_ok", "push_error", "refresh_ok")],
    )


def run_all_days(spark: SparkSession, tables_dir: str, pipeline: Pipeline, ledger: RunLedger) -> None:
    """Run every day on which a message arrived, in order."""
    t = tables(spark, tables_dir)
    messages, requests = t("trade_messages"), t("push_requests")
    days = messages.select("received_at").unionByName(requests.select("received_at")).select(utc_date(F.col("received_at")).alias("day"))
    rollup_states(pipeline).add(pipeline.bronze.read(spark), BASE_BATCH)
    for day in sorted(row["day"] for row in days.distinct().collect() if row["day"]):  # one value per calendar day
        run_day(spark, pipeline, ledger, day, messages, requests)


def daily_batch_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the platform once per day of arrivals, onto the events stored so far, and report every run."""
    folder = new_run_folder(spark, "daily-runs")
    pipeline = Pipeline.at(folder, bronze_base=table_path(tables_dir, "stored_events"))
    ledger = RunLedger.at(folder)
    run_all_days(spark, tables_dir, pipeline, ledger)
    return run_report(spark, pipeline, ledger)
