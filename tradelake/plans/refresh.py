"""Jobs that ingest and then keep the silver rollups correct.

Touched dates are taken from every accepted message of a run, including ids
already stored, so that a replay after a crash between the bronze write and
the rollup write still refreshes the dates it touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.times import utc_date
from tradelake.operators.bronze import BronzeTable
from tradelake.operators.outcomes import trade_outcomes
from tradelake.operators.positions import number_rows
from tradelake.operators.rollup_states import BASE_BATCH, RollupStates
from tradelake.operators.rollups import minute_aggregates, upsert_aggregates
from tradelake.operators.silver import SilverTable, bronze_for_dates
from tradelake.plans.common import checkpointed, clock_column, run_clock, tables
from tradelake.plans.jobs import Pipeline, ingest_batch, reached_counts, run_refresh
from tradelake.session import new_run_folder
from tradelake.sources.tables import table_path


def _pipeline(spark: SparkSession, tables_dir: str, job: str) -> Pipeline:
    return Pipeline.at(new_run_folder(spark, job), bronze_base=table_path(tables_dir, "stored_events"))


def upsert_silver_dates(spark: SparkSession, bronze: BronzeTable, silver: SilverTable, dates: list[dt.date],
                        clock: dt.datetime) -> int:
    """Recompute the rollups of ``dates`` and upsert them into silver.

    Fresh rows replace all measures of their (symbol, minute) key; keys of
    those dates without fresh rows stay; other dates are not touched.  The
    merged rows are checkpointed before they overwrite the partitions they
    were read from.
    """
    if not dates:
        return 0
    fresh = minute_aggregates(bronze_for_dates(spark, bronze, dates), clock_column(clock))
    existing = silver.read(spark).filter(utc_date(F.col("window_start")).isin([F.lit(d) for d in dates]))
    merged = checkpointed(upsert_aggregates(existing, fresh))
    return silver.overwrite_dates(merged)


def refresh_rollups_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full silver over stored events, ingest the trade topic, upsert the touched windows."""
    t = tables(spark, tables_dir)
    p = _pipeline(spark, tables_dir, "refresh-after-ingest")
    run_refresh(spark, p.bronze, p.silver, p.logs, clock=run_clock(spark))
    clock = run_clock(spark)
    report = ingest_batch(spark, trade_outcomes(t("trade_messages")), p, batch_id=1, clock=clock)
    upsert_silver_dates(spark, p.bronze, p.silver, report.touched_dates, clock)
    return p.silver.read(spark)


def incremental_rollup_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver at T0, ingest at T1, refresh only the touched date partitions.

    Both refreshes merge the stored rollup states, so the events of a touched date are
    not read again.  Returns the whole silver table with ``refreshed`` marking rows of
    touched dates (stamped T1); other rows keep their T0 values.
    """
    t = tables(spark, tables_dir)
    folder = new_run_folder(spark, "incremental-refresh")
    p, states = Pipeline.at(folder, bronze_base=table_path(tables_dir, "stored_events")), RollupStates(f"{folder}/rollup_states")
    states.add(p.bronze.read(spark), BASE_BATCH)
    t0 = run_clock(spark)
    run_refresh(spark, p.bronze, p.silver, p.logs, clock=t0, states=states)
    t1 = t0 + dt.timedelta(seconds=1)
    report = ingest_batch(spark, trade_outcomes(t("trade_messages")), p, batch_id=1, clock=t1, states=states)
    run_refresh(spark, p.bronze, p.silver, p.logs, dates=report.touched_dates, clock=t1, batch_id=1, states=states)
    touched = [F.lit(d) for d in report.touched_dates] or [F.lit(None).cast("date")]
    return p.silver.read(spark).withColumn(
        "refreshed", F.coalesce(utc_date(F.col("window_start")).isin(touched), F.lit(False))
    )


def ordered_chunks(messages: DataFrame, chunks: int) -> DataFrame:
    """Raw records with ``chunk`` 0..chunks-1: consecutive runs of the arrival order."""
    order = [F.col("received_at"), F.col("topic"), F.col("partition"), F.col("offset")]
    numbered = number_rows(messages, order, F.unix_micros(F.col("received_at")), name="_seq", group_size=None)
    total = messages.count()
    return numbered.withColumn("chunk", F.floor((F.col("_seq") - 1) * F.lit(chunks) / F.lit(max(total, 1))).cast("int"))


def replay_ingest_after_stop(spark: SparkSession, tables_dir: str, chunks: int = 10,
                             stop_after: tuple[int, ...] = (3, 7)) -> DataFrame:
    """Ingest the trade topic chunk by chunk; after the listed chunks the run
    stops between the bronze write and the rollup write and replays the chunk.

    The final bronze equals a single ingest of all records, and the rollups of
    every touched date are refreshed even on replay.
    """
    t = tables(spark, tables_dir)
    p = _pipeline(spark, tables_dir, "replay")
    run_refresh(spark, p.bronze, p.silver, p.logs, clock=run_clock(spark))
    staged = checkpointed(ordered_chunks(t("trade_messages"), chunks))
    for i in range(chunks):
        chunk = trade_outcomes(staged.filter(F.col("chunk") == i).drop("chunk", "_seq"))
        start = reached_counts(spark, p.metrics, i)
        if i + 1 in stop_after:
            # The first attempt writes bronze and stops before the rollup write.
            ingest_batch(spark, chunk, p, batch_id=i, clock=run_clock(spark), start=start, refresh=False)
        ingest_batch(spark, chunk, p, batch_id=i, clock=run_clock(spark), start=start, refresh=True)
    return p.bronze.read(spark)
