"""Rollups from stored states equal rollups from all events, also after stops and repeated batches."""

import pytest

from tradelake.operators.outcomes import trade_outcomes
from tradelake.operators.rollup_states import BASE_BATCH, RollupStates
from tradelake.operators.silver import refresh_silver
from tradelake.plans import refresh
from tradelake.plans.common import clock_column, run_clock
from tradelake.plans.jobs import Pipeline, ingest_batch
from tradelake.session import new_run_folder
from tradelake.sources.tables import read_table, table_path


def rows(silver):
    return sorted(map(tuple, silver.drop("updated_at", "refreshed").collect()))


def full_refresh(spark, pipeline):
    refresh_silver(spark, pipeline.bronze, pipeline.silver, clock_column(run_clock(spark)))
    return rows(pipeline.silver.read(spark))


@pytest.mark.parametrize("stop", ["before bronze", "after bronze"])
def test_a_repeated_batch_counts_its_events_once(spark, small_dir, monkeypatch, stop):
    folder = new_run_folder(spark, "test")
    pipeline, states = Pipeline.at(folder, bronze_base=table_path(small_dir, "stored_events")), RollupStates(f"{folder}/states")
    states.add(pipeline.bronze.read(spark), BASE_BATCH)
    outcomes = trade_outcomes(read_table(spark, small_dir, "trade_messages"))

    def stopping(self, new):
        if stop == "after bronze":
            append(self, new)
        raise InterruptedError

    append = type(pipeline.bronze).append
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(type(pipeline.bronze), "append", stopping)
        ingest_batch(spark, outcomes, pipeline, 1, run_clock(spark), states=states)
    report = ingest_batch(spark, outcomes, pipeline, 1, run_clock(spark), states=states)
    assert (report.new_rows > 0) == (stop == "before bronze")
    found = rows(states.rollups(spark, clock_column(run_clock(spark))))
    assert found == full_refresh(spark, pipeline)
    dated = rows(states.rollups(spark, clock_column(run_clock(spark)), report.touched_dates[:2]))
    assert dated == [row for row in found if row[1].date() in report.touched_dates[:2]]


def test_incremental_refresh_equals_upserted_rollups(spark, small_dir):
    assert rows(refresh.incremental_rollup_refresh(spark, small_dir)) == rows(refresh.refresh_rollups_after_ingest(spark, small_dir))


def test_no_states_give_no_rollups(spark):
    assert RollupStates(new_run_folder(spark, "none")).rollups(spark, clock_column(run_clock(spark))).count() == 0
