"""Shared pieces of the job entry points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradelake.functions.times import utc_literal
from tradelake.session import apply_required_settings, shared_folder
from tradelake.sources.tables import read_table


def tables(spark: SparkSession, tables_dir: str):
    """Reader for ``<tables_dir>/<name>.parquet`` with the library's schemas."""
    apply_required_settings(spark)
    return lambda name: read_table(spark, tables_dir, name)


def run_clock(spark: SparkSession) -> dt.datetime:
    """One clock value per run, taken on the Spark driver, in UTC."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def clock_column(clock: dt.datetime):
    """A UTC timestamp literal that does not depend on the session time zone."""
    return utc_literal(clock)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before a result feeds several jobs, so expensive upstream work (JSON
    parsing) runs once and a lost executor does not replay it.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
