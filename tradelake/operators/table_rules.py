"""Data tests that a caller declares for the lake's tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableRule:
    """One test of a column.

    ``not_null`` fails null values; ``unique`` every row whose value occurs more than once; ``positive``
    values not above 0; ``accepted`` values outside ``values``; ``references`` values that the column
    ``table.column`` named by ``target`` lacks.  Only ``not_null`` fails nulls.
    """

    table_name: str
    column_name: str
    test: str
    values: tuple = ()
    target: str | None = None


def failing_rows(table: Callable[[str], DataFrame], rule: TableRule) -> DataFrame:
    """Rows of the rule's table that break it."""
    rows, value = table(rule.table_name), F.col(rule.column_name)
    if rule.test == "not_null":
        return rows.filter(value.isNull())
    if rule.test == "positive":
        return rows.filter(value <= 0)
    if rule.test == "accepted":
        return rows.filter(~value.isin(*rule.values))
    if rule.test == "unique":
        repeated = rows.filter(value.isNotNull()).groupBy(rule.column_name).count().filter("count > 1")
        return rows.join(repeated, rule.column_name, "left_semi")
    if rule.test == "references":
        other, column = rule.target.split(".")
        held = table(other).select(F.col(column).alias(rule.column_name)).distinct()
        return rows.filter(value.isNotNull()).join(held, rule.column_name, "left_anti")
    raise ValueError(f"unknown test: {rule.test}")


def check_rules(spark: SparkSession, table: Callable[[str], DataFrame], rules: tuple[TableRule, ...], out: str) -> DataFrame:
    """Write the rows that break each rule to ``out``, one partition per rule, and report how many do.

    One row per rule, broken or not: table_name, column_name, test, checked, failed and passed.
    """
    found = [
        failing_rows(table, rule).select(F.lit(number).alias("rule"), F.to_json(F.struct("*")).alias("row")) for number, rule in enumerate(rules)
    ]
    reduce(DataFrame.unionByName, found).write.partitionBy("rule").parquet(out)
    failed = spark.read.schema("row string, rule int").parquet(out).groupBy("rule").agg(F.count(F.lit(1)).alias("failed"))
    names = sorted({rule.table_name for rule in rules})
    sizes = reduce(DataFrame.unionByName, [table(name).agg(F.count(F.lit(1)).alias("checked")).withColumn("table_name", F.lit(name)) for name in names])
    declared = spark.createDataFrame(
        [(number, rule.table_name, rule.column_name, rule.test) for number, rule in enumerate(rules)],
        "rule int, table_name string, column_name string, test string",
    )
    report = declared.join(sizes, "table_name").join(failed, "rule", "left").withColumn("failed", F.coalesce("failed", F.lit(0)))
    return report.select("table_name", "column_name", "test", "checked", "failed", (F.col("failed") == 0).alias("passed"))
