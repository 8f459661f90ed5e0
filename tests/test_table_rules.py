"""Declared data tests against a plain version."""

import pandas as pd

from tradelake.operators.table_rules import TableRule, check_rules
from tradelake.plans.quality import LAKE_RULES, check_table_rules
from tradelake.session import new_run_folder


def plain_failures(table, rule):
    rows = table(rule.table_name)
    value = rows[rule.column_name]
    if rule.test == "not_null":
        return int(value.isna().sum())
    value = value.dropna()
    if rule.test == "unique":
        return int(value.duplicated(keep=False).sum())
    if rule.test == "positive":
        return int((value <= 0).sum())
    if rule.test == "accepted":
        return int((~value.isin(rule.values)).sum())
    other, column = rule.target.split(".")
    return int((~value.isin(table(other)[column])).sum())


def test_lake_rules_match_a_plain_version(spark, medium_dir):
    table = lambda name: pd.read_parquet(f"{medium_dir}/{name}.parquet")
    found = {(r.table_name, r.column_name, r.test): (r.checked, r.failed, r.passed) for r in check_table_rules(spark, medium_dir).collect()}
    want = {(r.table_name, r.column_name, r.test): (len(table(r.table_name)), plain_failures(table, r)) for r in LAKE_RULES}
    assert found == {key: (*row, row[1] == 0) for key, row in want.items()}


def test_only_not_null_fails_nulls_and_failing_rows_are_kept(spark):
    held = {"t": spark.createDataFrame([(1, "a"), (1, "b"), (0, None), (None, "c"), (None, "C")], "n int, s string"), "u": spark.createDataFrame([("c",)], "s string")}
    rules = (TableRule("t", "n", "unique"), TableRule("t", "n", "positive"), TableRule("t", "n", "not_null"),
             TableRule("t", "s", "accepted", values=("a", "b", "c")), TableRule("t", "s", "references", target="u.s"), TableRule("u", "s", "unique"))
    out = new_run_folder(spark, "test")
    report = check_rules(spark, held.__getitem__, rules, out).collect()
    assert {(r.table_name, r.column_name, r.test): r.failed for r in report} == {
        ("t", "n", "unique"): 2, ("t", "n", "positive"): 1, ("t", "n", "not_null"): 2, ("t", "s", "accepted"): 1, ("t", "s", "references"): 3, ("u", "s", "unique"): 0}
    assert [r.row for r in spark.read.parquet(out).filter("rule = 3").collect()] == ['{"s":"C"}']
