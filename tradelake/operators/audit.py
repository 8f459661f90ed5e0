"""Audit of load-test batches: JSON Lines files of generated trade events.

Line *i* of a run's file must hold the event ``loadtest-<size>-<stamp>-<i>``
(``i`` padded to 5 digits).  Each non-blank line is parsed once and checked
against stricter rules than the trade contract: version and type must be
present, and only the run's three symbols are allowed.  Findings carry stable
rule codes.

Runs are matched to log records and stored events by id prefix.  A prefix
match is turned into an equi-join: every event id is expanded into its
dash-terminated prefixes (a handful per id) and joined on equality with the
runs' prefixes, so no range or cross join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions import contract as C
from tradelake.functions import json as J
from tradelake.functions.times import floor_to_period
from tradelake.operators.fence import fence
from tradelake.operators.positions import nearest_rank, number_rows

# Symbols the load-test generator uses; any other symbol in a run is a finding.
RUN_SYMBOLS = ("GJBUUSDC", "SEERFEUR", "LQUKUSDT")

# Rule codes of a parsed object line, in report order.
OBJECT_RULES = ("sequence", "version", "type", "symbol", "timestamp_missing", "contract")
PARSE_RULES = ("invalid_json", "not_object")

# A line is blank when it holds only white space (Unicode white space included).
NON_BLANK = r"(?U)\S"


def run_prefixes(runs: DataFrame) -> DataFrame:
    """Runs with their id prefix ``loadtest-<expected_size>-<run_stamp>-``."""
    return runs.withColumn(
        "prefix", F.concat(F.lit("loadtest-"), F.col("expected_size").cast("string"), F.lit("-"), F.col("run_stamp"), F.lit("-"))
    )


def number_nonblank_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines numbered 1, 2, ... per file in line order (column ``seq``)."""
    nonblank = lines.filter(F.col("line").rlike(NON_BLANK))
    return number_rows(nonblank, [F.col("line_no")], F.col("line_no"), group=("path",), name="seq")


def parse_lines(numbered: DataFrame) -> DataFrame:
    """Parse each numbered line once and extract the audited fields.

    Adds ``is_json``, ``is_object``, ``found_id`` (a string id as is, another
    JSON value as its JSON text, "" when absent), the ``_k_*``/``_s_*`` field
    columns and ``_violations`` (failed contract rules).
    """
    staged = numbered.withColumn("_doc", J.json_document(F.col("line")))
    is_object = F.col("_doc").isNotNull() & J.starts_object(F.col("line"))
    staged = staged.select(
        "*",
        F.col("_doc").isNotNull().alias("is_json"),
        is_object.alias("is_object"),
        F.to_json(J.field(F.col("_doc"), "event_id")).alias("_id_json"),
        *[c.alias(n) for n, c in C.field_columns(F.when(is_object, F.col("_doc")))],
    )
    found = (
        F.when(F.col("_k_event_id").isNull(), F.lit(""))
        .when(F.col("_k_event_id") == "STRING", F.col("_s_event_id"))
        .otherwise(F.col("_id_json"))
    )
    values = C.value_columns()
    valued = staged.select("*", F.when(F.col("is_object"), found).alias("found_id"), *[c.alias(n) for n, c in values])
    parsed = valued.withColumn("_violations", C.contract_columns().violations).drop("_doc", "_id_json", *[n for n, _ in values])
    return fence(parsed, keep=[c for c in numbered.columns if c != "line"])


def _falsy(kind: Column, text: Column) -> Column:
    numeric = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return (
        kind.isNull()
        | (kind == "VOID")
        | ((kind == "STRING") & (text == ""))
        | (numeric & (text.try_cast("double") == 0))
        | ((kind == "BOOLEAN") & (text == "false"))
        | ((kind.startswith("ARRAY") | kind.startswith("OBJECT")) & text.isin("[]", "{}"))
    )


def expected_id(prefix: Column, seq: Column) -> Column:
    return F.concat(prefix, F.format_string("%05d", seq))


def line_findings(parsed: DataFrame, symbols=RUN_SYMBOLS) -> DataFrame:
    """One row per (path, seq, rule) found; needs ``prefix`` on each line."""
    def wrong_literal(f: str, literal: str) -> Column:
        return F.coalesce(F.col(f"_k_{f}") != "STRING", F.lit(True)) | F.coalesce(F.col(f"_s_{f}") != literal, F.lit(True))

    symbol_ok = (F.col("_k_symbol") == "STRING") & F.col("_s_symbol").isin(list(symbols))
    object_checks = [
        ("sequence", F.col("found_id") != expected_id(F.col("prefix"), F.col("seq"))),
        ("version", wrong_literal("schema_version", C.CONTRACT_VERSION)),
        ("type", wrong_literal("event_type", C.EVENT_TYPE)),
        ("symbol", ~F.coalesce(symbol_ok, F.lit(False))),
        ("timestamp_missing", _falsy(F.col("_k_event_timestamp"), F.col("_s_event_timestamp"))),
        ("contract", F.size("_violations") > 0),
    ]
    rules = (
        F.when(~F.col("is_json"), F.array(F.lit("invalid_json")))
        .when(~F.col("is_object"), F.array(F.lit("not_object")))
        .otherwise(F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in object_checks])))
    )
    return parsed.select("path", "seq", "line_no", F.explode(rules).alias("rule"))


def audited_lines(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Numbered, parsed lines of every run's file, with the run's prefix."""
    numbered = number_nonblank_lines(lines)
    with_run = numbered.join(run_prefixes(runs).select("path", "prefix"), "path")
    return parse_lines(with_run)


def sequence_breaks(parsed: DataFrame) -> DataFrame:
    expected = expected_id(F.col("prefix"), F.col("seq"))
    return parsed.filter(F.col("is_object") & (F.col("found_id") != expected)).select(
        "path", "seq", expected.alias("expected_id"), "found_id"
    )


def duplicate_run_ids(lines: DataFrame) -> DataFrame:
    """Ids on two or more object lines of the same file."""
    nonblank = lines.filter(F.col("line").rlike(NON_BLANK))
    parsed = parse_lines(nonblank.withColumn("seq", F.lit(0)).withColumn("prefix", F.lit("")))
    objects = parsed.filter(F.col("is_object"))
    return objects.groupBy("path", F.col("found_id").alias("event_id")).agg(
        F.count(F.lit(1)).alias("occurrences")
    ).filter(F.col("occurrences") >= 2)


def audit_reports(runs: DataFrame, parsed: DataFrame, findings: DataFrame, symbols=RUN_SYMBOLS) -> DataFrame:
    """One audit report per run; runs without lines report ``input_missing``."""
    rule_rank = F.when(F.col("rule").isin(*PARSE_RULES), F.lit(0)).otherwise(F.lit(1))
    order = F.array_position(F.array(*[F.lit(r) for r in (*PARSE_RULES, *OBJECT_RULES)]), F.col("rule"))
    ordered = findings.select(
        "path", "rule",
        F.struct(rule_rank.alias("group"), F.col("seq").alias("seq"), order.alias("order"),
                 F.concat(F.col("seq").cast("string"), F.lit(":"), F.col("rule")).alias("text")).alias("f"),
    )
    per_run_findings = ordered.groupBy("path").agg(
        F.array_sort(F.collect_list("f")).alias("_findings"),
        F.count_if(F.col("rule") == "contract").alias("_contract_failures"),
    )
    obj_id = F.when(F.col("is_object"), F.col("found_id")).otherwise(F.lit(""))
    allowed = F.when(F.col("_s_symbol").isin(list(symbols)) & (F.col("_k_symbol") == "STRING"), F.col("_s_symbol"))
    per_run_lines = parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("observed_count"),
        F.min_by(obj_id, F.col("seq")).alias("first_event_id"),
        F.max_by(obj_id, F.col("seq")).alias("last_event_id"),
        F.count_distinct(F.when(F.col("is_object"), F.col("found_id"))).alias("unique_event_ids"),
        F.count_if(F.col("is_object")).alias("_object_lines"),
        F.array_sort(F.collect_set(allowed)).alias("symbols"),
    )
    r = run_prefixes(runs).join(per_run_lines, "path", "left").join(per_run_findings, "path", "left")
    has_lines = F.col("observed_count").isNotNull()
    count_err = F.when(F.col("observed_count") != F.col("expected_size"), F.array(F.lit("count"))).otherwise(F.array())
    dup_err = F.when(F.col("unique_event_ids") < F.col("_object_lines"), F.array(F.lit("duplicate"))).otherwise(F.array())
    found_texts = F.transform(F.coalesce(F.col("_findings"), F.array()), lambda f: f["text"])
    errors = F.concat(count_err, found_texts.cast("array<string>"), dup_err)
    errors = F.when(has_lines, errors).otherwise(F.array(F.lit("input_missing")))
    verdict = F.when(has_lines & (F.coalesce(F.col("_contract_failures"), F.lit(0)) == 0), F.lit("passed")).otherwise(
        F.lit("failed")
    )
    return r.select(
        F.when(F.size(errors) == 0, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.col("path").alias("input"),
        "expected_size",
        F.coalesce("observed_count", F.lit(0)).cast("bigint").alias("observed_count"),
        "prefix",
        F.coalesce("first_event_id", F.lit("")).alias("first_event_id"),
        F.coalesce("last_event_id", F.lit("")).alias("last_event_id"),
        F.coalesce("unique_event_ids", F.lit(0)).cast("bigint").alias("unique_event_ids"),
        F.coalesce("symbols", F.array().cast("array<string>")).alias("symbols"),
        verdict.alias("worker_contract_validation"),
        errors.alias("errors"),
    )


def id_prefixes(event_id: Column) -> Column:
    """Every dash-terminated prefix of an id: ``a-b-c`` gives ``a-`` and ``a-b-``."""
    parts = F.split(event_id, "-")
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "-"), F.lit("-")),
    )


def match_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows whose ``event_id`` starts with a run's prefix, tagged with the run's ``path``.

    Ids not starting with ``loadtest-`` cannot start with a run prefix and are
    skipped before the expansion.
    """
    # Every run prefix starts with "loadtest-"; other ids cannot match.
    candidates = rows.filter(F.col("event_id").startswith("loadtest-")).withColumn(
        "prefix", F.explode(id_prefixes(F.col("event_id")))
    )
    return candidates.join(run_prefixes(runs).select("path", "prefix"), "prefix")


def reconcile_runs(runs: DataFrame, push_logs: DataFrame, stored_ids: DataFrame, window_hours: int = 2) -> DataFrame:
    """Published count against ok logs, distinct ok ids, error logs and stored rows, per run."""
    ok = match_runs(push_logs.filter(F.col("status") == "ok"), runs).groupBy("path").agg(
        F.count(F.lit(1)).alias("ok_logs"), F.count_distinct("event_id").alias("ok_ids")
    )
    err = match_runs(push_logs.filter(F.col("status") == "error"), runs).groupBy("path").agg(
        F.count(F.lit(1)).alias("error_logs")
    )
    stored = match_runs(stored_ids, runs).groupBy("path").agg(F.count(F.lit(1)).alias("stored_rows"))
    # Unattributed errors inside [started_at, started_at + window): join on the hours
    # the window touches (at most window_hours + 1 per run), then test exactly.
    hour = 3600
    run_hours = runs.select(
        "path", "started_at",
        F.explode(F.sequence(
            F.floor(F.unix_seconds("started_at") / hour),
            F.floor((F.unix_seconds("started_at") + window_hours * hour) / hour),
        )).alias("_hour"),
    )
    loose = push_logs.filter((F.col("status") == "error") & F.col("event_id").isNull()).select(
        "timestamp_utc", F.floor(F.unix_seconds("timestamp_utc") / hour).alias("_hour")
    )
    inside = (F.col("timestamp_utc") >= F.col("started_at")) & (
        F.unix_micros("timestamp_utc") < F.unix_micros("started_at") + F.lit(window_hours * hour * 1_000_000)
    )
    unattributed = run_hours.join(loose, "_hour").filter(inside).groupBy("path").agg(
        F.count(F.lit(1)).alias("unattributed_errors")
    )
    out = runs.join(ok, "path", "left").join(err, "path", "left").join(stored, "path", "left").join(
        unattributed, "path", "left"
    )
    out = out.fillna(0, ["ok_logs", "ok_ids", "error_logs", "stored_rows", "unattributed_errors"])
    p = F.col("published_count")
    passed = (
        (p == F.col("expected_size")) & (p == F.col("ok_logs")) & (p == F.col("ok_ids"))
        & (p == F.col("stored_rows")) & (F.col("error_logs") == 0)
    )
    verdict = F.when(p.isNull(), F.lit("not_published")).when(passed, F.lit("pass")).otherwise(F.lit("fail"))
    return out.select(
        "path", "expected_size", "published_count",
        *[F.col(c).cast("bigint").alias(c) for c in ("ok_logs", "ok_ids", "error_logs", "unattributed_errors", "stored_rows")],
        verdict.alias("verdict"),
    )


def run_processing_rate(runs: DataFrame, push_ok_logs: DataFrame, seconds: int = 60) -> DataFrame:
    """Processed events per period for each run, idle periods between first and last as 0."""
    matched = match_runs(push_ok_logs, runs).withColumn(
        "period_start", floor_to_period(F.col("timestamp_utc"), seconds)
    )
    counts = matched.groupBy("path", "period_start").agg(F.count(F.lit(1)).alias("processed"))
    span = counts.groupBy("path").agg(F.min("period_start").alias("lo"), F.max("period_start").alias("hi"))
    grid = span.select(
        "path", F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {seconds} SECONDS"))).alias("period_start")
    )
    out = grid.join(counts, ["path", "period_start"], "left")
    return out.select("path", "period_start", F.coalesce("processed", F.lit(0)).cast("bigint").alias("processed"))


def run_processing_time_stats(runs: DataFrame, push_ok_logs: DataFrame) -> DataFrame:
    matched = match_runs(push_ok_logs, runs).select("path", "processing_time_ms")
    stats = matched.groupBy("path").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("processing_time_ms").alias("min_ms"),
        F.avg("processing_time_ms").alias("mean_ms"),
        F.max("processing_time_ms").alias("max_ms"),
    )
    p50 = nearest_rank(matched, "processing_time_ms", ("path",), 0.5, "p50_ms").drop("n")
    p95 = nearest_rank(matched, "processing_time_ms", ("path",), 0.95, "p95_ms").drop("n")
    return stats.join(p50, "path").join(p95, "path").select(
        "path", "messages", "min_ms", "mean_ms", "p50_ms", "p95_ms", "max_ms"
    )
