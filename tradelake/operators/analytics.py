"""Analytics over stored events, raw messages and metric samples.

Every report here is one or two ``groupBy`` shuffles with partial aggregation,
so a symbol, day or id holding a large share of rows is combined in each task
before the shuffle.  Joins are between per-key aggregates (one row per key on
each side) or rely on adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions import contract as C
from tradelake.functions import json as J
from tradelake.functions.times import micros_between, seconds_between, utc_date, utc_hour, utc_minute
from tradelake.operators.bronze import drop_known, earliest_per_event
from tradelake.operators.positions import number_rows, previous_row
from tradelake.operators.validate import validate_payloads

PERCENTILE_ACCURACY = 10_000  # rank error at most n / 10000


def daily_throughput(bronze: DataFrame) -> DataFrame:
    day = utc_date(F.col("ingested_at"))
    return bronze.groupBy(day.alias("day"), "source_topic").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def volume_by_symbol(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("quantity").cast("decimal(28,8)").alias("total_quantity"),
        F.count_distinct(utc_date(F.col("event_timestamp"))).alias("active_days"),
        F.min("event_timestamp").alias("first_event_timestamp"),
        F.max("event_timestamp").alias("last_event_timestamp"),
    )


def _lag_micros() -> Column:
    return micros_between(F.col("event_timestamp"), F.col("ingested_at"))


def late_events_per_window(bronze: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    lag = _lag_micros()
    late = lag > F.lit(int(late_after_seconds * 1_000_000))
    agg = bronze.groupBy("symbol", utc_minute(F.col("event_timestamp")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late).alias("late_events"),
        (F.max(lag) / F.lit(1e6)).alias("max_lag_seconds"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return agg.filter(F.col("late_events") > 0)


def lag_history_hourly(bronze: DataFrame) -> DataFrame:
    lag = _lag_micros()
    return bronze.groupBy(utc_hour(F.col("ingested_at")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        (F.min(lag) / F.lit(1e6)).alias("min_lag_seconds"),
        (F.avg(lag) / F.lit(1e6)).alias("mean_lag_seconds"),
        (F.max(lag) / F.lit(1e6)).alias("max_lag_seconds"),
        F.count_if(lag > F.lit(3600 * 1_000_000)).alias("over_hour"),
    )


def ingest_lag_percentiles(bronze: DataFrame) -> DataFrame:
    """Approximate hourly 50th/95th/99th percentiles of ingest lag per source topic.

    Percentiles come from ``percentile_approx`` (a mergeable sketch, combined
    map-side); each value is a lag of the group within 1/10000 of its rank.
    """
    lag = seconds_between(F.col("event_timestamp"), F.col("ingested_at"))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    agg = bronze.groupBy(utc_hour(F.col("ingested_at")).alias("hour_start"), "source_topic").agg(
        F.count(F.lit(1)).alias("events"), q.alias("_q")
    )
    return agg.select("hour_start", "source_topic", "events",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50_lag_seconds", "p95_lag_seconds", "p99_lag_seconds"))])


def processing_lag_per_event(bronze: DataFrame) -> DataFrame:
    """Ingest lag per stored event; milliseconds rounded half-even."""
    lag = _lag_micros()
    return bronze.select(
        "event_id", "symbol", "event_timestamp", "ingested_at",
        seconds_between(F.col("event_timestamp"), F.col("ingested_at")).alias("lag_seconds"),
        F.bround(lag.cast("decimal(20,0)") / F.lit(1000), 0).cast("bigint").alias("lag_ms_rounded"),
    )


def approx_price_quantiles(bronze: DataFrame) -> DataFrame:
    q = F.percentile_approx(F.col("price"), [0.05, 0.5, 0.95], PERCENTILE_ACCURACY)
    agg = bronze.groupBy("symbol", utc_date(F.col("event_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("trades"), q.alias("_q")
    )
    return agg.select(
        "symbol", "day", "trades",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p05", "p50", "p95"))],
    )


def top_busiest_minutes(bronze: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbol-minute windows with the most trades (a top-k, not a full sort)."""
    counts = bronze.groupBy("symbol", utc_minute(F.col("event_timestamp")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("event_count"), F.sum("quantity").alias("_q")
    )
    order = [F.col("event_count").desc(), F.col("window_start").asc(), F.col("symbol").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "symbol", "window_start", "event_count",
        F.col("_q").cast("decimal(18,8)").alias("total_quantity"),
    )


def top_symbols_per_day(bronze: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most traded symbols per UTC day.

    The window runs over per-(day, symbol) counts, one row per symbol and day,
    not over the trades themselves.
    """
    counts = bronze.groupBy(utc_date(F.col("event_timestamp")).alias("day"), "symbol").agg(
        F.count(F.lit(1)).alias("trades")
    )
    by_day = Window.partitionBy("day")
    ranked = counts.select(
        "day", "symbol", "trades",
        F.row_number().over(by_day.orderBy(F.col("trades").desc(), F.col("symbol").asc())).alias("rank"),
        (F.col("trades") / F.sum("trades").over(by_day)).alias("share"),
    )
    return ranked.filter(F.col("rank") <= k).select("day", F.col("rank").cast("int"), "symbol", "trades", "share")


def lag_metric_hourly(metrics: DataFrame, name: str = "processing_lag_seconds") -> DataFrame:
    lag = metrics.filter(F.col("metric_name") == name)
    return lag.groupBy(utc_hour(F.col("measured_at")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("metric_value").alias("min_lag"),
        F.avg("metric_value").alias("mean_lag"),
        F.max("metric_value").alias("max_lag"),
        F.max_by("metric_value", F.struct("measured_at", "metric_id")).alias("latest_lag"),
    )


def consumer_restarts(metrics: DataFrame, name: str = "events_processed_total") -> DataFrame:
    """Samples where the running processed count falls: the consumer started again."""
    counts = metrics.filter(F.col("metric_name") == name).select("metric_id", "measured_at", "metric_value")
    numbered = number_rows(counts, [F.col("measured_at"), F.col("metric_id")], F.unix_micros(F.col("measured_at")),
                           name="_pos")
    paired = previous_row(numbered, "_pos", cols=("metric_value",))
    return paired.filter(F.col("metric_value") < F.col("prev_metric_value")).select(
        "metric_id",
        F.col("measured_at").alias("restarted_at"),
        F.col("prev_metric_value").alias("count_before"),
        F.col("metric_value").alias("count_after"),
    )


def approx_distinct_ids_per_day(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact accepted-message count and approximate distinct ids per day and topic."""
    return accepted.groupBy(utc_date(F.col("received_at")).alias("day"), "topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("event_id", rsd).alias("distinct_ids"),
    )


def redelivery_counts(distinct: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Per day and topic: messages, accepted, new events, replays of stored ids, repeats."""
    key = [utc_date(F.col("received_at")).alias("day"), F.col("topic")]
    totals = distinct.groupBy(*key).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("status") == "ok").alias("accepted")
    )
    accepted = distinct.filter(F.col("status") == "ok")
    replays = accepted.join(stored_ids, "event_id", "left_semi").groupBy(*key).agg(
        F.count(F.lit(1)).alias("already_stored")
    )
    winners = drop_known(earliest_per_event(accepted, "arrival", ("received_at", "topic")), stored_ids)
    new = winners.groupBy(*key).agg(F.count(F.lit(1)).alias("new_events"))
    out = totals.join(new, ["day", "topic"], "left").join(replays, ["day", "topic"], "left")
    out = out.fillna(0, ["new_events", "already_stored"])
    return out.select(
        "day", "topic", "messages", "accepted", "new_events", "already_stored",
        (F.col("accepted") - F.col("new_events") - F.col("already_stored")).alias("repeats"),
    )


def _version() -> Column:
    return F.struct("symbol", "price", "quantity", "event_timestamp")


def conflicting_redeliveries(accepted: DataFrame, bronze: DataFrame) -> DataFrame:
    """Ids delivered with differing content, or differing from the stored row."""
    per_id = accepted.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min_by(_version(), F.col("arrival")).alias("first_version"),
    )
    stored = bronze.select("event_id", _version().alias("stored_version"))
    seen = accepted.select("event_id", _version().alias("v"))
    stored_seen = stored.join(per_id.select("event_id"), "event_id", "left_semi").select(
        "event_id", F.col("stored_version").alias("v")
    )
    versions = seen.unionByName(stored_seen).groupBy("event_id").agg(F.count_distinct("v").alias("versions"))
    out = per_id.join(versions, "event_id").join(stored, "event_id", "left")
    out = out.filter(F.col("versions") >= 2)
    is_stored = F.col("stored_version").isNotNull()
    return out.select(
        "event_id", "deliveries", "versions", "first_received_at", "last_received_at",
        is_stored.alias("stored"),
        F.when(is_stored, F.col("stored_version") == F.col("first_version")).otherwise(F.lit(True)).alias(
            "kept_matches_first"
        ),
    )


def rejection_summary(distinct_outcomes: DataFrame) -> DataFrame:
    """Rejected messages per day, transport and failing stage, with their share."""
    day = utc_date(F.col("received_at")).alias("day")
    totals = distinct_outcomes.groupBy(day, "source").agg(F.count(F.lit(1)).alias("_all"))
    rejected = distinct_outcomes.filter(F.col("status") != "ok").groupBy(
        utc_date(F.col("received_at")).alias("day"), "source", "stage"
    ).agg(F.count(F.lit(1)).alias("rejected"))
    return rejected.join(totals, ["day", "source"]).select(
        "day", "source", "stage", "rejected", (F.col("rejected") / F.col("_all")).alias("share")
    )


def symbol_activity_gaps(bronze: DataFrame, min_gap_seconds: int = 3600) -> DataFrame:
    """Per symbol, stretches longer than ``min_gap_seconds`` with no trade.

    The distinct trade times of each symbol are numbered in order (split into
    balanced sub-ranges, so one busy symbol does not land on one task) and
    each time is joined to the one before it.
    """
    times = bronze.select("symbol", "event_timestamp").distinct()
    numbered = number_rows(times, [F.col("event_timestamp")], F.unix_micros(F.col("event_timestamp")),
                           group=("symbol",), name="_pos")
    paired = previous_row(numbered, "_pos", group=("symbol",), cols=("event_timestamp",))
    gap = seconds_between(F.col("prev_event_timestamp"), F.col("event_timestamp"))
    return paired.filter(gap > F.lit(float(min_gap_seconds))).select(
        "symbol", F.col("prev_event_timestamp").alias("silent_from"), F.col("event_timestamp").alias("silent_until"),
        gap.alias("gap_seconds"),
    )


def dead_letter_reasons_daily(distinct_outcomes: DataFrame) -> DataFrame:
    """Rejected messages per UTC day of receipt, transport, stage and failing rule.

    A contract rejection counts once under each rule it broke; other
    rejections count under their envelope error or stage.
    """
    rejected = distinct_outcomes.filter(F.col("status") != "ok").select(
        utc_date(F.col("received_at")).alias("day"), "source", "stage", F.explode("failed_rules").alias("rule")
    )
    return rejected.groupBy("day", "source", "stage", "rule").agg(F.count(F.lit(1)).alias("rejected"))


def payload_fields(messages: DataFrame) -> DataFrame:
    """Top-level keys and their JSON types in the messages that are one JSON object, per topic.

    Copies of a record are dropped after each payload is reduced to its keys
    and types, so no payload is shuffled.
    """
    position = ("topic", "partition", "offset")
    validated = validate_payloads(messages.select(*position, "received_at", "value"))
    document = F.try_variant_get(J.json_document(F.col("payload_text")), "$", "map<string,variant>")
    typed = F.transform(
        F.map_entries(document), lambda entry: F.struct(entry["key"].alias("field"), J.type_name(entry["value"]).alias("value_type"))
    )
    objects = validated.filter(~F.col("stage").eqNullSafe("decode")).select(
        *position, "received_at", (F.col("status") == "ok").alias("ok"), typed.alias("fields")
    )
    rows = objects.dropDuplicates(position).select("topic", "received_at", "ok", F.inline("fields"))
    return rows.groupBy("topic", "field", "value_type").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("ok").alias("accepted"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    ).select(
        "topic", "field", "value_type", F.col("field").isin(*C.FIELDS).alias("in_contract"),
        "messages", "accepted", "first_received_at", "last_received_at",
    )
