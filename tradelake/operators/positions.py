"""Ordered positions and running counts without a single-task window.

``row_number()`` over a window with no ``partitionBy`` (or over one huge
group) sends every row to one task.  Here rows are first split into
sub-ranges of a numeric leading sort key, cut at approximate quantiles, so
each sub-range holds about the same number of rows however the data is
skewed.  Then:

1. number rows and sum flags inside each (group, sub-range) with a window;
2. count rows and flags per (group, sub-range), a small table;
3. prefix-sum those counts per group, a window over the small table;
4. join the prefix back and add it.

The result equals ``row_number()`` / a running sum over the whole group in
``order`` order.  Rows tied on the whole order key are numbered in an
arbitrary order, so callers use a unique order key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SUBRANGES = 64
QUANTILE_ACCURACY = 10_000
# Up to this many cut points become an inline CASE tree; more use a Bucketizer
# (a binary search in the JVM), which keeps generated code small.
INLINE_CUTS = 256


def _subrange(lead: Column, bounds: list) -> Column:
    """Number of ``bounds`` at or below ``lead``, as a balanced CASE tree."""
    if not bounds:
        return F.lit(0)

    def build(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(lead < F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds))


def with_subrange(df: DataFrame, lead: str, bounds: list, name: str) -> DataFrame:
    """Add ``name``: the number of ``bounds`` at or below the ``lead`` column."""
    if len(bounds) <= INLINE_CUTS:
        return df.withColumn(name, _subrange(F.col(lead), bounds))
    from pyspark.ml.feature import Bucketizer

    splits = [float("-inf"), *[float(b) for b in bounds], float("inf")]
    as_double = df.withColumn("_lead_double", F.col(lead).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_lead_double", outputCol="_bucket").transform(as_double)
    return bucketed.withColumn(name, F.col("_bucket").cast("int")).drop("_lead_double", "_bucket")


def subrange_bounds(df: DataFrame, lead: Column, subranges: int) -> list:
    """Approximate quantile cut points of ``lead`` (at most ``subranges - 1`` values)."""
    if subranges <= 1:
        return []
    probs = [i / subranges for i in range(1, subranges)]
    row = df.select(F.percentile_approx(lead, probs, QUANTILE_ACCURACY).alias("q")).first()
    values = row["q"] if row and row["q"] else []
    return sorted({v for v in values if v is not None})


def number_rows(
    df: DataFrame,
    order: list[Column],
    lead: Column,
    group: tuple[str, ...] = (),
    flags: dict[str, Column] | None = None,
    name: str = "position",
    subranges: int | None = None,
    group_size: str | None = None,
) -> DataFrame:
    """Add ``name`` (1-based position within ``group`` in ``order``) and, for
    each ``flags`` entry, a running count of rows where the flag holds, up to
    and including the row.

    ``lead`` must be numeric and non-decreasing along ``order`` within a
    group (normally the first order column, or its epoch micros).  With
    ``group_size``, that column receives the row count of the row's group.
    """
    flags = flags or {}
    n = subranges or max(DEFAULT_SUBRANGES, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    base = df.withColumn("_lead", lead)
    for flag, cond in flags.items():
        base = base.withColumn(f"_f_{flag}", F.when(cond, F.lit(1)).otherwise(F.lit(0)))
    bounds = subrange_bounds(base, F.col("_lead"), n)
    base = with_subrange(base, "_lead", bounds, "_sub")
    keys = [*group, "_sub"]

    w = Window.partitionBy(*keys).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.withColumn("_local", F.row_number().over(w))
    for flag in flags:
        local = local.withColumn(f"_local_{flag}", F.sum(f"_f_{flag}").over(running))

    totals = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_f_{flag}").alias(f"_n_{flag}") for flag in flags]
    )
    before = Window.partitionBy(*group).orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    prefix = totals.select(
        *keys,
        F.sum("_n").over(whole).alias("_group_size"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        *[F.coalesce(F.sum(f"_n_{flag}").over(before), F.lit(0)).alias(f"_before_{flag}") for flag in flags],
    )
    if not group:
        # At most ``n`` rows: one per sub-range.
        prefix = F.broadcast(prefix)
    out = local.join(prefix, keys, "inner")
    out = out.withColumn(name, (F.col("_before") + F.col("_local")).cast("bigint"))
    if group_size:
        out = out.withColumn(group_size, F.col("_group_size").cast("bigint"))
    for flag in flags:
        out = out.withColumn(flag, (F.col(f"_before_{flag}") + F.col(f"_local_{flag}")).cast("bigint"))
    drop = ["_lead", "_sub", "_local", "_before", "_group_size"] + [
        c for flag in flags for c in (f"_f_{flag}", f"_local_{flag}", f"_before_{flag}")
    ]
    return out.drop(*drop)


def previous_row(numbered: DataFrame, position: str, group: tuple[str, ...] = (), cols: tuple[str, ...] = ()) -> DataFrame:
    """Join each row to the row one position earlier in its group.

    Adds ``prev_<col>`` for each of ``cols`` (null on the first row).  An
    equi-join on ``(group, position)`` replaces ``lag()`` over one huge window.
    """
    prev = numbered.select(
        *group,
        (F.col(position) + F.lit(1)).alias(position),
        *[F.col(c).alias(f"prev_{c}") for c in cols],
    )
    return numbered.join(prev, [*group, position], "left")


def nearest_rank(df: DataFrame, value: str, group: tuple[str, ...], p: float, name: str) -> DataFrame:
    """Exact nearest-rank percentile per group: the value at 1-based position
    ``ceil(p * n)`` of the group's ascending values.  Returns ``group`` columns,
    ``n`` and ``name``.  Each group is split into balanced sub-ranges, so a
    group holding most rows still spreads over many tasks.
    """
    numbered = number_rows(df.select(*group, value), [F.col(value)], F.col(value), group=group,
                           name="_rank", group_size="n")
    # Decimal, not double: 0.95 * 100 must be exactly 95.
    target = F.ceil(F.lit(str(p)).cast("decimal(12,9)") * F.col("n"))
    return numbered.filter(F.col("_rank") == target).select(*group, "n", F.col(value).alias(name))
