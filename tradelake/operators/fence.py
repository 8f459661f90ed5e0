"""A boundary the optimizer does not push filters through.

Catalyst pushes a filter below projections by inlining the projected
expressions into the filter condition.  For a column computed by parsing JSON,
that re-parses the document inside the filter, once per reference, since
filter conditions get no common-subexpression elimination.  Passing the rows
through a one-element ``inline`` generator stops the pushdown: a filter on a
generated column stays above the generator, and the parse runs once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``df`` unchanged, behind a boundary for filter pushdown.

    Columns in ``keep`` pass beside the generator (filters on them may still
    move down); all other columns come out of it.
    """
    keep = keep or []
    fenced = [c for c in df.columns if c not in keep]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in fenced]))))
