"""How filters interact: what each removes in every order, and its fair share.

Every document is marked with the filters that it fails. Counts of these marks, 32 at most for each
part of the corpus, give what every coalition of filters removes together; differences between
coalitions are the counts of single steps. A filter's share is its Shapley value. It is the solution of
a least-squares problem over all coalitions, with the kernel's weights and with shares that must add up
to all that is removed, and is solved in fractions, so without rounding.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failures(text: Column) -> dict[str, Column]:
    """Conditions on the text alone under which a filter removes a document."""
    words = F.array_remove(F.split(text, SPACE), "")
    count = F.size(words)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": count < 100,  # short
        "B": 100 * F.size(F.array_distinct(words)) < 80 * count,  # repeats its words
        "C": 100 * capitals > 10 * F.length(text),  # shouts
        "D": text.rlike("[#$%&*|]"),  # markup or table remains
    }


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply five filters to ``docs`` (doc_id, text, lang) in all 120 orders.

    Filter E removes a document whose text equals that of one with a smaller doc_id, removed or not.
    ``labels`` (doc_id, quality, toxic) mark good and toxic documents; of several labels for a document, the
    highest count, and null is no mark. Returns for each part (lang, null as an empty string), filter_order
    and step: documents kept after the step, removed by it, redundant (fail its filter but had gone), unique_fails
    (fail no other filter), good_lost and toxic_lost of the removed, and shapley, the sum of what its filter
    removes over all orders. A null text is empty; repeated rows count each; a table without rows has no parts.
    """
    text = F.coalesce("text", F.lit(""))
    marks = F.lit(0)
    for place, failed in enumerate(failures(text).values()):
        marks += failed.cast("int") * (1 << place)
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), marks.alias("marks"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    # Texts held by one document only are first ones too; the join spreads the rows of a common text by doc_id.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(0))
    held = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marked = rows.join(first, ["doc_id", "digest"], "left").join(held, "doc_id", "left")
    repeated = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", F.lit(1))).otherwise(0)
    table = marked.groupBy("part", (F.col("marks") + repeated * 16).alias("marks")).agg(
        F.count("*").alias("documents"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)
    return table.groupBy("part").applyInArrow(audit_part, schema)


def audit_part(table: pa.Table) -> pa.Table:
    """All orders and steps for the counts (documents, good, toxic) of one part's marks."""
    counts = {name: dict(zip(table["marks"].to_pylist(), table[name].to_pylist(), strict=True)) for name in ("documents", "good", "toxic")}
    lost = {name: removals(held) for name, held in counts.items()}
    total, removed = sum(counts["documents"].values()), lost["documents"]
    shares = shapley_values(removed)
    rows = []
    for order in permutations(range(len(FILTERS))):
        gone = 0
        for step, own in enumerate(order, 1):
            now = gone | 1 << own
            here = {name: held[now] - held[gone] for name, held in lost.items()}
            rows.append({
                "filter_order": "".join(FILTERS[n] for n in order), "step": step, "kept": total - removed[now], "removed": here["documents"],
                "redundant": removed[1 << own] - here["documents"], "unique_fails": removed[-1] - removed[len(removed) - 1 - (1 << own)],
                "good_lost": here["good"], "toxic_lost": here["toxic"], "shapley": int(shares[own] * factorial(len(FILTERS))),
            })
            gone = now
    found = pa.Table.from_pylist(rows)
    found = found.set_column(1, "step", found["step"].cast(pa.int32()))
    return found.add_column(0, "part", pa.array(table["part"].to_pylist()[:1] * len(rows), pa.string()))


def removals(counts: dict[int, int]) -> list[int]:
    """What each coalition of filters removes, from counts of documents by the filters that they fail."""
    return [sum(n for marks, n in counts.items() if marks & coalition) for coalition in range(1 << len(FILTERS))]


def shapley_values(removed: list[int]) -> list[Fraction]:
    """Shares of all that is removed, by exact least squares over the coalitions.

    Minimises the squared differences between what a coalition removes and the sum of its members'
    shares, each with the weight of the Shapley kernel, where all shares add up to the whole.
    """
    size = len(removed).bit_length() - 1
    rows = [[Fraction(0)] * (size + 2) for _ in range(size + 1)]
    for coalition in range(1, len(removed) - 1):
        members = [n for n in range(size) if coalition >> n & 1]
        weight = Fraction(size - 1, comb(size, len(members)) * len(members) * (size - len(members)))
        for one in members:
            for other in members:
                rows[one][other] += weight
            rows[one][-1] += weight * removed[coalition]
    for n in range(size):  # the multiplier of the condition on the sum
        rows[n][size] = rows[size][n] = Fraction(1)
    rows[size][-1] = Fraction(removed[-1])
    return list(solved(rows))[:size]


def solved(rows: list[list[Fraction]]) -> Iterator[Fraction]:
    """Solution of linear equations, each a row of factors with the right side last."""
    for n in range(len(rows)):
        pivot = next(k for k in range(n, len(rows)) if rows[k][n])
        rows[n], rows[pivot] = rows[pivot], rows[n]
        rows[n] = [x / rows[n][n] for x in rows[n]]
        for k in range(len(rows)):
            if k != n and rows[k][n]:
                rows[k] = [x - rows[k][n] * y for x, y in zip(rows[k], rows[n], strict=True)]
    return (row[-1] for row in rows)
