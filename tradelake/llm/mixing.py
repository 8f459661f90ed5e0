"""Mixing of sources to target weights by Poisson replication.

A source's documents are repeated at the mean rate that brings its share of the text to its
target. Each document draws its own number of copies from a Poisson distribution, by inverting
the distribution at a hash of its id: runs repeat exactly, and no task needs to know of others.
"""

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

#: Sources that may be broadcast (some MB); more are joined by a shuffle.
BROADCAST_SOURCES = 20_000
#: Without targets, a source's weight is its share of the text to this power: small sources gain.
FLATTENING = 0.7


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 17, growth: float = 1.0) -> DataFrame:
    """Repeat documents (doc_id, text, source) so that sources hold ``weights`` of the text, in random order.

    ``weights`` need not add up to 1; sources that it lacks are left out. The result has the columns of
    ``docs`` and about ``growth`` times its text; a document stands there as often as drawn, perhaps never.
    Null sources are a source (key None); null texts count as empty; repeated rows draw alike.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    size = F.coalesce(F.octet_length("doc.text"), F.lit(0)) + 1
    sources = rows.groupBy(F.col("doc.source").cast("string").alias("source")).agg(F.sum(size).alias("bytes")).persist()
    count, total = sources.agg(F.count("*"), F.sum("bytes")).first()
    weight = F.pow(F.col("bytes") / F.lit(total or 1), F.lit(FLATTENING))
    if weights is not None:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), float(value)).otherwise(weight)
    sources = sources.withColumn("weight", weight)
    scale = growth * (total or 0) / (sources.agg(F.sum("weight")).first()[0] or 1.0)
    rates = sources.select("source", poisson_steps(F.lit(scale) * F.col("weight") / F.col("bytes")).alias("steps"))
    rates = F.broadcast(rates) if count <= BROADCAST_SOURCES else rates
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc.doc_id"), 11) / F.lit(float(2**53))
    copies = F.size(F.filter("steps", lambda step: step <= draw))
    drawn = rows.join(rates, F.col("doc.source").cast("string").eqNullSafe(F.col("source"))).select("doc", copies.alias("copies"))
    placed = drawn.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    placed = placed.withColumn("place", F.xxhash64(F.lit(seed + 1), "doc.doc_id", "copy"))
    return placed.repartition("place").sortWithinPartitions("place").select("doc.*")


@F.pandas_udf(ArrayType(DoubleType()))
def poisson_steps(rate: pd.Series) -> pd.Series:
    """Chance of at most 0, 1, 2, ... events at each mean rate, until it is 1 in double precision."""

    def steps(mean: float) -> list[float]:
        if mean <= 0:
            return []
        found, total, count, most = [], 0.0, 0, mean + 12 * math.sqrt(mean) + 30
        while count < most:
            total += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
            found.append(min(total, 1.0))
            count += 1
        return found

    return rate.map(steps)
