"""Connected components of a table of links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.plans.common import checkpointed

#: Links that a partition of a round holds at least, and partitions that a round has at least (if its shuffles have as many).
PART_LINKS = 250_000
PARTS = 8


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node of ``links`` (a, b) reaches: node, component.

    Every round ties the larger neighbours, then the smaller ones, of each node to its smallest
    neighbour, until each component is a star around its smallest node. The number of rounds
    grows with the logarithm of the longest path. Links to itself and null ends are ignored; a
    node without links has no row. Rounds over few links use few partitions, as their many small
    shuffle files would else take more room than the links.
    """
    links = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct()
    )
    now, before = (links.count(), None), None
    while now != before:
        before, parts = now, max(PARTS, now[0] // PART_LINKS)
        links = links.coalesce(parts)
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        links = _tied(both, F.col("near") > F.col("node")).coalesce(parts)
        links = checkpointed(_tied(links, F.lit(True)).coalesce(parts).distinct().coalesce(parts))
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())
    return links.select("node", F.col("near").alias("component"))


def _tied(links: DataFrame, moved: Column) -> DataFrame:
    """Tie the neighbours ``moved`` of each node, and the node, to the smallest of them all."""
    least = links.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    neighbours = links.where(moved).join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("near"))
    return neighbours.unionByName(least.select("node", F.col("least").alias("near"))).where("node <> near")
