"""Nearest vectors by inner product through an inverted multi-index.

Each half of a vector is quantised by its direction and length; a pair of such centroids is a cell.
A query visits cells in order of the summed distance of its halves to the pair, where a centroid is
the nearer, the larger an inner product its vectors allow. A heap yields the cells without looking at
all pairs, until they hold enough vectors. Exact inner products rank what the query has visited. Cells of any size are dealt into blocks, and so are the queries that visit them.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelake.plans.common import checkpointed

#: Vectors that the centroids are fitted to at most, chosen by a hash of their ids.
SAMPLE = 20_000
#: Directions of the centroids of a half, and lengths in each direction.
DIRECTIONS = 32
LENGTHS = 2
#: Standard deviations by which a vector's product may exceed that of its centroid.
REACH = 2.0
#: Share of all vectors that a query visits. Half finds 0.9 of the nearest even among vectors
#: without any structure; clustered vectors need far less.
VISITED = 0.5
#: Mean vectors, and mean queries, that meet in a task at a time.
BLOCK = 4000


def fit_centroids(halves: np.ndarray, count: int = DIRECTIONS, rounds: int = 15) -> np.ndarray:
    """Centroids of rows by Lloyd's rounds from spread-out first rows; ends when nothing moves."""
    count = min(count, len(np.unique(halves, axis=0)))
    chosen = [0]
    far = ((halves - halves[0]) ** 2).sum(axis=1)
    for _ in range(count - 1):
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((halves - halves[chosen[-1]]) ** 2).sum(axis=1))
    centroids = halves[chosen].copy()
    for _ in range(rounds):
        own = distances(halves, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, halves)
        size = np.bincount(own, minlength=count)
        moved = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centroids)
        if np.allclose(moved, centroids):
            break
        centroids = moved
    return centroids


def distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ centroids.T + (centroids**2).sum(axis=1)


class HalfQuantizer:
    """Centroids of one half of the vectors: ``LENGTHS`` ranges of length in each of some directions."""

    def __init__(self, halves: np.ndarray):
        lengths = np.linalg.norm(halves, axis=1)
        self.directions = fit_centroids(halves / np.maximum(lengths, 1e-300)[:, None])
        self.edges = np.quantile(lengths, np.arange(1, LENGTHS) / LENGTHS)
        own = self.assign(halves)
        count = np.maximum(1, np.bincount(own, minlength=len(self.directions) * LENGTHS))
        self.centroids = np.zeros((len(count), halves.shape[1]))
        np.add.at(self.centroids, own, halves)
        self.centroids /= count[:, None]
        off = ((halves - self.centroids[own]) ** 2).mean(axis=1)
        self.spread = np.sqrt(np.bincount(own, off, len(count)) / count)

    def assign(self, halves: np.ndarray) -> np.ndarray:
        lengths = np.linalg.norm(halves, axis=1)
        nearest = distances(halves / np.maximum(lengths, 1e-300)[:, None], self.directions).argmin(axis=1)
        return nearest * LENGTHS + np.searchsorted(self.edges, lengths)

    def farness(self, queries: np.ndarray) -> np.ndarray:
        """For every query and centroid: minus the largest product that its vectors are likely to reach."""
        return -(queries @ self.centroids.T + REACH * np.linalg.norm(queries, axis=1)[:, None] * self.spread)


def visited_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells in order of summed distance until they hold ``wanted`` vectors; ``sizes`` has vectors by cell."""
    rows, columns = left.argsort(kind="stable"), right.argsort(kind="stable")
    heap, seen, cells, held = [(left[rows[0]] + right[columns[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        if size := sizes[rows[i], columns[j]]:
            cells.append(int(rows[i]) * len(right) + int(columns[j]))
            held += size
        for at in ((i + 1, j), (i, j + 1)):
            if at[0] < len(rows) and at[1] < len(columns) and at not in seen:
                seen.add(at)
                heapq.heappush(heap, (left[rows[at[0]]] + right[columns[at[1]]], *at))
    return cells


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20, visited: float = VISITED) -> DataFrame:
    """For each of ``queries`` the ``count`` vectors of the largest inner product among those visited.

    Both tables have vec_id and embedding. Returns query_id, rank (from 1), vec_id, score; ties go
    to the smaller vec_id; a vector with the query's own id is no candidate. Null or zero vectors,
    and those that hold a null or non-finite component, take no part; vectors of another length
    than most are left out too; other columns are ignored.
    """
    base, asked = usable(vectors), usable(queries)
    sample = base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    schema = "query_id long, rank int, vec_id long, score double"
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], schema)
    length = int(sample["embedding"].map(len).mode()[0])
    rows = np.stack(sample["embedding"][sample["embedding"].map(len) == length]).astype(float)
    half = length // 2
    left, right = HalfQuantizer(rows[:, :half]), HalfQuantizer(rows[:, half:])
    columns = len(right.centroids)
    base, asked = (table.where(F.size("embedding") == length) for table in (base, asked))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                held = matrix(batch["embedding"])
                cell = left.assign(held[:, :half]) * columns + right.assign(held[:, half:])
                yield pa.record_batch({"vec_id": batch["vec_id"], "embedding": batch["embedding"], "cell": pa.array(cell, pa.int32())})

    indexed = checkpointed(base.mapInArrow(assign, "vec_id long, embedding array<double>, cell int"))
    sizes = np.zeros(len(left.centroids) * columns, np.int64)
    for cell, size in indexed.groupBy("cell").count().collect():  # one row per pair of centroids
        sizes[cell] = size
    # Neighbouring small cells share a block; a large cell has several.
    first = (np.cumsum(sizes) - sizes) // BLOCK
    parts = np.maximum(1, -(-sizes // BLOCK))
    first += np.cumsum(parts - 1) - (parts - 1)
    grid, wanted = sizes.reshape(-1, columns), max(count + 1, visited * sizes.sum())

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            held, found = matrix(batch["embedding"]), []
            near, far = left.farness(held[:, :half]), right.farness(held[:, half:])
            for at in range(len(held)):
                blocks: dict[int, list[int]] = {}
                for cell in visited_cells(near[at], far[at], grid, wanted):
                    for part in range(parts[cell]):
                        blocks.setdefault(int(first[cell]) + part, []).append(cell)
                found += [(at, block, cells) for block, cells in blocks.items()]
            at, blocks, cells = zip(*found, strict=True)
            yield pa.record_batch({
                "query_id": batch["vec_id"].take(pa.array(at)), "query": batch["embedding"].take(pa.array(at)),
                "block": pa.array(blocks, pa.int64()), "cells": pa.array(cells, pa.list_(pa.int32())),
            })

    def rank(key: tuple, asked: pa.Table, held: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if asked.num_rows and held.num_rows:
            ids, cells, base = held["vec_id"].to_numpy(), held["cell"].to_numpy(), matrix(held["embedding"].combine_chunks())
            asked_ids, wanted = asked["query_id"].to_numpy(), asked["cells"].to_pylist()
            asks = matrix(asked["query"].combine_chunks())
            for start in range(0, len(asks), 256):
                scores = asks[start : start + 256] @ base.T
                for row, own in enumerate(scores, start):
                    near = np.flatnonzero(np.isin(cells, wanted[row]) & (ids != asked_ids[row]))
                    if len(near) > count:
                        least = np.partition(own[near], -count)[-count]
                        near = near[own[near] >= least - 1e-9]
                    exact = np.einsum("ij,j->i", base[near], asks[row])
                    best = np.lexsort((ids[near], -exact))[:count]
                    out["query_id"] += [asked_ids[row]] * len(best)
                    out["vec_id"] += ids[near][best].tolist()
                    out["score"] += exact[best].tolist()
        return pa.table({name: pa.array(column, pa.float64() if name == "score" else pa.int64()) for name, column in out.items()})

    groups = max(1, asked.count() // BLOCK)
    start, spread = F.lit(first.tolist())[F.col("cell")], F.lit(parts.tolist())[F.col("cell")]
    dealt = indexed.withColumn("block", (start + F.pmod(F.xxhash64("vec_id"), spread)).cast("long"))
    dealt = dealt.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    visits = asked.mapInArrow(visit, "query_id long, query array<double>, block long, cells array<int>").withColumn(
        "share", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int")
    )
    best = visits.groupBy("block", "share").cogroup(dealt.groupBy("block", "share")).applyInArrow(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that aren't null or zero and hold finite numbers only, in double precision."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
