"""Packing of documents into fixed-length training sequences by a grouping genetic algorithm.

Documents are encoded, ended with an end-of-text id, and cut only if longer than a sequence.
Pieces that fill a sequence stand alone. All others are dealt at random into shards of bounded
size, so no length, source or document gathers in one task. Several islands evolve packings of
each shard: a child takes whole well-filled sequences from one parent, drops those of the other
that share pieces with them, and best-fits the displaced pieces. Between epochs the best
packing of each island also moves to the next island; the best of all islands wins.
The emptiest sequences of all shards are then dissolved and packed once more together.
"""

import math
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelake.llm.tokens import text_encoder, text_runs, vocabulary_path
from tradelake.plans.common import checkpointed

SEQUENCE_LENGTH = 2048
#: Mean pieces in a shard. A shard wastes less than a sequence more than one packing of all would.
SHARD_PIECES = 6000
#: Share of each shard's sequences, the emptiest, whose pieces of all shards are then packed anew together.
LOOSE = 0.03
ISLANDS = 3
EPOCHS = 2
#: Children of an island in an epoch, and packings that it keeps.
CHILDREN = 8
POPULATION = 4

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, length: int = SEQUENCE_LENGTH, end_id: int = 0
) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of at most ``length`` tokens.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32 (of its ids as little-endian unsigned 32-bit integers), sequence_id and
    offset (its place in the sequence, without gaps). A null or empty text is its end id alone;
    repeated rows are packed each; other columns are ignored; no rows give no rows.
    """
    pieces = checkpointed(cut_pieces(docs, vocabulary_path(vocabulary), length, end_id))
    pieces = pieces.withColumn("uid", F.monotonically_increasing_id())
    first = checkpointed(pack_shards(pieces.where(F.col("length") < length), length))
    loose = F.col("place") >= (1 - LOOSE) * F.col("sequences") - 1
    second = pack_shards(first.where(loose).select(pieces.columns), length)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    alone = pieces.where(F.col("length") == length).select(*columns, F.col("uid").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return alone.unionByName(number_sequences(first.where(~loose), columns)).unionByName(number_sequences(second, columns))


def number_sequences(placed: DataFrame, columns: list[str]) -> DataFrame:
    """Name each sequence after its first piece and give every piece its offset."""
    together = Window.partitionBy("shard", "place")
    before = F.sum("length").over(together.orderBy("uid").rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(
        *columns, F.min("uid").over(together).alias("sequence_id"), F.coalesce(before, F.lit(0)).alias("offset")
    )


def pack_shards(pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` with shard, place (the sequence in the shard, fullest first) and the shard's number of sequences."""
    shards = max(1, math.ceil(pieces.count() / SHARD_PIECES))
    members = pieces.groupBy(F.pmod(F.xxhash64("uid"), F.lit(shards)).alias("shard")).agg(
        F.sort_array(F.collect_list(F.struct("length", *[c for c in pieces.columns if c != "length"])), False).alias("members")
    )
    best = evolve_islands(members.select("shard", F.col("members.length").alias("lengths")), length)
    return (
        members.join(best, "shard")
        .select("shard", F.array_max("places").alias("last"), F.inline(F.arrays_zip("members", "places")))
        .select("members.*", "shard", F.col("places").alias("place"), (F.col("last") + 1).alias("sequences"))
    )


def cut_pieces(docs: DataFrame, vocabulary: str, length: int, end_id: int) -> DataFrame:
    """The pieces of each document's ids: all of ``length`` tokens but the first, which may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        for batch in batches:
            rows, encoded = [], (encoder.encode_all(texts, end_id) for texts in text_runs(batch["text"]))
            documents = (own for ids, ends in encoded for own in np.split(ids, ends[:-1]))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), documents, strict=True):
                bounds = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop])))
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def evolve_islands(shards: DataFrame, length: int) -> DataFrame:
    """The best packing found for each row of shard, lengths: shard, places (a sequence number per length)."""
    state = shards.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.array().cast("array<array<int>>").alias("elites")
    )
    for epoch in range(EPOCHS):
        state = state.mapInPandas(
            _epoch(length, epoch), "shard long, lengths array<long>, island int, places array<int>, sequences int"
        )
        if epoch < EPOCHS - 1:
            state = (
                state.withColumn("island", F.explode(F.array("island", (F.col("island") + 1) % ISLANDS)))
                .groupBy("shard", "island")
                .agg(F.first("lengths").alias("lengths"), F.collect_list("places").alias("elites"))
                .select("shard", "lengths", "island", "elites")
            )
    return state.groupBy("shard").agg(F.min_by("places", F.struct("sequences", "island")).alias("places"))


def _epoch(length: int, epoch: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for row in frame.itertuples():
                chance = random.Random(f"{row.shard}/{row.island}/{epoch}")
                found.append(evolve(list(map(int, row.lengths)), length, list(row.elites), chance))
            frame["places"], frame["sequences"] = found, [max(places) + 1 for places in found]
            yield frame[["shard", "lengths", "island", "places", "sequences"]]

    return run


def evolve(lengths: list[int], capacity: int, elites: list, chance: random.Random) -> list[int]:
    """Evolve packings of ``lengths``, starting from ``elites``; the best one's sequence number per length, fullest first."""
    least = max(-(-sum(lengths) // capacity), sum(2 * x > capacity for x in lengths))
    packings = []
    for places in elites:
        packing: list[list[int]] = [[] for _ in range(max(places) + 1)]
        for item, place in enumerate(places):
            packing[place].append(item)
        packings.append(packing)
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    while len(packings) < POPULATION and not (packings and min(map(len, packings)) <= least):
        packings.append(best_fit([], order, lengths, capacity))
        blur = 1 + 0.1 * len(packings)
        order.sort(key=lambda i: -lengths[i] * chance.uniform(1, blur))
    packings.sort(key=lambda packing: _rank(packing, lengths))
    for _ in range(CHILDREN):
        if len(packings[0]) <= least:
            break
        giver, taker = chance.sample(packings, 2)
        packings.append(cross(giver, taker, lengths, capacity, chance))
        packings.sort(key=lambda packing: _rank(packing, lengths))
        packings.pop()
    places = [0] * len(lengths)
    for place, items in enumerate(sorted(packings[0], key=lambda items: -sum(lengths[i] for i in items))):
        for item in items:
            places[item] = place
    return places


def cross(giver: list, taker: list, lengths: list[int], capacity: int, chance: random.Random) -> list[list[int]]:
    """A child of two packings: the giver's well-filled sequences, the taker's that share nothing with them, the rest best-fitted."""
    full = sorted(giver, key=lambda items: -sum(lengths[i] for i in items))
    taken = [items for items in full[: max(1, len(full) // 2)] if chance.random() < 0.5] or full[:1]
    placed = {item for items in taken for item in items}
    kept = [items for items in taker if placed.isdisjoint(items)]
    # The emptiest of the kept sequences are dissolved too, so that their pieces can fill gaps.
    kept.sort(key=lambda items: -sum(lengths[i] for i in items))
    kept = kept[: len(kept) - len(kept) // 10]
    child = [list(items) for items in taken + kept]
    placed.update(item for items in kept for item in items)
    left = sorted((i for i in range(len(lengths)) if i not in placed), key=lambda i: -lengths[i])
    return best_fit(child, left, lengths, capacity)


def best_fit(packing: list[list[int]], items: list[int], lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each item, in the order given, where it leaves the least room; open a sequence if none has room."""
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a sequence has room for exactly r tokens
    for place, held in enumerate(packing):
        room = capacity - sum(lengths[i] for i in held)
        by_room.setdefault(room, []).append(place)
        rooms |= 1 << room
    for item in items:
        size = lengths[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            packing[place].append(item)
        else:
            room, place = capacity, len(packing)
            packing.append([item])
        room -= size
        by_room.setdefault(room, []).append(place)
        rooms |= 1 << room
    return packing


def _rank(packing: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    """Fewer sequences first; among equals, those whose free room lies in few sequences."""
    return len(packing), -sum(sum(lengths[i] for i in items) ** 2 for items in packing)
