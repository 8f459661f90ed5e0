"""Token-id files: documents in ascending order of doc_id, coded in 64-bit words by Simple-8b.

The high 4 bits of a word select how many ids of which width its other 60 bits hold. Ids wider
than 60 bits take two words with the escape selector, 32 bits in each. A document's words come
with the number of ids before each block of 128 words, so that a reader can start at any block.

The files are Parquet, which any store that Spark writes to can hold, with one row per document:
part (files in order), row (order in the part), doc_id, words, blocks.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelake.llm.tokens import text_encoder, text_runs, vocabulary_path
from tradelake.plans.common import checkpointed

#: Ids in a word by selector (0 is unused); each is 60 // count bits wide. 15 is the escape.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0])
ESCAPE = 15
BLOCK_WORDS = 128
#: Ids that are read at a time.
_CHUNK = 1 << 20


def pack_ids(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code the runs of ``ids`` that end at ``ends``; the words, and where each run's words end."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    high = ids >> np.uint64(32)
    width = np.frexp((ids & np.uint64(2**32 - 1)).astype(np.float64))[1].astype(np.uint8)
    if high.any():
        width = np.where(high > 0, 32 + np.frexp(high.astype(np.float64))[1], width).astype(np.uint8)
    left = np.minimum(np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n), 60).astype(np.uint8)
    step, widest = np.zeros(n, np.uint8), width.copy()
    for count in range(1, 61):
        if count > n:
            break
        widest = np.maximum(widest[: n - count + 1], width[count - 1 :])
        if count in COUNTS:
            fits = (widest <= 60 // count) & (left[: n - count + 1] >= count)
            if not fits.any():
                break
            step[: n - count + 1][fits] = count
    escaped = step == 0
    starts, at, steps = [], 0, np.maximum(step, 1).tobytes()
    while at < n:
        starts.append(at)
        at += steps[at]
    first = np.array(starts, np.int64)
    taken = step[first]
    size = 1 + escaped[first]
    place = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), np.uint64)
    for selector, count in enumerate(COUNTS.tolist()):
        if count:
            mine = np.flatnonzero(taken == count)
            shifts = np.arange(count, dtype=np.uint64) * np.uint64(60 // count)
            held = ids[first[mine][:, None] + np.arange(count)] << shifts
            words[place[mine]] = np.bitwise_or.reduce(held, axis=1) | np.uint64(selector << 60)
    wide = escaped[first].nonzero()[0]
    words[place[wide]] = ids[first[wide]] >> np.uint64(32) | np.uint64(ESCAPE << 60)
    words[place[wide] + 1] = ids[first[wide]] & np.uint64(2**32 - 1) | np.uint64(ESCAPE << 60)
    return words, np.append(place, len(words))[np.searchsorted(first, ends)]


def id_counts(words: np.ndarray) -> np.ndarray:
    """How many ids begin in each word."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    counts[np.flatnonzero(selectors == ESCAPE)[::2]] = 1
    return counts


def unpack_ids(words: np.ndarray) -> np.ndarray:
    """The ids of whole words, all words of a selector at once."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = id_counts(words)
    place = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for selector, count in enumerate(COUNTS.tolist()):
        mine = np.flatnonzero(selectors == selector)
        if count and len(mine):
            shifts = np.arange(count, dtype=np.uint64) * np.uint64(60 // count)
            ids[place[mine][:, None] + np.arange(count)] = words[mine][:, None] >> shifts & np.uint64(2 ** (60 // count) - 1)
    wide = np.flatnonzero(selectors == ESCAPE)
    low = np.uint64(2**32 - 1)
    ids[place[wide[::2]]] = (words[wide[::2]] & low) << np.uint64(32) | words[wide[1::2]] & low
    return ids


def unpack_range(words: bytes, blocks: list[int], start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a document, read from the blocks that hold them alone."""
    held = np.frombuffer(words, "<u8")
    if (held >> np.uint64(60) == ESCAPE).any():  # a pair of escape words may lie across two blocks
        return unpack_ids(held)[start:stop]
    low = max(0, int(np.searchsorted(blocks, start, "right")) - 1)
    high = int(np.searchsorted(blocks, stop, "left"))
    return unpack_ids(held[low * BLOCK_WORDS : high * BLOCK_WORDS])[start - blocks[low] : stop - blocks[low]]


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 2) -> None:
    """Write the ids of each text of ``docs`` (doc_id, text), with ``end_id`` after it, to new files at ``path``.

    A null or empty text is its end id alone. Rows that share a doc_id are written in the order
    of their texts; a null doc_id comes first. Other columns are ignored.
    """
    vocabulary = vocabulary_path(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, row = text_encoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            first = 0
            for texts in text_runs(batch["text"]):
                count = len(texts)
                words, stops = pack_ids(*encoder.encode_all(texts, end_id))
                before = np.cumsum(id_counts(words)) - id_counts(words)
                spans = list(zip([0, *stops[:-1].tolist()], stops.tolist(), strict=True))
                yield pa.record_batch({
                    "part": pa.array([part] * count, pa.int32()),
                    "row": pa.array(range(row, row + count), pa.int64()),
                    "doc_id": batch["doc_id"].slice(first, count),
                    "words": pa.array([words[a:b].astype("<u8").tobytes() for a, b in spans], pa.binary()),
                    "blocks": pa.array([before[a:b:BLOCK_WORDS] - before[a] for a, b in spans], pa.list_(pa.int64())),
                })
                first, row = first + count, row + count

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, "part int, row long, doc_id long, words binary, blocks array<long>").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files at ``path`` hold of each document: doc_id, start (ids of all before it), n_tokens, ids_crc32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at, coded = [], 0, batch["words"]
            while at < len(coded):
                held, size = [], 0
                while at < len(coded) and size < 2 * _CHUNK:
                    held.append(coded[at].as_buffer())
                    size += held[-1].size
                    at += 1
                words = np.frombuffer(b"".join(held), "<u8")
                ends = np.cumsum(id_counts(words))[np.cumsum([own.size // 8 for own in held]) - 1]
                ids += np.split(unpack_ids(words).astype("<u4"), ends[:-1])
            yield pa.record_batch({
                **{name: batch[name] for name in ("part", "row", "doc_id")},
                "n_tokens": pa.array(map(len, ids), pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(found) for found in ids], pa.int64()),
            })

    found = checkpointed(spark.read.parquet(path).select("part", "row", "doc_id", "words").mapInArrow(
        run, "part int, row long, doc_id long, n_tokens long, ids_crc32 long"
    ))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = found.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    parts = parts.select("part", F.coalesce(F.sum("ids").over(earlier.orderBy("part")), F.lit(0)).alias("base"))
    within = F.coalesce(F.sum("n_tokens").over(earlier.partitionBy("part").orderBy("row")), F.lit(0))
    return found.withColumn("within", within).join(parts, "part").select(
        "doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )
