"""Alignment of two tokenizers' tokens over the same texts.

Tokens are compared by the byte offsets where they end. The shorter list of ends is searched for in
the longer one by galloping: steps of doubling size from a likely place, then a binary search within
the last step. Ends found in both lists cut the texts into groups, and the differences between the
places found give, for every token, the range of the other side's tokens that its bytes overlap.

Texts are aligned a few megabytes at a time. Each such chunk counts its own id pairs; sums over all
chunks give how many documents of the corpus link a pair, and come back to the chunks that hold it.
"""

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tradelake.llm.tokens import text_encoder, vocabulary_path
from tradelake.session import new_run_folder

PIECES = "piece_bpe_32k.model"
#: Bytes of text that are aligned at a time; a longer text is aligned on its own.
CHUNK_BYTES = 4 << 20

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
CHUNK = f"chunk long, {DOCUMENT}, links binary, times binary, pairs binary, documents binary"


def gallop(wanted: np.ndarray, held: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each of the ascending ``wanted`` the place of the first of the ascending ``held`` that is not below it.

    Every search starts at a likely place (``start``) and doubles its steps, up or down, until
    it has passed the value; a binary search settles the rest. ``held`` must reach the largest wanted.
    """
    last = len(held) - 1
    up = held[start] < wanted
    low, high, step = np.where(up, start, -1), np.where(up, last, start), 1  # held[low] < wanted <= held[high]
    open_ = np.arange(len(wanted))
    while len(open_):
        at = np.where(up[open_], np.minimum(start[open_] + step, last), np.maximum(start[open_] - step, 0))
        below = held[at] < wanted[open_]
        rising = up[open_]
        low[open_[below]], high[open_[~below]] = at[below], at[~below]
        open_ = open_[np.where(rising, below, ~below & (at > 0))]
        step *= 2
    while len(open_ := np.flatnonzero(high - low > 1)):
        middle = (low[open_] + high[open_]) // 2
        below = held[middle] < wanted[open_]
        low[open_[below]], high[open_[~below]] = middle[below], middle[~below]
    return high


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places in both lists where tokens end together, and all pairs of places whose tokens share bytes.

    Both lists of ends ascend, start from the same byte and reach the same last one. ``counts`` has the tokens
    of each document on both sides; within one, a token's rank suggests where its end may be found.
    """
    if len(ends_a) > len(ends_b):
        common_b, common_a, other, own = overlaps(ends_b, ends_a, counts[:, ::-1])
        return common_a, common_b, own, other
    (first_a, first_b), (count_a, count_b) = (counts.cumsum(axis=0) - counts).T, counts.T
    step = count_b / np.maximum(count_a, 1)
    start = (np.arange(len(ends_a)) * np.repeat(step, count_a) + np.repeat(first_b - first_a * step, count_a)).astype(np.int64)
    found = gallop(ends_a, ends_b, np.clip(start, 0, len(ends_b) - 1))
    common = np.flatnonzero(ends_b[found] == ends_a)
    # The next token starts with the token found, or after it if both end together.
    first = np.concatenate([[0], (found + (ends_b[found] == ends_a))[:-1]])
    count = found - first + 1
    own = np.repeat(np.arange(len(ends_a)), count)
    other = np.arange(len(own)) - np.repeat(np.cumsum(count) - count - first, count)
    return common, found[common], own, other


class Aligner:
    """Both vocabularies, with the bytes of each of their tokens."""

    def __init__(self, byte_path: str, piece_path: str):
        self.encoder = text_encoder(byte_path)
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        self.bytes_a = self.encoder.token_bytes()
        names = [self.pieces.id_to_piece(n) for n in range(self.pieces.get_piece_size())]
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(n) else name.replace("▁", " ").encode() for n, name in enumerate(names)
        ]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in held], np.int64) for held in (self.bytes_a, self.bytes_b))
        self.ids = max(len(self.bytes_a), len(self.bytes_b))
        self.written = np.concatenate([written_ids(self.ids, mark) for mark in ",|;"])
        self.widths = np.char.str_len(np.arange(self.ids).astype("S")) + 1

    def tokens(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both sides for each text; none if a side does not give back the text's bytes after a space."""
        out, nothing = [], np.empty(0, np.uint32)
        ids, ends = self.encoder.encode_all([text and f" {text}" for text in texts], plain=True)
        sides = np.split(ids, ends[:-1]), self.pieces.encode([text or "" for text in texts], num_threads=1)
        for text, a, b in zip(texts, *sides, strict=True):
            whole = f" {text}".encode()
            # Byte-level tokens can leave out bytes that the vocabulary lacks, but never change any.
            same = text and self.sizes_a[a].sum() == len(whole) and b"".join(map(self.bytes_b.__getitem__, b)) == whole
            out.append((a, np.array(b, np.uint32)) if same else (nothing, nothing))
        return out

    def align(self, chunk: int, doc_ids: list[int | None], texts: list[str | None]) -> pa.RecordBatch:
        """Rows of a chunk: one for each document, and one for the id pairs that they link."""
        found = self.tokens(texts)
        a, b = (np.concatenate([pair[side] for pair in found]).astype(np.int64) for side in (0, 1))
        counts = np.array([[len(x), len(y)] for x, y in found], np.int64).reshape(-1, 2)
        none = np.empty(0, np.int64)
        common_a, common_b, own, other = overlaps(self.sizes_a[a].cumsum(), self.sizes_b[b].cumsum(), counts) if len(a) else (none,) * 4
        doc_of_a = np.repeat(np.arange(len(texts)), counts[:, 0])
        groups = np.bincount(doc_of_a[common_a], minlength=len(texts))
        hashes = self.group_hashes(a, b, common_a, common_b, counts)
        doc = doc_of_a[own]
        pairs, pair = np.unique(a[own] << 32 | b[other], return_inverse=True)
        linked, times = np.unique(doc * max(1, len(pairs)) + pair, return_counts=True)
        doc_of_link, pair = linked // max(1, len(pairs)), linked % max(1, len(pairs))
        edges = np.searchsorted(doc_of_link, np.arange(len(texts) + 1))
        sliced = lambda values: [values[i:j].astype("<u4").tobytes() for i, j in zip(edges, edges[1:])]
        n = len(texts)
        return pa.record_batch({
            "chunk": pa.array([chunk] * (n + 1), pa.int64()),
            "doc_id": pa.array([*doc_ids, None], pa.int64()),
            "n_a": pa.array([*counts[:, 0], None], pa.int64()), "n_b": pa.array([*counts[:, 1], None], pa.int64()),
            "n_groups": pa.array([*groups, None], pa.int64()),
            "n_links": pa.array([*np.bincount(doc, minlength=n), None], pa.int64()),
            "groups_sha256": pa.array([*hashes, None], pa.string()),
            "links": pa.array([*sliced(pair), None], pa.binary()), "times": pa.array([*sliced(times), None], pa.binary()),
            "pairs": pa.array([None] * n + [pairs.astype("<i8").tobytes()], pa.binary()),
            "documents": pa.array([None] * n + [np.bincount(pair, minlength=len(pairs)).astype("<u4").tobytes()], pa.binary()),
        })

    def group_hashes(self, a: np.ndarray, b: np.ndarray, common_a: np.ndarray, common_b: np.ndarray, counts: np.ndarray) -> list[str]:
        """SHA-256 of each document's groups, written as ``a1,a2|b1;a3|b2,b3``; empty for one without tokens."""
        # Tokens in the order of writing: those of a group's one side, then those of its other.
        group_a, group_b = (np.searchsorted(common, np.arange(len(ids))) for common, ids in ((common_a, a), (common_b, b)))
        before_a, before_b = np.concatenate([[0], common_a + 1]), np.concatenate([[0], common_b + 1])
        at_a, at_b = np.arange(len(a)) + before_b[group_a], np.arange(len(b)) + before_a[group_b + 1]
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[common_a], mark_b[common_b] = self.ids, 2 * self.ids
        written = np.empty(len(a) + len(b), np.uint64)
        written[at_a], written[at_b] = self.written[a + mark_a], self.written[b + mark_b]
        letters = written.view(np.uint8)
        text = letters[letters > 0].tobytes()
        edges = np.concatenate([[[0, 0]], counts.cumsum(axis=0)]).T
        ends = sum(np.concatenate([[0], self.widths[ids].cumsum()])[edge] for ids, edge in zip((a, b), edges, strict=True))
        return [hashlib.sha256(text[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]


def written_ids(count: int, mark: str) -> np.ndarray:
    """The decimal digits of 0 to ``count`` - 1, each followed by ``mark``, as the bytes of one 64-bit value padded by zeros."""
    if count > 10**7:
        raise ValueError("ids of more than seven digits are not supported")
    return np.char.add(np.arange(count).astype("S"), mark.encode()).astype("S8").view(np.uint64)


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One for each worker process."""
    return Aligner(byte_path, piece_path)


def align_tokenizers(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Align the tokens of two vocabularies over every text of ``docs`` (doc_id, text).

    Returns for every row: doc_id, the tokens of both sides (n_a, n_b), groups_sha256 and n_groups
    of the groups between common ends, n_links (pairs of tokens that share bytes), n_best (links
    whose id pair is linked in as many documents as any pair of its first id) and count_sum (the
    documents that link its id pair, summed over the links). A null or empty text, and one that a
    vocabulary cannot give back byte by byte, has no tokens. Repeated rows are documents of their own; other
    columns are ignored.
    """
    spark = docs.sparkSession
    byte_path = vocabulary_path(byte_path)
    piece_path = piece_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = aligner(byte_path, piece_path), TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= CHUNK_BYTES:
                    yield held.align(number, ids, texts)
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield held.align(number, ids, texts)

    path = new_run_folder(spark, "alignment")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, CHUNK).write.parquet(path)
    aligned = spark.read.schema(CHUNK).parquet(path)
    rows = aligned.where("pairs is null").select("chunk", *[part.split()[0] for part in DOCUMENT.split(", ")], "links", "times")
    of_chunk = pair_counts(aligned)

    def counted(rows: pa.Table, counts: pa.Table) -> pa.Table:
        total, best = (np.zeros(counts.num_rows, np.int64) for _ in range(2))
        place = counts["place"].to_numpy()
        total[place], best[place] = counts["total"].to_numpy(), counts["best"].to_numpy()
        sums = np.zeros((rows.num_rows, 2), np.int64)
        for n, (links, times) in enumerate(zip(rows["links"], rows["times"], strict=True)):
            at, repeated = np.frombuffer(links.as_py(), "<u4"), np.frombuffer(times.as_py(), "<u4").astype(np.int64)
            sums[n] = repeated @ best[at], repeated @ total[at]
        kept = rows.drop_columns(["chunk", "links", "times"])
        return kept.append_column("n_best", pa.array(sums[:, 0])).append_column("count_sum", pa.array(sums[:, 1]))

    found = rows.groupBy("chunk").cogroup(of_chunk.groupBy("chunk")).applyInArrow(counted, f"{DOCUMENT}, n_best long, count_sum long")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For every pair of each chunk: its place there, the documents of all chunks that link it (total), and
    whether no pair of the same first id has more (best, 1 or 0)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, pairs, documents in zip(batch["chunk"], batch["pairs"], batch["documents"], strict=True):
                pair = np.frombuffer(pairs.as_py(), "<i8")
                yield pa.record_batch({
                    "chunk": pa.array(np.full(len(pair), chunk.as_py())), "place": pa.array(np.arange(len(pair), dtype=np.int32)),
                    "pair": pa.array(pair), "documents": pa.array(np.frombuffer(documents.as_py(), "<u4").astype(np.int64)),
                })

    held = aligned.where("pairs is not null").select("chunk", "pairs", "documents").mapInArrow(
        unpack, "chunk long, place int, pair long, documents long"
    )
    totals = held.groupBy("pair").agg(F.sum("documents").alias("total"))
    # One row for each id of the first vocabulary.
    most = totals.groupBy(F.shiftright("pair", 32).cast("int").alias("first")).agg(F.max("total").alias("most"))
    totals = totals.join(F.broadcast(most), F.shiftright("pair", 32).cast("int") == F.col("first"))
    return held.join(totals, "pair").select("chunk", "place", "total", (F.col("total") == F.col("most")).cast("int").alias("best"))
