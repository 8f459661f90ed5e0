"""Removal of lines whose template recurs across documents.

A fixed-depth tree sorts lines by their number of words, then by their leading words; the rest is
cut into parts. Words with digits are variable fields. A template leaves out at most one more part
of the line, so lines that differ only in, say, a name near the end share one. Every level is a
hash, so templates are counted by Spark without a tree in memory. A template that stands in
enough documents stays in the first of them and goes from the others. A near copy of a document
loses only what that document loses too, so that both can still be recognised as copies.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tradelake.llm.words import mixed, span_hashes, word_spans
from tradelake.plans.common import checkpointed

#: Documents in which a template recurs.
RECURRING = 3
#: Words of the shortest line that recurs as a whole from two documents on.
LONG = 50
LEADING = 3
PARTS = 3
#: Words of the shortest line that can go, and of the shortest that may differ in a part.
SHORTEST = 3
SHORTEST_OPEN = 12
#: Similarity of a near copy to its original, in runs of so many words.
COPIED = 0.8
SHINGLE_WORDS = 5
#: Texts whose templates are found at once.
GROUP = 64

_DIGIT = np.array([chr(byte).isdigit() and byte < 128 for byte in range(256)])


def line_templates(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words in each line of a text, those with digits, and its templates' hashes: one row per line, 0 where there is none.

    Bit 1 of a hash is set if the template recurs from two documents on.
    """
    data = (text or "").encode()
    ends = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) == 10), len(data))
    starts, stops = word_spans(data)
    hashes = span_hashes(data, starts, stops)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[np.frombuffer(data, np.uint8)])])
    varied = digits[stops] > digits[starts]
    hashes[varied] = 0
    varied = np.concatenate([[0], np.cumsum(varied)])
    last = np.searchsorted(starts, ends)
    first = np.concatenate([[0], last[:-1]])
    count = last - first
    place = np.arange(len(starts)) - np.repeat(first, count)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes + mixed(place.astype(np.uint64) + np.uint64(1))), dtype=np.uint64)])
    whole = total[last] - total[first] + count.astype(np.uint64)
    found = np.zeros((len(ends), 1 + PARTS), np.uint64)
    found[:, 0] = np.where(count >= SHORTEST, mixed(whole) & ~np.uint64(2) | np.uint64(1), np.uint64(0))
    found[count >= LONG, 0] |= np.uint64(2)
    rest = np.maximum(count - LEADING, 0)
    for part in range(PARTS):
        low, high = (first + np.minimum(LEADING, count) + rest * k // PARTS for k in (part, part + 1))
        open_ = mixed(whole - (total[high] - total[low]) + np.uint64(part + 1)) & ~np.uint64(2) | np.uint64(1)
        found[:, part + 1] = np.where(count >= SHORTEST_OPEN, open_, np.uint64(0))
    return count, varied[last] - varied[first], found.view(np.int64)


def text_template(text: str | None) -> int:
    """A hash of the whole text, which recurs from two documents on; no line has it."""
    return int.from_bytes(blake2b((text or "").encode(), digest_size=8).digest(), "little", signed=True) & ~1 | 2


def group_templates(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different templates of each of many texts, the places of their texts, and the number of words of every text.

    Templates belong to lines, so those of all texts are found at once.
    """
    texts = [text or "" for text in texts]
    lines = np.array([text.count("\n") + 1 for text in texts])
    count, _, kinds = line_templates("\n".join(texts))
    words = np.add.reduceat(count, np.cumsum(lines) - lines)
    whole = [text_template(text) if some else 0 for text, some in zip(texts, words, strict=True)]
    found, place = np.append(kinds, np.array(whole, np.int64)), np.append(np.repeat(np.arange(len(texts)), lines * kinds.shape[1]), np.arange(len(texts)))
    order = np.lexsort((found, place))
    found, place = found[order], place[order]
    new = (found != 0) & np.append(True, (found[1:] != found[:-1]) | (place[1:] != place[:-1]))
    return found[new], place[new], words


def recurring_lines(text: str, gone: dict[int, tuple[int, int]]) -> np.ndarray:
    """Whether each line of a text goes. ``gone``: the first document of each recurring template, and its words."""
    words, varied, kinds = line_templates(text)
    known = np.array(sorted(gone), np.int64)
    place = np.minimum(np.searchsorted(known, kinds), len(known) - 1)
    held = known[place] == kinds
    goes = held.any(axis=1)
    firsts = np.array([gone[template][0] for template in known.tolist()], np.int64)[place]
    whole = held[:, 0]
    if not whole.any():
        return goes
    owners, at = np.unique(firsts[whole, 0], return_inverse=True)
    owner = owners[np.bincount(at, words[whole]).argmax()]
    from_owner = whole & (firsts[:, 0] == owner)
    copied = gone.get(text_template(text), (None, 0))[0] == owner
    if not copied:
        # Runs of words that are surely shared: none across the edge of a stretch of lines, none with a varied word.
        stretches = np.count_nonzero(from_owner & ~np.concatenate([[False], from_owner[:-1]]))
        lost = SHINGLE_WORDS * varied[from_owner].sum() + (SHINGLE_WORDS - 1) * stretches
        shared = words[from_owner].sum() - lost
        owner_words = gone[int(kinds[from_owner, 0][0])][1]
        copied = shared >= COPIED * (words.sum() + owner_words - 2 * (SHINGLE_WORDS - 1) - shared)
    return goes & (held & (firsts != owner)).any(axis=1) if copied else goes


def drop_recurring_lines(docs: DataFrame, recurring: int = RECURRING) -> DataFrame:
    """``docs`` (doc_id, text) without lines whose template stands in ``recurring`` documents or more.

    Lines of ``LONG`` words or more, but for words with digits the same, go from two documents on. The document with the smallest doc_id keeps them. The last column, dropped_lines, has the
    numbers (from 0) of the lines that went; all others stay as they are. Texts without words,
    null texts and rows without doc_id are left alone; rows that share a doc_id are one document.
    """

    def templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, places, words = [], [], []
            for start in range(0, batch.num_rows, GROUP):
                found, place, count = group_templates(batch["text"].slice(start, GROUP).to_pylist())
                own.append(found)
                places.append(place + start)
                words.append(count)
            at = np.concatenate([np.empty(0, np.int64), *places])
            words = np.concatenate([np.empty(0, np.int64), *words])
            rows = pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(at)), "template": pa.array(np.concatenate([np.empty(0, np.int64), *own])), "words": pa.array(words[at])})
            yield rows

    ids = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    found = checkpointed(ids.mapInArrow(templates, "doc_id long, template long, words long"))
    # Of rows that share a doc_id, the longest text counts.
    first = F.min(F.struct("doc_id", (-F.col("words")).alias("less"))).alias("first")
    enough = F.when(F.col("template").bitwiseAND(F.lit(2)) != 0, min(2, recurring)).otherwise(recurring)
    again = found.groupBy("template").agg(F.count("*").alias("docs"), first).where(F.col("docs") >= enough)
    gone = (
        found.join(again, "template").where("doc_id <> first.doc_id").groupBy("doc_id")
        .agg(F.collect_set(F.struct("template", F.col("first.doc_id").alias("first"), (-F.col("first.less")).alias("words"))).alias("gone"))
    )

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, dropped = [], []
            for text, own in zip(batch["text"], batch["gone"], strict=True):
                lines, text = np.empty(0, np.int64), text.as_py()
                if own.is_valid and text:
                    columns = (own.values.field(n).to_pylist() for n in range(3))
                    goes = recurring_lines(text, {template: (first, words) for template, first, words in zip(*columns, strict=True)})
                    lines = np.flatnonzero(goes)
                    text = "\n".join(line for line, out in zip(text.split("\n"), goes, strict=True) if not out)
                texts.append(text)
                dropped.append(lines)
            columns = [texts if name == "text" else batch[name] for name in batch.schema.names[:-1]]
            columns = [pa.array(x, pa.string()) if x is texts else x for x in columns]
            yield pa.record_batch([*columns, pa.array(dropped, pa.list_(pa.int32()))], [*batch.schema.names[:-1], "dropped"])

    # Columns travel by place, so that none clashes with the helpers.
    names = ["text" if name == "text" else f"column{n}" for n, name in enumerate(docs.columns)]
    key = names[docs.columns.index("doc_id")]
    rows = docs.toDF(*names)
    joined = rows.join(gone, F.col(key).cast("long") == F.col("doc_id"), "left").select(*names, "gone")
    schema = StructType([*rows.schema.fields, StructField("dropped", ArrayType(IntegerType()))])
    return joined.mapInArrow(drop, schema).toDF(*docs.columns, "dropped_lines")
