"""Token ids of whole texts by a byte-level BPE vocabulary file.

Byte-level BPE never merges across the pieces of its split pattern, so the ids of a text are
the ids of its pieces in order. Texts repeat pieces; many texts are cut and their pieces counted
together, and a worker process has the tokenizer's model encode each distinct piece once and keeps
its ids. That gives exactly the tokenizer's ids, several times faster than encoding every text
from scratch. The vocabulary's added tokens, such as an end-of-text mark, are cut out of a text
first and keep their own ids.
"""

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
#: Distinct pieces a worker keeps before it starts afresh (some 100 MB).
KEPT_PIECES = 500_000
#: Bytes of text that are encoded at a time, and at most one text more.
RUN_BYTES = 4 << 20

#: Kinds of characters in the split pattern; a mark is no text but an added token or the end of a text.
_MARK, _LETTER, _NUMBER, _OTHER, _SPACE, _BLANK = range(6)
#: What an apostrophe at the start of a piece takes with it: one letter, or two.
_SHORT = [ord(letter) for letter in "stmd"]
_LONG = [ord(one) << 8 | ord(two) for one, two in ("re", "ve", "ll")]
#: The vocabulary writes visible Latin-1 bytes as themselves, the others as code points from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_LETTERS = np.arange(256, dtype="<u2")
_LETTERS[_HIDDEN] = 256 + np.arange(len(_HIDDEN))


def vocabulary_path(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the standard file in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def text_runs(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in order, in runs that are worth encoding together and fit in memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    runs = np.cumsum(sizes, dtype=np.int64) // RUN_BYTES
    for start, stop in pairwise([0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(texts)]):
        if start < stop:
            yield texts.slice(start, stop - start).to_pylist()


def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    # Planes from 4 on have no letters, numbers or spaces; surrogates are no characters.
    points = "".join(map(chr, range(0x40000)))
    for kind, name in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(name, points):
            kinds[run.start() : run.end()] = kind
    kinds[ord(" ")] = _BLANK
    return kinds


def piece_starts(points: np.ndarray, kinds: np.ndarray, marks: np.ndarray) -> np.ndarray:
    r"""Where the pieces of the split pattern start in code points that end with a mark; each of ``marks`` starts one too.

    The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
    """
    runs = np.minimum(kinds, _SPACE)
    starts = np.ones(len(points), bool)
    np.not_equal(runs[1:], runs[:-1], out=starts[1:])
    starts[marks] = True
    # The last space before other text is a piece of its own, or belongs to that text if it is a blank.
    last = np.flatnonzero(starts[1:] & (runs[:-1] == _SPACE) & (runs[1:] != _MARK))
    starts[last] = True
    starts[last[kinds[last] == _BLANK] + 1] = False
    found = np.flatnonzero(starts)
    quotes = found[points[found] == ord("'")]
    quotes = quotes[kinds[quotes] != _MARK]
    quotes = quotes[kinds[quotes + 1] == _LETTER]
    short = np.isin(points[quotes + 1], _SHORT)
    long = (kinds[quotes + 2] == _LETTER) & np.isin(points[quotes + 1] << 8 | points[quotes + 2], _LONG)
    starts[quotes[short | long] + 1] = False
    starts[quotes[short] + 2] = True
    starts[quotes[long] + 3] = True
    return np.flatnonzero(starts)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; an added token in a text gets its own id."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self._model = tokenizer.model
        self._vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self._ids: dict[str, bytes] = {}
        self._kinds = character_kinds()
        added = tokenizer.get_added_tokens_decoder()
        if any(token.lstrip or token.rstrip or token.single_word or "\0" in token.content for token in added.values()):
            raise ValueError("added tokens that depend on the text around them or hold a zero character are not supported")
        self._added = {token.content: np.array([n], "<u4").tobytes() for n, token in added.items()}
        # Of tokens that start at one place, the longest counts.
        self._any_added = re.compile("|".join(map(re.escape, sorted(self._added, key=len, reverse=True))))

    def encode(self, text: str | None) -> bytes:
        """The ids of one text as bytes; a null or empty text has none."""
        return self.encode_all([text])[0].tobytes()

    def encode_all(self, texts: Iterable[str | None], end: int | None = None, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and where those of each text end.

        The id ``end``, if given, follows each text. In ``plain`` texts added tokens count as ordinary text.
        """
        texts = [text or "" for text in texts]
        joined = "".join([f"{text}\0" for text in texts])
        points, raw = np.frombuffer(joined.encode("utf-32-le"), "<u4"), joined.encode()
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64) + 1) - 1
        kinds = self._kinds[points]
        kinds[ends] = _MARK
        added = []
        if not plain and any(token in joined for token in self._added):
            added = list(self._any_added.finditer(joined))
            for token in added:
                kinds[token.start() : token.end()] = _MARK
        tokens = np.array([token.start() for token in added], np.int64)
        starts = piece_starts(points, kinds, np.append(ends, tokens))

        places = starts if len(raw) == len(points) else np.flatnonzero(np.frombuffer(raw, np.int8) >= -64)[starts]
        places = pa.py_buffer(np.append(places, len(raw)))
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, places, pa.py_buffer(raw)]).dictionary_encode()
        ids = self._piece_ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        codes, stops = np.array(pieces.indices), np.searchsorted(starts, ends)
        codes[stops] = len(ids)
        codes[np.searchsorted(starts, tokens)] = len(ids) + 1 + np.arange(len(tokens))
        ids += [b"" if end is None else end.to_bytes(4, "little"), *(self._added[token[0]] for token in added)]
        _, bounds, found = pa.array(ids, pa.large_binary()).take(pa.array(codes)).buffers()
        bounds = np.frombuffer(bounds, "<i8")[: len(codes) + 1] // 4
        return np.frombuffer(found or b"", "<u4")[: bounds[-1]], bounds[stops + 1]

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id of the vocabulary stands for."""
        held = {letter: byte for byte, letter in enumerate(_LETTERS.tolist())}
        names = sorted(((n, name) for name, n in self._vocabulary.items()))
        return [bytes(held.get(ord(letter), ord(letter) & 255) for letter in name) for _, name in names]

    def _piece_ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of distinct pieces; those not met before are encoded and kept."""
        ids = list(map(self._ids.get, pieces))
        new = [n for n, known in enumerate(ids) if known is None]
        if len(self._ids) + len(new) > KEPT_PIECES:
            self._ids.clear()
        if new:
            # Byte 255, which no UTF-8 text has, parts the pieces while their bytes turn into the vocabulary's letters.
            raw = "\udcff".join([pieces[n] for n in new]).encode(errors="surrogateescape")
            words = _LETTERS[np.frombuffer(raw, np.uint8)].tobytes().decode("utf-16-le").split("\xff")
            for n, word in zip(new, words, strict=True):
                tokens = [token.id for token in self._model.tokenize(word)]
                ids[n] = self._ids[pieces[n]] = struct.pack(f"<{len(tokens)}I", *tokens)
        return ids


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each worker process."""
    return TextEncoder(path)
