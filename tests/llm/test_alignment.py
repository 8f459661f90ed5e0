"""Alignment of two tokenizers against a plain version over all pairs of tokens."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.conftest import prose
from tradelake.llm.alignment import align_tokenizers, gallop


def plain(rows):
    """The same results by comparing every two tokens of a text."""
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(x for x in range(256) if x not in visible)}
    out, counts = [], Counter()
    for doc_id, text in rows:
        tokens = []
        if text:
            a = [(n, bytes(letters[c] for c in one.id_to_token(n))) for n in one.encode(f" {text}", add_special_tokens=False).ids]
            b = [(n, bytes([int(p[3:5], 16)]) if two.is_byte(n) else p.replace("▁", " ").encode()) for n in two.encode(text) for p in [two.id_to_piece(n)]]
            if b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode():
                tokens = [a, b]
        spans = []
        for side in tokens or [[], []]:
            at, own = 0, []
            for n, held in side:
                own.append((n, at, at + len(held)))
                at += len(held)
            spans.append(own)
        links = [(x, y) for x, i, j in spans[0] for y, k, m in spans[1] if i < m and k < j]
        counts.update(set(links))
        ends = sorted({x[2] for x in spans[0]} & {x[2] for x in spans[1]})
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(n) for n, _, j in side if start < j <= end) for side in spans))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out.append((doc_id, len(spans[0]), len(spans[1]), len(groups), links, digest))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    return sorted(
        (doc_id, a, b, groups, len(links), sum(counts[link] == best[link[0]] for link in links), sum(counts[link] for link in links), digest)
        for doc_id, a, b, groups, links, digest in out
    )


def test_alignment_matches_all_pairs_of_tokens(spark):
    chance = random.Random(4)
    texts = ["", None, " ", "a", "  two  spaces ", "tab\tline\r\nend\n", "<|endoftext|> is text, <s> too", "naïve 日本語 \U0001f600\U0001f601", "ﬁne ▁  x", "12345 67.89", "é", "x" * 300]
    texts += [" ".join(chance.choices(["the", "market", "of", "über", "opened;", "don't", "42,000", "tokenizers"], k=chance.randint(1, 40))) for _ in range(30)]
    rows = list(enumerate(texts)) + [(3, "a"), (3, "a"), (100, prose(1, 400))]
    found = align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_odd_documents_are_aligned(odd_docs, no_docs):
    assert align_tokenizers(odd_docs).count() == odd_docs.count()
    assert align_tokenizers(no_docs).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_galloping_finds_the_first_not_below(seed):
    chance = np.random.default_rng(seed)
    held = np.cumsum(chance.integers(1, 9 ** (seed + 1), 400))
    wanted = np.unique(np.append(chance.integers(0, held[-1], chance.integers(0, 300)), held[-1]))
    start = chance.integers(0, len(held), len(wanted))
    assert gallop(wanted, held, start).tolist() == np.searchsorted(held, wanted).tolist()
