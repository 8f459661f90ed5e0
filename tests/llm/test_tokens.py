"""Token ids, packing and token files against the tokenizer's own ids."""

import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tradelake.llm.packing import SEQUENCE_LENGTH, best_fit, cross, evolve, pack_documents
from tradelake.llm.token_files import BLOCK_WORDS, id_counts, pack_ids, read_token_files, unpack_ids, unpack_range, write_token_files
from tradelake.llm.tokens import RUN_BYTES, TextEncoder, text_runs


def own_ids(vocabulary, text):
    return Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoder_gives_the_tokenizers_ids(vocabulary, odd_rows):
    texts = [row[1] for row in odd_rows] + [
        "a\x1cb \x85 c", "it's  ½ ² Ⅷ x  y z", "<|endoftext|> hi\n\n  there '", "'S don't''ll ٣٤ हिन्दी a​b", " \n", "<|endoftext|>", "é  <|endoftext|><|endoftext|>  b <|endoftext", "\r\n\ta  b", "  ", "a ",
    ]
    encoder = TextEncoder(vocabulary)
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == own_ids(vocabulary, text)


def test_texts_encoded_together_keep_their_own_ids(vocabulary):
    chance = random.Random(3)
    parts = ["'", "'s", "'re", "'l", "l", "S", " ", "  ", "\n", "\u00a0", "\u3000", "\0", "é", "語", "😀", "7", "½", "!", "<|endoftext|>", "word"]  # made up
    texts = [None, "", *("".join(chance.choices(parts, k=chance.randint(1, 12))) for _ in range(3000)), "'", "it'", "s"]
    encoder = TextEncoder(vocabulary)
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = [tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for text in texts]
    ids, ends = encoder.encode_all(texts, 2)
    assert [own.tolist() for own in np.split(ids, ends[:-1])] == expected and ends[-1] == len(ids)
    tokenizer.encode_special_tokens = True
    ids, ends = encoder.encode_all(texts, plain=True)
    assert [own.tolist() for own in np.split(ids, ends[:-1])] == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_text_runs_hold_every_text_in_order():
    texts = ["a" * RUN_BYTES, None, "", "b", "é" * RUN_BYTES, "c", None]
    runs = list(text_runs(pa.array(texts)))
    assert len(runs) > 1 and sum(runs, []) == texts
    assert list(text_runs(pa.array([], pa.string()))) == []


def test_packing_places_every_token_once(spark, odd_docs, odd_rows, vocabulary):
    found = pack_documents(odd_docs, vocabulary).toPandas()
    expected = []
    for row in odd_rows:
        ids = own_ids(vocabulary, row[1]) + [0]
        first = (len(ids) - 1) % SEQUENCE_LENGTH + 1
        cuts = [0, *range(first, len(ids) + 1, SEQUENCE_LENGTH)]
        expected += [(row[0], n, a, b - a, crc(ids[a:b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted(found.iloc[:, :5].itertuples(index=False, name=None)) == sorted(expected)
    for _, held in found.sort_values("offset").groupby("sequence_id"):
        assert held["offset"].tolist() == [0, *held["length"].cumsum()[:-1]]
        assert held["length"].sum() <= SEQUENCE_LENGTH


def test_evolved_packings_are_whole_and_no_worse_than_best_fit():
    chance = random.Random(4)
    for _ in range(20):
        lengths = [chance.randint(1, 100) for _ in range(200)]
        start = best_fit([], sorted(range(200), key=lambda i: -lengths[i]), lengths, 100)
        other = best_fit([], list(range(200)), lengths, 100)
        child = cross(start, other, lengths, 100, chance)
        assert sorted(i for items in child for i in items) == list(range(200))
        places = evolve(lengths, 100, [], chance)
        filled = np.bincount(places, lengths)
        assert filled.max() <= 100 and filled.min() > 0 and len(filled) <= len(start)


def test_ids_survive_coding_at_any_width():
    chance = random.Random(1)
    for _ in range(100):
        widths = [1, 2, 5, 9, 16, 16, 33, 60, 61, 64]
        runs = [[chance.getrandbits(chance.choice(widths)) * chance.choice([0, 1, 1]) for _ in range(chance.choice([1, 3, 70, 900]))] for _ in range(3)]
        words, ends = pack_ids(np.array(sum(runs, []), np.uint64), np.cumsum([len(run) for run in runs]))
        start = 0
        for run, end in zip(runs, ends):
            own = words[start:end]
            assert unpack_ids(own).tolist() == run
            blocks = (np.cumsum(id_counts(own)) - id_counts(own))[::BLOCK_WORDS].tolist()
            low = chance.randint(0, len(run))
            high = chance.randint(low, len(run))
            assert unpack_range(own.tobytes(), blocks, low, high).tolist() == run[low:high]
            start = end


def test_token_files_hold_all_ids_in_order(spark, odd_docs, odd_rows, no_docs, vocabulary, tmp_path):
    write_token_files(odd_docs, str(tmp_path / "ids"), vocabulary)
    found = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda row: row.start)
    at = 0
    for row, (doc_id, text) in zip(found, sorted(((r[0], r[1]) for r in odd_rows), key=lambda r: (r[0], r[1] or "")), strict=True):
        ids = own_ids(vocabulary, text) + [2]
        assert tuple(row) == (doc_id, at, len(ids), crc(ids))
        at += len(ids)
    write_token_files(no_docs, str(tmp_path / "none"), vocabulary)
    assert read_token_files(spark, str(tmp_path / "none")).count() == pack_documents(no_docs, vocabulary).count() == 0
