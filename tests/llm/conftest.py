"""Small made-up documents that every operator must cope with."""

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, length int, node string, copies int, dropped int, block int"


def prose(seed: int, words: int) -> str:
    """Invented words, so that texts of different seeds share nothing."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("aeioulmnrst", k=chance.randint(3, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty and very long texts, repeated rows, a repeated id, and columns named like helpers."""
    texts = [None, "", " \n\t", "x", prose(1, 12), prose(2, 30_000), "Ünï cødé 😀 " * 3, "a" * 50_000, "1\n2\r\n3", prose(1, 12)]
    rows = [(n, text, ["en", None][n % 2], ["src", None, "b"][n % 3], None, 1, "n", 2, 3, 4) for n, text in enumerate(texts)]
    return [*rows, rows[4], rows[4], (5, "another text of a repeated id", None, None, 1, 1, "n", 2, 3, 4)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
