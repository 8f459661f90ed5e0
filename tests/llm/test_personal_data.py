"""Personal data against plain patterns. All addresses, numbers and tokens are made up for the tests."""

import hashlib
import random
import re

import numpy as np

from tests.llm.conftest import prose
from tradelake.llm.personal_data import KINDS, base_spans, find_personal_data, luhn, vote_chances


def plain_spans(text):
    """The strict patterns as they are stated."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"\D", "", m.group())
        total = sum(sum(map(int, str(int(x) * (1 + n % 2)))) for n, x in enumerate(reversed(digits)))
        if 12 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub(r"\D", "", m.group())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_strict_patterns_match_their_plain_form():
    chance = random.Random(5)
    parts = ["a", "b.c", "@", "@", ".", "-", " ", "é", "+", "(", ")", "1", "25", "300", "4111 1111 1111 1111", "10.0.0.1", "+49 30 1234-567", "\n", "%", "x@y.z"]
    for _ in range(3000):
        text = "".join(chance.choices(parts, k=chance.randint(1, 30)))
        assert base_spans(text) == plain_spans(text), text


def test_long_runs_take_no_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1 " * 100_000):
        base_spans(text)


def test_secrets_are_learned_from_votes(spark):
    chance, rows = random.Random(1), []
    for n in range(600):
        words = prose(n, 30).split()
        token = "".join(chance.choices("0123456789abcdef", k=36))
        if n % 3 == 0:
            words.insert(10, f'token = "{token}"')
        elif n % 3 == 1:
            words.insert(10, "mail me: jo.doe@mail.example.org")
        rows.append((n, " ".join(words)))
    for row in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        text, base = rows[row.doc_id][1], plain_spans(rows[row.doc_id][1])
        assert row.base_sha256 == hashlib.sha256(",".join(f"{KINDS[k]}:{i}:{j}" for i, k, j in base).encode()).hexdigest()
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(span[1] == k for span in base) for k in range(4))
        spans = row.spans.split(",") if row.spans else []
        assert {f"{KINDS[k]}:{i}:{j}" for i, k, j in base} <= set(spans)
        # A token may hold digits that pass as a card number.
        assert [span.split(":")[0] for span in spans if not span.startswith("card")] == [["secret"], ["email"], []][row.doc_id % 3], text


def test_reliabilities_are_estimated_from_votes_alone():
    chance = np.random.default_rng(3)
    personal = chance.random(40_000) < 0.3
    right = np.array([0.95, 0.85, 0.7])
    votes = np.where(chance.random((40_000, 3)) < right, personal[:, None], ~personal[:, None]) * 2
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    found, said = vote_chances(patterns, np.zeros(len(patterns), int), counts.astype(float), rounds=2000)
    assert np.abs(said[1, :, 2] - right).max() < 0.05
    assert abs((found * counts).sum() / counts.sum() - 0.3) < 0.05


def test_odd_documents(odd_docs, no_docs):
    found = find_personal_data(odd_docs)
    assert found.count() == odd_docs.count() and find_personal_data(no_docs).count() == 0
    assert found.where("doc_id = 0").first().base_sha256 == hashlib.sha256(b"").hexdigest()


def test_card_check_digit():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
