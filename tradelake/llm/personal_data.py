"""Personal data in texts, found by labelers that vote and a classifier trained on their votes.

Strict patterns find e-mail addresses, network addresses, card and phone numbers; these always count.
Looser patterns propose more spans. A format check, a gazetteer and the words before a span each vote for or
against it, or abstain. No span is labelled by hand: expectation-maximisation estimates from the counts of
all vote patterns in the corpus how reliable each labeler is, and so how likely each span is personal. A
logistic classifier over the spans' own features and votes, trained on these chances, decides on the proposed spans.
"""

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.plans.common import checkpointed

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
#: Chance from which a proposed span counts.
CHANCE = 0.5

# After a match, none of these can start inside a run of digits, so looking behind changes no match but saves steps.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Looser patterns for proposed spans.
PROPOSED = {
    "email": re.compile(r"\b[A-Za-z0-9._-]{1,64} ?[(\[]?(?:at|AT)[)\]]? ?[A-Za-z0-9-]{1,63} ?[(\[]?(?:dot|DOT)[)\]]? ?[A-Za-z]{2,12}\b"),
    "ip": re.compile(r"\b(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}\b"),
    "card": re.compile(r"(?<![0-9A-Za-z.-])[0-9](?:[ -]?[0-9]){11,18}(?![0-9A-Za-z-])"),
    "phone": re.compile(r"(?<![0-9A-Za-z+.-])\(?[0-9]{2,5}\)?(?:[ .-]{1,2}[0-9]{2,5}){2,4}(?![0-9A-Za-z-])"),
    "secret": re.compile(r"(?<![0-9A-Za-z_-])(?=[A-Za-z_-]{0,80}[0-9])(?=[0-9_-]{0,80}[A-Za-z])[A-Za-z0-9_-]{20,200}(?![0-9A-Za-z_-])"),
}
#: Full format of a proposed span: one that has it is rarely anything else.
FORMATS = {
    "email": re.compile(r".*[(\[].*"), "ip": re.compile(r".*[A-Fa-f].*"), "card": re.compile(r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{15,16}"),
    "phone": re.compile(r"\([0-9]{2,5}\).*|0[0-9].*"), "secret": re.compile(r"[0-9a-f]{32,}|[0-9A-F]{32,}|(?=.*[a-z])(?=.*[A-Z]).*"),
}
#: Beginnings (for e-mail endings) that spans of a kind are known to have.
GAZETTEER = {
    "email": ("com", "org", "net", "edu", "de", "fr", "es", "uk"), "ip": ("2001", "2a", "2600", "fe80", "fd"),
    "card": ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65"), "phone": ("0", "(0", "(1", "1"),
    "secret": ("AKIA", "ghp_", "xox", "sk_", "sk-", "pk_", "eyJ"),
}
#: Words before a span that speak for its kind.
CONTEXT = {
    "email": ("mail", "contact", "write", "reach"), "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "visa", "credit", "pay", "account"), "phone": ("phone", "call", "tel", "fax", "mobile", "ring"),
    "secret": ("token", "key", "secret", "password", "passwd", "auth", "credential"),
}
_BEFORE = 30
VOTES = ("format", "gazetteer", "context")


def luhn(digits: str) -> bool:
    """Whether the last digit fits the others as on payment cards."""
    held = [int(x) for x in reversed(digits)]
    return (sum(held[::2]) + sum(sum(divmod(2 * x, 10)) for x in held[1::2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in KINDS) and end of every span that a strict pattern finds, in this order."""
    found, past = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > past and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            past = match.end()
            found.append((start, 0, past))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in match.group().split(".")):
            found.append((match.start(), 1, match.end()))
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match.group())
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def proposed_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Start, kind and end of looser matches; one that another span covers, even in part, must be longer and hold all of it."""
    taken, found = [(start, end) for start, _, end in base], []
    for kind, name in enumerate(KINDS):
        for match in PROPOSED[name].finditer(text):
            own = match.span()
            if all(own[1] <= start or end <= own[0] or (own[0] <= start and end <= own[1] and own != (start, end)) for start, end in near(taken, *own)):
                found.append((own[0], kind, own[1]))
        taken = sorted({*taken, *((start, end) for start, _, end in found)})
    return sorted(found)


def near(spans: list[tuple[int, int]], start: int, end: int) -> list[tuple[int, int]]:
    """Those of the sorted ``spans`` that may overlap a range: a few before it, and those that start in it."""
    return spans[max(0, bisect_left(spans, (start, start)) - len(KINDS)) : bisect_left(spans, (end, end))]


def signature(text: str, start: int, kind: int, end: int) -> int:
    """Kind, votes (0 against, 1 abstains, 2 for) and features of a span in one number below ``SIGNATURES``."""
    name, held, before = KINDS[kind], text[start:end], text[max(0, start - _BEFORE) : start].lower()
    digits = sum("0" <= x <= "9" for x in held)
    known = held.lower().endswith(GAZETTEER[name]) if name == "email" else held.startswith(GAZETTEER[name])
    parts = [
        (len(KINDS), kind),
        (3, 2 if FORMATS[name].fullmatch(held) else 0),
        (3, 2 if known else 1),
        (3, 2 if any(word in before for word in CONTEXT[name]) else 0 if any(word in before for other in KINDS if other != name for word in CONTEXT[other]) else 1),
        (3, min(2, len(held) // 16)), (3, min(2, 3 * digits // len(held))),
        (2, int(before[-1:] in ('"', "'", "=", ":", "<") or before[-2:] in (": ", "= "))), (2, int(len(set(held)) < len(held) / 4)),
    ]
    number = 0
    for size, value in parts:
        number = number * size + value
    return number


SIZES = (len(KINDS), 3, 3, 3, 3, 3, 2, 2)
SIGNATURES = int(np.prod(SIZES))


def vote_chances(votes: np.ndarray, kinds: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Chance that spans with each pattern of votes are personal, and each labeler's chance of every vote by class.

    ``votes``: one row of votes (0 against, 1 abstains, 2 for) for each pattern; ``counts`` has how many spans
    show it. Expectation-maximisation for labelers that err independently, with a share of personal
    spans for each kind; starts from the majority, and a few spans' worth of it stays as a prior.
    """
    chance = 1 / (1 + np.exp(-(votes - 1.0).sum(axis=1)))
    prior = np.array([[0.5, 0.3, 0.2], [0.15, 0.3, 0.55]]) * 10  # votes of spans that are not personal, and that are
    for _ in range(rounds):
        weight = np.stack([counts * (1 - chance), counts * chance])
        said = np.stack([[np.bincount(own, weight[y], 3) + prior[y] for own in votes.T] for y in (0, 1)])
        said /= said.sum(axis=2, keepdims=True)
        share = (np.bincount(kinds, weight[1], len(KINDS)) + 1) / (np.bincount(kinds, counts, len(KINDS)) + 2)
        odds = np.log(share / (1 - share))[kinds] + sum(np.log(said[1, j, own] / said[0, j, own]) for j, own in enumerate(votes.T))
        now = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(now - chance).max() < 1e-9:
            break
        chance = now
    return chance, said


def train_spans(counts: dict[int, int]) -> np.ndarray:
    """Chance of being personal for every signature, by a logistic classifier trained on the chances of the votes."""
    every = np.array(list(product(*map(range, SIZES))))
    one_hot = np.concatenate([np.eye(size)[every[:, n]] for n, size in enumerate(SIZES)], axis=1)
    if not counts:
        return np.zeros(len(every))
    seen, weight = np.array(list(counts)), np.array(list(counts.values()), float)
    target = vote_chances(every[seen, 1:4], every[seen, 0], weight)[0]
    weights, rows = np.zeros(one_hot.shape[1]), one_hot[seen]
    for _ in range(30):  # Newton's steps; the ridge keeps features without spans at nothing
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (weight * (guess - target)) + weights
        bend = (rows.T * (weight * guess * (1 - guess))) @ rows + np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return 1 / (1 + np.exp(-np.clip(one_hot @ weights, -30, 30)))


def find_personal_data(docs: DataFrame, chance: float = CHANCE) -> DataFrame:
    """Spans of personal data in every text of ``docs`` (doc_id, text).

    Returns for every row: doc_id, how many spans the strict patterns find (n_email, n_ip, n_card, n_phone),
    base_sha256 of these and spans, both written ``kind:start:end``, joined by commas, by start and then
    kind, in code points with the end exclusive. ``spans`` also has the proposed spans that the classifier
    gives at least ``chance``. A null text is empty; other columns are ignored.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch["text"]]
            base = [base_spans(text) for text in texts]
            added = [proposed_spans(text, own) for text, own in zip(texts, base, strict=True)]
            flat = lambda rows: pa.array([[x for span in own for x in span] for own in rows], pa.list_(pa.int64()))
            marks = [[signature(text, *span) for span in own] for text, own in zip(texts, added, strict=True)]
            sure = [[signature(text, *span) for span in own] for text, own in zip(texts, base, strict=True)]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "base": flat(base), "proposed": flat(added),
                "marks": pa.array(marks, pa.list_(pa.int32())), "base_marks": pa.array(sure, pa.list_(pa.int32())),
            })

    spans = checkpointed(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        label, "doc_id long, base array<long>, proposed array<long>, marks array<int>, base_marks array<int>"
    ))
    counts = spans.select(F.explode(F.concat("marks", "base_marks")).alias("mark")).groupBy("mark").count()
    likely = train_spans({mark: n for mark, n in counts.collect()}) >= chance  # SIGNATURES rows at most

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, added = ([list(zip(*[iter(own)] * 3)) for own in batch[name].to_pylist()] for name in ("base", "proposed"))
            kept = [[span for span, mark in zip(own, marks, strict=True) if likely[mark]] for own, marks in zip(added, batch["marks"].to_pylist(), strict=True)]
            numbers = [[sum(span[1] == kind for span in own) for own in base] for kind in range(len(BASE_KINDS))]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                **{f"n_{name}": pa.array(own, pa.int64()) for name, own in zip(BASE_KINDS, numbers, strict=True)},
                "base_sha256": pa.array([hashlib.sha256(written(own).encode()).hexdigest() for own in base], pa.string()),
                "spans": pa.array([written(sorted(own + more)) for own, more in zip(base, kept, strict=True)], pa.string()),
            })

    return spans.drop("base_marks").mapInArrow(
        write, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    )


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
