"""The audit of filters against applying them in every order."""

import random
import re
from itertools import permutations

from tradelake.llm.filter_audit import audit_filters, removals, shapley_values
from tests.llm.conftest import prose


def failed_filters(rows):
    """Filters that each row fails, by plain Python."""
    out = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append({name for name, bad in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((other or "") == text and n < doc_id for n, other, *_ in rows),
        }.items() if bad})
    return out


def test_every_order_matches_filters_applied_in_turn(spark):
    chance, rows = random.Random(8), []
    for n in range(250):
        text = prose(chance.randint(0, 40), chance.choice([5, 99, 100, 150]))
        if chance.random() < 0.3:
            text = " ".join(text.split() * 2)
        if chance.random() < 0.3:
            text = text.upper()
        if chance.random() < 0.2:
            text += " #tag"
        rows.append((n, text, chance.choice(["en", "de", None]), chance.choice([None, 0, 1]), chance.choice([0, 1])))
    rows += [(900, None, "fr", None, None), (901, "", "fr", 1, 1), (901, "", "fr", 1, 1), (902, "É" * 3, "", 1, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")
    found = {(row.part, row.filter_order, row.step): row[3:] for row in audit_filters(docs.drop("quality", "toxic"), docs).collect()}
    failed, expected, shares = failed_filters(rows), {}, {}
    for part in {row[2] or "" for row in rows}:
        own = [(row, bad) for row, bad in zip(rows, failed) if (row[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(row, bad) for row, bad in left if name in bad]
                left = [(row, bad) for row, bad in left if name not in bad]
                shares[part, name] = shares.get((part, name), 0) + len(gone)
                fails = sum(name in bad for _, bad in own)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), fails - len(gone), sum(bad == {name} for _, bad in own),
                    sum(row[3] == 1 for row, _ in gone), sum(row[4] == 1 for row, _ in gone),
                )
    assert found == {key: (*row, shares[key[0], key[1][key[2] - 1]]) for key, row in expected.items()}


def test_shares_add_up_to_all_that_is_removed():
    removed = removals({0: 7, 1: 3, 3: 10, 31: 2, 20: 5})
    assert sum(shapley_values(removed)) == removed[-1] == 20


def test_odd_and_empty_tables_are_audited(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, None, 1), (1, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert audit_filters(odd_docs, labels).count() == 2 * 600
    assert audit_filters(no_docs, labels).count() == 0
