"""Near duplicates, recurring lines and mixing on made-up documents."""

import random
from collections import Counter

import pytest

from tests.llm.conftest import prose
from tradelake.llm.components import connected_components
from tradelake.llm.line_templates import drop_recurring_lines, group_templates, line_templates, text_template
from tradelake.llm.mixing import mix_sources
from tradelake.llm.near_duplicates import near_duplicates


def brute_components(rows, words):
    """Smallest doc_id reachable over all pairs of rows with a similarity of 0.8 or more."""
    sets = []
    for _, text in rows:
        found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    near = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]) and near[i] != near[j]:
                near = [near[i] if x == near[j] else x for x in near]
    return [min(rows[j][0] for j in range(len(rows)) if near[j] == near[i]) if sets[i] else rows[i][0] for i in range(len(rows))]


@pytest.mark.parametrize("words", [2, 5])
def test_components_match_all_pairs(spark, words):
    chance, rows = random.Random(7), []
    for group in range(25):
        base = prose(group, chance.choice([1, 3, 5, 6, 9, 40, 200])).split()
        for _ in range(chance.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(chance.choice([0, 1, 1, len(base) // 15])):
                copy[chance.randrange(len(copy))] = f"w{chance.random()}"
            rows.append((len(rows) * 7 % 1009, " ".join(copy).upper() if chance.random() < 0.2 else "\t".join(copy)))
    rows += [(5000, None), (5001, ""), (5002, " \n")]
    found = {row.doc_id: row for row in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words).collect()}
    assert [found[doc_id].component_id for doc_id, _ in rows] == brute_components(rows, words)
    assert all(row.kept == (row.doc_id == row.component_id) for row in found.values())


def test_short_copies_are_found_among_many_longer_texts(spark):
    passage = prose(1, 21)
    rows = [(n, f"{passage} {prose(n, 10)}") for n in range(100, 1100)]
    rows += [(5000, passage), (5001, f"{passage.rsplit(' ', 1)[0]} other")]
    # Texts of one size that share two thirds, and copies of one of them.
    rows += [(5002, f"{rows[500][1].rsplit(' ', 1)[0]} other")]
    found = {row.doc_id: row.component_id for row in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()}
    assert [found[doc_id] for doc_id, _ in rows] == brute_components(rows, 2)
    assert found[5001] == 5000 and found[5002] == 600


def test_odd_documents_have_groups(odd_docs, no_docs):
    found = near_duplicates(odd_docs).toPandas()
    assert len(found) == odd_docs.count()
    assert found.set_index("doc_id")["component_id"][9] == 4
    assert near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert dict(connected_components(links).collect()) == {**dict.fromkeys(range(1, 61), 0), 101: 100}


def test_recurring_lines_stay_in_the_first_document_only(spark):
    passage, rows = prose(99, 60), []
    for n in range(6):
        own = [prose(10 * n + k, 40) for k in range(4)]
        varied = f"Page {n} of the report on the sales of the northern branch was printed by nobody at all"
        rows.append((n, "\n".join([own[0], passage, own[1], varied, *own[2:]])))
    rows += [(10, rows[3][1]), (11, prose(1000, 50)), (12, None)]
    found = {row.doc_id: row for row in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0].text == rows[0][1]
    for n in range(1, 6):
        if n != 3:
            assert found[n].dropped_lines == [1, 3]
            assert found[n].text == "\n".join(line for k, line in enumerate(rows[n][1].split("\n")) if k not in (1, 3))
    assert found[11].text == rows[7][1] and found[12].text is None


def test_mostly_recurring_documents_lose_their_lines_unless_they_are_copies(spark):
    passage, menu = prose(99, 60), [prose(200 + n, 6) for n in range(3)]
    page = "\n".join(prose(300 + n, 60) for n in range(5))
    texts = {n: f"{passage}\n{prose(n, 12)}" for n in range(4)}
    texts |= {10 + n: f"{menu[n]}\n{prose(10 + n, 80)}" for n in range(3)}
    texts |= {20 + n: "\n".join(menu) for n in range(3)}
    texts |= {30: page, 31: page, 32: f"{page}\n{prose(32, 9)}"}
    found = {row.doc_id: row for row in drop_recurring_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert [found[n].dropped_lines for n in range(4)] == [[], [0], [0], [0]]
    assert [found[20 + n].text for n in range(3)] == ["", "", ""]
    assert all(found[n].text == texts[n] for n in (10, 11, 12, 30, 31, 32))


def test_long_lines_recur_from_two_documents_on(spark):
    long, short = prose(1, 50), prose(2, 49)
    rows = [(n, "\n".join([prose(10 + n, 70), long, short])) for n in range(2)]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [row.dropped_lines for row in found] == [[], [1]]


def test_other_columns_survive(odd_docs, no_docs):
    found = drop_recurring_lines(odd_docs)
    assert found.columns == [*odd_docs.columns, "dropped_lines"]
    assert found.count() == odd_docs.count()
    assert drop_recurring_lines(no_docs).count() == mix_sources(no_docs).count() == 0
    assert mix_sources(odd_docs).columns == odd_docs.columns


def test_sources_reach_their_weights(spark):
    rows = [(n, "word " * 20, "large" if n < 3000 else "small") for n in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs, {"large": 1, "small": 3, "absent": 5})
    counts = Counter(row.source for row in found.collect())
    assert abs(counts["small"] / sum(counts.values()) - 0.75) < 0.03 and abs(sum(counts.values()) - 4000) < 250
    copies = Counter(Counter(row.doc_id for row in found.collect() if row.source == "small").values())
    assert abs(copies[3] / 1000 - 0.224) < 0.05  # Poisson with mean 3
    assert found.orderBy("doc_id").collect() == mix_sources(docs, {"large": 1, "small": 3}).orderBy("doc_id").collect()


def test_templates_of_many_texts_equal_those_of_each():
    texts = [None, "", "\n", " \n ", *[prose(n, 80).replace(" a", "\n") + "\n" * (n % 3) for n in range(30)], "one two 3 four\none two 4 four", "é 😀 x\ry"]
    found, place, words = group_templates(texts)
    for n, text in enumerate(texts):
        count, _, kinds = line_templates(text)
        expected = set(kinds.ravel().tolist()) | ({text_template(text)} if count.any() else set())
        assert sorted(expected - {0}) == found[place == n].tolist() and words[n] == count.sum()
