"""Scores and verdicts on texts, pages and vectors against plain versions."""

import math
import random
import re

import numpy as np
import pytest

from tests.llm.conftest import prose
from tradelake.llm import toxicity as T
from tradelake.llm.licenses import TemplateAutomaton, phrase_places, scan_licenses, text_words
from tradelake.llm.quality import judge_quality, measure_text
from tradelake.llm.toxicity import toxicity, train_toxicity
from tradelake.llm.url_reputation import judge_pages
from tradelake.llm.vector_search import nearest_vectors


def test_toxicity_on_held_out_texts(spark, odd_docs, no_docs):
    # Invented texts; some hold words with one made-up stem, which stands for an insult.
    chance, rows = random.Random(2), []
    for n in range(2000):
        words, toxic = prose(n, 60).split(), n % 5 == 0
        if toxic:
            words[chance.randrange(60)] = "zorgul" + prose(n + 9000, 1)[:3]
        rows.append((n, " ".join(words), "en", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    judged = toxicity(spark, *train_toxicity(docs.drop("toxic"), docs.where("doc_id < 1500").select("doc_id", "toxic")))
    found = docs.where("doc_id >= 1500").select("toxic", judged("text", "lang").alias("of")).collect()
    assert np.mean([row.of.toxic == bool(row.toxic) for row in found]) > 0.95
    assert all(0 <= row.s <= 1 for row in odd_docs.select(judged("text", "lang")["score"].alias("s")).collect())
    model, limits = train_toxicity(no_docs, docs.select("doc_id", "toxic").limit(0))
    assert limits == {None: 0.5} and 0 <= model.score(None) <= 1


def test_all_labelled_texts_count(spark, monkeypatch):
    # Invented texts, dealt to many parts; a made-up word stands for an insult, and one text is very long.
    monkeypatch.setattr(T, "PART_BYTES", 1 << 16)
    rows = [(n, prose(n, 30) + " zorgul" * (n % 9 == 0), "en", int(n % 9 == 0)) for n in range(12_000)]
    rows[0] = (0, "calm " * 60_000 + "zorgul", "en", 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").repartition(8)
    held = T.labelled_features(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert held.count() == 12_000 and held.rdd.getNumPartitions() > 8
    assert held.agg({"toxic": "sum"}).first()[0] == sum(row[3] for row in rows)
    model, limits = train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    found = np.array([model.score(text) >= limits["en"] for _, text, _, _ in rows[1:1000]])
    assert np.mean(found == [bool(row[3]) for row in rows[1:1000]]) > 0.99


def test_every_labelled_text_trains_and_sets_limits(spark):
    # Invented texts; each toxic one has a made-up word of its own, and each language has few texts.
    rows = [(n, prose(n, 12) + f" zor{n * 7919}gul" * (n % 8 == 0), f"l{n // 8}", int(n % 8 == 0)) for n in range(320)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model, limits = train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert set(limits) == {None, *[row[2] for row in rows]}
    scores = {0: [], 1: []}
    for _, text, _, toxic in rows:
        scores[toxic].append(model.score(text))
    assert min(scores[1]) > max(scores[0])
    one = docs.where("toxic = 0 or doc_id = 8")
    assert train_toxicity(one.drop("toxic"), one.select("doc_id", "toxic"))[1] == {None: 0.5}


def test_measures_match_a_plain_count():
    chance = random.Random(3)
    for n in range(200):
        text = "".join(chance.choice(["a ", "b ", "é ", "#| ", "\n", "\r\n", "a b a b c ", "\x0b", "😀"]) for _ in range(chance.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert measure_text(text) == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))


def test_quality_keeps_clean_texts(spark, odd_docs, no_docs):
    rows = [(n, prose(n, 50) if n % 10 else prose(n, 50).replace(" ", "### "), "en", f"s{n % 2}") for n in range(400)]
    found = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert all(row.kept == bool(row.doc_id % 10) for row in found)
    assert judge_quality(odd_docs).count() == odd_docs.count() and judge_quality(no_docs).count() == 0


@pytest.mark.parametrize("url, host, path, rule", [
    ("HTTPS://Www.Example.COM/en/a?x=/b#c", "www.example.com", "/en/a", "www.example.com/en/"),
    ("http://m.www.example.com/en/", "m.www.example.com", "/en/", "www.example.com/en/"),
    ("http://blog.example.com/en/1", "blog.example.com", "/en/1", "example.com/en/"),
    ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/"),
    ("http://example.com?/en/", "example.com", "", None),
    ("http://a.net/es/x", "a.net", "/es/x", "net/es/"),
    ("example.com/en/", "", "", None),
    (None, "", "", None),
])
def test_urls_and_rules(spark, url, host, path, rule):
    row = judge_pages(spark.createDataFrame([(1, url, "x")], "page_id long, url string, host string")).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)


def test_hosts_with_mostly_blocked_pages_are_blocked(spark):
    urls = [f"http://bad.net/es/{n}" for n in range(50)] + ["http://bad.net/de/1", "http://good.net/es/1"] + [f"http://good.net/de/{n}" for n in range(50)]
    rows = judge_pages(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    by_url = {urls[row.page_id]: row.verdict for row in rows}
    assert by_url["http://bad.net/de/1"] == "block" and by_url["http://good.net/de/1"] == "allow"


def test_labelled_outcomes_give_the_plain_posterior(spark):
    # Two hosts of one domain, all of one suffix: every level's prior is the posterior of the level above.
    bad = {"a.one.org": [1] * 30 + [0] * 2, "b.one.org": [1] * 4 + [0] * 6, "c.two.org": [0] * 40, "d.two.org": []}
    pages = [(host, outcome) for host, own in bad.items() for outcome in [*own, None]]
    rows = [(n, f"http://{host}/x") for n, (host, _) in enumerate(pages)]
    outcomes = spark.createDataFrame([(n, x) for n, (_, x) in enumerate(pages) if x is not None], "page_id long, bad int")
    found = {row.host: row for row in judge_pages(spark.createDataFrame(rows, "page_id long, url string"), {}, outcomes=outcomes).collect()}

    def strength(parts):  # weight of the beta prior by moments
        parts = [(n, k) for n, k in parts if n]
        size, hits = sum(n for n, _ in parts), sum(k for _, k in parts)
        share = (hits + 0.5) / (size + 1)
        spread = sum(n * (k / n - share) ** 2 for n, k in parts)
        free = size - (sum(n * n for n, _ in parts) / size if size else 0) - (len(parts) - 1)
        alike = (spread - share * (1 - share) * (len(parts) - 1)) / (free * share * (1 - share)) if free else 0.1
        return 1 / min(0.9, max(0.01, alike)) - 1

    count = {host: (len(own), sum(own)) for host, own in bad.items()}
    domains = {name: [count[host] for host in count if host.endswith(name)] for name in ("one.org", "two.org")}
    total = {name: (sum(n for n, _ in own), sum(k for _, k in own)) for name, own in domains.items()}
    n, k = map(sum, zip(*total.values()))
    prior = (k + 1) / (n + 2)
    weight = strength([(n, k)])
    suffix = (k + weight * prior) / (n + weight)
    weight = strength(total.values())
    for host, (seen, hits) in count.items():
        name = host[2:]
        domain = (total[name][1] + weight * suffix) / (total[name][0] + weight)
        own = strength(domains[name])
        share = (hits + own * domain) / (seen + own)
        bound = max(0, share - 1.645 * math.sqrt(share * (1 - share) / (seen + own + 1)))
        assert abs(found[host].bound - bound) < 1e-9
        assert found[host].verdict == ("block" if bound > 0.5 else "allow")
    assert found["a.one.org"].verdict == "block"
    assert judge_pages(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_longest_runs_of_templates_match_a_plain_search():
    chance = random.Random(3)
    for _ in range(100):
        templates = [("t", " ".join(chance.choices("abc", k=chance.randint(3, 14)))) for _ in range(3)]
        words = chance.choices("abcd", k=25)
        held = lambda run: any(f" {' '.join(run)} " in f" {text} " for _, text in templates)
        expected = []
        for start in range(25):
            length = next((size for size in range(25 - start, 2, -1) if held(words[start : start + size])), 0)
            if length and not (expected and sum(expected[-1]) >= start + length):
                expected.append((start, length))
        assert [run[:2] for run in TemplateAutomaton(templates).runs(text_words(" ".join(words)))] == expected


def test_licences(spark, odd_docs, no_docs):
    text = f"{prose(1, 5)} Released under the MIT\nLicense. {prose(2, 5)} the Apache-License; All rights reserved."
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_base, row.first_word, row.last_word, row.base_labels) == (2, 8, 16, "apache,mit")
    assert row.labels == "all-rights-reserved,apache,mit"
    assert phrase_places(text_words("mit license mit license")) == [(0, "mit"), (2, "mit")]
    assert scan_licenses(odd_docs).count() == odd_docs.count() and scan_licenses(no_docs).count() == 0


def test_notices_of_common_licences_have_their_own_labels(spark):
    notices = {
        "Licensed under CC BY-SA 4.0.": "cc-by-sa", "Licensed under CC BY 3.0.": "cc-by", "Licensed under CC BY-NC-SA 2.5.": "cc-by-nc-sa",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "cc-by-sa",
        "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl", "Licensed under the Eclipse Public License, version 2.0.": "epl",
        "Released under the ISC License.": "isc", "Released under the Unlicense.": "unlicense", "Licensed under CC0 1.0.": "cc0",
        "Released under the BSD License. All rights reserved.": "all-rights-reserved,bsd",
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    assert [row.labels for row in scan_licenses(docs).orderBy("doc_id").collect()] == list(notices.values())
    own = scan_licenses(docs, [("own", "Licensed under CC BY-SA 4.0.")]).orderBy("doc_id").first()
    assert own.labels == "own"


@pytest.mark.parametrize("spread", [0, 1])
def test_nearest_vectors_reach_the_wanted_recall(spark, spread):
    chance = np.random.default_rng(6)
    held = (chance.normal(size=(3000, 16)) * chance.lognormal(0, spread, (3000, 1))).round(3)
    held[7] = held[8]
    rows = [(n, vector.tolist()) for n, vector in enumerate(held)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [math.nan] * 16), (9004, [None] * 16), (9005, [math.inf] * 16), (9006, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), 10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = held @ held[query]
        scores[query] = -np.inf
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own["score"], scores[own["vec_id"]]) and own["score"].is_monotonic_decreasing
        hits += len(set(np.argsort(-scores)[:10]) & set(own["vec_id"]))
    assert found["query_id"].nunique() == 60 and hits / 600 >= 0.9
    assert nearest_vectors(vectors.limit(0), vectors, 10).count() == 0
