"""The corpus pipeline stage by stage on made-up documents, and on empty tables."""

import random

import corpus_pipeline
from tests.llm.conftest import SCHEMA, prose

LABELS = "doc_id long, quality int, toxic int"


def test_each_stage_does_its_part(spark, tmp_path, vocabulary):
    chance, docs, labels, passage = random.Random(3), [], [], prose(7000, 60)
    for n in range(900):
        words, toxic = prose(n, 80).split(), n % 5 == 0
        if toxic:  # one made-up stem stands for an insult
            words[chance.randrange(80)] = "zorgul" + prose(n + 5000, 1)[:3]
        text = " ".join(words) + (f"\n{passage}" if n % 50 == 1 else "")
        docs.append((n, text, "en", "web" if n % 3 else "book", len(text), 1, "n", 2, 3, 4))
        if n % 10 < 6:
            labels.append((n, 1, int(toxic)))
    clean = [row for row in docs if row[0] % 5]
    copy = clean[2][1].rsplit(" ", 1)[0] + " changed"
    docs += [(2000, clean[1][1], *docs[0][2:]), (2001, copy, *docs[0][2:]), (2002, None, *docs[0][2:]), (2003, "", *docs[0][2:])]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    held, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, held, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        held = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = held.toPandas()
        if name != "packing":
            assert held.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    kept = set(left["toxicity"].doc_id)
    assert sum(n % 5 == 0 for n in kept if n < 900) <= 9 and len({row[0] for row in clean} - kept) <= 9
    assert sum(passage in (text or "") for text in left["line_templates"].text) == 1
    assert set(left["line_templates"].doc_id) == kept
    gone = kept - set(left["near_duplicates"].doc_id)
    assert gone == {2000, 2001} & kept and gone
    assert set(left["mixing"].doc_id) <= set(left["near_duplicates"].doc_id) and set(left["mixing"].source) == {"web", "book"}
    assert set(left["packing"].doc_id) == set(left["mixing"].doc_id)


def test_empty_tables_give_an_empty_corpus(spark, tmp_path, no_docs):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_toxic_documents_are_learned_from_whatever_their_length(spark, tmp_path):
    # Invented texts; a made-up word stands for an insult, and all labelled texts that hold it are long.
    texts = [prose(n, 40) if n % 8 else prose(n, 40) + " calm" * 50_000 + " zorgul" for n in range(80)] + [prose(n, 40) + " zorgul" for n in range(80, 90)]
    docs = spark.createDataFrame([(n, text, "en") for n, text in enumerate(texts)], "doc_id long, text string, lang string")
    spark.createDataFrame([(n, 1, int(n % 8 == 0)) for n in range(80)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    left = {row.doc_id for row in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).select("doc_id").collect()}
    assert left == {n for n in range(80) if n % 8}
