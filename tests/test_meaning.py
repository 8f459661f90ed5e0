"""Embeddings of event descriptions, and search by meaning, against plain versions."""

import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tradelake.operators import event_texts
from tradelake.operators.event_texts import closest_texts, embed_texts


def plain_embedding(text, model):
    total = sum((model[word] for word in re.findall("[a-z]+", (text or "").lower()) if word in model), np.zeros(384))
    length = np.linalg.norm(total)
    return total / length if length else total


def word_vectors(folder):
    rows = pd.read_parquet(f"{folder}/event_text_model.parquet")
    return {row.token: np.array(row.vector, float) for row in rows.itertuples()}


def test_texts_without_known_words_match_nothing(spark):
    model = spark.createDataFrame([("up", [1.0, 0.0]), ("down", [-3.0, 4.0])], "token string, vector array<float>")
    texts = spark.createDataFrame([("a", "UP, up!"), ("b", "12 sideways"), ("c", None), ("d", "up down"), ("e", "Up")], "event_id string, content string")
    embedded = embed_texts(texts, model, "event_id", dim=2)
    found = {row.event_id: np.round(row.embedding, 3).tolist() for row in embedded.collect()}
    assert found == {"a": [1, 0], "b": [0, 0], "c": [0, 0], "d": [-0.447, 0.894], "e": [1, 0]}
    asked = embedded.filter(F.col("event_id").isin("a", "b")).withColumnRenamed("event_id", "query")
    assert [(row.query, row.rank, row.event_id) for row in closest_texts(embedded, asked, 2).orderBy("rank").collect()] == [("a", 1, "a"), ("a", 2, "e")]


def test_a_large_model_sends_its_most_used_words_and_joins_the_others(spark, monkeypatch):
    model = spark.createDataFrame([("up", [1.0, 0.0]), ("down", [-3.0, 4.0]), ("far", [0.0, 8.0]), ("idle", [9.0, 9.0])], "token string, vector array<float>")
    texts = spark.createDataFrame([("a", "up up"), ("b", "up down"), ("c", "far"), ("d", None), ("e", "up far down 7")], "event_id string, content string")
    whole = {row.event_id: row.embedding for row in event_texts.embed_texts(texts, model, "event_id", dim=2).collect()}
    monkeypatch.setattr(event_texts, "BROADCAST_WORDS", 1)
    parted = {row.event_id: row.embedding for row in event_texts.embed_texts(texts, model, "event_id", dim=2).collect()}
    assert whole == parted and np.allclose(whole["e"], np.array([-2, 12]) / np.hypot(2, 12))


def test_vectors_are_summed_without_a_shuffle(spark, small_dir):
    texts = spark.range(100).selectExpr("id", "concat('trade at ', id) AS content")
    embedded = event_texts.embed_texts(texts, spark.read.parquet(f"{small_dir}/event_text_model.parquet"), "id")
    assert "Exchange" not in embedded._jdf.queryExecution().executedPlan().toString()
