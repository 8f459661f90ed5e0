"""Toxicity scores by a small convolutional text classifier.

Words and their first and last letters are hashed to embeddings, filters of several widths run
over the words, and the strongest answer of each filter in the whole text gives the score. Spark
trains the model on all labelled texts: each partition goes on from the same model, and the means
of what they learn are the model of the next round. The limit from which a text counts as toxic is
set for each language on all labelled texts too, by scores of models that had not seen them.
"""

from collections.abc import Callable, Iterator
from copy import deepcopy

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.words import NO_LETTER, part_hashes, word_spans
from tradelake.plans.common import checkpointed

#: Bytes of labelled texts that a task learns from, about.
PART_BYTES = 1 << 24
BUCKETS = 1 << 16  # so that a bucket fits in 16 bits
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
BATCH = 32
#: Batches that the training takes at least, passes over the texts at least and at most, and rounds that share them.
STEPS = 1200
PASSES = (3, 20)
ROUNDS = 3
RATE = 0.05
#: Toxic texts at which the limit of a language lies midway between its own best limit and that of all languages.
LANGUAGE_TEXTS = 20
#: Texts are scored so many words at a time.
_CHUNK = 1 << 18
#: Each filter has a row of weights for each word that it covers: the filter of each row, and the place of its word.
_FILTER = np.concatenate([np.tile(np.arange(n * FILTERS, (n + 1) * FILTERS), width) for n, width in enumerate(WIDTHS)])
_PLACE = np.concatenate([np.repeat(np.arange(width), FILTERS) for width in WIDTHS])
#: Rows of parameters that travel together.
BLOCK = 1024


def text_features(text: str | None) -> np.ndarray:
    """Buckets of each word of a text, its first four and five bytes, and its last four: one row per word."""
    data = (text or "").encode().lower()
    starts, ends = word_spans(data, NO_LETTER)
    parts = [(starts, ends), (starts, np.minimum(starts + 4, ends)), (starts, np.minimum(starts + 5, ends)), (np.maximum(ends - 4, starts), ends)]
    found = part_hashes(data, parts)
    return np.stack([(part + np.uint64(k)) * np.uint64(2 * k + 1) % np.uint64(BUCKETS) for k, part in enumerate(found)], axis=1).astype(np.uint16)


class TextClassifier:
    """Score of a text: logistic function of the strongest answers of all filters."""

    def __init__(self, seed: int = 5):
        chance = np.random.default_rng(seed)
        self.words = chance.normal(0, 0.01, (BUCKETS, SIZE)).astype(np.float32)
        self.filters = np.concatenate([chance.normal(0, 0.3, (width, SIZE, FILTERS)).swapaxes(1, 2).reshape(-1, SIZE) for width in WIDTHS]).astype(np.float32)
        self.floor = np.zeros(FILTERS * len(WIDTHS), np.float32)
        self.weights = np.full(FILTERS * len(WIDTHS), 0.3, np.float32)
        self.bias = np.float32(-2)

    def parameters(self) -> np.ndarray:
        """All parameters in rows of ``SIZE``, first those of the buckets."""
        dense = [self.floor, self.weights, self.filters, np.full(SIZE, self.bias, np.float32)]
        return np.concatenate([self.words, *[x.reshape(-1, SIZE) for x in dense]])

    def set_parameters(self, rows: np.ndarray) -> None:
        self.words[:], at = rows[:BUCKETS], BUCKETS
        for value in (self.floor, self.weights, self.filters):
            value[:] = rows[at : at + value.size // SIZE].reshape(value.shape)
            at += value.size // SIZE
        self.bias = np.float32(rows[at, 0])

    def vectors(self, features: np.ndarray) -> np.ndarray:
        return sum(self.words.take(column, axis=0) for column in features.T)

    def answers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest answer of each filter, and the word where it stands; zeros for a text without words."""
        best, where = np.full(len(self.floor), -np.inf if len(features) else 0, np.float32), np.zeros(len(self.floor), np.int64)
        for start in range(0, len(features), _CHUNK):
            count = min(_CHUNK, len(features) - start)
            vectors = np.zeros((count + max(WIDTHS) - 1, SIZE), np.float32)
            held = features[start : start + len(vectors)]  # pieces overlap by the widest filter
            vectors[: len(held)] = self.vectors(held)
            parts, row = self.filters @ vectors.T, 0
            for n, width in enumerate(WIDTHS):
                found = parts[row : row + FILTERS, :count]
                for k in range(1, width):
                    found += parts[row + k * FILTERS : row + (k + 1) * FILTERS, k : k + count]
                row += width * FILTERS
                at, own = found.argmax(axis=1), slice(n * FILTERS, (n + 1) * FILTERS)
                top = found[np.arange(FILTERS), at]
                where[own] = np.where(top > best[own], at + start, where[own])
                best[own] = np.maximum(best[own], top)
        return best, where

    def score(self, text: str | None) -> float:
        """Between 0 and 1; a text without words scores as if no filter answered."""
        return self.score_features(text_features(text))

    def score_features(self, features: np.ndarray) -> float:
        best = np.maximum(self.answers(features)[0] + self.floor, 0) if len(features) else np.zeros_like(self.floor)
        return float(1 / (1 + np.exp(-np.clip(np.float64(best @ self.weights + self.bias), -30, 30))))

    def start_words(self, clean: np.ndarray, toxic: np.ndarray, share: float) -> None:
        """Begin with each bucket's log-odds, from the clean and toxic texts that hold it and the share of toxic texts."""
        # A bucket counts as seen four times more, at the overall share: rare ones then say little.
        odds = np.log((toxic + 4 * share) / (clean + 4 * (1 - share))) - np.log(share / (1 - share))
        self.words[:, 0] += np.clip(odds, -1, 4) / 4
        first = _PLACE == 0
        self.filters[first, 0] = np.abs(self.filters[first, 0]) + 0.5

    def train(self, texts: list[np.ndarray], labels: np.ndarray, passes: int, rate: float = RATE, seed: int = 5) -> None:
        """Fit to feature rows of texts, going on from the present parameters."""
        chance = np.random.default_rng(seed)
        dense = [self.floor, self.weights, self.filters]
        past, past_words, past_bias = [np.full_like(x, 1e-3) for x in dense], np.full(BUCKETS, 1e-3, np.float32), 1e-3
        for _ in range(passes):
            order = chance.permutation(len(texts))
            for start in range(0, len(order), BATCH):
                steps, bias_step = [np.zeros_like(x) for x in dense], 0.0
                rows, changes = [], []
                for i in order[start : start + BATCH]:
                    if not len(texts[i]):
                        continue
                    found, where = self.answers(texts[i])
                    active = np.maximum(found + self.floor, 0)
                    error = 1 / (1 + np.exp(-np.clip(active @ self.weights + self.bias, -30, 30))) - labels[i]
                    back = error * self.weights * (active > 0)
                    steps[0] += back
                    steps[1] += error * active
                    bias_step += error
                    at = where[_FILTER] + _PLACE
                    real = np.flatnonzero((at < len(texts[i])) & (back[_FILTER] != 0))
                    words, share = texts[i][at[real]], back[_FILTER[real], None]
                    steps[2][real] += self.vectors(words) * share
                    rows.append(words)
                    changes.append(self.filters[real] * share)
                for value, step, sums in zip(dense, steps, past, strict=True):
                    sums += step**2
                    value -= rate * step / np.sqrt(sums)
                past_bias += bias_step**2
                self.bias -= np.float32(rate * bias_step / past_bias**0.5)
                if rows:
                    at, change = np.concatenate(rows), np.concatenate(changes)
                    ranked = np.argsort(at, axis=None, kind="stable")
                    own, first = np.unique(at.ravel()[ranked], return_index=True)
                    if len(own):
                        total = np.add.reduceat(change[ranked // at.shape[1]], first, axis=0)
                        past_words[own] += (total**2).mean(axis=1)
                        self.words[own] -= rate * total / np.sqrt(past_words[own])[:, None]


def train_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[TextClassifier, dict[str | None, float]]:
    """A classifier learned from documents (doc_id, text, lang) with ``labels`` (doc_id, toxic), and limits by language.

    All labelled texts train the classifier, and all set the limits: each half of them is scored by
    a classifier that learned from the other half. The key None has the limit of other languages.
    Null labels are ignored; without both classes the classifier stays as it starts, and without
    both in each half the limit is 0.5.
    """
    rows = labelled_features(docs, labels)
    halves = {row["half"]: (row["texts"], row["toxic"]) for row in rows.groupBy("half").agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).collect()}
    texts, toxic = (sum(counts) for counts in zip((0, 0), *halves.values()))
    model = trained_classifier(rows, texts, toxic)
    if len(halves) < 2 or not all(0 < toxic < texts for texts, toxic in halves.values()):
        return model, {None: 0.5}
    scored = [scored_features(rows.where(F.col("half") != half), trained_classifier(rows.where(F.col("half") == half), *halves[half])) for half in (0, 1)]
    return model, language_limits(scored[0].unionByName(scored[1]))


def trained_classifier(learned: DataFrame, texts: int, toxic: int) -> TextClassifier:
    """A classifier learned from features (toxic, features) of so many texts, of which so many are toxic."""
    model = TextClassifier()
    if 0 < toxic < texts:
        seen = learned.mapInArrow(bucket_texts, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean"), F.sum("toxic"))
        counts = np.zeros((2, BUCKETS))
        found = seen.toPandas().to_numpy()  # a row per bucket at most
        counts[:, found[:, 0]] = found[:, 1:].T
        model.start_words(*counts, toxic / texts)
        passes = min(PASSES[1], max(PASSES[0], STEPS * BATCH // texts))
        for number in range(ROUNDS):
            train_round(learned, model, -(-passes // ROUNDS), RATE / (number + 1))
    return model


def labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents, dealt by doc_id: lang, toxic, half (0 or 1), and the words' buckets of 16 bits."""

    @F.pandas_udf("binary")
    def buckets(text: pd.Series) -> pd.Series:
        return text.map(lambda x: text_features(x).tobytes())

    labelled = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("long"))
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"))
    sizes = texts.select("doc_id", F.octet_length("text").alias("size")).join(labelled.dropDuplicates(["doc_id"]), "doc_id")
    parts = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // PART_BYTES
    # Both sides are dealt to the parts before they meet, so that the texts are shuffled once.
    dealt = texts.repartition(parts, "doc_id").join(labelled.repartition(parts, "doc_id").dropDuplicates(["doc_id"]), "doc_id")
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half")
    return checkpointed(dealt.sortWithinPartitions("doc_id", "text").select("lang", "toxic", half, buckets("text").alias("features")))


def held_features(features: bytes) -> np.ndarray:
    return np.frombuffer(features, np.uint16).reshape(-1, 4)


def bucket_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Clean and toxic texts that hold each bucket."""
    seen = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for features, label in zip(batch["features"], batch["toxic"].to_pylist(), strict=True):
            seen[label, np.unique(held_features(features.as_buffer()))] += 1
    held = np.flatnonzero(seen.any(axis=0))
    yield pa.record_batch({"bucket": held, "clean": seen[0, held], "toxic": seen[1, held]})


def train_round(learned: DataFrame, model: TextClassifier, passes: int, rate: float) -> None:
    """Every partition trains a copy of the model; a parameter becomes the mean of the copies that changed it."""
    shared = learned.sparkSession.sparkContext.broadcast(model)  # of fixed size: 2 MB

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += [held_features(features.as_buffer()) for features in batch["features"]]
            labels += batch["toxic"].to_pylist()
        if texts:
            own = deepcopy(shared.value)
            own.train(texts, np.array(labels, np.float32), passes, rate)
            values = own.parameters()
            changed = np.flatnonzero((values != shared.value.parameters()).any(axis=1))
            blocks, starts = np.unique(changed // BLOCK, return_index=True)
            places = np.split(changed, starts[1:])
            yield pa.record_batch({
                "block": pa.array(blocks, pa.int64()),
                "places": pa.array([place.astype("<i8").tobytes() for place in places], pa.binary()),
                "values": pa.array([values[place].astype("<f4").tobytes() for place in places], pa.binary()),
            })

    def averaged(copies: pa.Table) -> pa.Table:
        start = copies["block"][0].as_py() * BLOCK
        total, count = np.zeros((BLOCK, SIZE)), np.zeros(BLOCK, np.int64)
        for places, values in zip(copies["places"], copies["values"], strict=True):
            own = np.frombuffer(places.as_buffer(), "<i8") - start
            total[own] += np.frombuffer(values.as_buffer(), "<f4").reshape(-1, SIZE)
            count[own] += 1
        held = np.flatnonzero(count)
        means = (total[held] / count[held, None]).astype("<f4")
        return pa.table({"places": pa.array([(held + start).astype("<i8").tobytes()], pa.binary()), "means": pa.array([means.tobytes()], pa.binary())})

    copies = learned.mapInArrow(trained, "block long, places binary, values binary")
    values = model.parameters()
    for row in copies.groupBy("block").applyInArrow(averaged, "places binary, means binary").collect():  # together as large as the model
        values[np.frombuffer(row["places"], "<i8")] = np.frombuffer(row["means"], "<f4").reshape(-1, SIZE)
    model.set_parameters(values)


def scored_features(rows: DataFrame, model: TextClassifier) -> DataFrame:
    """Language, label and score of texts (lang, toxic, features)."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return features.map(lambda x: shared.value.score_features(held_features(x))).astype(float)

    return checkpointed(rows.select("lang", "toxic", score("features").alias("score")))


def language_limits(scored: DataFrame) -> dict[str | None, float]:
    """Limits for texts (lang, toxic, score) by language, drawn to that of all (key None) where toxic texts are few.

    Texts are counted by their log-odds to two decimals, so that few rows tell of all of them.
    """
    odds = F.round(F.log(F.col("score") / (1 - F.col("score"))), 2)
    tried = scored.groupBy("lang", odds.alias("odds")).agg(
        F.min("score").alias("low"), F.max("score").alias("high"), F.sum("toxic").alias("toxic"), F.count("*").alias("texts")
    ).toPandas()
    limits = {None: best_limit(tried)}
    for lang, own in tried.groupby("lang"):
        weight = own["toxic"].sum() / (own["toxic"].sum() + LANGUAGE_TEXTS)
        limits[lang] = float(weight * best_limit(own) + (1 - weight) * limits[None])
    return limits


def best_limit(tried: pd.DataFrame) -> float:
    """The limit with the best F1 measure for ``tried`` (odds, low, high, toxic, texts), midway to the next lower score; else 0.5."""
    if not tried["toxic"].sum():
        return 0.5
    ranked = tried.groupby("odds").agg({"low": "min", "high": "max", "toxic": "sum", "texts": "sum"}).sort_index(ascending=False)
    hits = ranked["toxic"].cumsum()
    measure = 2 * hits / (ranked["texts"].cumsum() + hits.iloc[-1])
    last = int(measure.to_numpy().argmax())
    below = ranked["high"].iloc[last + 1] if last + 1 < len(ranked) else 0.0
    return float((ranked["low"].iloc[last] + below) / 2)


def toxicity(spark: SparkSession, model: TextClassifier, limits: dict[str | None, float]) -> Callable[..., Column]:
    """A function of the columns text and lang: struct of score and toxic (from the language's limit on).

    The score depends on the text alone; a null text is empty.
    """
    shared = spark.sparkContext.broadcast(model)  # of fixed size: 2 MB

    @F.pandas_udf("score double, toxic boolean")
    def judged(text: pd.Series, lang: pd.Series) -> pd.DataFrame:
        scores = [shared.value.score(x) for x in text]
        return pd.DataFrame({"score": scores, "toxic": [x >= limits.get(y, limits[None]) for x, y in zip(scores, lang, strict=True)]})

    return judged
