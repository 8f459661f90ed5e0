"""Embeddings of event descriptions, and search by meaning.

An event is described by a short text.  Its embedding is the sum of its words' vectors, scaled to
length 1; frequent words have short vectors in the model, so they weigh little.  Queries are
embedded by the same model, and the closest events are those with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from tradelake.functions.contract import FIELDS
from tradelake.operators.embeddings import DIM
from tradelake.plans.common import checkpointed

# Vectors of at most this many words (1.5 KB each) are sent to every executor.
BROADCAST_WORDS = 50_000
# Texts are embedded so many at a time.
BATCH_TEXTS = 1000
# Similarities are compared after rounding, so that equal vectors tie despite rounding errors.
RANK_DECIMALS = 9


def event_description() -> Column:
    """Text of a bronze row: what was traded, how much, at what price and when, then the producer's own fields."""
    extra = F.map_filter(F.from_json("raw_payload", "map<string,string>"), lambda key, value: ~key.isin(*FIELDS) & value.isNotNull())
    notes = F.transform(F.map_entries(extra), lambda pair: F.concat_ws(" ", pair["key"], pair["value"]))
    return F.concat_ws(
        " ", "event_type", "symbol", F.lit("qty"), F.col("quantity").cast("string"), F.lit("at"), F.col("price").cast("string"),
        F.lit("on"), F.date_format(F.to_utc_timestamp("event_timestamp", F.current_timezone()), "yyyy-MM-dd'T'HH:mm"), F.array_join(notes, " "),
    )


def embed_texts(texts: DataFrame, model: DataFrame, key: str, text: str = "content", dim: int = DIM) -> DataFrame:
    """``texts``, whose values of ``key`` are unique, with the column ``embedding`` (floats, length 1).

    ``model`` has one row per word: token (lower-case letters a to z) and vector.  A text
    without known words, or null, has an embedding of zeros.  Vectors are summed where the text
    is, so that none are shuffled; of a large model that holds for the words used most.
    """
    texts = texts.withColumn("_words", F.regexp_extract_all(F.lower(text), F.lit("([a-z]+)"), F.lit(1)))
    model = model.select("token", F.col("vector").cast("array<float>").alias("vector")).filter("token is not null and vector is not null")
    if model.count() <= BROADCAST_WORDS:
        texts = texts.withColumn("_others", F.lit(None).cast("array<double>"))
    else:
        words = texts.select(key, F.explode("_words").alias("token"))
        used = words.groupBy("token").count().join(model.select("token").distinct(), "token")
        common = checkpointed(used.orderBy(F.desc("count"), "token").limit(BROADCAST_WORDS).select("token"))
        others = model.join(F.broadcast(common), "token", "left_anti").select("token", array_to_vector(F.col("vector").cast("array<double>")).alias("vector"))
        summed = words.join(others, "token").groupBy(key).agg(vector_to_array(Summarizer.sum(F.col("vector"))).alias("_others"))
        texts = texts.join(summed, key, "left")
        model = model.join(F.broadcast(common), "token", "left_semi")
    known = model.toArrow()
    vectors = known["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
    tokens, place = np.unique(np.array(known["token"].to_pylist(), str), return_inverse=True)
    shared = np.zeros((len(tokens), dim), np.float32)
    np.add.at(shared, place, vectors)
    held = texts.sparkSession.sparkContext.broadcast((pa.array(tokens.tolist(), pa.string()), shared))

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, vectors = held.value
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_TEXTS):
                batch = whole.slice(start, BATCH_TEXTS)
                found, words = np.zeros((batch.num_rows, dim)), batch["_words"]
                places = pc.fill_null(pc.index_in(words.flatten(), tokens), -1).to_numpy()
                ends = np.cumsum(pc.fill_null(pc.list_value_length(words), 0).to_numpy())
                for n, (begin, end) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
                    own, times = np.unique(places[begin:end], return_counts=True)
                    found[n] = times[own >= 0] @ vectors[own[own >= 0]].astype(float)
                others = batch["_others"]
                found[others.is_valid().to_numpy(zero_copy_only=False)] += others.flatten().to_numpy().reshape(-1, dim)
                length = np.linalg.norm(found, axis=1, keepdims=True)
                found = (found / np.where(length > 0, length, 1)).astype(np.float32)
                ends = pa.array(np.arange(0, found.size + 1, dim, dtype=np.int32))
                yield pa.record_batch([*batch.columns[:-2], pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], [*batch.schema.names[:-2], "embedding"])

    schema = StructType([*texts.drop("_words", "_others").schema.fields, StructField("embedding", ArrayType(FloatType()))])
    return texts.select(*schema.names[:-1], "_words", "_others").mapInArrow(embed, schema)


def closest_texts(embedded: DataFrame, queries: DataFrame, k: int, key: str = "event_id") -> DataFrame:
    """The ``k`` rows of ``embedded`` (``key``, embedding) closest to each of a few ``queries`` (query, embedding).

    Every task keeps its best rows of each batch for each query, so what is shuffled is bounded.
    Rows or queries of zeros match nothing.  Returns query, rank, ``key`` and similarity; ties go
    to the smaller key.
    """
    asked = [(row["query"], np.array(row["embedding"], float)) for row in queries.select("query", "embedding").collect()]
    asked = [(query, vector) for query, vector in asked if vector.any()]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.array(batch[key].to_pylist(), object)
            rows = batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(len(keys), -1).astype(float)
            for query, vector in asked:
                similar = np.round(rows @ vector, RANK_DECIMALS)
                near = np.flatnonzero(rows.any(axis=1))
                if len(near) > k:
                    near = near[similar[near] >= np.partition(similar[near], -k)[-k]]
                # Strings of equal similarity in binary order, as Spark compares them.
                near = sorted(near, key=lambda n: (-similar[n], keys[n].encode()))[:k]
                yield pa.record_batch({"query": pa.array([query] * len(near), pa.string()), key: pa.array(keys[near].tolist(), pa.string()),
                                       "similarity": pa.array(similar[near], pa.float64())})

    found = embedded.filter(F.col("embedding").isNotNull()).select(key, "embedding").mapInArrow(best, f"query string, {key} string, similarity double")
    order = Window.partitionBy("query").orderBy(F.desc("similarity"), key)
    return found.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k).select("query", "rank", key, "similarity")
