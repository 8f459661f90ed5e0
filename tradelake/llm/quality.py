"""Quality rules whose limits adapt to each language and source.

Every text is measured once. Mergeable quantile sketches of the measures, built per language and
source and merged for languages and for all texts, give each group its own limits. Documents
joined with their group's limits stay if they lie within them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.words import run_hashes, span_hashes, word_spans
from tradelake.plans.common import checkpointed

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Measure: (spreads below and above the median that are still normal, least slack).
LIMITS = {"symbols_per_word": (8, 0.1), "word_length": (15, 2.0)}
#: Texts at which a group's limits lie midway between its own and those of its language; a language's
#: are drawn to those of all texts in the same way.
GROUP_TEXTS = 100
REPEATED_RUN = 5

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def measure_text(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, and words in runs of five found twice or more."""
    data = (text or "").encode()
    starts, ends = word_spans(data)
    count = len(starts)
    if not count:
        return 0, 0, int(_SYMBOL[np.frombuffer(data, np.uint8)].sum()), 0, 0
    raw = np.frombuffer(data, np.uint8)
    points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    lines = [line for line in data.split(b"\n") if line.strip()]
    _, kind, found = np.unique(run_hashes(span_hashes(data, starts, ends), REPEATED_RUN), return_inverse=True, return_counts=True)
    again = np.flatnonzero(found[kind] > 1) if len(found) else np.empty(0, np.int64)
    covered = np.zeros(count + 1, np.int32)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + REPEATED_RUN, -1)
    return (
        count, int((points[ends] - points[starts]).sum()), int(_SYMBOL[raw].sum()),
        len(lines) - len(set(lines)), int((np.cumsum(covered) > 0).sum()),
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measure documents (doc_id, text, lang, source) and keep those within their group's limits.

    Returns for every row: doc_id, the measures, base_failed (fewer than 10 words, or over a
    fifth of them in repeated runs), kept, and the two adaptive measures. A null text has no
    words; null languages and sources are groups like others; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in MEASURES.split(", ")]
        for batch in batches:
            found = np.array([measure_text(text.as_py()) for text in batch["text"]], np.int64).reshape(-1, len(names))
            kept = {name: batch[name] for name in ("doc_id", "lang", "source")}
            yield pa.record_batch(kept | {name: pa.array(column) for name, column in zip(names, found.T, strict=True)})

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"), F.col("source").cast("string"))
    measured = checkpointed(
        rows.mapInArrow(run, f"doc_id long, lang string, source string, {MEASURES}")
        .withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
        .withColumn("symbols_per_word", F.expr("n_symbols / greatest(n_words, 1)"))
        .withColumn("word_length", F.expr("word_chars / greatest(n_words, 1)"))
    )
    limits = group_limits(measured.where(~F.col("base_failed")))
    within = F.lit(True)
    for measure in LIMITS:
        within &= F.col(measure).between(F.col(f"{measure}_low"), F.col(f"{measure}_high"))
    same = measured["lang"].eqNullSafe(limits["lang"]) & measured["source"].eqNullSafe(limits["source"])
    return measured.join(limits, same, "left").select(
        "doc_id", *[part.split()[0] for part in MEASURES.split(", ")], "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"), *LIMITS,
    )


def group_limits(measured: DataFrame) -> DataFrame:
    """Lowest and highest normal value of each measure by lang and source, from merged quantile sketches."""
    groups = checkpointed(measured.groupBy("lang", "source").agg(
        F.count("*").alias("texts"), *[F.kll_sketch_agg_double(measure).alias(measure) for measure in LIMITS]
    ))
    merged = [F.sum("texts").alias("texts"), *[F.kll_merge_agg_double(measure).alias(measure) for measure in LIMITS]]
    by_lang, total = groups.groupBy("lang").agg(*merged), groups.agg(*merged)
    sketches = lambda table, name: table.select(*[c for c in ("lang", "source") if c in table.columns], F.struct("texts", *LIMITS).alias(name))
    own, lang, every = sketches(groups, "own"), sketches(by_lang, "by_lang"), sketches(total, "every")
    joined = own.join(lang.withColumnRenamed("lang", "lang_"), F.col("lang").eqNullSafe(F.col("lang_"))).join(every, F.lit(True))
    own_weight, lang_weight = (F.col(f"{name}.texts") / (F.col(f"{name}.texts") + GROUP_TEXTS) for name in ("own", "by_lang"))
    columns = []
    for measure, (spreads, slack) in LIMITS.items():
        bounds = [normal_range(f"{name}.{measure}", spreads, slack) for name in ("own", "by_lang", "every")]
        for side, (own_bound, lang_bound, every_bound) in zip(("low", "high"), zip(*bounds, strict=True), strict=True):
            wider = lang_weight * lang_bound + (1 - lang_weight) * every_bound
            columns.append((own_weight * own_bound + (1 - own_weight) * wider).alias(f"{measure}_{side}"))
    return joined.select("lang", "source", *columns)


def normal_range(sketch: str, spreads: float, slack: float) -> tuple[Column, Column]:
    """Lowest and highest normal value by a quantile sketch: ``spreads`` half-spreads around the median, and some slack."""
    quarter, median, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
    # The smaller half-spread: up to half of a group may be junk on one side.
    reach = spreads * F.least(median - quarter, upper - median) + slack
    return median - reach, median + reach
