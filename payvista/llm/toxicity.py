"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Only some toxic texts are ever confirmed, and text without a label may be toxic
too. So the classifier treats unlabelled text as a mixture: its risk is the loss of the
confirmed texts as positives, weighted by the share of toxic text (the class
prior), plus the loss of the unlabelled ones as negatives less the part that
toxic texts among them contribute. That difference can't be negative for the true
classifier; where a batch makes it so, the step goes the other way. This keeps the
model from calling every unlabelled text clean.

Features are the distinct words of a text and their first letters, hashed. The
model is one vector of weights, fitted with numpy on a bounded sample; every text is
scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvista.llm.staging import in_short_batches, texts
from payvista.llm.words import mix, words

BUCKETS = 1 << 20
STEM_BYTES = 4
THRESHOLD = 0.3
# ASCII letters lower-cased, all other ASCII characters as spaces, the rest as it is.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalpha() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def features(text: str | None) -> np.ndarray:
    """Distinct feature numbers of a text, sorted."""
    data = (text or "").encode().translate(_FOLD)
    hashes, first, end = words(data)
    stem = np.zeros(len(hashes), dtype=np.uint64)
    letters = np.frombuffer(data + bytes(STEM_BYTES), np.uint8)
    for i in range(STEM_BYTES):
        stem = stem << np.uint64(8) | np.where(first + i < end, letters[first + i], 0).astype(np.uint64)
    return np.unique(np.concatenate((hashes, mix(stem))) % np.uint64(BUCKETS)).astype(np.int32)


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, least: int = 5,
        steps: int = 250, rate: float = 0.05, decay: float = 1e-3) -> np.ndarray:
    """Weights by non-negative positive-unlabelled learning; the last one is the constant.

    ``prior`` is the share of positives in the population. Features of fewer
    than ``least`` positive texts get no weight. Without positives every score is 0.
    """
    weights = np.zeros(BUCKETS + 1)
    if not positive or not unlabelled:
        weights[-1] = -50.0
        return weights
    seen = np.bincount(np.concatenate(positive), minlength=BUCKETS)
    used = np.flatnonzero(seen >= least)
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))

    def matrix(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        column = place[np.concatenate(rows)]
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        return row[column >= 0], column[column >= 0], len(rows)

    def margin(m: tuple, w: np.ndarray) -> np.ndarray:
        return np.bincount(m[0], w[m[1]], m[2]) + w[-1]

    def slope(m: tuple, by_row: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(m[1], by_row[m[0]], len(used)), by_row.sum()) / m[2]

    p, u = matrix(positive), matrix(unlabelled)
    w, mean, square = np.zeros(len(used) + 1), 0.0, 0.0
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        left = 1 - step / (steps + 1)  # steps shrink, so that the end doesn't depend on the last one
        at_p, at_u = margin(p, w), margin(u, w)
        chance_p, chance_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        negative = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        excess = slope(u, chance_u) - prior * slope(p, chance_p)
        gradient = prior * slope(p, chance_p - 1) + excess if negative >= 0 else -excess
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        w -= rate * left * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - decay * left, 0)  # small weights are noise
    weights[used], weights[-1] = w[:-1], w[-1]
    return weights


def _sample(docs: DataFrame, size: int) -> list[np.ndarray]:
    """Features of ``size`` documents, taken by the hash of their id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([features(t.as_py()).tobytes() for t in batch.column(0)],
                                                       pa.binary())], ["features"])
    limit = -2**63 + 2**64 * size // max(docs.count(), size) - 1  # over all 64 bits, so no share is too small
    chosen = docs.where(F.xxhash64("doc_id") <= F.lit(limit))
    return [np.frombuffer(r[0], np.int32) for r in chosen.select("text").mapInArrow(run, "features binary")
            .limit(2 * size).collect()]


def train(docs: DataFrame, labels: DataFrame, positives: int = 4000, unlabelled: int = 12000) -> np.ndarray:
    """Fit the classifier on about ``positives`` toxic and ``unlabelled`` other texts.

    ``labels`` has ``doc_id`` and ``toxic``; rows where that is null count as
    unlabelled. The class prior is the share of toxic rows among the labelled ones.
    """
    known = labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    docs = in_short_batches(docs).select("doc_id", "text")
    confirmed = docs.join(known.where("toxic = 1"), "doc_id", "left_semi")
    return fit(_sample(confirmed, positives), _sample(docs, unlabelled), min(max(prior, 1e-3), 0.9))


def toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (1 from 0.3 on).

    Null and empty texts get the score of a text without features.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            margin = column.map(lambda t: float(model.value[features(t)].sum())) + model.value[-1]
            yield 1 / (1 + np.exp(-margin.astype(float)))

    scored = in_short_batches(docs).withColumn("score", F.pandas_udf(score, "double")("text"))
    return scored.withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))


HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 = 2"


def train_outside_test(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit on three quarters of the ids; the rest measures the classifier."""
    return train(docs.where(f"NOT ({HELD_OUT})"), labels.where(f"NOT ({HELD_OUT})"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, and whether its label was held out."""
    docs = texts(spark, root).select("doc_id", "text")
    scored = toxicity(docs, train_outside_test(docs, texts(spark, root, "labels")))
    return scored.selectExpr("doc_id", f"{HELD_OUT} AS held_out", "score", "predicted")
