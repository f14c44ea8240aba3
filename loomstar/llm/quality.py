"""Text quality scores learned from positive and unlabelled documents.

Trusted good documents are easy to name; a fair sample of bad ones is not. The classifier is
therefore trained on good documents and on unlabelled web text, of which an estimated share
`prior` is good as well. It minimises the non-negative unbiased risk

    prior * loss(good as good) + max(0, loss(unlabelled as bad) - prior * loss(good as bad)),

where the maximum keeps the model from pushing the estimate for bad text below zero.

Features describe form, not topic: frequencies of token shapes, repetition, symbols, lengths.
At most `SAMPLE` documents of either kind are used for training.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.llm.labelled_terms import fold, sample_per_class
from loomstar.llm.text import ids_and_bytes

SHAPES = 128
STATISTICS = 12
SAMPLE = 8000
HIDDEN = 16
FOLDS, HELD_OUT = 3, 1

_SHAPE = bytes(48 if 48 <= c <= 57 else 65 if 65 <= c <= 90 else 97 if 97 <= c <= 122 or c >= 128 else c for c in range(256))
_RUN = re.compile(rb"a{2,}|A{2,}|0{2,}")


def describe(raw: bytes) -> np.ndarray:
    """Feature vector of a text; all zeros for a text without words."""
    out = np.zeros(SHAPES + STATISTICS, np.float32)
    words = raw.split()
    n = len(words)
    if not n:
        return out
    flat = raw.translate(_SHAPE)
    for shape, times in Counter(_RUN.sub(lambda m: m[0][:1], flat).split()).items():
        out[zlib.crc32(shape) % SHAPES] += times / n
    out[:SHAPES] = np.sqrt(out[:SHAPES])
    counts = Counter(words)
    letters, size = flat.count(b"a"), len(raw)
    out[SHAPES:] = (
        sum(map(eq, words, words[1:])) / n, len(counts) / n, max(counts.values()) / n, np.log1p(n) / 10,
        letters / size, flat.count(b"A") / size, flat.count(b"0") / size, raw.count(b"\n") / n,
        (size - letters - n) / size, size / n / 20, len(set(raw.split(b"\n"))) / (raw.count(b"\n") + 1),
        raw.count(b".") / n)
    return out


class QualityModel:
    """A small network with one hidden layer over standardised features."""

    def __init__(self, mean, scale, w1, b1, w2, b2):
        self.parts = [np.asarray(p, np.float64) for p in (mean, scale, w1, b1, w2, b2)]

    def margins(self, x: np.ndarray) -> np.ndarray:
        mean, scale, w1, b1, w2, b2 = self.parts
        return np.maximum(0, np.clip((x - mean) / scale, -10, 10) @ w1 + b1) @ w2 + b2

    @classmethod
    def fit(cls, good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.01) -> QualityModel:
        random = np.random.default_rng(11)
        both = np.concatenate([good, unlabelled]).astype(np.float64)
        mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.01
        x, n = np.clip((both - mean) / scale, -10, 10), len(good)
        w = [random.normal(0, 0.1, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.1, HIDDEN), np.zeros(1)]
        first, second = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w]
        for step in range(1, steps + 1):
            hidden = np.maximum(0, x @ w[0] + w[1])
            p = 1 / (1 + np.exp(-np.clip(hidden @ w[2] + w[3], -30, 30)))
            # Sigmoid loss: p as bad, 1 - p as good; its slope is p * (1 - p) either way.
            bad_risk = p[n:].mean() - prior * p[:n].mean()
            slope, curve = np.empty(len(x)), p * (1 - p)
            if bad_risk >= 0:
                slope[:n], slope[n:] = -2 * prior * curve[:n] / n, curve[n:] / (len(x) - n)
            else:  # step back from the overfitted part alone
                slope[:n], slope[n:] = prior * curve[:n] / n, -curve[n:] / (len(x) - n)
            back = slope[:, None] * w[2] * (hidden > 0)
            grads = [x.T @ back + 1e-4 * w[0], back.sum(axis=0), hidden.T @ slope + 1e-4 * w[2], slope.sum(keepdims=True)]
            for k, g in enumerate(grads):
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                w[k] -= rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
        return cls(mean, scale, *w)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [describe(raw).tobytes() for _, raw in ids_and_bytes(batch)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), batch.column(2)], names=["doc_id", "x", "good"])


def train(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit the model to `docs` (doc_id, text) and the good ones of `labels` (doc_id, quality).

    Labels of the held-out fold are not used, and neither are labels of bad documents, except
    that the prior is the share of good ones among the labels used. None without a good one.
    """
    in_fold = fold(F.col("doc_id"), FOLDS) != HELD_OUT
    known = labels.where("quality is not null and doc_id is not null").where(in_fold)
    prior = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    good = sample_per_class(known.where("quality = 1").select("doc_id", F.lit(1).alias("good")).distinct(), "good", SAMPLE)
    others = sample_per_class(docs.where("doc_id is not null").where(in_fold).select("doc_id", F.lit(0).alias("good")), "good", SAMPLE)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["good", "doc_id"])
        x, y = np.stack([np.frombuffer(b, np.float32) for b in group["x"]]), group["good"].to_numpy()
        if not y.any() or y.all():
            return pd.DataFrame({"parts": pd.Series(dtype=object)})
        model = QualityModel.fit(x[y == 1], x[y == 0], min(prior, 0.98))
        return pd.DataFrame({"parts": [[p.ravel().tolist() for p in model.parts]]})

    # Both samples are bounded, so they can be sent to every task.
    fitted = docs.select("doc_id", "text").join(F.broadcast(good.unionByName(others)), "doc_id") \
        .mapInArrow(_features, "doc_id long, x binary, good int") \
        .groupBy().applyInPandas(fit, "parts array<array<double>>").first()
    if not fitted:
        return None
    mean, scale, w1, b1, w2, b2 = map(np.array, fitted["parts"])
    return QualityModel(mean, scale, w1.reshape(-1, HIDDEN), b1, w2, b2)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1 from 0.5 on) for each row of `docs`.

    Null, empty and blank texts get the score of a text without words. Without a labelled good
    document every score is 0.
    """
    model = train(docs, labels)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([describe(raw) for _, raw in ids_and_bytes(batch)]).reshape(-1, SHAPES + STATISTICS)
            scores = 1 / (1 + np.exp(-np.clip(model.margins(x), -500, 500))) if model else np.zeros(len(x))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, score double, predicted int")


def documents_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; labels of held-out documents took no part in training."""
    scored = score_quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
    return scored.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score", "predicted")
