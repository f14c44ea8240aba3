"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its words and word beginnings, hashed to slots. The machine gives each
slot a weight and a short vector; the score adds the weights and the products of all pairs of
vectors, so that two terms that are harmless alone can be toxic together, such as an insult and
the mention of a group.

It is trained on at most `SAMPLE` labelled documents of each class. Only terms whose frequency
differs between the classes by `MIN_DEVIATIONS` standard deviations take part: the thousands of
indifferent words of a long text would otherwise drown the few that matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.llm.labelled_terms import TermHasher, fold, sample_per_class
from loomstar.llm.text import alnum_words, ids_and_bytes, row_id, unused_names

SLOTS = 1 << 18
FACTORS = 4
SAMPLE = 6000
MIN_DEVIATIONS = 4
FOLDS, HELD_OUT = 5, 0


def _terms(word: bytes) -> list[bytes]:
    return [word] + [b"<" + word[:n] for n in (4, 5, 6) if len(word) > n]


class FactorizationMachine:
    """Logistic model with a weight and a vector of `FACTORS` numbers per slot."""

    def __init__(self, bias: float, weights: np.ndarray, vectors: np.ndarray):
        self.bias, self.weights, self.vectors = bias, weights, vectors

    def margin(self, slots: np.ndarray) -> float:
        v = self.vectors[slots]
        total = v.sum(axis=0)
        return float(self.bias + self.weights[slots].sum() + 0.5 * (total @ total - (v * v).sum()))

    @staticmethod
    def _telling(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Slots whose share of documents differs clearly between the classes."""
        n = np.maximum(1, np.bincount(labels, minlength=2))
        held = [np.bincount(np.concatenate([np.empty(0, np.int32), *(r for r, y in zip(rows, labels) if y == c)]).astype(int),
                            minlength=SLOTS) for c in (0, 1)]
        share = (held[0] + held[1] + 1) / (n.sum() + 2)
        return np.abs(held[1] / n[1] - held[0] / n[0]) >= MIN_DEVIATIONS * np.sqrt(share * (1 - share) * (1 / n).sum())

    @classmethod
    def fit(cls, rows: list[np.ndarray], labels: np.ndarray, importance: np.ndarray, epochs: int = 12,
            rate: float = 0.1, decay: float = 1e-4) -> FactorizationMachine:
        """Adaptive stochastic gradient steps, one document at a time, in a fixed random order."""
        random = np.random.default_rng(7)
        telling = cls._telling(rows, labels)
        rows = [slots[telling[slots]] for slots in rows]
        share = np.clip(np.average(labels, weights=importance), 1e-3, 1 - 1e-3)
        model = cls(float(np.log(share / (1 - share))), np.zeros(SLOTS, np.float32),
                    np.where(telling[:, None], random.normal(0, 0.01, (SLOTS, FACTORS)), 0).astype(np.float32))
        past_w, past_v = np.full(SLOTS, 1e-2, np.float32), np.full((SLOTS, FACTORS), 1e-2, np.float32)
        for _ in range(epochs):
            for k in random.permutation(len(rows)):
                slots = rows[k]
                v, w = model.vectors[slots], model.weights[slots]
                total = v.sum(axis=0)
                margin = model.bias + w.sum() + 0.5 * (total @ total - (v * v).sum())
                slope = importance[k] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[k])
                if abs(slope) < 1e-3:
                    continue
                # Long documents have many terms: each takes its share of the step.
                step = slope / np.sqrt(1 + len(slots))
                g = step + decay * w
                past_w[slots] += g * g
                model.weights[slots] = w - rate * g / np.sqrt(past_w[slots])
                g = step * (total - v) + decay * v
                past_v[slots] += g * g
                model.vectors[slots] = v - 0.1 * rate * g / np.sqrt(past_v[slots])
                model.bias -= 0.01 * slope
        return model


def train(docs: DataFrame, labels: DataFrame) -> FactorizationMachine | None:
    """Fit the machine to `docs` (doc_id, text) labelled in `labels` (doc_id, toxic).

    Rows of the held-out fold and null labels are not used. None without any labelled document.
    """
    rows = labels.where("toxic is not null and doc_id is not null").where(fold(F.col("doc_id"), FOLDS) != HELD_OUT) \
        .select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    chosen = sample_per_class(rows, "toxic", SAMPLE)  # at most 2 * SAMPLE rows of two numbers

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = TermHasher(SLOTS, _terms)
        for batch in batches:
            found = [hasher(set(alnum_words(raw))).tobytes() for _, raw in ids_and_bytes(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), batch.column(2)], names=["doc_id", "slots", "toxic"])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        y = group["toxic"].to_numpy()
        held = np.bincount(y, minlength=2)
        importance = np.array([counts.get(c, 0) / max(1, held[c]) for c in (0, 1)])[y]
        model = FactorizationMachine.fit([np.frombuffer(s, np.int32) for s in group["slots"]], y, importance / importance.mean())
        return pd.DataFrame({"bias": [model.bias], "weights": [model.weights.tobytes()], "vectors": [model.vectors.tobytes()]})

    fitted = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .mapInArrow(slots, "doc_id long, slots binary, toxic int") \
        .groupBy().applyInPandas(fit, "bias double, weights binary, vectors binary").first()
    return fitted and FactorizationMachine(fitted["bias"], np.frombuffer(fitted["weights"], np.float32),
                                           np.frombuffer(fitted["vectors"], np.float32).reshape(SLOTS, FACTORS))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 on) for each row of `docs`.

    Null and empty texts get the score of a text without terms. Without labels every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        hasher = TermHasher(SLOTS, _terms, model and bytes((model.weights != 0) | model.vectors.any(axis=1)))
        for batch in batches:
            margins = np.array([model.margin(hasher(set(alnum_words(raw)))) if model else -np.inf
                                for _, raw in ids_and_bytes(batch)])
            scores = 1 / (1 + np.exp(-np.clip(margins, -500, 500))) if model else np.zeros(len(margins))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, score double, predicted int")


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without the documents that are predicted to be toxic."""
    row, = unused_names(docs, "row")
    rows = docs.withColumn(row, row_id("text"))
    bad = score_toxicity(rows.select(F.col(row).alias("doc_id"), "text"), labels).where("predicted = 1").select(F.col("doc_id").alias(row))
    return rows.join(bad, row, "left_anti").select(docs.columns)


def documents_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; held-out documents took no part in training."""
    scored = score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
    return scored.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score", "predicted")
