"""Toxicity of texts by logistic regression over hashed word n-grams and skip-grams.

Weights are trained with FTRL-proximal: each feature has its own learning rate, and the L1 penalty keeps features
at exactly zero until their evidence is strong. Only the few non-zero weights are broadcast for scoring, which
looks at every word of every text.

Defined results: NULL and empty texts get the score of the bias alone; repeated rows get equal scores; without
labelled rows every score is 0.5. Training takes at most ``Training.documents`` labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.hashing import ALPHANUMERIC, window_hashes, word_hashes
from shoplake.llm.samples import labelled_sample, logistic, score_texts, sparse_rows, split_remainder

BITS = 20
# Single words, pairs, and pairs with one or two words skipped.
PLACES = ((0,), (0, 1), (0, 2), (0, 3))


@dataclass(frozen=True)
class Training:
    documents: int = 8000
    epochs: int = 5
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 10.0
    l1_again: float = 1.0
    l2: float = 0.1


@dataclass(frozen=True)
class SparseWeights:
    bias: float
    indices: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << BITS, dtype=np.float32)
        out[self.indices] = self.weights
        return out


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram, (feature of each occurrence, first occurrence of each text)."""
    hashes, first = word_hashes(data, offsets, ALPHANUMERIC)
    for places in PLACES:
        found, begin = window_hashes(hashes, first, places)
        yield (found >> np.uint64(64 - BITS)).astype(np.int64), begin


def _encode(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    kinds = list(features(data, offsets))
    for i in range(len(rows)):
        own = np.unique(np.concatenate([found[begin[i]:begin[i + 1]] for found, begin in kinds]))
        yield own, np.ones(len(own))


def _descend(rows: list[tuple], how: Training, l1: float, allowed: np.ndarray | None = None) -> tuple[float, np.ndarray]:
    """FTRL-proximal over the rows; features outside ``allowed`` stay at zero."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias, bias_n = 0.0, 1.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        rate = (how.beta + np.sqrt(n)) / how.alpha + how.l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / rate)

    if allowed is not None:
        rows = [(label, own[allowed[own]], _) for label, own, _ in rows]
    for _ in range(how.epochs):
        for label, own, _ in rows:
            w = weights(z[own], n[own])
            gradient = float(logistic(np.float64(bias + w.sum()))) - label
            square = gradient * gradient
            sigma = (np.sqrt(n[own] + square) - np.sqrt(n[own])) / how.alpha
            z[own] += gradient - sigma * w
            n[own] += square
            bias_n += square
            bias -= gradient / np.sqrt(bias_n)
    return float(bias), weights(z, n)


def fit(rows: list[tuple], how: Training = Training()) -> SparseWeights:
    """Weights from [(label, features, _)]; each feature counts once a text.

    The L1 penalty picks the features but also shrinks their weights, so the picked ones are trained again
    under a small penalty.
    """
    _, picked = _descend(rows, how, how.l1)
    bias, final = _descend(rows, how, how.l1_again, picked != 0)
    kept = np.flatnonzero(final)
    return SparseWeights(bias, kept.astype(np.int32), final[kept].astype(np.float32))


def train(sample: DataFrame, how: Training = Training()) -> SparseWeights:
    """Weights from a bounded sample with ``text`` and a 0/1 ``label``."""
    return fit(sparse_rows(sample.select("label", "text"), _encode), how)


def score(docs: DataFrame, model: SparseWeights) -> DataFrame:
    """(doc_id, score) of every document; a feature counts once however often it occurs."""
    def of(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        dense = _dense(model)
        keys = []
        for found, begin in features(data, offsets):
            at = np.flatnonzero(dense[found])
            text = np.searchsorted(begin, at, side="right") - 1
            keys.append((text << BITS) | found[at])
        keys = np.unique(np.concatenate(keys))
        total = np.bincount(keys >> BITS, dense[keys & ((1 << BITS) - 1)], minlength=len(rows))
        return logistic(model.bias + total)

    return score_texts(docs.select("doc_id", "text"), of)


_DENSE: dict = {}


def _dense(model: SparseWeights) -> np.ndarray:
    """The full table of weights, built once in each worker and model."""
    key = (model.bias, len(model.indices), model.weights.tobytes()[:64])
    if key not in _DENSE:
        _DENSE.clear()
        _DENSE[key] = model.dense()
    return _DENSE[key]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one fifth of the documents is never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(split_remainder(5) != 0)
    model = train(labelled_sample(docs, labels, "toxic", Training().documents))
    return score(docs, model).select("doc_id", (split_remainder(5) == 0).alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
