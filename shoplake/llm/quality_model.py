"""Text quality by a factorisation machine over hashed words, structure statistics and metadata.

Every word of a text is a feature, and so is the bucket that each statistic of its structure falls in. Besides a
weight, each feature has a short vector, and each pair of features adds the product of their vectors. The sum over
all pairs is half of (square of the sum - sum of the squares), so scoring takes one pass over the words.

Defined results: a NULL or empty text is scored by its structure buckets; a missing ``n_chars`` is a bucket of its
own; repeated rows get equal scores. Training takes at most ``Training.documents`` labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.hashing import SPACED, span_hashes, table, word_bounds, word_hashes
from shoplake.llm.samples import labelled_sample, logistic, score_texts, sparse_rows, split_remainder, sums

BITS = 16
LEVELS = 16
# Characters whose share of the text is a statistic.
CLASSES = (table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", False), table(b"0123456789", False), table(b".,;:!?'\"()-", False),
           table(b"#*$%&|<>{}[]=+~^@_/\\", False), table(b"\n", False), table(b"", True))
N_STATISTICS = len(CLASSES) + 6
SIZE = (1 << BITS) + N_STATISTICS * LEVELS


@dataclass(frozen=True)
class Training:
    documents: int = 8000
    epochs: int = 6
    rank: int = 4
    rate: float = 0.05
    l2: float = 1e-4


@dataclass(frozen=True)
class Machine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def _level(share: np.ndarray) -> np.ndarray:
    """Shares in buckets that double in width, 0 apart."""
    return np.where(share > 0, np.clip(np.floor(np.log2(np.maximum(share, 1e-9))) + LEVELS - 1, 1, LEVELS - 1), 0)


def _statistics(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, words: np.ndarray, first: np.ndarray,
                ) -> np.ndarray:
    """Feature of each statistic's bucket: texts x statistics."""
    size, count = np.diff(offsets), np.diff(first)
    found = [_level(sums(member[data].astype(np.int64), offsets) / np.maximum(size, 1)) for member in CLASSES]
    again = np.zeros(len(words))
    again[2:] = (words[2:] == words[1:-1]) | (words[2:] == words[:-2])
    found.append(_level(sums(again, first) / np.maximum(count, 1)))
    starts, ends, line_first = word_bounds(data, offsets, ~table(b"\n", False))
    lines, text = span_hashes(data, starts, ends), np.repeat(np.arange(len(count)), np.diff(line_first))
    distinct = np.unique(lines ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    n_lines = np.diff(line_first)
    found.append(_level(1 - np.bincount(text[distinct], minlength=len(count)) / np.maximum(n_lines, 1)))
    found.append(np.clip(np.log2(count + 1), 0, LEVELS - 1))
    found.append(np.clip(2 * np.log2(size / np.maximum(count, 1) + 1), 0, LEVELS - 1))
    found.append(np.clip(np.log2(count / np.maximum(n_lines, 1) + 1), 0, LEVELS - 1))
    at = rows.schema.get_field_index("n_chars")
    declared = pc.fill_null(rows.column(at).cast(pa.int64()), -1).to_numpy() if at >= 0 else np.full(len(count), -1)
    found.append(np.where(declared < 0, 0, np.clip(1 + np.log2(np.maximum(declared, 0) + 1) / 1.5, 1, LEVELS - 1)))
    buckets = np.stack(found, axis=1).astype(np.int64)
    return (1 << BITS) + np.arange(N_STATISTICS) * LEVELS + buckets


def _features(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple:
    words, first = word_hashes(data, offsets, SPACED)
    statistics = _statistics(rows, data, offsets, words, first)
    return (words >> np.uint64(64 - BITS)).astype(np.int64), first, statistics


def _encode(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words, first, statistics = _features(rows, data, offsets)
    for i in range(len(rows)):
        own, times = np.unique(words[first[i]:first[i + 1]], return_counts=True)
        yield np.concatenate((own, statistics[i])), np.concatenate((times, np.ones(N_STATISTICS)))


def fit(rows: list[tuple], how: Training = Training()) -> Machine:
    """Stochastic gradient descent with a rate for each coordinate, over [(label, features, times)]."""
    weights = np.zeros(SIZE)
    vectors = np.random.default_rng(3).normal(0, 0.05, (SIZE, how.rank))
    seen, seen_v, bias = np.full(SIZE, 1e-2), np.full((SIZE, how.rank), 1e-2), 0.0
    for _ in range(how.epochs):
        for label, own, times in rows:
            scale = _scale(times[:-N_STATISTICS].sum())
            x = np.concatenate((times[:-N_STATISTICS] * scale, np.ones(N_STATISTICS)))
            # Each occurrence counts as a feature, so a word's own square enters once per occurrence.
            x2 = np.concatenate((times[:-N_STATISTICS] * scale * scale, np.ones(N_STATISTICS)))
            w, v = weights[own], vectors[own]
            total = x @ v
            value = bias + x @ w + 0.5 * float((total * total).sum() - (x2 @ (v * v)).sum())
            gradient = float(logistic(np.float64(value))) - label
            step = gradient * x + how.l2 * w
            step_v = gradient * (x[:, None] * total - x2[:, None] * v) + how.l2 * v
            seen[own] += step * step
            seen_v[own] += step_v * step_v
            weights[own] -= how.rate * step / np.sqrt(seen[own])
            vectors[own] -= how.rate * step_v / np.sqrt(seen_v[own])
            bias -= how.rate * gradient
    return Machine(float(bias), weights.astype(np.float32), vectors.astype(np.float32))


def _scale(n_words: np.ndarray) -> np.ndarray:
    """Weight of one word among ``n_words``: texts of all lengths reach similar sums."""
    return 2 / np.maximum(n_words, 1)


def train(sample: DataFrame, how: Training = Training()) -> Machine:
    """A machine from a bounded sample with ``text``, a 0/1 ``label`` and, if there, ``n_chars``."""
    return fit(sparse_rows(sample.select("label", "text", *_extra(sample)), _encode), how)


def _extra(docs: DataFrame) -> list[str]:
    return [c for c in ("n_chars",) if c in docs.columns]


def score(docs: DataFrame, model: Machine) -> DataFrame:
    """(doc_id, score) of every document, in one pass over its words."""
    shared = docs.sparkSession.sparkContext.broadcast(np.column_stack((model.weights, model.vectors)))

    def of(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        both = shared.value
        words, first, statistics = _features(rows, data, offsets)
        scale = _scale(np.diff(first))[:, None]
        known = both[words]
        linear = sums(known, first) * scale
        squares = sums(known * known, first) * scale * scale
        own = both[statistics]
        linear += own.sum(axis=1)
        squares += (own * own).sum(axis=1)
        pairs = 0.5 * (linear[:, 1:] ** 2 - squares[:, 1:]).sum(axis=1)
        return logistic(model.bias + linear[:, 0] + pairs)

    return score_texts(docs.select("doc_id", "text", *_extra(docs)), of)


def trained_on(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> Machine:
    """The machine fitted to the quality labels of ``docs``."""
    return train(labelled_sample(docs, labels, "quality", how.documents), how)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; one third of the documents is never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "n_chars")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(split_remainder(3) != 1)
    return score(docs, trained_on(docs, labels)).select(
        "doc_id", (split_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
