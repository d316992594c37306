"""Bounded samples of labelled documents for training, and helpers shared by the text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.hashing import text_blocks


def split_remainder(parts: int) -> Column:
    """A stable remainder of each document id, to set documents aside for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int, each: bool = False) -> DataFrame:
    """``docs`` with ``label`` for at most ``limit`` documents (of each label, if ``each``), by a hash of their id.

    The smallest hashes are picked. A count first tells which hashes can be among them, so the documents that are
    ranked are some ``2 * limit`` however large the corpus or one label is. Texts are not shuffled, and the picked ids
    are few by construction and broadcast. So are the sizes of the labels: a model holds every label it learns.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("_label"))
    place = F.xxhash64("doc_id") / 2.0**64 + 0.5  # evenly spread from 0 to 1
    if each:
        sizes = known.groupBy("_label").agg(F.count(F.lit(1)).alias("_size"))
        near = known.join(F.broadcast(sizes), "_label").where(place * F.col("_size") <= 2 * limit + 100)
        order = Window.partitionBy("_label").orderBy(F.xxhash64("doc_id"), "doc_id")
        picked = near.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= limit).drop("_n", "_size")
    else:
        near = known.where(place * known.count() <= 2 * limit + 100)
        picked = near.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.join(F.broadcast(picked), "doc_id").withColumnRenamed("_label", "label")


def sparse_rows(sample: DataFrame, encode: Callable) -> list[tuple]:
    """[(label, indices, values)] of a bounded sample; ``encode(rows, data, offsets)`` yields one pair a text."""
    kind = dict(sample.dtypes)["label"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            pairs = list(encode(rows, data, offsets))
            yield pa.record_batch([rows.column(rows.schema.get_field_index("label")),
                                   pa.array([i.astype(np.int32).tobytes() for i, _ in pairs], pa.binary()),
                                   pa.array([v.astype(np.float32).tobytes() for _, v in pairs], pa.binary())],
                                  names=["label", "indices", "amounts"])

    found = sample.mapInArrow(run, f"label {kind}, indices binary, amounts binary").toArrow().to_pylist()
    rows = [(r["label"], np.frombuffer(r["indices"], np.int32), np.frombuffer(r["amounts"], np.float32)) for r in found]
    # A fixed order, whatever order the tasks ended in.
    rows.sort(key=lambda r: (len(r[1]), r[1][:8].tobytes(), str(r[0])))
    return [rows[i] for i in np.random.default_rng(5).permutation(len(rows))]


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (n, or n x k) over the ranges that ``first`` bounds; 0 for empty ranges."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), dtype=np.float64)
    full = first[1:] > first[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, first[:-1][full], axis=0)
    return out


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def score_texts(docs: DataFrame, score: Callable) -> DataFrame:
    """(doc_id, score) for every document; ``score(rows, data, offsets)`` gives one number a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            yield pa.record_batch([rows.column(rows.schema.get_field_index("doc_id")),
                                   pa.array(np.asarray(score(rows, data, offsets), dtype=np.float64))],
                                  names=["doc_id", "score"])

    return docs.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
