"""Language of texts: multinomial logistic regression on TF-IDF character n-grams.

Inverse document frequencies come from all documents that may be learned from. The weights are trained with
follow-the-regularised-leader under an elastic-net penalty on a bounded sample of each language, and a temperature
fitted on sample rows set aside makes the scores honest probabilities. Prediction reads whole texts.

Defined results: NULL texts and texts without a letter are ``und`` with score 0; repeated rows get equal answers;
if there is nothing to learn from, every text is ``und``. A language needs one labelled document to be known. Texts of
any length are read whole, long ones in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.hashing import BLOCK, FOLD, mix, text_blocks
from shoplake.llm.samples import labelled_sample, sparse_rows, split_remainder, sums

BITS = 15
LENGTHS = (1, 2, 3)
UNKNOWN = "und"
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True


@dataclass(frozen=True)
class Training:
    per_language: int = 1000
    epochs: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, (feature of each n-gram, first n-gram of each text); A-Z count as a-z."""
    begins = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]  # in characters
    chars = np.frombuffer(FOLD[data].tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
    for n in LENGTHS:
        counts = np.maximum(np.diff(begins) - n + 1, 0)
        first = np.concatenate(([0], np.cumsum(counts)))
        at = np.arange(first[-1]) + np.repeat(begins[:-1] - first[:-1], counts)
        key = np.full(len(at), n, dtype=np.uint64)
        for k in range(n):
            key = (key << np.uint64(20)) ^ chars[at + k]
        yield (mix(key) >> np.uint64(64 - BITS)).astype(np.int64), first


def _next_char(data: np.ndarray, at: int) -> int:
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at += 1
    return min(at, len(data))


def bucket_counts(data: np.ndarray, block: int = BLOCK) -> np.ndarray:
    """Times of each n-gram bucket in one text, read in pieces, so a long text takes little more memory than its own."""
    counts, at = np.zeros(1 << BITS, dtype=np.int64), 0
    while at < len(data):
        end = cut = _next_char(data, at + block)
        for _ in range(max(LENGTHS) - 1):  # n-grams belong to the piece that they start in and may reach beyond it
            end = _next_char(data, end + 1)
        n = np.count_nonzero((data[at:cut] & 0xC0) != 0x80)
        for found, _ in ngrams(data[at:end], np.array([0, end - at])):
            counts += np.bincount(found[:n], minlength=1 << BITS)
        at = cut
    return counts


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each n-gram bucket over all of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(1 << BITS, dtype=np.int64), 0
        for rows, data, offsets in text_blocks(batches):
            n += len(rows)
            if len(data) > BLOCK:  # one long text
                seen += bucket_counts(data) > 0
                continue
            kinds = list(ngrams(data, offsets))
            for i in range(len(rows)):
                own = np.zeros(1 << BITS, dtype=bool)
                for found, first in kinds:
                    own[found[first[i]:first[i + 1]]] = True
                seen += own
        kept = np.flatnonzero(seen)
        yield pa.record_batch({"bucket": pa.array(np.concatenate((kept, [-1]))), "n": pa.array(np.concatenate((seen[kept], [n])))})

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    bucket, n = rows.column("bucket").to_numpy(), rows.column("n").to_numpy()
    total, seen = int(n[bucket < 0].sum()), np.zeros(1 << BITS)
    seen[bucket[bucket >= 0]] = n[bucket >= 0]
    return np.log((1 + total) / (1 + seen)) + 1


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit(rows: list[tuple], idf: np.ndarray, how: Training = Training()) -> LanguageModel:
    """Model from [(language, buckets, times)]; every fifth row is kept for the temperature."""
    languages = sorted({label for label, _, _ in rows})
    z, n = np.zeros((len(idf), len(languages))), np.zeros((len(idf), len(languages)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        rate = (how.beta + np.sqrt(n)) / how.alpha + how.l2
        return np.where(np.abs(z) <= how.l1, 0.0, (np.sign(z) * how.l1 - z) / rate)

    def scaled(own: np.ndarray, times: np.ndarray) -> np.ndarray:
        x = times * idf[own]
        return SCALE * x / max(x.sum(), 1e-9)

    held = rows[::5] if len(rows) >= 50 else rows
    learned = [r for i, r in enumerate(rows) if i % 5] if len(rows) >= 50 else rows
    for _ in range(how.epochs):
        for label, own, times in learned:
            x, w = scaled(own, times), weights(z[own], n[own])
            error = _softmax(x @ w)
            error[languages.index(label)] -= 1
            gradient = x[:, None] * error
            sigma = (np.sqrt(n[own] + gradient ** 2) - np.sqrt(n[own])) / how.alpha
            z[own] += gradient - sigma * w
            n[own] += gradient ** 2
    final = weights(z, n)
    logits = np.array([scaled(own, times) @ final[own] for _, own, times in held]).reshape(len(held), len(languages))
    right = np.array([languages.index(label) for label, _, _ in held], dtype=int)
    choices = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(held)), right] + 1e-12).mean() for t in choices] if len(held) else [0]
    return LanguageModel(languages, idf, final, float(choices[int(np.argmin(loss))]))


SCALE = 10.0  # of a text's features, so that weights stay small


def _encode(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if len(data) > BLOCK:  # one long text
        counts = bucket_counts(data)
        yield np.flatnonzero(counts), counts[counts > 0]
        return
    kinds = list(ngrams(data, offsets))
    for i in range(len(rows)):
        yield np.unique(np.concatenate([found[first[i]:first[i + 1]] for found, first in kinds]), return_counts=True)


def train(docs: DataFrame, how: Training = Training()) -> LanguageModel:
    """A model from all ``docs`` with ``text`` and ``lang``: frequencies from all, weights from a bounded sample."""
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sample = labelled_sample(known.select("doc_id", "text"), known, "lang", how.per_language, each=True)
    return fit(sparse_rows(sample.select("label", "text"), _encode), document_frequencies(known), how)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every document."""
    # One row a bucket: its weight in each language, then its share of the text's length.
    merged = np.column_stack((model.idf[:, None] * model.weights, model.idf)).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(merged)
    languages, temperature = np.array([*model.languages, UNKNOWN], dtype=object), model.temperature

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = np.ascontiguousarray(shared.value.T)
        for rows, data, offsets in text_blocks(batches):
            if len(data) > BLOCK:  # one long text
                total = (bucket_counts(data) @ shared.value)[None, :]
            else:  # one language at a time, so memory doesn't grow with their number
                kinds = list(ngrams(data, offsets))
                total = np.column_stack([sum(sums(weights[found], first) for found, first in kinds) for weights in columns])
            lettered = sums(_ASCII_LETTER[data], offsets) > 0
            for i in np.flatnonzero(~lettered & (np.diff(offsets) > 0)):
                lettered[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")))
            best, score = np.full(len(rows), len(languages) - 1), np.zeros(len(rows))
            if len(languages) > 1:
                odds = _softmax(SCALE * total[:, :-1] / np.maximum(total[:, -1:], 1e-9) / temperature)
                best[lettered], score[lettered] = odds.argmax(axis=1)[lettered], odds.max(axis=1)[lettered]
            yield pa.record_batch([rows.column(rows.schema.get_field_index("doc_id")), pa.array(languages[best], pa.string()),
                                   pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one quarter of the documents is never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs.where(split_remainder(4) != 2))
    return predict(docs, model).select("doc_id", (split_remainder(4) == 2).alias("held_out"), "lang_pred", "score")
