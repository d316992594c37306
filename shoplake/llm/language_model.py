"""Log probability of documents under a word-pair language model kept in log-frequency Bloom filters.

Counting: one scan turns the training texts into packed counts of words and of word pairs, which are added up per
block of hashes. A block then keeps its words with exact counts and its pairs in a Bloom filter. A pair's count is
quantised to a level on a logarithmic scale, and the pair is inserted once for each level up to its own. Reading a
count means probing level after level until one is missing; the level's mean count stands for it. Every pair is kept,
and each filter is sized by what it holds, so the error rate stays the same however large the corpus is.

Scoring: with c the counts, P(w | v) = (c(v w) + weight * P(w)) / (c(v) + weight) for a word w after v, and
P(w) = (c(w) + 0.1) / (tokens + 0.1 * (words + 1)). The logarithm of the upper part needs only what is stored about w,
that of the lower part only what is stored about v. So the model can be cut into segments by word: each is broadcast
by itself, within ``segment_bytes``, adds its part to every document's sum, and any number of them gives the same
score. Each segment costs one more scan of the texts, so large clusters should allow segments of several gigabytes.

Defined results: tokens are the words between white space, A-Z lower-cased, then one end of text. NULL and empty texts
are a single end. Repeated rows are scored alike, each by itself. Without training texts every token is unknown.
Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.hashing import SPACED, mix, text_blocks, word_hashes
from shoplake.session import checkpoint_root

END = np.uint64(0x5BD1E9955BD1E995)  # stands for the end of a text, and before its first word
BUCKET_BITS = 10  # words fall into 1024 buckets by hash; a segment is a run of buckets
TOKENS_AT_ONCE = 1 << 21
BITS_EACH, PROBES = 12, 4
# Lowest count of each level: powers of 1.5, rounded up.
LEVELS = np.unique(np.ceil(1.5 ** np.arange(100))).astype(np.int64)
COUNTS = "block long, words binary, word_counts binary, pairs binary, pair_counts binary"
MODEL = ("block long, block_bits int, words binary, word_counts binary, filter binary, filter_bits long, n_words long, "
         "n_tokens long, level_pairs array<long>, level_tokens array<long>")


@dataclass(frozen=True)
class Smoothing:
    """``weight``: how many observations of a context the plain word frequencies are worth."""

    weight: float = 300.0
    added: float = 0.1


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of words and ends, where each text starts)."""
    words, first = word_hashes(data, offsets, SPACED)
    return np.insert(words, first[1:], END), first[:-1] + np.arange(len(first) - 1)


def pair_keys(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A hash of each pair that begins with the bucket of its second word."""
    low = np.uint64(64 - BUCKET_BITS)
    return tokens >> low << low | mix(mix(before) + tokens) >> np.uint64(BUCKET_BITS)


def totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(counts[order], starts)


def packed_counts(docs: DataFrame, block_bits: int) -> DataFrame:
    """Packed counts of words and pairs, one row per block of hashes and couple of million tokens."""
    def pack(tokens: list, pairs: list) -> pa.RecordBatch:
        low, cut = np.uint64(64 - block_bits), []
        for found in (tokens, pairs):
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            cut.append((keys, counts.astype(np.uint32), (keys >> low).astype(np.int64)))
        rows = []
        for block in np.union1d(cut[0][2], cut[1][2]):
            row = [block]
            for keys, counts, blocks in cut:
                a, b = np.searchsorted(blocks, [block, block + 1])
                row += [keys[a:b].tobytes(), counts[a:b].tobytes()]
            rows.append(row)
        kinds = [pa.int64(), *[pa.binary()] * 4]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                               names=["block", "words", "word_counts", "pairs", "pair_counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, pairs, size = [], [], 0
        for _, data, offsets in text_blocks(batches):
            found, _ = tokens_of(data, offsets)
            before = np.concatenate(([END], found[:-1]))
            for at in range(0, len(found), TOKENS_AT_ONCE):
                tokens.append(found[at:at + TOKENS_AT_ONCE])
                pairs.append(pair_keys(tokens[-1], before[at:at + TOKENS_AT_ONCE]))
                size += len(tokens[-1])
                if size >= TOKENS_AT_ONCE:
                    yield pack(tokens, pairs)
                    tokens, pairs, size = [], [], 0
        if size:
            yield pack(tokens, pairs)

    return docs.select("text").mapInArrow(run, COUNTS)


def bit_places(keys: np.ndarray, level: int | np.ndarray, probe: int, n_bits: np.ndarray | int) -> np.ndarray:
    """Where the ``probe``-th bit of each key lies in a filter of ``n_bits``, for keys inserted at ``level``."""
    spread = mix(keys + np.asarray(level, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    step = spread >> np.uint64(31) | np.uint64(1)
    place = (spread + np.uint64(probe) * step * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return (place * np.asarray(n_bits, dtype=np.uint64) >> np.uint64(32)).astype(np.int64)


def build_block(table: pa.Table, block_bits: int) -> pa.Table:
    """One block of the model from all its packed counts."""
    def merged(keys: str, counts: str) -> tuple[np.ndarray, np.ndarray]:
        return totals(np.frombuffer(b"".join(table[keys].to_pylist()), np.uint64),
                      np.frombuffer(b"".join(table[counts].to_pylist()), np.uint32).astype(np.int64))

    words, word_counts = merged("words", "word_counts")
    pairs, counts = merged("pairs", "pair_counts")
    levels = np.searchsorted(LEVELS, counts, side="right")
    n_bits = int(levels.sum()) * BITS_EACH + 8
    bits = np.zeros(n_bits, dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = pairs[levels >= level]
        for probe in range(PROBES):
            bits[bit_places(keys, level, probe, n_bits)] = True
    row = {"block": table["block"][0].as_py(), "block_bits": block_bits, "words": words.tobytes(), "word_counts": word_counts.tobytes(),
           "filter": np.packbits(bits).tobytes(), "filter_bits": n_bits, "n_words": len(words),
           "n_tokens": int(word_counts.sum()), "level_pairs": np.bincount(levels, minlength=len(LEVELS) + 1).tolist(),
           "level_tokens": np.bincount(levels, counts, len(LEVELS) + 1).astype(np.int64).tolist()}
    kinds = [pa.int64(), pa.int32(), *[pa.binary()] * 3, *[pa.int64()] * 3, *[pa.list_(pa.int64())] * 2]
    return pa.table({name: pa.array([value], kind) for (name, value), kind in zip(row.items(), kinds)})


def train(docs: DataFrame) -> DataFrame:
    """The model of ``docs.text``, one row per block of hashes, stored in the shared checkpoint folder."""
    checkpoint_root(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    bits = BUCKET_BITS + (size >> 35).bit_length()  # a bucket gets more blocks as the texts grow beyond 32 GB

    def build(table: pa.Table) -> pa.Table:
        return build_block(table, bits)

    return packed_counts(docs, bits).groupBy("block").applyInArrow(build, MODEL).checkpoint()


class Segment:
    """The part of a model about the words of some buckets, ready to be probed."""

    def __init__(self, rows: list, block_bits: int, first_bucket: int, end_bucket: int, tokens: int, words: int, means: np.ndarray):
        self.first, self.end, self.tokens, self.n_words, self.means = first_bucket, end_bucket, tokens, words, means
        blocks, words, counts, filters, bits = zip(*sorted(rows)) if rows else [()] * 5
        rows.clear()
        self.words = np.frombuffer(b"".join(words), np.uint64)
        self.counts = np.frombuffer(b"".join(counts), np.int64)
        self.filter = np.frombuffer(b"".join(filters), np.uint8)
        self.low = np.uint64(64 - block_bits)
        shift = block_bits - BUCKET_BITS
        self.base = first_bucket << shift
        self.bits = np.zeros((end_bucket - first_bucket) << shift, np.int64)  # 0: a block without pairs
        self.starts = np.zeros_like(self.bits)
        places = np.array(blocks, np.int64) - self.base
        self.bits[places] = bits
        self.starts[places] = np.cumsum([0, *map(len, filters)])[:-1] * 8

    def holds(self, words: np.ndarray) -> np.ndarray:
        bucket = (words >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        return (bucket >= self.first) & (bucket < self.end)

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], 0)

    def pair_counts(self, keys: np.ndarray) -> np.ndarray:
        """Mean count of the highest level that each pair reaches, by probing level after level."""
        block = (keys >> self.low).astype(np.int64) - self.base
        bits, starts = self.bits[block], self.starts[block]
        reached, left, level = np.zeros(len(keys), np.int64), np.flatnonzero(bits), 0
        while len(left) and level < len(LEVELS):
            level += 1
            for probe in range(PROBES):
                place = bit_places(keys[left], level, probe, bits[left]) + starts[left]
                left = left[self.filter[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 == 1]
            reached[left] = level
        return self.means[reached]

    def parts(self, tokens: np.ndarray, before: np.ndarray, smoothing: Smoothing) -> np.ndarray:
        """This segment's part of (known, base score, score) for each token."""
        keys, at, back = np.unique(pair_keys(tokens, before), return_index=True, return_inverse=True)
        tokens, before, out = tokens[at], before[at], np.zeros((3, len(keys)))
        own = np.flatnonzero(self.holds(tokens))
        counts = self.word_counts(tokens[own])
        plain = (counts + smoothing.added) / (self.tokens + smoothing.added * (self.n_words + 1))
        out[0, own], out[1, own] = counts > 0, np.log10(plain)
        out[2, own] = np.log10(self.pair_counts(keys[own]) + smoothing.weight * plain)
        own = np.flatnonzero(self.holds(before))
        out[2, own] -= np.log10(self.word_counts(before[own]) + smoothing.weight)
        return out[:, back]


def segments(model: DataFrame, segment_bytes: int) -> Iterator[Segment]:
    """The model in segments of at most ``segment_bytes``; a single bucket may take more, 1/1024 of all words."""
    size = F.length("words") * 2 + F.length("filter")
    tokens, words, bits = (x or 0 for x in model.agg(F.sum("n_tokens"), F.sum("n_words"), F.max("block_bits")).first())
    levels = (model.select(F.posexplode(F.arrays_zip("level_pairs", "level_tokens"))).where("col.level_pairs > 0")
              .groupBy("pos").agg(F.sum("col.level_tokens") / F.sum("col.level_pairs")).collect())
    means = np.zeros(len(LEVELS) + 1)
    means[1:] = LEVELS
    for level, mean in levels:
        means[level] = mean
    bits = bits or BUCKET_BITS
    bucket = F.shiftright("block", bits - BUCKET_BITS)
    sizes = dict(model.groupBy(bucket.cast("int")).agg(F.sum(size.cast("long"))).collect())
    first, total = 0, 0
    for end in range(1, (1 << BUCKET_BITS) + 1):
        total += sizes.get(end - 1, 0)
        if end == 1 << BUCKET_BITS or total + sizes.get(end, 0) > segment_bytes:
            part = model.where((bucket >= first) & (bucket < end)).select("block", "words", "word_counts", "filter", "filter_bits")
            yield Segment(list(map(tuple, part.toLocalIterator())), bits, first, end, tokens, words, means)
            first, total = end, 0


def score_documents(docs: DataFrame, model: DataFrame, smoothing: Smoothing = Smoothing(),
                    segment_bytes: int = 128 << 20) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document."""
    context = docs.sparkSession.sparkContext
    checkpoint_root(docs.sparkSession)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, text_hash long, n_tokens long, train_tokens long, n_known double, base_score double, score double"

    def part(segment: Segment) -> DataFrame:
        """The segment's part of all sums. Unless it is the whole model, they are stored before the next segment is built, so
        the driver and the executors hold one segment at a time."""
        alone = segment.end - segment.first == 1 << BUCKET_BITS
        shared = context.broadcast(segment)
        vars(segment).clear()  # the executors read the broadcast's own copy

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in text_blocks(batches):
                tokens, starts = tokens_of(data, offsets)
                before = np.concatenate(([END], tokens[:-1]))
                parts = np.concatenate([shared.value.parts(tokens[at:at + TOKENS_AT_ONCE], before[at:at + TOKENS_AT_ONCE], smoothing)
                                        for at in range(0, len(tokens), TOKENS_AT_ONCE)], axis=1)
                known, base, score = np.add.reduceat(parts, starts, axis=1)
                yield pa.record_batch([rows.column(0), rows.column(1), pa.array(np.diff(np.append(starts, len(tokens)))),
                                       pa.array(np.full(len(rows), shared.value.tokens, np.int64)), pa.array(known), pa.array(base),
                                       pa.array(score)], names=["doc_id", "text_hash", "n_tokens", "train_tokens", "n_known", "base_score", "score"])

        sums = keyed.mapInArrow(run, schema)
        if not alone:
            sums = sums.checkpoint()
            shared.destroy()
        return sums

    parts = [part(segment) for segment in segments(model, segment_bytes)]
    if len(parts) == 1:
        added = parts[0]
    else:  # repeated rows were added up together: share the sums among them again
        copies = F.col("n") / len(parts)
        added = (reduce(DataFrame.unionAll, parts).groupBy("doc_id", "text_hash", "n_tokens", "train_tokens")
                 .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in ("n_known", "base_score", "score")])
                 .select("doc_id", "n_tokens", "train_tokens", *[(F.col(c) / copies).alias(c) for c in ("n_known", "base_score", "score")],
                         F.explode(F.sequence(F.lit(1), copies.cast("int")))))
    return added.select("doc_id", "n_tokens", F.round("n_known").cast("long").alias("n_known"), "train_tokens", "base_score", "score")


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a tenth of the documents, chosen by id, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scored = score_documents(docs, train(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
