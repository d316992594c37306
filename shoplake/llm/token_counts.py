"""Token counts of documents under a unigram model, without writing the tokens.

The best segmentation of a word into pieces is found by dynamic programming over its characters: the best score of
a prefix follows from the best scores of shorter prefixes. Distinct words are put in a trie, laid out as the sorted
list of words, and the scores along a path are computed once and shared by every word below it. Each word's count is
kept and added up for the documents.

Defined results: NULL, empty and blank texts have no tokens; repeated rows get equal counts. A character without a
piece counts one token for each of its bytes. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

SPACE = "▁"  # stands before each word in the vocabulary
WORDS_KEPT = 400_000
CHARS_AT_ONCE = 4_000_000


def piece_scores(vocabulary: str) -> dict[str, float]:
    """Log probability of each piece of a vocabulary file.

    The file ranks its pieces but has no probabilities, so frequencies follow Zipf's law: one over the rank.
    """
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    plain = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())
             if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(plain, 1)}


def count_words(words: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """Number of tokens in the best segmentation of each word; of equally good ones, the shortest."""
    longest = max(map(len, scores), default=1)
    lowest = min(scores.values(), default=0.0) - 10
    counts: dict[str, int] = {}
    best, tokens = [0.0], [0]  # for each prefix of the current path
    before = ""
    get = scores.get
    for word in sorted(words):
        path = SPACE + word
        at, end = 0, min(len(before), len(path))
        while at < end and before[at] == path[at]:
            at += 1
        del best[at + 1:], tokens[at + 1:]
        for end in range(at + 1, len(path) + 1):
            n_bytes = len(path[end - 1].encode("utf-8", "replace"))
            top, fewest = best[end - 1] + lowest * n_bytes, tokens[end - 1] + n_bytes
            for start in range(max(0, end - longest), end):
                score = get(path[start:end])
                if score is not None:
                    score += best[start]
                    if score > top or score == top and tokens[start] + 1 < fewest:
                        top, fewest = score, tokens[start] + 1
            best.append(top)
            tokens.append(fewest)
        counts[word] = tokens[-1]
        before = path
    return counts


def token_counts(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """(doc_id, n_tokens) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            start, texts = 0, batch.column(1)
            while start < len(batch):
                split, size, end = [], 0, start
                while end < len(batch) and size < CHARS_AT_ONCE:
                    text = texts[end].as_py() or ""
                    split.append(text.split())
                    size += len(text)
                    end += 1
                if len(known) > WORDS_KEPT:
                    known.clear()
                known.update(count_words(set().union(*split).difference(known), shared.value))
                count = known.__getitem__
                yield pa.record_batch([batch.column(0).slice(start, end - start),
                                       pa.array([sum(map(count, words)) for words in split], pa.int64())],
                                      names=["doc_id", "n_tokens"])
                start = end

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), piece_scores(vocabulary))
