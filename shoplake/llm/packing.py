"""Fixed-length training sequences packed from token ids, as binary matrices.

Documents are encoded, ended with an end-of-text id, and split where they are longer than a sequence. The pieces
are packed best-fit-decreasing: from the longest to the shortest, each goes to the sequence with the least room
that still holds it. A segment tree over room finds that sequence in a few steps. Each task packs its own pieces,
some millions of tokens at a time, so ids are never shuffled and memory is bounded; a rerun gives the same rows.

Each output row is one matrix of up to ``ROWS`` sequences: little-endian ids, row after row, with the positions of
the ids in their document pieces, which restart at every piece. ``segments`` holds, for every sequence, the running
ends of its pieces from 0 on. ``doc_ids`` and ``doc_offsets`` say where each piece comes from, so that documents can
be put together again. Unused places hold the end-of-text id and position 0.

Defined results: NULL and empty texts are one end-of-text id; repeated rows are packed once each; an empty table
gives no rows.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

LENGTH = 2048
ROWS = 16
TOKENS_AT_ONCE = 4_000_000
# How the byte-level vocabulary cuts text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANKS = 10_000
BLANK_RUN = regex.compile(rf"\p{{White_Space}}{{{LONG_BLANKS},}}+")
SCHEMA = ("n_sequences int, ids binary, positions binary, segments array<array<int>>, doc_ids array<array<long>>, "
          "doc_offsets array<array<long>>")


class RoomTree:
    """Sequences by the room they have left; the nodes of the tree count the sequences below them."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.held: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.held[room].append(sequence)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """(room, sequence) with the least room that is at least ``need``, removed from the tree."""
        count, node = self.count, need + self.leaves
        while not count[node]:  # up to the first ancestor with a filled tree on its right
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not count[node]:
                node += 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.held[room].pop()


def best_fit_decreasing(lengths: np.ndarray, most: int) -> list[list[int]]:
    """Pieces of each sequence; no piece is longer than ``most``."""
    tree, sequences = RoomTree(most), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        found = tree.take(need)
        if found is None:
            found = most, len(sequences)
            sequences.append([])
        room, sequence = found
        sequences[sequence].append(piece)
        tree.add(room - need, sequence)
    return sequences


def byte_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of ``text``. The encoder's pattern overflows its stack on very long blank runs, so these are cut out: by the
    pattern, all blanks of a run but the last are one piece if more text follows."""
    if len(text) < LONG_BLANKS:
        return encoding.encode_ordinary(text)
    ids, at = [], 0
    for run in BLANK_RUN.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at:run.start()])
        ids += encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def pack(doc_ids: list[int], encoded: list[bytes], pad: int, length: int = LENGTH) -> Iterator[dict]:
    """Matrices of the packed pieces of some documents."""
    sizes = np.array([len(e) // 4 for e in encoded])
    flat = np.frombuffer(b"".join(encoded), np.int32)
    begin, n_pieces = np.cumsum(sizes) - sizes, -(-sizes // length)
    owner = np.repeat(np.arange(len(sizes)), n_pieces)
    offset = (np.arange(len(owner)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)) * length
    lengths = np.minimum(sizes[owner] - offset, length)
    sequences = best_fit_decreasing(lengths, length)
    for low in range(0, len(sequences), ROWS):
        some = sequences[low:low + ROWS]
        ids, positions = np.full((len(some), length), pad, np.int32), np.zeros((len(some), length), np.int32)
        ends = []
        for row, pieces in enumerate(some):
            at, own = 0, [0]
            for piece in pieces:
                n, start = lengths[piece], begin[owner[piece]] + offset[piece]
                ids[row, at:at + n] = flat[start:start + n]
                positions[row, at:at + n] = np.arange(n)
                at += int(n)
                own.append(at)
            ends.append(own)
        yield {"n_sequences": len(some), "ids": ids.tobytes(), "positions": positions.tobytes(), "segments": ends,
               "doc_ids": [[doc_ids[owner[p]] for p in pieces] for pieces in some],
               "doc_offsets": [offset[pieces].tolist() for pieces in some]}


def packed_sequences(docs: DataFrame, ranks_file: str, length: int = LENGTH) -> DataFrame:
    """All of ``docs`` as packed matrices; ``ranks_file`` is a vocabulary file that the driver can read."""
    with open(ranks_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, shared.value.splitlines())}
        encoding, end = byte_encoder(ranks), len(ranks)
        fields = pa.schema([("n_sequences", pa.int32()), ("ids", pa.binary()), ("positions", pa.binary()),
                            ("segments", pa.list_(pa.list_(pa.int32()))), ("doc_ids", pa.list_(pa.list_(pa.int64()))),
                            ("doc_offsets", pa.list_(pa.list_(pa.int64())))])
        owners, held, size = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            rows = []
            for matrix in pack(owners, held, end, length):
                rows.append(matrix)
                if len(rows) == 16:
                    yield pa.RecordBatch.from_pylist(rows, fields)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, fields)

        for batch in batches:
            for owner, text in zip(batch.column(0), batch.column(1)):
                owners.append(owner.as_py())
                held.append(array("i", [*encode_text(encoding, text.as_py() or ""), end]).tobytes())
                size += len(held[-1]) // 4
                if size > TOKENS_AT_ONCE:
                    yield from flush()
                    owners, held, size = [], [], 0
        if held:
            yield from flush()

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def token_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as packed sequences of 2,048 ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packed_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
