"""Exact byte-pair encoding and decoding of whole texts for a published word-level vocabulary.

Merges are not replayed. A sequence of tokens is the encoding of a word exactly when every neighbouring pair would
also stay two tokens on its own. So the encoder takes the longest token at each place, found by one Aho-Corasick
pass, checks it against its predecessor in a table of compatible pairs, and falls back to the next shorter token,
or a step back, where they clash. Places that led nowhere are remembered, which keeps the time linear. Words repeat,
so each worker keeps the codes of words it has met, up to a fixed number.

Decoding looks tokens up in one long string by their offsets.

Defined results: NULL is encoded as the empty text; texts without a token give no ids and an empty string; repeated
rows get equal ids. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC, Lowercase

# Marks the end of a word inside the encoder; it is not in the alphabet that stands for bytes.
END = "\n"
WORDS_KEPT = 300_000
# Separators of str.split() that the vocabulary's own pattern treats as symbols.
_CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class _Filled(dict):
    """A dictionary that computes the values of missing keys."""

    def __init__(self, fill: Callable):
        super().__init__()
        self.fill = fill

    def __missing__(self, key: str) -> tuple[bytes, str]:
        value = self[key] = self.fill(key)
        return value


class WordPieces:
    """Encoder and decoder of one vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        own = {(t[:-len(suffix)] + END if t.endswith(suffix) and t != suffix else t): i for t, i in model["vocab"].items()}
        inner = lambda t: t[:-len(suffix)] + END if t.endswith(suffix) else t
        self.ranks = {(inner(a), inner(b)): i for i, (a, b) in enumerate(model["merges"])}
        self.text_of = {i: t for t, i in own.items()}
        # Tokens that merging never produces, even from their own text, can't be in an encoding.
        self.ids = {t: i for t, i in own.items() if self._merge(t) == [t]}
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        self.size = max(self.text_of) + 1
        self.lengths, self.shorter = [0] * self.size, [-1] * self.size
        for token, i in self.ids.items():
            self.lengths[i] = len(token)
            self.shorter[i] = next((self.ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), -1)
        self.compatible: dict[int, bool] = {}  # by first token * size + second token
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.splitter = Tokenizer.from_str(definition).pre_tokenizer
        self.bytes_as = byte_alphabet()
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        names = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        pieces = [names.get(i, "") for i in range(max(names) + 1)]
        self.offsets = [0, *np.cumsum([len(p) for p in pieces]).tolist()]
        self.letters = "".join(pieces)
        self.chunks = _Filled(self._encode_chunk)
        self.words: dict[str, list[int]] = {}

    def _merge(self, text: str) -> list[str]:
        """Byte-pair merges replayed step by step, for the short texts the tables are made of."""
        parts = [*text[:-2], text[-2:]] if text.endswith(END) and len(text) > 1 else [*text]
        while len(parts) > 1:
            ranks = [self.ranks.get(pair, 1 << 30) for pair in zip(parts, parts[1:])]
            rank = min(ranks)
            if rank == 1 << 30:
                break
            at = ranks.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, left: int, right: int) -> bool:
        """Whether two tokens side by side stay as they are; a new entry of the table."""
        if len(self.compatible) > 2 * WORDS_KEPT:
            self.compatible.clear()
        a, b = self.text_of[left], self.text_of[right]
        fits = self.compatible[left * self.size + right] = self._merge(a + b) == [a, b]
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word in the byte alphabet, ``END`` included."""
        whole = self.ids.get(word)
        if whole is not None:
            return [whole]
        length = len(word)
        longest = [-1] * (length + 1)
        for end, (n, token) in self.automaton.iter(word):
            longest[end - n + 1] = token  # ends rise, so the longest token of each place stays
        lengths, shorter, compatible, size = self.lengths, self.shorter, self.compatible, self.size
        token, at, last, found, dead = longest[0], 0, -1, [], set()
        while at < length:
            while token >= 0:
                if not dead or at + lengths[token] not in dead:
                    if last < 0:
                        break
                    fits = compatible.get(last * size + token)
                    if fits or fits is None and self._fit(last, token):
                        break
                token = shorter[token]
            if token >= 0:
                found.append(token)
                at += lengths[token]
                last, token = token, longest[at]
            elif found:
                dead.add(at)
                token = found.pop()
                at -= lengths[token]
                last = found[-1] if found else -1
            else:
                raise ValueError(f"the vocabulary cannot spell {word!r}")
        return found

    def _encode_chunk(self, chunk: str) -> tuple[bytes, str]:
        """Ids, as bytes, and decoded text of a stretch without white space."""
        if not chunk.isascii() and any(unicodedata.category(c) == "Cn" for c in chunk):
            # Characters newer than Python's tables: the tokenizers library knows their case and class.
            chunk = Lowercase().normalize_str(chunk)
            ids = sum((self.encode_word(piece + END) for piece, _ in self.splitter.pre_tokenize_str(chunk)), [])
            return array("i", ids).tobytes(), self.decode(ids)
        ids = []
        # A word, perhaps with one sign after it, needs no pattern.
        if chunk.isalpha():
            pieces = [chunk]
        elif chunk[:-1].isalpha() and chunk[-1] in ".,;:!?":
            pieces = [chunk[:-1], chunk[-1]]
        else:
            pieces = self.pattern.findall(chunk)
        for piece in pieces:
            known = self.words.get(piece)
            if known is None:
                if len(self.words) > WORDS_KEPT:
                    self.words.clear()
                spelt = piece if piece.isascii() and piece.isprintable() else "".join(
                    [self.bytes_as[b] for b in piece.encode("utf-8")])
                known = self.words[piece] = self.encode_word(spelt + END)
            ids += known
        return array("i", ids).tobytes(), self.decode(ids)

    def _plain(self, text: str) -> list[tuple[bytes, str]]:
        if not unicodedata.is_normalized("NFC", text):
            text = NFC().normalize_str(text)  # orders some marks in its own way
        if "Σ" in text:  # lower-cased by itself, whatever its place in the word
            text = text.replace("Σ", "σ")
        text = text.lower()
        parts = regex.split(r"\p{White_Space}+", text) if any(c in text for c in _CONTROLS) else text.split()
        chunks = self.chunks
        if len(chunks) > WORDS_KEPT:
            chunks.clear()
        return [chunks[p] for p in parts]

    def encode_and_decode(self, text: str) -> tuple[bytes, str]:
        """Ids of ``text`` as 32-bit integers in bytes, and the text they decode to."""
        if self.specials and "<|" in text:
            codes = []
            for part in self.specials.split(text):
                own = self.special.get(part)
                codes += self._plain(part) if own is None else [(np.int32(own).tobytes(), self.decode([own]))]
        else:
            codes = self._plain(text)
        return b"".join([c[0] for c in codes]), " ".join([c[1] for c in codes if c[0]])

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_and_decode(text)[0], np.int32).tolist()

    def decode(self, ids: list[int]) -> str:
        offsets, letters = self.offsets, self.letters
        return " ".join([letters[offsets[i]:offsets[i + 1]] for i in ids])


_LOADED: dict[int, WordPieces] = {}


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids, decoded) of every document; ``vocabulary`` is a tokenizer file that the driver can read."""
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _LOADED:
            _LOADED.clear()
            _LOADED[key] = WordPieces(shared.value)
        pieces = _LOADED[key]
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                codes = [pieces.encode_and_decode(t or "") for t in rows.column(1).to_pylist()]
                offsets = np.concatenate(([0], np.cumsum([len(ids) // 4 for ids, _ in codes]))).astype(np.int32)
                ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join([ids for ids, _ in codes]), np.int32))
                yield pa.record_batch([rows.column(0), ids, pa.array([text for _, text in codes], pa.string())],
                                      names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>, decoded string")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    coded = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_vocabulary())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
