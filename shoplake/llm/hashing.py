"""Hashes of all words of a batch of texts at once, straight from the Arrow buffer.

A word's hash is a polynomial over its bytes. With the running sum of ``byte * BASE**position`` over the buffer,
the hash of any word is one subtraction and one multiplication by the inverse power, so a whole batch costs a few
passes of numpy whatever the number of words. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once. Longer texts are handled alone, their words in pieces of this size.
BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


def table(chars: bytes, above_ascii: bool) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    found = np.zeros(256, dtype=bool)
    found[list(chars)] = True
    found[128:] = above_ascii
    return found


#: Words between ASCII white space, and words of letters and digits (all non-ASCII characters count as letters).
SPACED = table(bytes(i for i in range(128) if i not in (32, 9, 10, 11, 12, 13)), True)
ALPHANUMERIC = table(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple]:
    """(rows, data, offsets) for runs of rows with about ``BLOCK`` bytes of text; NULL texts are empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string())
        texts = pc.fill_null(texts, "") if texts.null_count else texts
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK, side="right")) - 1)
            yield batch.slice(start, end - start), data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
            start = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): byte spans of the words; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""
    inside = member[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


_POWERS: dict[str, np.ndarray] = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < n:
        size = max(n, BLOCK + 4096)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = FOLD) -> np.ndarray:
    """A 64-bit hash of each byte span, after mapping bytes by ``fold``; spans are in order and don't overlap."""
    out, at, values = np.empty(len(starts), dtype=np.uint64), 0, _BYTE[fold]
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, side="right")))
        low = starts[at]
        up, down = _powers(int(ends[to - 1] - low) + 1)
        total = np.zeros(int(ends[to - 1] - low) + 1, dtype=np.uint64)
        np.cumsum(values[data[low:ends[to - 1]]] * up[:len(total) - 1], out=total[1:])
        begin = starts[at:to] - low
        out[at:to] = (total[ends[at:to] - low] - total[begin]) * down[begin]
        at = to
    return mix(out)


def word_hashes(data: np.ndarray, offsets: np.ndarray, member: np.ndarray = ALPHANUMERIC) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): case-folded hashes of all words; text ``i`` has ``hashes[first[i]:first[i + 1]]``."""
    starts, ends, first = word_bounds(data, offsets, member)
    return span_hashes(data, starts, ends), first


def window_hashes(hashes: np.ndarray, first: np.ndarray, places: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words at ``places`` relative to each word, as (hashes, first) like ``word_hashes``.

    (0, 1, 2, 3) gives 4-word shingles, (0, 2) skips one word. Windows don't reach into the next text.
    """
    counts = np.maximum(np.diff(first) - places[-1], 0)
    begin = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], counts)
    total = np.full(len(at), len(places) * 31 + places[-1], dtype=np.uint64)
    for place in places:
        total = mix(total * _BASE + hashes[at + place])
    return total, begin
