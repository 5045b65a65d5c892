"""Words of whole Arrow batches as hashes, for operators that compare texts.

A word is a run of bytes other than space and the control characters from tab
to carriage return.  Texts are handled as one byte buffer, so the cost per word
is that of a few numpy passes.  Hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
PIECE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (xor-shift and multiply)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(0x9E3779B97F4A7C15))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64 and of its inverse, 2^bits of each."""
    base = 0x2545F4914F6CDD1D
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.ones(1, dtype=np.uint64)
        for _ in range(bits):
            p = np.concatenate([p, p * np.uint64(pow(b, len(p), 1 << 64))])
        out.append(p)
    return out[0], out[1]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each span, the same wherever the span lies."""
    up, down = _powers(max(16, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


class Words(NamedTuple):
    """Words of several texts: hash and byte range of each word in ``data``;
    text r has the words from first[r] to first[r + 1]."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text or binary column; nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def split_words(column: pa.Array, lower: bool = False, blank: np.ndarray = BLANK) -> Words:
    """The words of each text; ``lower`` ignores the case of A to Z, ``blank``
    marks the bytes between words."""
    data, at = text_bytes(column)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(at), np.int64), data)
    inside = ~blank[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(span_hashes(_byte_values(lower)[data], start, end), start, end, np.searchsorted(start, at), data)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of ``size`` consecutive words from each word on, and whether they lie in one text."""
    n = len(words.hash)
    count = max(0, n - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    factor = 1
    for k in range(size):
        factor = factor * 0x9E3779B97F4A7C15 % (1 << 64)
        out += words.hash[k : k + count] * np.uint64(factor)
    last = np.repeat(words.first[1:], np.diff(words.first))[:count]
    return mix(out), np.arange(count) + size <= last


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows in batches of about PIECE_BYTES of text, so that memory follows
    the longest text, not the number of rows."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy().astype(np.int64))
        row = 0
        while row < batch.num_rows:
            done = sizes[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(sizes, done + PIECE_BYTES)))
            yield batch.slice(row, stop - row)
            row = stop
