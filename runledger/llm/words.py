"""Words, lines and their hashes over whole Arrow columns of text.

A word is a run of bytes that are not ASCII white space, so the cuts are the
same on bytes and on characters. Everything here works on one piece of a
batch at a time (about a megabyte of text, or one longer text), in numpy,
without a Python loop over words. Words, lines and word sequences are
identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: White space and ASCII punctuation, where words shall be bare.
PUNCTUATION = SPACE.copy()
PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = True

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)) | np.uint64(1)


BYTE_VALUE = constants(256, 1)
STEP = constants(64, 2)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each text begins and ends."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = PIECE_BYTES
           ) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(at, at[begin] + size, side="right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


class Hasher:
    """Hashes any span of a byte string in constant time."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_VALUE[data] * _power_table(BASE, n), out=self.total[1:])
        self.shift = _power_table(BASE_INVERSE, n + 1)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.shift[start]
                   + (end - start).astype(np.uint64))


class Words(NamedTuple):
    start: np.ndarray  # byte where each word begins
    end: np.ndarray    # and ends
    first: np.ndarray  # index of each text's first word, then the number of words


def find_words(data: np.ndarray, at: np.ndarray, separator: np.ndarray = SPACE) -> Words:
    """The words of every text; a word never runs on into the next text."""
    inside = ~separator[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    begin, stop = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1] | edge[1:-1]
    stop[:-1] &= ~inside[1:] | edge[1:-1]
    start = np.flatnonzero(begin)
    return Words(start, np.flatnonzero(stop) + 1, np.searchsorted(start, at))


def windows(first: np.ndarray, width: int) -> np.ndarray:
    """Indexes of the words at which a window of ``width`` words of one text begins."""
    n = np.diff(first)
    whole = np.maximum(n - width + 1, 0)
    return np.repeat(first[:-1] - np.cumsum(whole) + whole, whole) + np.arange(whole.sum())


def sequence_hash(words: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each start on, in their order."""
    total = np.full(len(start), width, np.uint64)
    for k in range(width):
        total += words[start + k] * STEP[k]
    return mix(total)


def span_hashes(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words from each start up to its end, in their order."""
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power_table(BASE, len(words)), out=total[1:])
    return mix((total[end] - total[start]) * _power_table(BASE_INVERSE, len(total))[start]
               + (end - start).astype(np.uint64))


def run_hashes(words: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Hash of the words from each edge up to the next, in their order."""
    return span_hashes(words, edges[:-1], edges[1:])


def as_lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column holding ``sizes`` consecutive values in each row."""
    at = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=at[1:])
    return pa.ListArray.from_arrays(pa.array(at), pa.array(values, kind))
