"""Word and window hashes of whole Arrow batches of text.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All hashes are 64-bit and depend on the content
alone, so equal text has equal hashes on every executor and in every run. They
are computed with prefix sums over the bytes of many documents at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WORD = 1 << 64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for at least ``n`` places."""
    if len(_POWERS[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, _WORD))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


def _sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(len(values) + 1)[0][:len(values)], out=out[1:])
    return out


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of bounds."""
    sums = _sums(values)
    return mix((sums[end] - sums[start]) * _powers(len(values) + 1)[1][start]
               + (end - start).astype(np.uint64))


@cache
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


@cache
def _is_word_byte() -> np.ndarray:
    table = np.ones(256, bool)
    table[list(SPACES)] = False
    return table


@dataclass
class Block:
    """Some documents: their rows in the batch, UTF-8 bytes and byte bounds."""

    batch: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def words(self, fold_case: bool = False) -> Words:
        inside = _is_word_byte()[self.data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        # A document's end also ends a word.
        cuts = self.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes = span_hashes(_byte_values(fold_case)[self.data], start, end)
        return Words(start, end, hashes, np.searchsorted(start, self.bounds))


@dataclass
class Words:
    """Words of a block: byte bounds, hashes, and each document's first word."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``size`` words inside one document."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        doc = self.doc
        at = np.flatnonzero(doc[:n] == doc[size - 1:])
        return at, span_hashes(self.hashes, at, at + size)


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of about ``limit`` bytes of text.

    A longer document makes a block of its own; null text counts as empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
        _, offsets, data = text.buffers()
        ends = np.frombuffer(offsets, np.int64, len(text) + 1, text.offset * 8)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        row = 0
        while row < len(text):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
            yield Block(batch.slice(row, stop - row), data[ends[row]:ends[stop]],
                        ends[row:stop + 1] - ends[row])
            row = stop
