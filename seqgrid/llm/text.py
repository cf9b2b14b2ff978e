"""Arrow string columns as flat byte arrays, with words and hashes of ranges.

Python stages read whole batches of texts at once: a block's texts lie end to
end in one byte array, and words, lines and windows are found with array
operations instead of a loop per text.  A word is a run of bytes other than
ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
SPACES = b" \t\n\v\f\r"

_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_set(values: bytes) -> np.ndarray:
    """A lookup table that is True for the given byte values."""
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_IS_SPACE = byte_set(SPACES)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold about ``size`` bytes of text each, and one row at least."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()  # a worker keeps what it once used otherwise


class Texts:
    """The texts of one string column; NULL counts as empty."""

    def __init__(self, column: pa.Array):
        column = (column.fill_null("") if column.null_count else column).cast(pa.large_string())
        _, offsets, data = column.buffers()
        self.n = len(column)
        bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + self.n + 1] if self.n else np.zeros(1, np.int64)
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
        self.offsets = bounds - bounds[0]

    def totals(self, flags: np.ndarray) -> np.ndarray:
        """How many of a text's bytes are flagged, per text."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(sums[self.offsets])

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, the first byte and the end of each word."""
        return self.runs(~_IS_SPACE[self.data])

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of flagged bytes within a text: text, first byte, end."""
        if not len(inside):
            return (np.zeros(0, np.int64),) * 3
        heads = self.offsets[:-1][np.diff(self.offsets) > 0]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        first[heads] = inside[heads]
        last[:-1] &= ~inside[1:]
        last[heads[1:] - 1] = inside[heads[1:] - 1]
        start = np.flatnonzero(first)
        return np.searchsorted(self.offsets, start, side="right") - 1, start, np.flatnonzero(last) + 1

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, the first byte and the end of each line, split at line feeds."""
        breaks = np.flatnonzero(self.data == 10)
        owner = np.searchsorted(self.offsets, breaks, side="right") - 1
        start = np.concatenate([self.offsets[:-1], breaks + 1])
        end = np.concatenate([breaks, self.offsets[1:]])
        doc = np.concatenate([np.arange(self.n), owner])
        order, ends = np.lexsort((start, doc)), np.lexsort((end, np.concatenate([owner, np.arange(self.n)])))
        return doc[order], start[order], end[ends]

    @cached_property
    def _sums(self) -> np.ndarray:
        codes = _BYTE_CODES[self.data] * _power_tables(len(self.data) + 1)[0][:len(self.data)]
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each range; equal bytes give equal hashes anywhere."""
        value = (self._sums[end] - self._sums[start]) * _power_tables(len(self.data) + 1)[1][start]
        return mix(value + (end - start).astype(np.uint64))

    def strings(self, start: np.ndarray, end: np.ndarray) -> list[str]:
        data = self.data.tobytes()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(start.tolist(), end.tolist())]


def window_hashes(doc: np.ndarray, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each ``n`` successive words of one text, and the index of the first word."""
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(doc[:len(doc) - n + 1] == doc[n - 1:])
    value = words[at]
    for k in range(1, n):
        value = mix(value * _BASE + words[at + k])
    return value, at
