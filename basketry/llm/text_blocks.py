"""Vectorised word and shingle hashing over Arrow string columns.

A word is a maximal run of bytes other than ASCII white space (space and 0x09-0x0D),
which in UTF-8 is the same as cutting the decoded text there.  Everything works on the
column's own buffers, so no Python string is made, and in blocks of words, so memory
stays near ten bytes for each byte of text however long one text is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SHINGLE_WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: White space and ASCII punctuation, for matching that ignores punctuation.
_BREAK = _SPACE.copy()
_BREAK[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True

_BYTE = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_WORDS_PER_BLOCK = 1 << 16


def map_rows(docs: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """``docs.mapInArrow`` for functions that keep all columns, whatever the columns are called."""
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    return plain.mapInArrow(function, plain.schema).toDF(*docs.columns)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the ``len + 1`` offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), at


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _STEP)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Words:
    """Word hashes of a column: ``hashes``, and ``bounds[i]:bounds[i + 1]`` for text ``i``."""

    def __init__(self, column: pa.Array, fold: bool = False, lower: bool = False):
        """``lower`` ignores ASCII case, ``fold`` ASCII case and punctuation."""
        data, offsets = text_buffer(column)
        first, last = int(offsets[0]), int(offsets[-1])
        solid = ~(_BREAK if fold else _SPACE)[data[first:last]]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        full = offsets[1:] > offsets[:-1]
        edge = offsets[:-1][full] - first
        begins[edge] = solid[edge]
        edge = offsets[1:][full] - first - 1
        ends[edge] = solid[edge]
        starts, stops = np.flatnonzero(begins) + first, np.flatnonzero(ends) + first + 1
        self.bounds = np.searchsorted(starts, offsets)
        self.hashes = np.empty(len(starts), np.uint64)
        table = _BYTE_FOLDED if fold or lower else _BYTE
        for i in range(0, len(starts), _WORDS_PER_BLOCK):
            at, size = starts[i : i + _WORDS_PER_BLOCK], (stops - starts)[i : i + _WORDS_PER_BLOCK]
            head = np.cumsum(size) - size
            inside = np.arange(int(size.sum())) - np.repeat(head, size)
            terms = table[data[np.repeat(at, size) + inside]] * _powers(int(size.max()))[inside]
            self.hashes[i : i + _WORDS_PER_BLOCK] = np.add.reduceat(terms, head)
        self.hashes = mix(self.hashes)

    def shingles(self, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and their bounds by text.

        A text of fewer words has one shingle of all its words; one without words has none.
        """
        h, bounds = self.hashes, self.bounds
        words = np.diff(bounds)
        counts = np.where(words >= size, words - size + 1, np.minimum(words, 1))
        out = np.concatenate(([0], np.cumsum(counts)))
        at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], counts)
        left = np.repeat(bounds[1:], counts) - at
        total = np.zeros(len(at), np.uint64)
        for k in range(size):
            total = total * _STEP + np.where(left > k, h[np.minimum(at + k, len(h) - 1)], np.uint64(k)) if len(h) else total
        return mix(total), out
