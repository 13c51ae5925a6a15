"""Words of whole Arrow text columns as 64-bit hashes, without a Python object for each word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Spans of text are hashed from one running sum over a segment of the column, so the cost
is a few array operations a byte however short the words are. Equal bytes give equal hashes in
every process; two different words collide with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once: bounds a task's memory whatever the rows of an Arrow batch hold.
SLICE_BYTES = 1 << 20
_SEGMENT = 1 << 18
_ROOT = 0x9E3779B97F4A7C15 | 1

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing steps of the splitmix generator)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A 64-bit value for each byte, and the same with A-Z as a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ROOT))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _root_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of an odd number and of its inverse, both modulo 2**64."""
    if len(_powers[0]) <= n:
        size = max(n, _SEGMENT) + 1
        for k, base in enumerate((_ROOT, pow(_ROOT, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES, from_end: bool = False
) -> np.ndarray:
    """Hash data[start:end] for spans in ascending order that don't overlap. Bytes count by their
    place from the start, or from the end; those whose value is 0 don't count."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _SEGMENT, "right")))
        a, b = int(starts[i]), int(ends[j - 1])
        up, down = _root_powers(b - a)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(values[data[a:b]] * up[: b - a], out=sums[1:])
        s, e = starts[i:j] - a, ends[i:j] - a
        out[i:j] = (sums[e] - sums[s]) * down[e if from_end else s]
        i = j
    return mix(out)


@dataclass
class Texts:
    """The bytes of some texts in a row; text i is data[offsets[i]:offsets[i + 1]] and its words
    are those numbered first[i] to first[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends, values)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as empty."""
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    o = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    o = o.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[o[0] : o[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, o - o[0]


def split_words(column: pa.Array, gap: np.ndarray = SPACE) -> Texts:
    """Words are runs of bytes that ``gap`` (a flag for each byte) doesn't name."""
    data, offsets = text_bytes(column)
    word = ~gap[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = edge[:-1].copy()
    before[1:] |= ~word[:-1]
    after = edge[1:].copy()
    after[:-1] |= ~word[1:]
    starts = np.flatnonzero(word & before)
    ends = np.flatnonzero(word & after) + 1
    return Texts(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum values[first[i]:first[i + 1]] for each i; 0 for an empty range."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    out = np.zeros(len(first) - 1, kind)
    full = first[1:] > first[:-1]
    if full.any():
        out[full] = np.add.reduceat(values[: first[-1]], first[:-1][full], dtype=kind)
    return out


def combine(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each n neighbouring hashes, in order."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = out * np.uint64(_ROOT) + hashes[k : k + size]
    return mix(out)


def shingles(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of n words, repeats included, and where each text's begin.
    A text of fewer words has its whole sequence as one; a text without words has none."""
    counts = np.diff(first)
    sizes = np.where(counts == 0, 0, np.maximum(1, counts - n + 1))
    begins = np.concatenate([[0], np.cumsum(sizes)])
    runs = combine(hashes, n)
    text = np.repeat(np.arange(len(counts)), sizes)
    at = np.arange(begins[-1]) - begins[:-1][text] + first[:-1][text]
    out = runs[np.minimum(at, max(0, len(runs) - 1))] if len(runs) else np.zeros(len(at), np.uint64)
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        out[begins[i]] = combine(hashes[first[i] : first[i + 1]], int(counts[i]))[0]
    return out, begins


def in_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about SLICE_BYTES (a longer text stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j
