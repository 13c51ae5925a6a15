"""Embeddings as vectors of whole numbers, so that distances, ties and means are exact everywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logyard.llm.words import text_bytes

#: A component x becomes floor(STEPS * x).
STEPS = 1024
#: Components of this size or more raise an error, as squared distances might not fit 64 bits.
LARGEST = 1 << 26
#: Rows of a matrix handled at once, which bounds a task's memory.
ROWS = 4096


def whole_numbers(vector: Column) -> Column:
    """The vector's components as whole numbers; null for a null vector and for one with a component
    that is null, infinite or not a number."""

    def whole(x: Column) -> Column:
        n = F.floor(F.lit(float(STEPS)) * x.cast("double"))
        return F.when(F.abs(n) < LARGEST, n.cast("int")).otherwise(F.raise_error(F.lit("a vector's component is too large")))

    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))

    return F.when(F.forall(vector, usable), F.transform(vector, whole))


def in_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists, without nulls, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def packed(rows: np.ndarray) -> pa.Array:
    """Each row of an array as one binary value."""
    rows = np.ascontiguousarray(rows)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (rows.nbytes // max(1, len(rows)))
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def unpacked(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    return text_bytes(column)[0].view(kind).reshape(len(column), *shape)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two matrices of whole numbers. Floating-point
    products are used where every sum stays below 2**53, and so is exact."""
    size = max((int(np.abs(m).max()) for m in (a, b) if m.size), default=0)
    kind = np.float64 if 4 * size * size * a.shape[1] < 1 << 53 else np.int64
    a, b = a.astype(kind), b.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def component_sums(totals: np.ndarray, counts: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Sums of the vectors in each group as rows: the group's place in ``counts`` (a column for each
    of ``names``), the component, its total and the group's size. Groups without vectors give none."""
    places = np.nonzero(counts)
    width = totals.shape[-1]
    columns = [*(np.repeat(p, width) for p in places), np.tile(np.arange(width), len(places[0]))]
    columns += [totals[places].ravel(), np.repeat(counts[places], width)]
    yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], [*names, "component", "total", "size"])


def move_to_means(centres: np.ndarray, sums: DataFrame, names: list[str]) -> np.ndarray:
    """``centres`` with the rounded-down mean wherever ``sums``, rows as component_sums makes them, has
    vectors. As many rows reach the driver as ``centres`` has components."""
    found = sums.groupBy(*names, "component").agg(F.sum("total"), F.sum("size")).collect()
    out = centres.copy()
    if found:
        *places, total, size = np.array(found, np.int64).T
        out[tuple(places)] = total // size
    return out
