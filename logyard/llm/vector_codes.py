"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest entry in
a codebook of that part.

Codebooks are trained on all vectors, in rounds that assign every part to its nearest entry and then
move entries to the means of their parts. Most assignments outlast a round, and adaptive distance
bounds (Drake and Hamerly) show which: a part keeps its closest entries, each with a lower bound of
its distance, and one more bound for all other entries. When entries move, the bounds shrink by as
much. Only entries whose bounds no longer exceed the distance to the part's own entry are compared
again, in whole numbers, and the whole codebook only if the last bound fails. After each round as
many entries are kept as nearly all parts needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logyard.llm.tables import read_table, stored
from logyard.llm.vectors import component_sums, in_rows, matrix, move_to_means, packed, squared_distances, unpacked, whole_numbers

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Closest entries kept for each part at first, and at least.
CLOSEST, FEWEST = 16, 4

STATE = "v array<int>, near binary, bounds binary, depth int, error long"


def lower(distances: np.ndarray) -> np.ndarray:
    """Distances as two-byte numbers, always rounded down; larger ones than these can hold are cut."""
    return np.nextafter(np.minimum(distances, 65504).astype(np.float16), np.float16(-np.inf))


def rank_all(x: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` closest entries of each row, ties in ascending order, bounds for these and for all
    others, and the squared distance of the first."""
    squares = squared_distances(x, entries)
    k = len(entries)
    if squares.max(initial=0) < 1 << 54:
        keys = squares * k + np.arange(k)
        if keep < k:
            keys = np.partition(keys, keep, axis=1)[:, : keep + 1]
        keys.sort(axis=1)
        squares, order = keys // k, keys % k
    else:
        order = np.argsort(squares, axis=1, kind="stable")
        squares = np.take_along_axis(squares, order, axis=1)
    bounds = np.full((len(x), keep + 1), np.inf)
    bounds[:, : min(k, keep + 1)] = np.sqrt(squares[:, : keep + 1])
    return order[:, :keep], bounds, squares[:, 0]


def rank_again(
    x: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bring each row's closest entries up to date after every entry has ``moved`` so far. Also returns
    the squared distance of the first and how many others had to be compared."""
    keep = near.shape[1]
    near = near.astype(np.int64)
    bounds = bounds - np.column_stack([moved[near], np.full(len(x), moved.max())])
    own = ((x - entries[near[:, 0]]) ** 2).sum(axis=1)
    ordered = np.minimum.accumulate(bounds[:, :0:-1], axis=1)[:, ::-1]
    depth = (ordered <= np.sqrt(own)[:, None]).sum(axis=1)

    rows = np.flatnonzero((depth > 0) & (depth < keep))
    if len(rows):
        width = int(depth[rows].max()) + 1
        squares = np.full((len(rows), width), np.iinfo(np.int64).max)
        for rank in range(width):
            at = np.flatnonzero(depth[rows] >= rank)
            squares[at, rank] = ((x[rows[at]] - entries[near[rows[at], rank]]) ** 2).sum(axis=1)
        compared = np.arange(width) <= depth[rows][:, None]
        fresh = np.where(compared, np.sqrt(squares), bounds[rows, :width])
        order = np.lexsort((near[rows, :width], squares))
        near[rows, :width] = np.take_along_axis(near[rows, :width], order, axis=1)
        bounds[rows, :width] = np.take_along_axis(fresh, order, axis=1)
        own[rows] = squares.min(axis=1)

    rows = np.flatnonzero(depth == keep)
    if len(rows):
        near[rows], bounds[rows], own[rows] = rank_all(x[rows], entries, keep)
    return near, bounds, own, depth


def assign(state: DataFrame, books: np.ndarray, keep: int, moved: np.ndarray | None = None, kept: int = 0) -> DataFrame:
    """Assign every vector's parts to their nearest entries in ``books`` (parts x entries x components).
    ``state`` has ``row``, ``v`` and, unless this is the first time, the ``kept`` closest entries from
    before the books ``moved``."""
    shared = state.sparkSession.sparkContext.broadcast((books, moved))
    kind = StructType([state.schema["row"], *StructType.fromDDL(STATE)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moved = shared.value
        parts = len(books)
        for batch in in_rows(batches):
            v = matrix(batch.column("v"))
            x = v.astype(np.int64).reshape(len(v), parts, -1)
            if moved is not None:
                before = unpacked(batch.column("near"), np.uint8, parts, kept)
                bounds_before = unpacked(batch.column("bounds"), np.float16, parts, kept + 1).astype(np.float64)
            near, bounds = np.empty((len(v), parts, keep), np.uint8), np.empty((len(v), parts, keep + 1), np.float16)
            depth, error = np.zeros(len(v), np.int64), np.zeros(len(v), np.int64)
            for p in range(parts):
                if moved is None:
                    n, b, own = rank_all(x[:, p], books[p], keep)
                else:
                    # The first of the bounds dropped is no greater than the others once they are ordered.
                    rest = bounds_before[:, p, keep:].min(axis=1)
                    b = np.column_stack([bounds_before[:, p, :keep], rest])
                    n, b, own, d = rank_again(x[:, p], books[p], moved[p], before[:, p, :keep], b)
                    depth = np.maximum(depth, d)
                near[:, p], bounds[:, p] = n, lower(b)
                error += own
            columns = [batch.column("row"), batch.column("v"), packed(near), packed(bounds), pa.array(depth, pa.int32()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, kind.names)

    return state.mapInArrow(run, kind)


def part_sums(state: DataFrame, shape: tuple[int, int, int], keep: int) -> DataFrame:
    parts, entries, width = shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in in_rows(batches):
            x = matrix(batch.column("v")).astype(np.int64).reshape(batch.num_rows, parts, width)
            codes = unpacked(batch.column("near"), np.uint8, parts, keep)[:, :, 0]
            for p in range(parts):
                np.add.at(totals[p], codes[:, p], x[:, p])
                counts[p] += np.bincount(codes[:, p], minlength=entries)
        yield from component_sums(totals, counts, ["part", "entry"])

    return state.select("v", "near").mapInArrow(run, "part long, entry long, component long, total long, size long")


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, closest: int = CLOSEST
) -> tuple[DataFrame, np.ndarray]:
    """Train codebooks on ``vectors`` and encode them.

    ``vectors`` has ``vec_id``, ``v`` (equally long arrays of whole numbers, as many as ``parts``
    divides; null ones are dropped) and any other columns. A codebook starts as that part of the
    vectors with the ``entries`` least ids. Returns all columns but ``v`` with ``code`` (binary, a byte
    for each part) and ``error`` (squared distances to the entries, summed over parts) in place of any
    columns of these names, and the codebooks (parts x entries x components). Repeated rows count and are returned as often as they
    occur; ties go to the lower entry. Without vectors, both results are empty."""
    if not 0 < entries <= 256:
        raise ValueError("a part's code is one byte, so a codebook has 256 entries at most")
    others = [c for c in vectors.columns if c not in ("v", "code", "error")]
    state = stored(vectors.where("v is not null").select(F.struct(*others).alias("row"), "v"), "vectors")
    first = [r["v"] for r in state.orderBy(F.col("row.vec_id").asc_nulls_last(), "v").limit(entries).select("v").collect()]
    lengths = [r[0] for r in state.select(F.size("v")).distinct().limit(2).collect()]
    if len(lengths) > 1 or any(n == 0 or n % parts for n in lengths):
        raise ValueError(f"vectors must have one length that {parts} divides, found {lengths}")
    if not first:
        return state.select("row.*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    books = np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    keep = kept = min(closest, len(first))
    moved = None
    for number in range(rounds + 1):
        state = stored(assign(state, books, keep, moved, kept), "assigned-vectors")
        if number == rounds:
            break
        means = move_to_means(books, part_sums(state, books.shape, keep), ["part", "entry"])
        moved, books = np.sqrt(((means - books) ** 2).sum(axis=2)), means
        kept = keep
        if number:
            # Parts that had to be compared with the whole codebook don't say how many entries are of use.
            needed = state.where(F.col("depth") < keep).select(F.percentile_approx("depth", 0.98, 1000)).first()[0]
            keep = min(keep, max(FEWEST, (needed or 0) + 1))
    code = F.concat(*[F.substring("near", 1 + p * keep, 1) for p in range(parts)])
    return state.select("row.*", code.alias("code"), "error"), books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def run_vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's code in hexadecimal digits and its error, alone and summed over its label."""
    table = read_table(spark, tables_dir, "embeddings")
    coded, books = compress(table.select("vec_id", "label", whole_numbers(F.col("embedding")).alias("v")))
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    labels = stored(labels, "label-errors").withColumnRenamed("label", "of")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256")
    )
