"""Cluster vectors around centroids, comparing each with few of them in full.

All vectors are rotated once to the axes along which they vary most (principal components). A table
keeps the leading rotated coordinates of each and the length of the rest. For a vector and a
centroid, the squared distance of their leading coordinates plus the squared difference of the two
lengths is never more than their own squared distance. Centroids for which that bound is above the
distance to another one are passed over; those that remain are compared in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType, StructField, StructType

from logyard.llm.tables import read_table, stored
from logyard.llm.vectors import component_sums, in_rows, matrix, move_to_means, whole_numbers

CENTROIDS = 8
ROUNDS = 10
LENGTH = 64
SEED = 3
#: The leading coordinates hold this share of the vectors' variance, unless that takes over half of all.
VARIANCE = 0.9
#: Room for rounding in the bounds, as a share of the squared lengths.
SLACK = 1e-5


def leading_axes(state: DataFrame) -> np.ndarray:
    """The orthonormal axes of greatest variance, as the columns of a matrix."""
    rows = state.select(array_to_vector(F.col("v").cast("array<double>")).alias("v"))
    model = PCA(k=state.select(F.size("v")).first()[0], inputCol="v", outputCol="rotated").fit(rows)
    shares = np.cumsum(np.nan_to_num(model.explainedVariance.toArray()))
    count = min(int(np.searchsorted(shares, VARIANCE)) + 1, max(1, len(shares) // 2))
    return model.pc.toArray()[:, :count]


def rotate(x: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates of each row and the length of what they leave out."""
    lead = x @ axes
    return lead, np.sqrt(np.maximum((x * x).sum(axis=1) - (lead * lead).sum(axis=1), 0))


def add_rotated(state: DataFrame, axes: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_rows(batches):
            lead, rest = rotate(matrix(batch.column("v")).astype(np.float64), axes)
            offsets = pa.array(np.arange(len(lead) + 1, dtype=np.int32) * axes.shape[1])
            leads = pa.ListArray.from_arrays(offsets, pa.array(lead.ravel().astype(np.float32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, leads, pa.array(rest.astype(np.float32))], [*batch.schema.names, "lead", "rest"])

    added = [StructField("lead", ArrayType(FloatType())), StructField("rest", FloatType())]
    return state.mapInArrow(run, StructType([*state.schema.fields, *added]))


def nearest(batch: pa.RecordBatch, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row (ties: the lower number) and the squared distance to it."""
    x = matrix(batch.column("v")).astype(np.int64)
    lead, rest = matrix(batch.column("lead")).astype(np.float64), batch.column("rest").to_numpy().astype(np.float64)
    c_lead, c_rest = rotate(centroids.astype(np.float64), axes)
    bounds = np.empty((len(x), len(centroids)))
    for c in range(len(centroids)):
        size = (lead * lead).sum(axis=1) + rest * rest + c_lead[c] @ c_lead[c] + c_rest[c] ** 2
        bounds[:, c] = ((lead - c_lead[c]) ** 2).sum(axis=1) + (rest - c_rest[c]) ** 2 - SLACK * size - 1
    cluster = bounds.argmin(axis=1)
    distance = ((x - centroids[cluster]) ** 2).sum(axis=1)
    first = cluster.copy()
    for c in range(len(centroids)):
        rows = np.flatnonzero((bounds[:, c] <= distance) & (first != c))
        squares = ((x[rows] - centroids[c]) ** 2).sum(axis=1)
        closer = (squares < distance[rows]) | ((squares == distance[rows]) & (c < cluster[rows]))
        cluster[rows[closer]], distance[rows[closer]] = c, squares[closer]
    return cluster, distance


def cluster_sums(state: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in in_rows(batches):
            cluster, _ = nearest(batch, centroids, axes)
            np.add.at(totals, cluster, matrix(batch.column("v")))
            counts += np.bincount(cluster, minlength=len(counts))
        yield from component_sums(totals, counts, ["cluster"])

    return state.select("v", "lead", "rest").mapInArrow(run, "cluster long, component long, total long, size long")


def with_nearest(state: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_rows(batches):
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, nearest(batch, centroids, axes))], ["row", "cluster", "distance"])

    added = [StructField("cluster", LongType()), StructField("distance", LongType())]
    return state.mapInArrow(run, StructType([state.schema["row"], *added]))


def cluster(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` around ``count`` centroids in ``rounds`` rounds of moving them to means.

    ``vectors`` has ``vec_id``, ``v`` (equally long arrays of whole numbers; null ones are dropped) and
    any other columns. The centroids start as the vectors whose ids have the least SHA-256 after
    ``seed``, null ids last. Returns all columns but ``v`` with ``cluster`` and ``distance`` (squared)
    in place of any columns of these names, and the centroids. Repeated rows count and are returned as
    often as they occur. Fewer vectors than ``count`` make fewer centroids; without any, both results
    are empty."""
    others = [c for c in vectors.columns if c not in ("v", "cluster", "distance")]
    state = stored(vectors.where("v is not null").select(F.struct(*others).alias("row"), "v"), "vectors")
    turn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("row.vec_id").cast("string")), 256)
    first = [r["v"] for r in state.orderBy(turn.asc_nulls_last(), "v").limit(count).select("v").collect()]
    if not first:
        return state.select("row.*", *[F.lit(0).cast("long").alias(c) for c in ("cluster", "distance")]), np.zeros((0, 0), np.int64)
    centroids = np.array(first, np.int64)
    # One vector alone has no axes of variance.
    axes = leading_axes(state) if len(first) > 1 else np.eye(centroids.shape[1], 1)
    state = stored(add_rotated(state, axes), "rotated-vectors")
    for _ in range(rounds):
        moved = move_to_means(centroids, cluster_sums(state, centroids, axes), ["cluster"])
        if (moved == centroids).all():  # further rounds would change nothing
            break
        centroids = moved
    return with_nearest(state, centroids, axes).select("row.*", "cluster", "distance"), centroids


def run_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster and squared distance, with the sums of distances and the centroid's digest."""
    table = read_table(spark, tables_dir, "embeddings").where(F.size("embedding") == LENGTH)
    found, centroids = cluster(table.select("vec_id", whole_numbers(F.col("embedding")).alias("v")))
    found = stored(found.select("vec_id", F.col("cluster").cast("int").alias("cluster"), "distance"), "clustered-vectors")
    sums = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}  # a row for each centroid
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, sums[c], sum(sums.values()), digests[c]) for c in sums]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
