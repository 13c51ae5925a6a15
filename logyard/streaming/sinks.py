"""Micro-batch sinks.

Each non-empty micro-batch is written under its own ``batch_id=<id>`` folder with overwrite, so
a retried batch replaces its own output. The source can deliver a record more than once (the
landed log is at-least-once), so a batch keeps one row per record and drops the records that an
earlier batch already wrote. That check reads only the identity columns of earlier batches
within the batch's offset bounds, and copies of a record are equal in every column; the sink itself is the de-duplication state, so no streaming
state grows with the log.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logyard import schemas
from logyard.sources.ranges import LITERAL_RANGES
from logyard.sources.tables import read_parquet

ID = schemas.RECORD_ID


def new_records(batch: DataFrame, batch_id: int, out_dir: str, id_cols: list[str] = ID) -> DataFrame | None:
    """The batch's records not written by any earlier batch of this sink, once each; None for
    an empty batch (the per-partition bounds double as the emptiness check).

    Earlier batches are read only inside this batch's offset bounds of each partition (one
    small row per partition of the batch), so a partition far ahead of or behind the others
    does not widen the read for all of them."""
    spark = batch.sparkSession
    fresh = batch.distinct()
    part_cols = [c for c in id_cols if c != "offset"]
    bounds = batch.groupBy(*part_cols).agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    if not bounds:
        return None
    id_schema = batch.select(*id_cols).schema.add("batch_id", "long")
    earlier = read_parquet(spark, out_dir, id_schema)
    if earlier is None:
        return fresh
    earlier = earlier.where(F.col("batch_id") < batch_id)
    if len(bounds) <= LITERAL_RANGES:
        inside = reduce(
            lambda a, b: a | b,
            [
                reduce(lambda x, y: x & y, [F.col(c) == F.lit(r[c]) for c in part_cols], F.col("offset").between(r.lo, r.hi))
                for r in bounds
            ],
        )
        seen = earlier.where(inside)
    else:
        # One row per partition of the batch: bounded by the topic's partition count.
        limits = spark.createDataFrame(bounds, fresh.select(*part_cols).schema.add("lo", "long").add("hi", "long"))
        seen = earlier.join(F.broadcast(limits), part_cols).where(F.col("offset").between(F.col("lo"), F.col("hi")))
    return fresh.join(seen.select(*id_cols), id_cols, "left_anti")


def batch_writer(
    out_dir: str, project: Callable[[DataFrame], DataFrame] | None = None, id_cols: list[str] = ID
) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each batch's new records under ``batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = new_records(batch, batch_id, out_dir, id_cols)
        if rows is None:
            return
        if project is not None:
            rows = project(rows)
        missing = [c for c in id_cols if c not in rows.columns]
        if missing:
            raise ValueError(f"a batch sink must keep its identity columns; {missing} were dropped")
        rows.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def start_stream(
    stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Start calling ``write`` for each micro-batch; with ``processing_time`` on that interval until
    stopped, otherwise until what is available has been read."""
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def start_batches(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    project: Callable[[DataFrame], DataFrame] | None = None,
    processing_time: str | None = None,
    id_cols: list[str] = ID,
) -> StreamingQuery:
    """Start writing ``stream`` exactly once per record under ``out_dir`` (see :func:`start_stream`)."""
    return start_stream(stream, batch_writer(out_dir, project, id_cols), checkpoint, processing_time)


def read_batches(spark, out_dir: str, schema: str) -> DataFrame:
    """Everything a batch sink wrote, with its batch_id; empty if nothing was written."""
    full = f"{schema}, batch_id long"
    found = read_parquet(spark, out_dir, spark.createDataFrame([], full).schema)
    return found if found is not None else spark.createDataFrame([], full)
