"""Unbounded reads of a topic.

The file source has no notion of "latest". A reader that starts at the end therefore saves the
partition ends beside its checkpoint the first time it starts, and on every start keeps only
records at or after them (a partition that appears later starts at 0). The saved positions are
per-partition metadata, joined to the stream as a small static side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logyard.operators.offsets import partition_ends
from logyard.sources.tables import FILES_PER_BATCH, LogStore, read_parquet

START_POLICIES = ("earliest", "latest")


def start_positions(store: LogStore, topic: str, path: str) -> DataFrame:
    """The saved start positions of a reader; written on first use as the current ends.

    A row without a partition is always among them, so a table without rows was left by a write
    that failed and is written again."""
    schema = store.spark.createDataFrame([], "topic string, partition int, start_offset long").schema
    saved = read_parquet(store.spark, path, schema)
    if saved is None or saved.isEmpty():
        ends = partition_ends(store.records().where(F.col("topic") == F.lit(topic)))
        mark = store.spark.createDataFrame([(topic, None, None)], schema)
        mark.union(ends).coalesce(1).write.mode("overwrite").parquet(path)
        saved = store.spark.read.schema(schema).parquet(path)
    return saved


def subscribe(
    store: LogStore,
    topic: str,
    start: str = "latest",
    positions_path: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Every partition of ``topic`` (exact name) as a stream of raw connector rows.

    ``start`` is 'earliest' (from the first retained record) or 'latest' (only records appended
    after the reader first started; needs ``positions_path``, kept beside the checkpoint)."""
    if start not in START_POLICIES:
        raise ValueError(f"unknown start position {start!r}")
    stream = store.records_stream(files_per_batch).where(F.col("topic") == F.lit(topic))
    if start == "earliest":
        return stream
    if positions_path is None:
        raise ValueError("a 'latest' reader needs a folder for its start positions")
    positions = F.broadcast(start_positions(store, topic, positions_path))
    return (
        stream.join(positions, ["topic", "partition"], "left")
        .where(F.col("offset") >= F.coalesce("start_offset", F.lit(0)))
        .drop("start_offset")
    )
