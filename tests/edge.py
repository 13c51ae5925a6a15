"""A tiny made-up log with the awkward cases: duplicates, offset gaps, a missing head, null and
empty payloads, invalid UTF-8, an offset beyond 32 bits, a multi-line value, a topic that differs
only in case and a numeric-looking topic name."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from logyard import schemas
from logyard.sources.tables import LogStore

T0 = dt.datetime(2026, 2, 2, 0, 0, 0)

# (topic, partition, offset, key bytes, value bytes), made up for the tests.
EDGE_RECORDS = [
    ("edge", 0, 0, b"a", b"x"),
    ("edge", 0, 1, b"a", b"x"),
    ("edge", 0, 1, b"a", b"x"),
    ("edge", 0, 2, None, b""),
    ("edge", 0, 5, b"b", None),
    ("edge", 1, 7, "é".encode(), b"a\xffb"),
    ("edge", 1, 3000000000, b"c", b"line one\nline two"),
    ("Edge", 0, 0, b"d", b"y"),
    ("007", 0, 0, b"e", b"z"),
]
EDGE_CATALOGUE = [("edge", 0), ("edge", 1), ("edge", 2), ("Edge", 0), ("007", 0)]
EDGE_ENDS = {0: 6, 1: 3000000001, 2: 0}


def record_rows(rows):
    return [
        (o, k, v, t, p, T0 + dt.timedelta(seconds=i), 0, None) for i, (t, p, o, k, v) in enumerate(rows)
    ]


def make_store(spark: SparkSession, records=EDGE_RECORDS, catalogue=EDGE_CATALOGUE, cursors=(), extra=None) -> LogStore:
    """Write the given rows as a landed log, catalogue and cursor history in a fresh folder."""
    root = tempfile.mkdtemp(prefix="logyard-edge-")
    spark.createDataFrame(record_rows(records), schemas.RECORDS).write.parquet(os.path.join(root, "log_records.parquet"))
    spark.createDataFrame([(t, p, T0) for t, p in catalogue], schemas.PARTITIONS).write.parquet(
        os.path.join(root, "topic_partitions.parquet")
    )
    spark.createDataFrame(
        [(s, t, p, n, q, T0 + dt.timedelta(hours=q)) for s, t, p, n, q in cursors], schemas.CURSORS
    ).write.parquet(os.path.join(root, "cursor_commits.parquet"))
    for name, (rows, schema) in (extra or {}).items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return LogStore.open(spark, root, os.path.join(root, "work"))
