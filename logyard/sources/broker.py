"""The broker binding: the same reads and writes through Spark's Kafka connector.

The connector (``spark-sql-kafka``) must be on the classpath and a broker reachable; neither is
needed by the table binding. The connector exposes the same columns as the table binding
(offset, key, value, topic, partition, timestamp, timestamp_type, headers), so every operator
runs unchanged on its output.

Ranges are passed as the connector's offset JSON. In that JSON -1 and -2 mean "latest" and
"earliest", so a caller's negative offset is rejected rather than passed through.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from logyard import schemas
from logyard.sources.ranges import OffsetRange

FORMAT = "kafka"


def offsets_json(ranges: list[OffsetRange], end: bool) -> str:
    """``{"topic": {"0": 5, "1": 0}}`` for the start (or end) of each range."""
    doc: dict[str, dict[str, int]] = {}
    for r in ranges:
        v = r.until_offset if end else r.from_offset
        if v < 0:
            raise ValueError(f"negative offset {v} for {r.topic}/{r.partition}")
        doc.setdefault(r.topic, {})[str(r.partition)] = v
    return json.dumps(doc, sort_keys=True)


def assign_json(ranges: list[OffsetRange]) -> str:
    doc: dict[str, list[int]] = {}
    for r in ranges:
        doc.setdefault(r.topic, []).append(r.partition)
    return json.dumps({t: sorted(p) for t, p in doc.items()}, sort_keys=True)


def read_options(bootstrap: str, ranges: list[OffsetRange], extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options of a bounded read of exactly the given ranges (empty ranges are left out)."""
    live = [r for r in ranges if not r.empty]
    return {
        "kafka.bootstrap.servers": bootstrap,
        "assign": assign_json(live),
        "startingOffsets": offsets_json(live, end=False),
        "endingOffsets": offsets_json(live, end=True),
        "failOnDataLoss": "true",
        "includeHeaders": "true",
        **(extra or {}),
    }


def as_records(rows: DataFrame) -> DataFrame:
    """The connector's rows with the columns of the log table, headers included."""
    return rows.withColumnRenamed("timestampType", "timestamp_type").select(*schemas.RECORD_COLUMNS)


def broker_read(spark: SparkSession, bootstrap: str, ranges: list[OffsetRange], extra: dict[str, str] | None = None) -> DataFrame:
    """The records of the ranges, read from the broker in one bounded batch."""
    if all(r.empty for r in ranges):
        return spark.createDataFrame([], schemas.RECORDS)
    return as_records(spark.read.format(FORMAT).options(**read_options(bootstrap, ranges, extra)).load())


def stream_options(bootstrap: str, topic: str, start: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    if start not in ("earliest", "latest"):
        raise ValueError(f"unknown start position {start!r}")
    return {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "startingOffsets": start,
        "includeHeaders": "true",
        **(extra or {}),
    }


def broker_stream(spark: SparkSession, bootstrap: str, topic: str, start: str = "latest") -> DataFrame:
    """Every partition of ``topic`` as a stream; progress lives in the query's checkpoint."""
    return as_records(spark.readStream.format(FORMAT).options(**stream_options(bootstrap, topic, start)).load())


def broker_write(records: DataFrame, bootstrap: str) -> None:
    """Publish (topic, key, value[, partition]) rows; the broker assigns offsets."""
    cols = [c for c in ("topic", "key", "value", "partition") if c in records.columns]
    records.select(*cols).write.format(FORMAT).option("kafka.bootstrap.servers", bootstrap).save()
