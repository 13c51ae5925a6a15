"""Turning landed connector rows into a clean log, and writing extracted values out.

The archive keeps one row per record (a record landed twice is kept once) and lays the table
out as ``topic=<t>/partition=<p>/`` with files sorted by offset. One range-partitioning shuffle
on (topic, partition, offset) does both jobs: it clusters copies of a record together for the
de-duplication and splits even a very large partition over many tasks by offset range, each of
which writes offset-sorted files with tight min/max statistics for later range scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logyard import schemas
from logyard.functions.codec import decode_utf8
from logyard.operators.offsets import distinct_records, open_store
from logyard.sources.tables import LogStore


def log_archive(log: DataFrame, path: str) -> DataFrame:
    """Write the de-duplicated log to ``path`` laid out by topic and partition, and read it back
    with an explicit schema (so topic names keep their case and ``0042`` stays text)."""
    (
        log.select(*schemas.RECORD_COLUMNS)
        .repartitionByRange("topic", "partition", "offset")
        .dropDuplicates(schemas.RECORD_ID)
        .sortWithinPartitions("topic", "partition", "offset")
        .write.mode("overwrite")
        .partitionBy(*schemas.LAYOUT_COLUMNS)
        .parquet(path)
    )
    return log.sparkSession.read.schema(schemas.RECORDS_LAYOUT).parquet(path).select(*schemas.RECORD_COLUMNS)


def value_sink(rows: DataFrame, path: str) -> DataFrame:
    """Write decoded values (one column, ``value``) to ``path`` as Parquet, which keeps nulls,
    empty strings, newlines and long values intact, and read them back."""
    rows.select("value").write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema("value string").parquet(path)


def extracted_values(log: DataFrame, topic: str) -> DataFrame:
    return distinct_records(log.where(F.col("topic") == F.lit(topic)), "value").select(
        decode_utf8("value").alias("value")
    )


def run_log_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = open_store(spark, tables_dir, "log_archive")
    return log_archive(store.records(), store.run_dir("archive"))


def run_value_sink(spark: SparkSession, tables_dir: str, topic: str = "orders") -> DataFrame:
    store: LogStore = open_store(spark, tables_dir, "value_sink")
    return value_sink(extracted_values(store.records(), topic), store.run_dir("values"))


LOG_ARCHIVE_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") "offset", key, value, topic, "partition", "timestamp", timestamp_type, headers
FROM log_records
"""

VALUE_SINK_BYTES_SQL = """
SELECT value FROM (SELECT DISTINCT ON (topic, "partition", "offset") value FROM log_records WHERE topic = 'orders')
"""
