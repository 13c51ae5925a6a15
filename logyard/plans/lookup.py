"""An archive of the log in which a few keys, or a span of time, are found without reading the rest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logyard import schemas
from logyard.functions.times import utc_date
from logyard.operators.offsets import open_store
from logyard.sources.tables import LogStore

#: Rows of a page, the least part of a file that a reader can leave out.
PAGE_ROWS = 2000

ARCHIVE = (
    "offset long, key binary, value binary, topic string, partition int, timestamp timestamp, timestamp_type int, "
    "headers array<struct<key: string, value: binary>>, day date"
)


def write_lookup_archive(log: DataFrame, path: str) -> None:
    """Write each record once, in a folder for its day (UTC) and ordered by key and time within it.

    A time prunes folders. A key lies in one place of each day, and the least and greatest keys that
    files keep for their parts show where. One range-partitioning shuffle orders the log; a key with very
    many records is cut by time. Copies of a record are equal in all columns, so they lie side by side."""
    order = ["day", "key", "timestamp", "topic", "partition", "offset"]
    rows = log.select(*schemas.RECORD_COLUMNS).withColumn("day", utc_date("timestamp"))
    (
        rows.repartitionByRange(*order)
        .distinct()
        .sortWithinPartitions(*order)
        .write.option("parquet.page.row.count.limit", PAGE_ROWS)
        .partitionBy("day")
        .parquet(path)
    )


def look_up(
    spark: SparkSession,
    path: str,
    keys: list[bytes] | None = None,
    since: dt.datetime | None = None,
    until: dt.datetime | None = None,
) -> DataFrame:
    """The archived records of some ``keys`` (exact bytes) from ``since`` up to, but not including,
    ``until`` (times with a zone), in all topics. What is None doesn't limit the search."""
    rows = spark.read.schema(ARCHIVE).parquet(path)
    if keys is not None:
        rows = rows.where(F.col("key").isin([F.lit(bytearray(k)) for k in keys]))
    for bound, inside in ((since, "__ge__"), (until, "__lt__")):
        if bound is not None:
            bound = bound.astimezone(dt.timezone.utc)
            rows = rows.where(getattr(F.col("timestamp"), inside)(F.lit(bound)))
            day = F.lit(bound.date())
            rows = rows.where(F.col("day") >= day if inside == "__ge__" else F.col("day") <= day)
    return rows.drop("day")


def key_lookup(store: LogStore, keys: list[str], since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Write the archive of the whole log, then trace ``keys`` in it."""
    path = store.fresh_dir("lookup_archive")
    write_lookup_archive(store.records(), path)
    found = look_up(store.spark, path, [k.encode() for k in keys], since, until)
    return found.select("topic", "partition", "offset", "timestamp", "key", "value")


def run_key_lookup(
    spark: SparkSession,
    tables_dir: str,
    keys: tuple[str, ...] = ("cust-000001", "dev-000003", "sku-000002"),
    since: dt.datetime = dt.datetime(2026, 2, 4, tzinfo=dt.timezone.utc),
    until: dt.datetime = dt.datetime(2026, 2, 7, tzinfo=dt.timezone.utc),
) -> DataFrame:
    return key_lookup(open_store(spark, tables_dir, "key_lookup"), list(keys), since, until)


KEY_LOOKUP_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM log_records
WHERE key IN (encode('cust-000001'), encode('dev-000003'), encode('sku-000002'))
  AND "timestamp" >= TIMESTAMP '2026-02-04' AND "timestamp" < TIMESTAMP '2026-02-07'
"""
