"""Copy a topic that has outgrown its partitions into a larger one, so that each key again lies
in one partition, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logyard import schemas
from logyard.functions.buckets import bucket_of
from logyard.functions.routing import route_partition
from logyard.operators.offsets import open_store
from logyard.sources.tables import LogStore

# Row ids of Spark hold the task in the upper bits and the row's place in the task below them.
_PLACE_BITS = 33


def with_log_time(records: DataFrame) -> DataFrame:
    """Add ``log_time``, the greatest timestamp in the record's partition up to and including
    its own offset. Each bucket of offsets starts from the greatest time of those before it, so a
    partition is never sorted in one task."""
    start, here = Window.unboundedPreceding, Window.currentRow
    rows = records.withColumn("_bucket", bucket_of(F.col("offset")))
    before = rows.groupBy("partition", "_bucket").agg(F.max("timestamp").alias("_max")).select(
        "partition",
        "_bucket",
        F.max("_max").over(Window.partitionBy("partition").orderBy("_bucket").rowsBetween(start, -1)).alias("_before"),
    )
    own = F.max("timestamp").over(Window.partitionBy("partition", "_bucket").orderBy("offset").rowsBetween(start, here))
    return (
        rows.withColumn("_own", own)
        .join(before, ["partition", "_bucket"])
        .withColumn("log_time", F.greatest("_own", "_before"))
        .drop("_bucket", "_own", "_before")
    )


def repartition_topic(store: LogStore, topic: str, target: str, partitions: int) -> DataFrame:
    """Copy ``topic`` (exact name) to the new topic ``target`` with ``partitions`` partitions and
    return where each record went. The old topic stays as it is.

    A partition's records are ordered by log time, then by where they came from, and take the
    offsets 0, 1, 2, ... All records are sorted once across the cluster and written; a record's
    offset is then its place in its task's rows plus the rows of earlier tasks, so a key with a
    third of the records is spread over tasks like any other. The copy appears as a whole; a
    target that already holds records is refused."""
    log = store.records()
    if not log.where(F.col("topic") == target).isEmpty():
        raise ValueError(f"topic {target!r} already holds records")
    records = with_log_time(log.where(F.col("topic") == topic).select(*schemas.RECORD_COLUMNS).distinct())
    order = ["partition", "log_time", "source_partition", "source_offset"]
    sorted_rows = (
        records.withColumnsRenamed({"partition": "source_partition", "offset": "source_offset"})
        .withColumn("partition", route_partition(F.col("key"), F.col("source_offset"), F.lit(partitions)))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
    )
    path = store.fresh_dir("repartition")
    sorted_rows.write.parquet(path)
    rows = store.spark.read.parquet(path).withColumn("_task", F.shiftright("_row", _PLACE_BITS))
    # One row for each task and partition that meet, and the tasks of a partition follow each other.
    parts = rows.groupBy("partition", "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select(
        "partition", "_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    moved = rows.join(F.broadcast(shifts), ["partition", "_task"]).withColumn("offset", F.col("_row") + F.col("_shift"))
    store.append_records(moved.withColumn("topic", F.lit(target)), in_order=True)
    return moved.select("source_partition", "source_offset", "partition", "offset", "key", "value", "timestamp")


# The copy of topic 'orders' in 12 partitions, a record's offset being its place in log time.
TOPIC_REPARTITION_SQL = """
WITH r AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", key, value, "timestamp"
  FROM log_records WHERE topic = 'orders'
),
t AS (
  SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset") AS log_time,
         CAST(CAST('0x' || substr(md5(coalesce(key, encode(CAST("offset" AS VARCHAR)))), 1, 8) AS BIGINT) % 12 AS INTEGER) AS target
  FROM r
)
SELECT "partition" AS source_partition, "offset" AS source_offset, target AS "partition",
       row_number() OVER (PARTITION BY target ORDER BY log_time, t."partition", t."offset") - 1 AS "offset",
       key, value, "timestamp"
FROM t
"""


def run_topic_repartition(
    spark: SparkSession, tables_dir: str, topic: str = "orders", target: str = "orders-v2", partitions: int = 12
) -> DataFrame:
    return repartition_topic(open_store(spark, tables_dir, "topic_repartition"), topic, target, partitions)
