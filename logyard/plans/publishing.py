"""Publishing keyed messages to the log.

Equal keys share a partition (MD5 routing, see :mod:`logyard.functions.routing`), and within
each partition messages take consecutive offsets from the partition's current end in publish
order. The ends are fixed before writing; the batch is first written to the run's folder, then
appended to the log from there, so the returned rows are exactly the appended ones.

Offsets are numbered per partition without sorting a whole partition in one task (see
:func:`logyard.functions.buckets.number_rows`), so a hot partition does not serialise a publish.
One publisher per topic is assumed: Parquet has no locks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logyard import schemas
from logyard.functions.buckets import number_rows
from logyard.functions.codec import decode_utf8, encode_utf8
from logyard.functions.routing import route_partition
from logyard.operators.cursors import require_topic
from logyard.operators.offsets import open_store, partition_ends
from logyard.plans.extract import extract
from logyard.sources.sequence import sequence_source
from logyard.sources.tables import LogStore

PUBLISHED = "msg_seq long, topic string, partition int, offset long, key binary, value binary"


def _fixed_ends(store: LogStore, topics: DataFrame) -> DataFrame:
    """Current ends of the partitions of the given topics, collected once (bounded by the
    catalogue) so that the write cannot see its own output."""
    rows = (
        partition_ends(store.records().join(topics, "topic", "left_semi"))
        .select("topic", "partition", "next_offset")
        .collect()
    )
    return store.spark.createDataFrame(rows, "topic string, partition int, next_offset long")


def route(store: LogStore, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages (msg_seq, topic, key, value as text) into routed rows of known topics, with
    partition and offset, and the rows of topics missing from the catalogue."""
    counts = store.catalogue().groupBy("topic").agg(F.count_distinct("partition").alias("_n"))
    known = messages.join(counts, "topic")
    unknown = messages.join(counts, "topic", "left_anti")
    routed = known.withColumn("partition", route_partition(F.col("key"), F.col("msg_seq"), F.col("_n")))
    numbered = number_rows(routed, ["topic", "partition"], "msg_seq")
    ends = _fixed_ends(store, known.select("topic").distinct())
    placed = (
        numbered.join(ends, ["topic", "partition"], "left")
        .withColumn("offset", (F.coalesce("next_offset", F.lit(0)) + F.col("seq_no")).cast("long"))
        .select("msg_seq", "topic", "partition", "offset", encode_utf8("key").alias("key"), encode_utf8("value").alias("value"))
    )
    return placed, unknown


def publish(store: LogStore, messages: DataFrame, run: str = "publish") -> tuple[DataFrame, DataFrame]:
    """Publish messages to their topics. Returns (published rows, quarantined rows); rows of
    unknown topics are written to their own table and never reach the log."""
    placed, unknown = route(store, messages)
    name = f"publish={uuid.uuid4().hex[:12]}"  # earlier batches and quarantined rows stay readable
    batch_path = store.run_dir(run, "batch", name)
    quarantine_path = store.run_dir(run, "quarantine", name)
    placed.write.mode("overwrite").parquet(batch_path)
    unknown.write.mode("overwrite").parquet(quarantine_path)
    batch = store.spark.read.schema(PUBLISHED).parquet(batch_path)
    store.append_records(
        batch.withColumn("timestamp", F.current_timestamp())
        .withColumn("timestamp_type", F.lit(0))
        .withColumn("headers", F.lit(None).cast(schemas.RECORDS["headers"].dataType))
    )
    return batch, store.spark.read.parquet(quarantine_path)


def publish_keyed(store: LogStore, messages: DataFrame, topic: str) -> DataFrame:
    """Publish the messages addressed exactly to ``topic`` (no case change)."""
    require_topic(store.catalogue(), topic)
    batch, _ = publish(store, messages.where(F.col("topic") == F.lit(topic)).select("msg_seq", "topic", "key", "value"))
    return batch.select("offset", "key", "value", "topic", "partition", "msg_seq")


def outbox_publish(store: LogStore) -> DataFrame:
    """Publish every waiting outbox message; messages for topics not in the catalogue are
    quarantined and reported with null partition and offset."""
    outbox = store.table("outbox_messages", schemas.OUTBOX).select("msg_seq", "topic", "key", "value")
    batch, quarantined = publish(store, outbox, "outbox")
    return batch.select("msg_seq", "topic", "partition", "offset").unionByName(
        quarantined.select(
            "msg_seq", "topic", F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset")
        )
    )


def sequence_publish(store: LogStore, topic: str, n: int = 1000) -> DataFrame:
    """Make records 0..n-1 (key and value the number as text) and publish them to ``topic``."""
    require_topic(store.catalogue(), topic)
    msgs = sequence_source(store.spark, n).withColumn("topic", F.lit(topic))
    batch, _ = publish(store, msgs, "sequence")
    return batch.select(
        "topic", "partition", "offset", decode_utf8("key").alias("key"), decode_utf8("value").alias("value")
    )


def publish_roundtrip(store: LogStore, topic: str, check_source: str) -> DataFrame:
    """Publish a topic's outbox messages, then extract them with a fresh source whose cursors
    start at the ends from before the publish. The extraction saves the new ends as that
    source's cursors. Decoded keys and values must equal the messages."""
    parts = require_topic(store.catalogue(), topic)
    before = dict(
        store.records()
        .where(F.col("topic") == topic)
        .groupBy("partition")
        .agg((F.max("offset") + 1).alias("e"))
        .collect()
    )
    outbox = store.table("outbox_messages", schemas.OUTBOX)
    publish_keyed(store, outbox, topic)
    starts = {p: before.get(p, 0) for p in parts}
    return extract(store, check_source, topic, save=True, starts=starts).select("partition", "offset", "key", "value")


def run_publish_keyed(spark: SparkSession, tables_dir: str, topic: str = "orders") -> DataFrame:
    store = open_store(spark, tables_dir, "publish_keyed")
    return publish_keyed(store, store.table("outbox_messages", schemas.OUTBOX), topic)


def run_outbox_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outbox_publish(open_store(spark, tables_dir, "outbox_publish"))


def run_sequence_publish(spark: SparkSession, tables_dir: str, topic: str = "payments") -> DataFrame:
    return sequence_publish(open_store(spark, tables_dir, "sequence_publish"), topic)


def run_publish_roundtrip(
    spark: SparkSession, tables_dir: str, topic: str = "payments", check_source: str = "roundtrip_check"
) -> DataFrame:
    return publish_roundtrip(open_store(spark, tables_dir, "publish_roundtrip"), topic, check_source)


_PUBLISH_CTE = """
ends AS (SELECT topic, "partition", max("offset") + 1 AS e FROM log_records GROUP BY ALL),
n AS (SELECT topic, count(DISTINCT "partition") AS n FROM topic_partitions GROUP BY topic),
routed AS (
  SELECT m.msg_seq, m.topic, m.key, m.value,
         CAST(('0x' || substr(md5(coalesce(m.key, CAST(m.msg_seq AS VARCHAR))), 1, 8))::BIGINT % n.n AS INTEGER) AS "partition"
  FROM outbox_messages m JOIN n ON n.topic = m.topic
),
placed AS (
  SELECT r.*, coalesce(e.e, 0) + row_number() OVER (PARTITION BY r.topic, r."partition" ORDER BY r.msg_seq) - 1 AS "offset"
  FROM routed r LEFT JOIN ends e ON e.topic = r.topic AND e."partition" = r."partition"
)
"""

OUTBOX_PUBLISH_SQL = (
    "WITH "
    + _PUBLISH_CTE
    + """
SELECT msg_seq, topic, "partition", "offset" FROM placed
UNION ALL
SELECT msg_seq, topic, NULL::INTEGER, NULL::BIGINT FROM outbox_messages WHERE topic NOT IN (SELECT topic FROM n)
"""
)

PUBLISH_KEYED_SQL = (
    "WITH "
    + _PUBLISH_CTE.replace("FROM outbox_messages m", "FROM (SELECT * FROM outbox_messages WHERE topic = 'orders') m")
    + """
SELECT "offset", encode(key) AS key, encode(value) AS value, topic, "partition", msg_seq FROM placed
"""
)

SEQUENCE_PUBLISH_SQL = """
WITH ends AS (SELECT "partition", max("offset") + 1 AS e FROM log_records WHERE topic = 'payments' GROUP BY ALL),
s AS (
  SELECT i AS n, CAST(i AS VARCHAR) AS key,
         CAST(('0x' || substr(md5(CAST(i AS VARCHAR)), 1, 8))::BIGINT % 4 AS INTEGER) AS "partition"
  FROM range(1000) t(i)
)
SELECT 'payments' AS topic, s."partition",
       coalesce(e.e, 0) + row_number() OVER (PARTITION BY s."partition" ORDER BY s.n) - 1 AS "offset",
       s.key, s.key AS value
FROM s LEFT JOIN ends e ON e."partition" = s."partition"
"""
