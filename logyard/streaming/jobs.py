"""Streaming jobs: tail a topic, consume as named groups, and keep ends and lag current.

Each job checkpoints its progress under the store's run folder, so a restart resumes with no
loss and no repeat. The ``run_*`` functions drain what is available and return what the job
wrote; in production the same queries run on a processing-time trigger until stopped.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from logyard import schemas
from logyard.functions.codec import decode_utf8, printed_line
from logyard.operators.cursors import require_topic
from logyard.operators.lag import start_policy
from logyard.operators.offsets import open_store, tracked_partitions
from logyard.plans.publishing import sequence_publish
from logyard.sources.tables import FILES_PER_BATCH, LogStore, read_parquet
from logyard.streaming.reader import start_positions, subscribe
from logyard.streaming.sinks import read_batches, start_batches

# The extractor's micro-batch interval.
EXTRACT_INTERVAL = "5 seconds"

#: Consumer groups that read at the same time; each reads the log for itself.
GROUPS_AT_ONCE = 4

# Sinks of one topic write no topic column; a record is named by partition and offset.
SINGLE_TOPIC_ID = ["partition", "offset"]


def _name(part: str) -> str:
    return quote(part, safe="")


def drain(query: StreamingQuery) -> None:
    """Process everything available, then stop (for a processing-time query) or wait for the
    end (for an available-now query)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    query.awaitTermination()


def stream_subscribe(store: LogStore, topic: str, start: str = "earliest", name: str = "subscribe") -> DataFrame:
    """Read ``topic`` (exact name) as a stream into a checkpointed sink and return the raw
    connector rows written, one per record."""
    base = store.run_dir("streams", name, _name(topic))
    stream = subscribe(store, topic, start, f"{base}/positions").select(*schemas.CORE_COLUMNS)
    drain(start_batches(stream, f"{base}/rows", f"{base}/checkpoint"))
    return read_batches(store.spark, f"{base}/rows", "offset long, key binary, value binary, topic string, partition int").select(
        *schemas.CORE_COLUMNS
    )


def start_stream_extract(
    store: LogStore,
    topic_arg: str,
    start: str = "earliest",
    processing_time: str = EXTRACT_INTERVAL,
    files_per_batch: int = FILES_PER_BATCH,
) -> tuple[StreamingQuery, str]:
    """Tail ``topic_arg`` (lower-cased; unknown topics fail) and write each non-empty micro-batch
    of decoded values under its batch id, every ``processing_time``. ``start`` is 'earliest', or
    'latest' for only what arrives after the first start, also while the stream is stopped.
    Returns the running query and its output folder."""
    topic = topic_arg.lower()
    require_topic(store.catalogue(), topic)
    base = store.run_dir("streams", f"extract-{start}", _name(topic))
    stream = subscribe(store, topic, start, f"{base}/positions", files_per_batch).select(*schemas.RECORD_ID, "value")

    def project(rows: DataFrame) -> DataFrame:
        return rows.select("partition", "offset", decode_utf8("value").alias("value"))

    query = start_batches(stream, f"{base}/values", f"{base}/checkpoint", project, processing_time, SINGLE_TOPIC_ID)
    return query, f"{base}/values"


def stream_extract(store: LogStore, topic_arg: str, start: str = "earliest", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Read all that the tail of ``topic_arg`` has waiting, then stop; return all it ever wrote."""
    query, out = start_stream_extract(store, topic_arg, start, files_per_batch=files_per_batch)
    drain(query)
    return read_batches(store.spark, out, "partition int, offset long, value string").select("partition", "offset", "value")


def microbatch_sink(store: LogStore, topic: str) -> DataFrame:
    """Stream ``topic`` (exact) from the earliest record; every micro-batch's decoded values go
    under their batch id. Returns batch_id, partition, offset, value."""
    base = store.run_dir("streams", "microbatch", _name(topic))
    stream = subscribe(store, topic, "earliest").select(*schemas.RECORD_ID, "value")

    def project(rows: DataFrame) -> DataFrame:
        return rows.select("partition", "offset", decode_utf8("value").alias("value"))

    drain(start_batches(stream, f"{base}/values", f"{base}/checkpoint", project, id_cols=SINGLE_TOPIC_ID))
    return read_batches(store.spark, f"{base}/values", "partition int, offset long, value string").select(
        "batch_id", "partition", "offset", "value"
    )


def _group_stream(store: LogStore, group_id: str, topic: str, policy: str) -> tuple[StreamingQuery, str]:
    base = store.run_dir("groups", _name(group_id), _name(topic))
    stream = subscribe(store, topic, policy, f"{base}/positions").select(*schemas.RECORD_ID, "key", "value")

    def project(rows: DataFrame) -> DataFrame:
        line = printed_line(decode_utf8("key"), decode_utf8("value"), F.col("offset"))
        return rows.select(
            F.lit(group_id).alias("group_id"), "topic", "partition", "offset", line.alias("line")
        )

    return start_batches(stream, f"{base}/lines", f"{base}/checkpoint", project), f"{base}/lines"


def group_consume(store: LogStore, groups: DataFrame) -> DataFrame:
    """Consume as independent named groups, one checkpoint per group and topic, printing each
    record as the consumer's line. A few groups read the log at a time. Groups of unknown topics or start policies are written to a
    rejects table and not started."""
    catalogue_topics = store.catalogue().select("topic").distinct().withColumn("_known", F.lit(True))
    resolved = (
        groups.select("group_id", "topic", start_policy(F.col("start_from"), trim=False).alias("policy"))
        .dropDuplicates(["group_id", "topic"])
        .join(catalogue_topics, "topic", "left")
    )
    rejected = resolved.where(F.col("_known").isNull() | (F.col("policy") == "invalid"))
    rejected.select("group_id", "topic", "policy").write.mode("overwrite").parquet(store.run_dir("groups", "_rejected"))
    accepted = resolved.where(F.col("_known") & (F.col("policy") != "invalid")).select("group_id", "topic", "policy")
    chosen = accepted.collect()
    # All groups start at the same moment, though some read later.
    for g in chosen:
        if g.policy == "latest":
            start_positions(store, g.topic, store.run_dir("groups", _name(g.group_id), _name(g.topic), "positions"))
    outputs = []
    for at in range(0, len(chosen), GROUPS_AT_ONCE):
        running = chosen[at : at + GROUPS_AT_ONCE]
        started = [_group_stream(store, g.group_id, g.topic, g.policy) for g in running]
        outputs += [out for _, out in started]
        for g, (query, _) in zip(running, started):
            try:
                query.awaitTermination()
            except StreamingQueryException as failure:
                for other, _ in started:
                    other.stop()
                raise RuntimeError(f"group {g.group_id!r} failed on topic {g.topic!r}; all groups were stopped") from failure
    schema = "group_id string, topic string, partition int, offset long, line string"
    frames = [read_batches(store.spark, out, schema).drop("batch_id") for out in outputs]
    if not frames:
        return store.spark.createDataFrame([], schema)
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def _ends_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def start_end_offsets(store: LogStore, base: str, available_now: bool = True) -> StreamingQuery:
    """A streaming aggregate of each partition's end (greatest offset + 1). The running maxima
    live in checkpointed state (one row per partition); every micro-batch writes the partitions
    it changed."""
    ends = store.records_stream().groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    writer = (
        ends.writeStream.outputMode("update")
        .foreachBatch(_ends_writer(f"{base}/updates"))
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=EXTRACT_INTERVAL)
    return writer.start()


def current_stream_ends(spark: SparkSession, base: str) -> DataFrame:
    """The latest end per partition among the written updates (ends only ever grow)."""
    updates = read_parquet(spark, f"{base}/updates", StructType([*schemas.OFFSETS.fields, StructField("batch_id", LongType())]))
    if updates is None:
        return spark.createDataFrame([], schemas.OFFSETS)
    return updates.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))


def stream_end_offsets(store: LogStore) -> DataFrame:
    base = store.run_dir("streams", "end_offsets")
    drain(start_end_offsets(store, base))
    return current_stream_ends(store.spark, base)


def stream_consumer_lag(store: LogStore, source_type: str) -> DataFrame:
    """Lag of one source's saved cursors (read once, at start) behind the streamed ends, per
    catalogue partition of every topic the source tracks."""
    base = store.run_dir("streams", "lag", _name(source_type))
    cursors_path = store.fresh_dir("streams", "lag", _name(source_type), "cursors")
    tracked_partitions(store.cursor_history(), store.catalogue(), source_type).select(
        "topic", "partition", "next_offset"
    ).write.parquet(cursors_path)
    cursors = store.spark.read.parquet(cursors_path)
    drain(start_end_offsets(store, base))
    ends = current_stream_ends(store.spark, base).withColumnRenamed("next_offset", "end_offset")
    return (
        cursors.join(ends, ["topic", "partition"], "left")
        .withColumn("end_offset", F.coalesce("end_offset", F.lit(0)).cast("long"))
        .select(
            "topic", "partition", "next_offset", "end_offset", (F.col("end_offset") - F.col("next_offset")).alias("lag_offsets")
        )
    )


def produce_consume_check(store: LogStore, topic: str, n: int = 1000) -> DataFrame:
    """The end-to-end check: a new group starts at the topic's current end, the numbered records
    0..n-1 are published, and the group reads them back as printed lines."""
    group = "produce-consume-check"
    require_topic(store.catalogue(), topic)
    base = store.run_dir("groups", _name(group), _name(topic))
    subscribe(store, topic, "latest", f"{base}/positions")
    sequence_publish(store, topic, n)
    query, out = _group_stream(store, group, topic, "latest")
    query.awaitTermination()
    return read_batches(store.spark, out, "group_id string, topic string, partition int, offset long, line string").select(
        "offset", "line"
    )


def run_stream_subscribe(spark: SparkSession, tables_dir: str, topic: str = "payments") -> DataFrame:
    return stream_subscribe(open_store(spark, tables_dir, "stream_subscribe"), topic, "earliest")


def run_stream_extract(spark: SparkSession, tables_dir: str, topic_arg: str = "AUDIT_LOG") -> DataFrame:
    return stream_extract(open_store(spark, tables_dir, "stream_extract"), topic_arg)


def run_microbatch_sink(spark: SparkSession, tables_dir: str, topic: str = "dead-letters") -> DataFrame:
    return microbatch_sink(open_store(spark, tables_dir, "microbatch_sink"), topic)


def run_group_consume(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = open_store(spark, tables_dir, "group_consume")
    return group_consume(store, store.table("consumer_groups", schemas.GROUPS))


def run_stream_end_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_end_offsets(open_store(spark, tables_dir, "stream_end_offsets"))


def run_stream_consumer_lag(spark: SparkSession, tables_dir: str, source_type: str = "warehouse_loader") -> DataFrame:
    return stream_consumer_lag(open_store(spark, tables_dir, "stream_consumer_lag"), source_type)


def run_produce_consume_check(spark: SparkSession, tables_dir: str, topic: str = "0042") -> DataFrame:
    return produce_consume_check(open_store(spark, tables_dir, "produce_consume_check"), topic)


STREAM_SUBSCRIBE_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") "offset", key, value, topic, "partition"
FROM log_records WHERE topic = 'payments'
"""

STREAM_END_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") + 1 AS next_offset FROM log_records GROUP BY ALL
"""

STREAM_CONSUMER_LAG_SQL = """
WITH latest AS (
  SELECT topic, "partition", arg_max(next_offset, commit_seq) AS next_offset
  FROM cursor_commits WHERE source_type = 'warehouse_loader' GROUP BY ALL
),
ends AS (SELECT topic, "partition", max("offset") + 1 AS e FROM log_records GROUP BY ALL)
SELECT c.topic, c."partition", coalesce(l.next_offset, 0) AS next_offset, coalesce(e.e, 0) AS end_offset,
       coalesce(e.e, 0) - coalesce(l.next_offset, 0) AS lag_offsets
FROM (SELECT DISTINCT topic, "partition" FROM topic_partitions) c
JOIN (SELECT DISTINCT topic FROM cursor_commits WHERE source_type = 'warehouse_loader') s ON s.topic = c.topic
LEFT JOIN latest l ON l.topic = c.topic AND l."partition" = c."partition"
LEFT JOIN ends e ON e.topic = c.topic AND e."partition" = c."partition"
"""

STREAM_EXTRACT_BYTES_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", value
FROM log_records WHERE topic = 'audit_log'
"""
