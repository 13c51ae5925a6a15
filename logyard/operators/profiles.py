"""Profiles of the log for capacity planning and skew hunting: per-topic inventory, per-partition
statistics, payload sizes, hourly throughput, key statistics and hot keys.

Every profile counts records, not rows: a record delivered twice counts once. The
de-duplication shuffle carries only the identity plus the few derived columns a profile needs,
and every aggregation is partial (map-side), so a hot key or partition sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logyard.functions.codec import byte_length
from logyard.operators.offsets import catalogue_partitions, distinct_records, open_store


def topic_inventory(catalogue: DataFrame, log: DataFrame) -> DataFrame:
    """One row per topic of the catalogue or the log: partitions, records, null keys and values,
    payload bytes and time range."""
    cat = catalogue.groupBy("topic").agg(F.count(F.lit(1)).cast("int").alias("partitions"))
    recs = (
        log.select(
            "topic",
            "partition",
            "offset",
            F.col("key").isNull().alias("_nk"),
            F.col("value").isNull().alias("_nv"),
            byte_length("value").alias("_len"),
            "timestamp",
        )
        .dropDuplicates(["topic", "partition", "offset"])
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("_nk"), 1)).alias("null_keys"),
            F.count(F.when(F.col("_nv"), 1)).alias("null_values"),
            F.coalesce(F.sum("_len"), F.lit(0)).cast("long").alias("value_bytes"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )
    return cat.join(recs, "topic", "full").select(
        "topic",
        F.col("partitions").isNotNull().alias("in_catalogue"),
        F.coalesce("partitions", F.lit(0)).cast("int").alias("partitions"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("records", "null_keys", "null_values", "value_bytes")],
        "first_time",
        "last_time",
    )


TOPIC_INVENTORY_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records),
c AS (SELECT topic, CAST(count(*) AS INTEGER) AS partitions FROM topic_partitions GROUP BY topic),
s AS (
  SELECT topic, count(*) AS records, count(*) FILTER (WHERE key IS NULL) AS null_keys,
         count(*) FILTER (WHERE value IS NULL) AS null_values,
         coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
         min("timestamp") AS first_time, max("timestamp") AS last_time
  FROM r GROUP BY topic
)
SELECT coalesce(c.topic, s.topic) AS topic, c.topic IS NOT NULL AS in_catalogue,
       coalesce(c.partitions, 0) AS partitions, coalesce(s.records, 0) AS records,
       coalesce(s.null_keys, 0) AS null_keys, coalesce(s.null_values, 0) AS null_values,
       coalesce(s.value_bytes, 0) AS value_bytes, s.first_time, s.last_time
FROM c FULL JOIN s ON c.topic = s.topic
"""


def partition_stats(log: DataFrame) -> DataFrame:
    """Per (topic, partition) of the log: rows, records, re-deliveries, offset span and the
    offsets missing inside it."""
    per_record = log.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_record.groupBy("topic", "partition")
        .agg(
            F.sum("_copies").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("first_offset"),
            (F.max("offset") + 1).alias("end_offset"),
        )
        .select(
            "topic",
            "partition",
            "rows",
            "records",
            (F.col("rows") - F.col("records")).alias("redelivered"),
            "first_offset",
            "end_offset",
            (F.col("end_offset") - F.col("first_offset") - F.col("records")).alias("missing_offsets"),
        )
    )


PARTITION_STATS_SQL = """
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS records,
       count(*) - count(DISTINCT "offset") AS redelivered,
       min("offset") AS first_offset, max("offset") + 1 AS end_offset,
       max("offset") + 1 - min("offset") - count(DISTINCT "offset") AS missing_offsets
FROM log_records GROUP BY ALL
"""


def value_size_stats(log: DataFrame) -> DataFrame:
    """Payload sizes per topic: records, null and empty values, total, largest and mean size."""
    sized = distinct_records(log.withColumn("_len", byte_length("value")), "_len")
    return sized.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_len").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.col("_len") == 0, 1)).alias("empty_values"),
        F.coalesce(F.sum("_len"), F.lit(0)).cast("long").alias("total_bytes"),
        F.max("_len").cast("long").alias("max_bytes"),
        (F.sum("_len") / F.count("_len")).cast("double").alias("mean_bytes"),
    )


VALUE_SIZE_STATS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, octet_length(value) AS len FROM log_records)
SELECT topic, count(*) AS records, count(*) FILTER (WHERE len IS NULL) AS null_values,
       count(*) FILTER (WHERE len = 0) AS empty_values, coalesce(sum(len), 0)::BIGINT AS total_bytes,
       max(len)::BIGINT AS max_bytes, (sum(len) / count(len))::DOUBLE AS mean_bytes
FROM r GROUP BY topic
"""


def utc_hour(timestamp: F.Column) -> F.Column:
    """The start of a timestamp's hour in UTC, whatever the session's time zone."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def hourly_throughput(log: DataFrame) -> DataFrame:
    """Records and payload bytes per topic and hour of record time (UTC); a late record counts
    in the hour of its own timestamp."""
    hourly = distinct_records(
        log.withColumn("_len", byte_length("value")).withColumn("hour", utc_hour(F.col("timestamp"))),
        "_len",
        "hour",
    )
    return hourly.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum("_len"), F.lit(0)).cast("long").alias("value_bytes")
    )


HOURLY_THROUGHPUT_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "timestamp", value FROM log_records)
SELECT topic, date_trunc('hour', "timestamp") AS hour, count(*) AS records,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM r GROUP BY ALL
"""


def key_counts(log: DataFrame) -> DataFrame:
    """(topic, key, records) over distinct records; the null key is one group."""
    return distinct_records(log, "key").groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))


def key_stats(log: DataFrame) -> DataFrame:
    """Per topic: distinct non-null keys, unkeyed records, and the busiest key's count and share."""
    keyed = F.col("key").isNotNull()
    return (
        key_counts(log)
        .groupBy("topic")
        .agg(
            F.count(F.when(keyed, 1)).alias("distinct_keys"),
            F.coalesce(F.sum(F.when(~keyed, F.col("records"))), F.lit(0)).cast("long").alias("null_key_records"),
            F.coalesce(F.max(F.when(keyed, F.col("records"))), F.lit(0)).cast("long").alias("top_key_records"),
            F.sum("records").alias("_all"),
        )
        .withColumn("top_key_share", (F.col("top_key_records") / F.col("_all")).cast("double"))
        .drop("_all")
    )


KEY_STATS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, key FROM log_records),
k AS (SELECT topic, key, count(*) AS n FROM r GROUP BY ALL)
SELECT topic, count(key) AS distinct_keys, coalesce(sum(n) FILTER (WHERE key IS NULL), 0)::BIGINT AS null_key_records,
       coalesce(max(n) FILTER (WHERE key IS NOT NULL), 0)::BIGINT AS top_key_records,
       (coalesce(max(n) FILTER (WHERE key IS NOT NULL), 0) / sum(n))::DOUBLE AS top_key_share
FROM k GROUP BY topic
"""


# Hash groups a topic's keys are spread over for the first ranking of hot_keys_topk.
TOPK_GROUPS = 256


def hot_keys_topk(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest non-null keys of each topic, ties broken by key bytes (unsigned); share
    of all the topic's records, unkeyed ones included.

    Keys are first ranked within hash groups of a topic, keeping ``k`` per group, and only those
    survivors are ranked per topic, so a topic with very many keys is never sorted in one task.
    Unkeyed records are ranked last instead of being filtered out ahead: rankings and totals then
    share one scan and one count of the keys."""
    counts = key_counts(log)
    totals = counts.groupBy("topic").agg(F.sum("records").alias("_all"))
    order = [F.col("key").isNull(), F.col("records").desc(), F.col("key").asc()]
    grouped = Window.partitionBy("topic", F.pmod(F.xxhash64("key"), F.lit(TOPK_GROUPS))).orderBy(*order)
    w = Window.partitionBy("topic").orderBy(*order)
    return (
        counts.withColumn("_r", F.row_number().over(grouped))
        .where(F.col("_r") <= k)
        .withColumn("rank", F.row_number().over(w))
        .where((F.col("rank") <= k) & F.col("key").isNotNull())
        .join(totals, "topic")
        .select(
            "topic",
            F.col("rank").cast("int").alias("rank"),
            "key",
            "records",
            (F.col("records") / F.col("_all")).cast("double").alias("share"),
        )
    )


HOT_KEYS_TOPK_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, key FROM log_records),
t AS (SELECT topic, count(*) AS total FROM r GROUP BY topic),
k AS (SELECT topic, key, count(*) AS records FROM r WHERE key IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank FROM k)
SELECT ranked.topic, CAST(rank AS INTEGER) AS rank, key, records, (records / total)::DOUBLE AS share
FROM ranked JOIN t USING (topic) WHERE rank <= 10
"""


def partition_skew(catalogue: DataFrame, log: DataFrame) -> DataFrame:
    """How unevenly each topic's records spread over its catalogue partitions (empty ones count
    as 0): largest, smallest and mean partition, and skew = largest / mean."""
    counts = distinct_records(log).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("_n"))
    per_part = catalogue_partitions(catalogue).join(counts, ["topic", "partition"], "left").fillna(0, ["_n"])
    return (
        per_part.groupBy("topic")
        .agg(
            F.count(F.lit(1)).cast("int").alias("partitions"),
            F.max("_n").cast("long").alias("max_records"),
            F.min("_n").cast("long").alias("min_records"),
            F.sum("_n").alias("_total"),
        )
        .where(F.col("_total") > 0)
        .withColumn("mean_records", (F.col("_total") / F.col("partitions")).cast("double"))
        .withColumn("skew", (F.col("max_records") / F.col("mean_records")).cast("double"))
        .drop("_total")
    )


PARTITION_SKEW_SQL = """
WITH r AS (SELECT topic, "partition", count(DISTINCT "offset") AS n FROM log_records GROUP BY ALL),
p AS (
  SELECT c.topic, c."partition", coalesce(r.n, 0) AS n
  FROM (SELECT DISTINCT topic, "partition" FROM topic_partitions) c
  LEFT JOIN r ON r.topic = c.topic AND r."partition" = c."partition"
)
SELECT topic, CAST(count(*) AS INTEGER) AS partitions, max(n)::BIGINT AS max_records, min(n)::BIGINT AS min_records,
       (sum(n) / count(*))::DOUBLE AS mean_records, (max(n) / (sum(n) / count(*)))::DOUBLE AS skew
FROM p GROUP BY topic HAVING sum(n) > 0
"""


def key_partition_affinity(log: DataFrame) -> DataFrame:
    """Keys (compared as bytes) found in two or more partitions of one topic."""
    per_part = (
        distinct_records(log, "key")
        .where(F.col("key").isNotNull())
        .groupBy("topic", "key", "partition")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_part.groupBy("topic", "key")
        .agg(F.count(F.lit(1)).cast("int").alias("partitions"), F.sum("_n").cast("long").alias("records"))
        .where(F.col("partitions") >= 2)
    )


KEY_PARTITION_AFFINITY_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", key FROM log_records WHERE key IS NOT NULL)
SELECT topic, key, CAST(count(DISTINCT "partition") AS INTEGER) AS partitions, count(*) AS records
FROM r GROUP BY ALL HAVING count(DISTINCT "partition") >= 2
"""


def run_topic_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = open_store(spark, tables_dir, "topic_inventory")
    return topic_inventory(s.catalogue(), s.records())


def run_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partition_stats(open_store(spark, tables_dir, "partition_stats").records())


def run_value_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_size_stats(open_store(spark, tables_dir, "value_size_stats").records())


def run_hourly_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_throughput(open_store(spark, tables_dir, "hourly_throughput").records())


def run_key_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_stats(open_store(spark, tables_dir, "key_stats").records())


def run_hot_keys_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_keys_topk(open_store(spark, tables_dir, "hot_keys_topk").records())


def run_partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = open_store(spark, tables_dir, "partition_skew")
    return partition_skew(s.catalogue(), s.records())


def run_key_partition_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_partition_affinity(open_store(spark, tables_dir, "key_partition_affinity").records())
