"""Data-quality reports on the landed log and its catalogue: re-deliveries, offset gaps,
repeated payloads, undecodable bytes, tombstones, empty and orphan partitions, catalogue
density and topic names that differ only in case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logyard.functions.buckets import bucket_of
from logyard.functions.codec import decode_utf8, is_valid_utf8
from logyard.operators.offsets import catalogue_partitions, distinct_records, open_store
from logyard.sources.tables import LogStore


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Records that landed more than once, with the number of copies."""
    return (
        log.groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM log_records GROUP BY ALL HAVING count(*) > 1
"""


def offset_gap_report(log: DataFrame) -> DataFrame:
    """Every maximal run of absent offsets strictly inside a partition's retained span, as
    [gap_from, gap_until).

    Offsets are cut into buckets: gaps inside a bucket come from the next offset in the same
    bucket, gaps across buckets from the next non-empty bucket's first offset. A partition is
    never sorted whole in one task."""
    tp = ["topic", "partition"]
    offs = log.select(*tp, "offset").distinct().withColumn("_b", bucket_of(F.col("offset")))
    nxt = F.lead("offset").over(Window.partitionBy(*tp, "_b").orderBy("offset"))
    inside = (
        offs.withColumn("_next", nxt)
        .where(F.col("_next") > F.col("offset") + 1)
        .select(*tp, (F.col("offset") + 1).alias("gap_from"), F.col("_next").alias("gap_until"))
    )
    spans = offs.groupBy(*tp, "_b").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    next_lo = F.lead("_lo").over(Window.partitionBy(*tp).orderBy("_b"))
    across = (
        spans.withColumn("_next", next_lo)
        .where(F.col("_next") > F.col("_hi") + 1)
        .select(*tp, (F.col("_hi") + 1).alias("gap_from"), F.col("_next").alias("gap_until"))
    )
    return inside.unionByName(across).withColumn("missing", F.col("gap_until") - F.col("gap_from"))


OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nx FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_from, nx AS gap_until, nx - "offset" - 1 AS missing
FROM n WHERE nx > "offset" + 1
"""


def payload_digest() -> F.Column:
    """SHA-256 of a record's key and value. The key's length goes first and a null counts as
    other than empty, so different pairs never give the same bytes."""
    size = F.coalesce(F.octet_length("key").cast("string"), F.lit("none"))
    kind = F.when(F.col("value").isNull(), ":none:").otherwise(":some:")
    empty = F.lit(b"")
    text = F.concat(F.encode(F.concat(size, kind), "UTF-8"), F.coalesce("key", empty), F.coalesce("value", empty))
    return F.unhex(F.sha2(text, 256))


def payload_dedup(log: DataFrame) -> DataFrame:
    """One record per topic and distinct (key, value) bytes, null equal to null and empty not
    null: the earliest by timestamp, then partition, then offset; with the group's size.

    Groups are found by digest, so only the kept records' payloads are moved, and once."""
    record = F.struct("timestamp", "partition", "offset")
    kept = (
        distinct_records(log.withColumn("_digest", payload_digest()), "_digest", "timestamp")
        .groupBy("topic", "_digest")
        .agg(F.min(record).alias("_k"), F.count(F.lit(1)).alias("copies"))
        .select("topic", "_k.partition", "_k.offset", "copies")
    )
    payloads = log.select("topic", "partition", "offset", "key", "value")
    return payloads.join(kept, ["topic", "partition", "offset"]).distinct().select(
        "topic", "partition", "offset", "key", "value", "copies"
    )


PAYLOAD_DEDUP_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value, "timestamp" FROM log_records),
g AS (
  SELECT topic, key, value, min(("timestamp", "partition", "offset")) AS k, count(*) AS copies
  FROM r GROUP BY topic, key, value
)
SELECT topic, k[2] AS "partition", k[3] AS "offset", key, value, copies FROM g
"""


def undecodable_records(log: DataFrame) -> DataFrame:
    """Records whose key or value bytes are not well-formed UTF-8, with the raw value kept for
    repair. Null and empty are valid."""
    flagged = distinct_records(
        log.withColumn("bad_key", ~is_valid_utf8("key")).withColumn("bad_value", ~is_valid_utf8("value")),
        "bad_key",
        "bad_value",
        "value",
    )
    return flagged.where(F.col("bad_key") | F.col("bad_value")).select(
        "topic", "partition", "offset", "bad_key", "bad_value", F.col("value").alias("value_bytes")
    )


def quarantine_undecodable(store: LogStore) -> DataFrame:
    """Write the undecodable records to their own table and return what was written."""
    path = store.fresh_dir("quarantine", "undecodable")
    undecodable_records(store.records()).write.parquet(path)
    return store.spark.read.parquet(path)


def tombstone_records(log: DataFrame) -> DataFrame:
    """Keyed records whose value is null: deletion markers. An empty value is not one."""
    return (
        distinct_records(log, "key", "value")
        .where(F.col("key").isNotNull() & F.col("value").isNull())
        .select("topic", "partition", "offset", decode_utf8("key").alias("key"))
    )


def empty_partition_report(catalogue: DataFrame, log: DataFrame) -> DataFrame:
    """Catalogue partitions without records (extraction still covers them); topic_empty when
    no partition of the topic has records."""
    present = log.select("topic", "partition").distinct()
    busy_topics = present.select("topic").distinct().withColumn("_busy", F.lit(True))
    return (
        catalogue_partitions(catalogue)
        .join(present, ["topic", "partition"], "left_anti")
        .join(busy_topics, "topic", "left")
        .select("topic", "partition", F.col("_busy").isNull().alias("topic_empty"))
    )


EMPTY_PARTITION_REPORT_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition" FROM log_records)
SELECT c.topic, c."partition", c.topic NOT IN (SELECT topic FROM p) AS topic_empty
FROM (SELECT DISTINCT topic, "partition" FROM topic_partitions) c
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.topic = c.topic AND p."partition" = c."partition")
"""


def orphan_records(catalogue: DataFrame, log: DataFrame) -> DataFrame:
    """(topic, partition) pairs of the log missing from the catalogue, which no extraction reads."""
    parts = catalogue_partitions(catalogue)
    known = parts.select("topic").distinct().withColumn("_known", F.lit(True))
    counts = log.select("topic", "partition", "offset").distinct().groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records")
    )
    return (
        counts.join(parts, ["topic", "partition"], "left_anti")
        .join(known, "topic", "left")
        .select("topic", "partition", "records", F.col("_known").isNotNull().alias("topic_known"))
    )


ORPHAN_RECORDS_SQL = """
WITH c AS (SELECT DISTINCT topic, "partition" FROM topic_partitions)
SELECT l.topic, l."partition", count(DISTINCT l."offset") AS records,
       l.topic IN (SELECT topic FROM c) AS topic_known
FROM log_records l
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.topic = l.topic AND c."partition" = l."partition")
GROUP BY ALL
"""


def catalogue_check(catalogue: DataFrame) -> DataFrame:
    """Per topic: partitions, the largest number, whether they are exactly 0..n-1 (as
    positional offset lists assume), and repeated catalogue rows."""
    return catalogue.groupBy("topic").agg(
        F.count_distinct("partition").cast("int").alias("partitions"),
        F.max("partition").cast("int").alias("max_partition"),
        ((F.min("partition") == 0) & (F.max("partition") == F.count_distinct("partition") - 1)).alias("dense"),
        (F.count(F.lit(1)) - F.count_distinct("partition")).cast("long").alias("repeated_rows"),
    )


CATALOGUE_CHECK_SQL = """
SELECT topic, CAST(count(DISTINCT "partition") AS INTEGER) AS partitions, max("partition") AS max_partition,
       (min("partition") = 0 AND max("partition") = count(DISTINCT "partition") - 1) AS dense,
       count(*) - count(DISTINCT "partition") AS repeated_rows
FROM topic_partitions GROUP BY topic
"""


def topic_case_conflicts(catalogue: DataFrame, log: DataFrame) -> DataFrame:
    """Topic names that differ only in case. A lower-cased request can reach only the name equal
    to its lower-case form (``selectable``), if there is one."""
    names = catalogue.select("topic").unionByName(log.select("topic")).distinct()
    return (
        names.groupBy(F.lower("topic").alias("lower_name"))
        .agg(F.sort_array(F.collect_list("topic")).alias("names"))
        .where(F.size("names") >= 2)
        .withColumn(
            "selectable", F.when(F.array_contains("names", F.col("lower_name")), F.col("lower_name"))
        )
    )


TOPIC_CASE_CONFLICTS_SQL = """
WITH n AS (SELECT topic FROM topic_partitions UNION SELECT topic FROM log_records)
SELECT lower(topic) AS lower_name, list_sort(list(topic)) AS names,
       CASE WHEN list_contains(list(topic), lower(topic)) THEN lower(topic) END AS selectable
FROM n GROUP BY lower(topic) HAVING count(*) >= 2
"""


def run_duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_deliveries(open_store(spark, tables_dir, "duplicate_deliveries").records())


def run_offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offset_gap_report(open_store(spark, tables_dir, "offset_gap_report").records())


def run_payload_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_dedup(open_store(spark, tables_dir, "payload_dedup").records())


def run_undecodable_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_undecodable(open_store(spark, tables_dir, "undecodable_records"))


def run_tombstone_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tombstone_records(open_store(spark, tables_dir, "tombstone_records").records())


def run_empty_partition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = open_store(spark, tables_dir, "empty_partition_report")
    return empty_partition_report(s.catalogue(), s.records())


def run_orphan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = open_store(spark, tables_dir, "orphan_records")
    return orphan_records(s.catalogue(), s.records())


def run_catalogue_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue_check(open_store(spark, tables_dir, "catalogue_check").catalogue())


def run_topic_case_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = open_store(spark, tables_dir, "topic_case_conflicts")
    return topic_case_conflicts(s.catalogue(), s.records())


TOMBSTONE_RECORDS_BYTES_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key
FROM log_records WHERE key IS NOT NULL AND value IS NULL
"""
