"""Partition metadata as aggregates: end offsets, partition counts, saved cursors and the
ranges an extraction would cover.

A broker answers these with per-partition seeks; over a table they are aggregates of the
``offset`` column (map-side partial maxima, so only one row per partition per task is shuffled).
Duplicate deliveries never change a maximum, so end offsets need no de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logyard import schemas
from logyard.functions.buckets import count_in_ranges
from logyard.session import new_work_dir
from logyard.sources.tables import LogStore


def open_store(spark: SparkSession, tables_dir: str, job: str) -> LogStore:
    return LogStore.open(spark, tables_dir, new_work_dir(spark, job))


def distinct_records(log: DataFrame, *cols: str) -> DataFrame:
    """One row per record (topic, partition, offset), keeping only the named extra columns.

    Rows with the same identity are copies, identical in every column, so a plain ``distinct``
    over the projection is the same as de-duplicating on the identity. It plans as a hash
    aggregate with a map-side partial step (copies in one task never cross the network), where
    keeping "any" value of binary columns would need a sort-based aggregate. Projecting first
    keeps the shuffle narrow."""
    return log.select(*schemas.RECORD_ID, *cols).distinct()


def catalogue_partitions(catalogue: DataFrame) -> DataFrame:
    return catalogue.select("topic", "partition").distinct()


def partition_ends(log: DataFrame) -> DataFrame:
    """(topic, partition, next_offset): one past the greatest offset, for partitions with records."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def end_offsets(catalogue: DataFrame, log: DataFrame) -> DataFrame:
    """Each catalogue partition's end offset, 0 for a partition without records.

    Not a record count: offsets have gaps and may start far above 0."""
    return (
        catalogue_partitions(catalogue)
        .join(partition_ends(log), ["topic", "partition"], "left")
        .select("topic", "partition", F.coalesce("next_offset", F.lit(0)).cast("long").alias("next_offset"))
    )


END_OFFSETS_SQL = """
WITH ends AS (
  SELECT topic, "partition", max("offset") + 1 AS next_offset FROM log_records GROUP BY ALL
)
SELECT c.topic, c."partition", coalesce(e.next_offset, 0) AS next_offset
FROM (SELECT DISTINCT topic, "partition" FROM topic_partitions) c
LEFT JOIN ends e ON e.topic = c.topic AND e."partition" = c."partition"
"""


def partition_count(topics: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Partitions of each requested topic (column ``topic``), 0 for an unknown topic.

    Only the catalogue counts, so a topic with partitions but no records still has them."""
    counts = catalogue.groupBy("topic").agg(F.count_distinct("partition").alias("partitions"))
    return (
        topics.select("topic")
        .distinct()
        .join(counts, "topic", "left")
        .select("topic", F.coalesce("partitions", F.lit(0)).cast("int").alias("partitions"))
    )


PARTITION_COUNT_SQL = """
SELECT g.topic, CAST(count(DISTINCT c."partition") AS INTEGER) AS partitions
FROM (SELECT DISTINCT topic FROM consumer_groups) g
LEFT JOIN topic_partitions c ON c.topic = g.topic
GROUP BY g.topic
"""


def latest_cursors(history: DataFrame) -> DataFrame:
    """The current cursor per (source_type, topic, partition): the row of greatest commit_seq,
    even when it is lower than an earlier one (a rewind wins)."""
    latest = F.max_by(F.struct("next_offset", "commit_seq", "committed_at"), "commit_seq")
    return (
        history.groupBy(*schemas.CURSOR_KEY)
        .agg(latest.alias("_c"))
        .select(*schemas.CURSOR_KEY, "_c.next_offset", "_c.commit_seq", "_c.committed_at")
    )


def tracked_partitions(history: DataFrame, catalogue: DataFrame, source_type: str | None = None) -> DataFrame:
    """Every (source_type, topic) of the history whose topic is in the catalogue (exact case),
    expanded to all catalogue partitions of the topic, with the saved cursor or 0.

    Columns: source_type, topic, partition, has_cursor, next_offset."""
    if source_type is not None:
        history = history.where(F.col("source_type") == F.lit(source_type))
    parts = catalogue_partitions(catalogue)
    pairs = history.select("source_type", "topic").distinct().join(parts.select("topic").distinct(), "topic")
    cursors = latest_cursors(history).select(*schemas.CURSOR_KEY, F.col("next_offset").alias("_saved"))
    return (
        pairs.join(parts, "topic")
        .join(cursors, schemas.CURSOR_KEY, "left")
        .select(
            "source_type",
            "topic",
            "partition",
            F.col("_saved").isNotNull().alias("has_cursor"),
            F.coalesce("_saved", F.lit(0)).cast("long").alias("next_offset"),
        )
    )


def committed_offsets(history: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every source's cursor on each current partition of the topics it tracks, 0 if none saved.

    Cursors of unknown topics or partitions are not reported."""
    return tracked_partitions(history, catalogue).drop("has_cursor")


COMMITTED_OFFSETS_SQL = """
WITH latest AS (
  SELECT source_type, topic, "partition", arg_max(next_offset, commit_seq) AS next_offset
  FROM cursor_commits GROUP BY ALL
),
parts AS (SELECT DISTINCT topic, "partition" FROM topic_partitions),
pairs AS (
  SELECT DISTINCT source_type, topic FROM cursor_commits WHERE topic IN (SELECT topic FROM parts)
)
SELECT p.source_type, p.topic, c."partition", coalesce(l.next_offset, 0) AS next_offset
FROM pairs p JOIN parts c ON c.topic = p.topic
LEFT JOIN latest l ON l.source_type = p.source_type AND l.topic = p.topic AND l."partition" = c."partition"
"""


def offset_ranges(history: DataFrame, catalogue: DataFrame, log: DataFrame, source_type: str) -> DataFrame:
    """What an extraction run for ``source_type`` would cover, per partition of every topic the
    source tracks: from its cursor (0 if none) to the current end (0 without records), and the
    number of distinct records in between. An inverted range is reported as it is."""
    ranges = (
        tracked_partitions(history, catalogue, source_type)
        .join(end_offsets(catalogue, log).withColumnRenamed("next_offset", "until_offset"), ["topic", "partition"])
        .select("topic", "partition", F.col("next_offset").alias("from_offset"), "until_offset")
    )
    ids = distinct_records(log)
    return count_in_ranges(ids, ranges).select(
        "topic", "partition", "from_offset", "until_offset", "records"
    )


OFFSET_RANGES_SQL = """
WITH latest AS (
  SELECT source_type, topic, "partition", arg_max(next_offset, commit_seq) AS next_offset
  FROM cursor_commits WHERE source_type = 'warehouse_loader' GROUP BY ALL
),
parts AS (SELECT DISTINCT topic, "partition" FROM topic_partitions),
ends AS (SELECT topic, "partition", max("offset") + 1 AS e FROM log_records GROUP BY ALL),
recs AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
r AS (
  SELECT c.topic, c."partition", coalesce(l.next_offset, 0) AS from_offset, coalesce(e.e, 0) AS until_offset
  FROM parts c
  JOIN (SELECT DISTINCT topic FROM cursor_commits WHERE source_type = 'warehouse_loader') s ON s.topic = c.topic
  LEFT JOIN latest l ON l.topic = c.topic AND l."partition" = c."partition"
  LEFT JOIN ends e ON e.topic = c.topic AND e."partition" = c."partition"
)
SELECT r.*, (SELECT count(*) FROM recs x WHERE x.topic = r.topic AND x."partition" = r."partition"
             AND x."offset" >= r.from_offset AND x."offset" < r.until_offset) AS records
FROM r
"""


def run_end_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = open_store(spark, tables_dir, "end_offsets")
    return end_offsets(s.catalogue(), s.records())


def run_partition_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition counts of the topics the consumer groups are configured to read."""
    s = open_store(spark, tables_dir, "partition_count")
    return partition_count(s.table("consumer_groups", schemas.GROUPS), s.catalogue())


def run_committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = open_store(spark, tables_dir, "committed_offsets")
    return committed_offsets(s.cursor_history(), s.catalogue())


def run_offset_ranges(spark: SparkSession, tables_dir: str, source_type: str = "warehouse_loader") -> DataFrame:
    s = open_store(spark, tables_dir, "offset_ranges")
    return offset_ranges(s.cursor_history(), s.catalogue(), s.records(), source_type)
