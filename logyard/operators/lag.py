"""How far readers trail the log: per-partition lag of saved cursors, its per-topic summary,
consumer-group start positions, and cursors that point at lost or impossible positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logyard import schemas
from logyard.functions.buckets import count_in_ranges
from logyard.operators.offsets import (
    catalogue_partitions,
    distinct_records,
    end_offsets,
    latest_cursors,
    open_store,
    partition_ends,
    tracked_partitions,
)


def consumer_lag(history: DataFrame, catalogue: DataFrame, log: DataFrame) -> DataFrame:
    """For every source and catalogue partition of each topic it tracks: the saved cursor (0 if
    none), the end, the lag in offsets (negative past the end) and the records still pending."""
    ends = end_offsets(catalogue, log).withColumnRenamed("next_offset", "end_offset")
    lag = tracked_partitions(history, catalogue).join(ends, ["topic", "partition"])
    counted = count_in_ranges(distinct_records(log), lag, "next_offset", "end_offset", "pending_records")
    return counted.select(
        *schemas.CURSOR_KEY,
        "has_cursor",
        "next_offset",
        "end_offset",
        (F.col("end_offset") - F.col("next_offset")).alias("lag_offsets"),
        "pending_records",
    )


_LAG_CTE = """
latest AS (
  SELECT source_type, topic, "partition", arg_max(next_offset, commit_seq) AS next_offset
  FROM cursor_commits GROUP BY ALL
),
parts AS (SELECT DISTINCT topic, "partition" FROM topic_partitions),
pairs AS (SELECT DISTINCT source_type, topic FROM cursor_commits WHERE topic IN (SELECT topic FROM parts)),
ends AS (SELECT topic, "partition", max("offset") + 1 AS e FROM log_records GROUP BY ALL),
recs AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
base AS (
  SELECT p.source_type, p.topic, c."partition", l.next_offset IS NOT NULL AS has_cursor,
         coalesce(l.next_offset, 0) AS next_offset, coalesce(e.e, 0) AS end_offset
  FROM pairs p JOIN parts c ON c.topic = p.topic
  LEFT JOIN latest l ON l.source_type = p.source_type AND l.topic = p.topic AND l."partition" = c."partition"
  LEFT JOIN ends e ON e.topic = c.topic AND e."partition" = c."partition"
),
lagged AS (
  SELECT b.*, b.end_offset - b.next_offset AS lag_offsets,
         (SELECT count(*) FROM recs r WHERE r.topic = b.topic AND r."partition" = b."partition"
            AND r."offset" >= b.next_offset AND r."offset" < b.end_offset) AS pending_records
  FROM base b
)
"""

CONSUMER_LAG_SQL = "WITH " + _LAG_CTE + "SELECT * FROM lagged"


def lag_summary(per_partition: DataFrame) -> DataFrame:
    """Per source and topic: total and worst partition backlog, partitions behind, partitions
    without a cursor and cursors past the end. Takes the rows of :func:`consumer_lag`."""
    return per_partition.groupBy("source_type", "topic").agg(
        F.count(F.lit(1)).cast("int").alias("partitions"),
        F.sum("pending_records").cast("long").alias("pending_records"),
        F.max("pending_records").cast("long").alias("max_pending"),
        F.count(F.when(F.col("pending_records") > 0, 1)).cast("int").alias("partitions_behind"),
        F.count(F.when(~F.col("has_cursor"), 1)).cast("int").alias("partitions_without_cursor"),
        F.count(F.when(F.col("next_offset") > F.col("end_offset"), 1)).cast("int").alias("cursors_past_end"),
    )


LAG_SUMMARY_SQL = (
    "WITH "
    + _LAG_CTE
    + """
SELECT source_type, topic, CAST(count(*) AS INTEGER) AS partitions,
       sum(pending_records)::BIGINT AS pending_records, max(pending_records)::BIGINT AS max_pending,
       CAST(count(*) FILTER (WHERE pending_records > 0) AS INTEGER) AS partitions_behind,
       CAST(count(*) FILTER (WHERE NOT has_cursor) AS INTEGER) AS partitions_without_cursor,
       CAST(count(*) FILTER (WHERE next_offset > end_offset) AS INTEGER) AS cursors_past_end
FROM lagged GROUP BY ALL
"""
)


def start_policy(start_from, trim: bool = True) -> F.Column:
    p = F.lower(F.trim(start_from) if trim else start_from)
    return F.when(start_from.isNull(), "latest").when(p.isin("earliest", "latest"), p).otherwise("invalid")


def group_start_positions(groups: DataFrame, catalogue: DataFrame, log: DataFrame) -> DataFrame:
    """Where each consumer group starts on each partition of its topic: the first retained
    offset for 'earliest', the end for 'latest' (0 on an empty partition), null if the policy
    is not understood. Groups of unknown topics give no rows."""
    bounds = log.groupBy("topic", "partition").agg(
        F.min("offset").alias("_first"), (F.max("offset") + 1).alias("_end")
    )
    policy = start_policy(F.col("start_from"))
    start = (
        F.when(F.col("policy") == "earliest", F.coalesce("_first", F.lit(0)))
        .when(F.col("policy") == "latest", F.coalesce("_end", F.lit(0)))
        .cast("long")
    )
    return (
        groups.select("group_id", "topic", policy.alias("policy"))
        .dropDuplicates(["group_id", "topic"])
        .join(catalogue_partitions(catalogue), "topic")
        .join(bounds, ["topic", "partition"], "left")
        .select("group_id", "topic", "partition", "policy", start.alias("start_offset"))
    )


GROUP_START_POSITIONS_SQL = """
WITH b AS (SELECT topic, "partition", min("offset") AS f, max("offset") + 1 AS e FROM log_records GROUP BY ALL),
g AS (
  SELECT DISTINCT group_id, topic,
    CASE WHEN start_from IS NULL THEN 'latest'
         WHEN lower(trim(start_from)) IN ('earliest', 'latest') THEN lower(trim(start_from))
         ELSE 'invalid' END AS policy
  FROM consumer_groups
)
SELECT g.group_id, g.topic, c."partition", g.policy,
       CASE WHEN g.policy = 'earliest' THEN coalesce(b.f, 0)
            WHEN g.policy = 'latest' THEN coalesce(b.e, 0) END AS start_offset
FROM g JOIN (SELECT DISTINCT topic, "partition" FROM topic_partitions) c ON c.topic = g.topic
LEFT JOIN b ON b.topic = c.topic AND b."partition" = c."partition"
"""


def retention_loss_report(history: DataFrame, catalogue: DataFrame, log: DataFrame) -> DataFrame:
    """Cursors pointing before the oldest retained record of their partition: the next run
    would silently skip ``lost_offsets`` positions. Partitions without records give no row."""
    saved = latest_cursors(history).select(*schemas.CURSOR_KEY, "next_offset")
    unsaved = (
        tracked_partitions(history, catalogue).where(~F.col("has_cursor")).select(*schemas.CURSOR_KEY, "next_offset")
    )
    firsts = log.groupBy("topic", "partition").agg(F.min("offset").alias("first_offset"))
    return (
        saved.unionByName(unsaved)
        .join(firsts, ["topic", "partition"])
        .where(F.col("next_offset") < F.col("first_offset"))
        .select(
            *schemas.CURSOR_KEY,
            "next_offset",
            "first_offset",
            (F.col("first_offset") - F.col("next_offset")).alias("lost_offsets"),
        )
    )


RETENTION_LOSS_REPORT_SQL = """
WITH latest AS (
  SELECT source_type, topic, "partition", arg_max(next_offset, commit_seq) AS next_offset
  FROM cursor_commits GROUP BY ALL
),
parts AS (SELECT DISTINCT topic, "partition" FROM topic_partitions),
pairs AS (SELECT DISTINCT source_type, topic FROM cursor_commits WHERE topic IN (SELECT topic FROM parts)),
unsaved AS (
  SELECT p.source_type, p.topic, c."partition", 0::BIGINT AS next_offset
  FROM pairs p JOIN parts c ON c.topic = p.topic
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.source_type = p.source_type AND l.topic = p.topic AND l."partition" = c."partition")
),
cur AS (SELECT * FROM latest UNION ALL SELECT * FROM unsaved),
f AS (SELECT topic, "partition", min("offset") AS first_offset FROM log_records GROUP BY ALL)
SELECT cur.source_type, cur.topic, cur."partition", cur.next_offset, f.first_offset, f.first_offset - cur.next_offset AS lost_offsets
FROM cur JOIN f ON f.topic = cur.topic AND f."partition" = cur."partition"
WHERE cur.next_offset < f.first_offset
"""


def stale_cursor_report(history: DataFrame, catalogue: DataFrame, log: DataFrame) -> DataFrame:
    """Current cursors that cannot be right, with the first failing reason: unknown_topic,
    unknown_partition, or beyond_end (past one after the partition's last record)."""
    parts = catalogue_partitions(catalogue)
    topics = parts.select("topic").distinct().withColumn("_topic_known", F.lit(True))
    ends = parts.join(partition_ends(log), ["topic", "partition"], "left").select(
        "topic", "partition", F.lit(True).alias("_part_known"), F.coalesce("next_offset", F.lit(0)).alias("_end")
    )
    reason = (
        F.when(F.col("_topic_known").isNull(), "unknown_topic")
        .when(F.col("_part_known").isNull(), "unknown_partition")
        .when(F.col("next_offset") > F.col("_end"), "beyond_end")
    )
    return (
        latest_cursors(history)
        .join(topics, "topic", "left")
        .join(ends, ["topic", "partition"], "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*schemas.CURSOR_KEY, "next_offset", F.col("_end").cast("long").alias("end_offset"), "reason")
    )


STALE_CURSOR_REPORT_SQL = """
WITH latest AS (
  SELECT source_type, topic, "partition", arg_max(next_offset, commit_seq) AS next_offset
  FROM cursor_commits GROUP BY ALL
),
parts AS (SELECT DISTINCT topic, "partition" FROM topic_partitions),
ends AS (SELECT topic, "partition", max("offset") + 1 AS e FROM log_records GROUP BY ALL),
x AS (
  SELECT l.*,
    CASE WHEN l.topic NOT IN (SELECT topic FROM parts) THEN NULL
         WHEN NOT EXISTS (SELECT 1 FROM parts p WHERE p.topic = l.topic AND p."partition" = l."partition") THEN NULL
         ELSE coalesce((SELECT e FROM ends WHERE ends.topic = l.topic AND ends."partition" = l."partition"), 0) END AS end_offset,
    CASE WHEN l.topic NOT IN (SELECT topic FROM parts) THEN 'unknown_topic'
         WHEN NOT EXISTS (SELECT 1 FROM parts p WHERE p.topic = l.topic AND p."partition" = l."partition") THEN 'unknown_partition'
         WHEN l.next_offset > coalesce((SELECT e FROM ends WHERE ends.topic = l.topic AND ends."partition" = l."partition"), 0) THEN 'beyond_end'
    END AS reason
  FROM latest l
)
SELECT * FROM x WHERE reason IS NOT NULL
"""


def run_consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = open_store(spark, tables_dir, "consumer_lag")
    return consumer_lag(s.cursor_history(), s.catalogue(), s.records())


def run_lag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = open_store(spark, tables_dir, "lag_summary")
    return lag_summary(consumer_lag(s.cursor_history(), s.catalogue(), s.records()))


def run_group_start_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = open_store(spark, tables_dir, "group_start_positions")
    return group_start_positions(s.table("consumer_groups", schemas.GROUPS), s.catalogue(), s.records())


def run_retention_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = open_store(spark, tables_dir, "retention_loss_report")
    return retention_loss_report(s.cursor_history(), s.catalogue(), s.records())


def run_stale_cursor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = open_store(spark, tables_dir, "stale_cursor_report")
    return stale_cursor_report(s.cursor_history(), s.catalogue(), s.records())
