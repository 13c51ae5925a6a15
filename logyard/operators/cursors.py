"""The cursor table: an append-only history of commits, each saving next offsets for some
partitions of one (source_type, topic). The row of greatest commit_seq per key is the cursor.

Writes only ever append: a commit is one new file, so history rows are never rewritten and a
reader sees a commit whole or not at all. Commits are small (one row per partition of a topic).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logyard import schemas
from logyard.functions.buckets import bucket_of, number_rows
from logyard.operators.offsets import end_offsets, latest_cursors, open_store
from logyard.sources.tables import LogStore


class UnknownTopicError(ValueError):
    """The requested topic is not in the partition catalogue."""


def topic_partitions_of(catalogue: DataFrame, topic: str) -> list[int]:
    """The catalogue partitions of one topic (driver-side metadata, bounded by the catalogue)."""
    rows = catalogue.where(F.col("topic") == F.lit(topic)).select("partition").distinct().collect()
    return sorted(r.partition for r in rows)


def require_topic(catalogue: DataFrame, topic: str) -> list[int]:
    parts = topic_partitions_of(catalogue, topic)
    if not parts:
        raise UnknownTopicError(f"topic {topic!r} is not in the partition catalogue")
    return parts


def with_next_commit_seq(history: DataFrame, offsets: DataFrame, order: str | None = None) -> DataFrame:
    """Give each (source_type, topic) of ``offsets`` a commit_seq above every existing one for
    that pair. With ``order`` (a long column), rows of one pair with different ``order`` values
    become successive commits in that order; the numbering is skew-safe
    (:func:`logyard.functions.buckets.number_rows`), so a pair with very many commits is not
    sorted in one task."""
    base = history.groupBy("source_type", "topic").agg(F.max("commit_seq").alias("_base"))
    keyed = offsets.join(base, ["source_type", "topic"], "left")
    if order is None:
        step = F.lit(1)
    else:
        runs = number_rows(offsets.select("source_type", "topic", order).distinct(), ["source_type", "topic"], order, "_step")
        keyed = keyed.join(runs, ["source_type", "topic", order])
        step = F.col("_step") + 1
    return keyed.withColumn("commit_seq", (F.coalesce("_base", F.lit(0)) + step).cast("long")).drop("_base", "_step")


def commit_offsets(store: LogStore, offsets: DataFrame, order: str | None = None, single_file: bool = True) -> None:
    """Append a commit of (source_type, topic, partition, next_offset) rows: one commit per
    pair (or per ``order`` value within a pair). The last write wins; other keys are untouched.
    The numbering reads the history as it stands when the write is planned."""
    commit = with_next_commit_seq(store.cursor_history(), offsets, order).withColumn(
        "committed_at", F.current_timestamp()
    )
    store.append_commit(commit, single_file)


def reset_offsets(store: LogStore, source_type: str, topic: str) -> None:
    """Set every catalogue partition's cursor of one source and topic to 0 as one commit,
    including partitions that never had a cursor. Fails on an unknown topic before writing."""
    parts = require_topic(store.catalogue(), topic)
    zeros = store.spark.createDataFrame(
        [(source_type, topic, p, 0) for p in parts],
        "source_type string, topic string, partition int, next_offset long",
    )
    commit_offsets(store, zeros)


def current_cursors(history: DataFrame) -> DataFrame:
    return latest_cursors(history).select(*schemas.CURSOR_KEY, "next_offset")


def cursor_compaction(history: DataFrame) -> DataFrame:
    """One current row per (source_type, topic, partition), unknown topics and partitions kept,
    with the number of distinct commits of the key."""
    latest = F.max_by(F.struct("next_offset", "commit_seq", "committed_at"), "commit_seq")
    return (
        history.groupBy(*schemas.CURSOR_KEY)
        .agg(latest.alias("_c"), F.count_distinct("commit_seq").alias("commits"))
        .select(*schemas.CURSOR_KEY, "_c.next_offset", "_c.commit_seq", "_c.committed_at", "commits")
    )


CURSOR_COMPACTION_SQL = """
SELECT source_type, topic, "partition",
       arg_max(next_offset, commit_seq) AS next_offset,
       max(commit_seq) AS commit_seq,
       arg_max(committed_at, commit_seq) AS committed_at,
       count(DISTINCT commit_seq) AS commits
FROM cursor_commits GROUP BY ALL
"""


def write_compacted(store: LogStore) -> DataFrame:
    """Write the compacted cursor table beside the history (which is kept) and read it back."""
    path = store.fresh_dir("compacted_cursors")
    cursor_compaction(store.cursor_history()).write.parquet(path)
    return store.spark.read.parquet(path)


def cursor_moves(history: DataFrame) -> DataFrame:
    """Each commit's movement of each cursor: first, forward, same or back.

    One cursor may have very many commits, so its history is never sorted in one task: commits
    are cut into buckets of commit_seq, the previous commit is looked up inside the bucket, and
    each bucket's first commit gets the last offset of the key's previous non-empty bucket from
    a marker row (one per bucket, from a per-bucket aggregate) sorted ahead of the bucket."""
    key = schemas.CURSOR_KEY
    rows = (
        history.select(*key, "commit_seq", "next_offset")
        .dropDuplicates([*key, "commit_seq"])
        .withColumn("_b", bucket_of(F.col("commit_seq")))
        .withColumn("_m", F.lit(1))
    )
    last = rows.groupBy(*key, "_b").agg(F.max(F.struct("commit_seq", "next_offset")).alias("_last"))
    markers = (
        last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*key).orderBy("_b")))
        .where(F.col("_carry").isNotNull())
        .select(*key, F.lit(None).cast("long").alias("commit_seq"), F.col("_carry.next_offset").alias("next_offset"), "_b", F.lit(0).alias("_m"))
    )
    w = Window.partitionBy(*key, "_b").orderBy("_m", "commit_seq")
    delta = F.col("next_offset") - F.col("previous_offset")
    return (
        rows.unionByName(markers)
        .withColumn("previous_offset", F.lag("next_offset").over(w))
        .where(F.col("_m") == 1)
        .withColumn("delta", delta)
        .withColumn(
            "direction",
            F.when(F.col("previous_offset").isNull(), "first")
            .when(F.col("delta") > 0, "forward")
            .when(F.col("delta") == 0, "same")
            .otherwise("back"),
        )
        .select(*key, "commit_seq", "next_offset", "previous_offset", "delta", "direction")
    )


CURSOR_MOVES_SQL = """
WITH d AS (SELECT DISTINCT source_type, topic, "partition", commit_seq, next_offset FROM cursor_commits)
SELECT source_type, topic, "partition", commit_seq, next_offset,
       lag(next_offset) OVER w AS previous_offset,
       next_offset - lag(next_offset) OVER w AS delta,
       CASE WHEN lag(next_offset) OVER w IS NULL THEN 'first'
            WHEN next_offset - lag(next_offset) OVER w > 0 THEN 'forward'
            WHEN next_offset - lag(next_offset) OVER w = 0 THEN 'same'
            ELSE 'back' END AS direction
FROM d
WINDOW w AS (PARTITION BY source_type, topic, "partition" ORDER BY commit_seq)
"""


def cursors_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """Every cursor as it stood at ``moment``: the latest commit at or before it per key."""
    return (
        latest_cursors(history.where(F.col("committed_at") <= F.lit(moment)))
        .select(*schemas.CURSOR_KEY, "next_offset", "commit_seq")
    )


CURSORS_AS_OF_SQL = """
SELECT source_type, topic, "partition", arg_max(next_offset, commit_seq) AS next_offset, max(commit_seq) AS commit_seq
FROM cursor_commits WHERE committed_at <= TIMESTAMPTZ '2026-02-05 12:00:00+00'
GROUP BY ALL
"""


def restore_cursors(store: LogStore, source_type: str, moment: datetime) -> None:
    """Roll one source's cursors back to where they stood at ``moment``: one new commit per
    topic, above every existing commit_seq. Keys first committed later are left alone."""
    history = store.cursor_history()
    restored = cursors_as_of(history.where(F.col("source_type") == F.lit(source_type)), moment)
    commit_offsets(store, restored.select(*schemas.CURSOR_KEY, "next_offset"))


# The moments used by the registered restore jobs (UTC).
AS_OF_MOMENT = datetime(2026, 2, 5, 12, 0, 0, tzinfo=timezone.utc)
RESTORE_MOMENT = datetime(2026, 2, 6, 0, 0, 0, tzinfo=timezone.utc)


def run_cursor_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_compacted(open_store(spark, tables_dir, "cursor_compaction"))


def run_cursor_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cursor_moves(open_store(spark, tables_dir, "cursor_moves").cursor_history())


def run_cursors_as_of(spark: SparkSession, tables_dir: str, moment: datetime = AS_OF_MOMENT) -> DataFrame:
    return cursors_as_of(open_store(spark, tables_dir, "cursors_as_of").cursor_history(), moment)


def run_commit_offsets(
    spark: SparkSession, tables_dir: str, source_type: str = "replay_tool", topic: str = "sensor.readings"
) -> DataFrame:
    """Commit every partition of ``topic`` at its current end for ``source_type``, then return
    the whole current cursor table."""
    store = open_store(spark, tables_dir, "commit_offsets")
    require_topic(store.catalogue(), topic)
    ends = end_offsets(store.catalogue(), store.records()).where(F.col("topic") == F.lit(topic))
    commit_offsets(store, ends.withColumn("source_type", F.lit(source_type)))
    return current_cursors(store.cursor_history())


COMMIT_OFFSETS_SQL = """
WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS e FROM log_records GROUP BY ALL),
seq AS (SELECT coalesce(max(commit_seq), 0) + 1 AS s FROM cursor_commits
        WHERE source_type = 'replay_tool' AND topic = 'sensor.readings'),
c AS (
  SELECT 'replay_tool' AS source_type, p.topic, p."partition", coalesce(e.e, 0) AS next_offset, (SELECT s FROM seq) AS commit_seq
  FROM (SELECT DISTINCT topic, "partition" FROM topic_partitions WHERE topic = 'sensor.readings') p
  LEFT JOIN ends e ON e.topic = p.topic AND e."partition" = p."partition"
),
h AS (SELECT source_type, topic, "partition", next_offset, commit_seq FROM cursor_commits UNION ALL SELECT * FROM c)
SELECT source_type, topic, "partition", arg_max(next_offset, commit_seq) AS next_offset FROM h GROUP BY ALL
"""


def run_reset_offsets(
    spark: SparkSession, tables_dir: str, source_type: str = "warehouse_loader", topic: str = "orders"
) -> DataFrame:
    store = open_store(spark, tables_dir, "reset_offsets")
    reset_offsets(store, source_type, topic)
    return current_cursors(store.cursor_history())


RESET_OFFSETS_SQL = """
WITH seq AS (SELECT coalesce(max(commit_seq), 0) + 1 AS s FROM cursor_commits
             WHERE source_type = 'warehouse_loader' AND topic = 'orders'),
c AS (
  SELECT 'warehouse_loader' AS source_type, topic, "partition", 0::BIGINT AS next_offset, (SELECT s FROM seq) AS commit_seq
  FROM (SELECT DISTINCT topic, "partition" FROM topic_partitions WHERE topic = 'orders')
),
h AS (SELECT source_type, topic, "partition", next_offset, commit_seq FROM cursor_commits UNION ALL SELECT * FROM c)
SELECT source_type, topic, "partition", arg_max(next_offset, commit_seq) AS next_offset FROM h GROUP BY ALL
"""


def run_restore_cursors(
    spark: SparkSession, tables_dir: str, source_type: str = "warehouse_loader", moment: datetime = RESTORE_MOMENT
) -> DataFrame:
    store = open_store(spark, tables_dir, "restore_cursors")
    restore_cursors(store, source_type, moment)
    return current_cursors(store.cursor_history())


RESTORE_CURSORS_SQL = """
WITH seq AS (SELECT topic, max(commit_seq) + 1 AS s FROM cursor_commits WHERE source_type = 'warehouse_loader' GROUP BY topic),
r AS (
  SELECT source_type, topic, "partition", arg_max(next_offset, commit_seq) AS next_offset
  FROM cursor_commits
  WHERE source_type = 'warehouse_loader' AND committed_at <= TIMESTAMPTZ '2026-02-06 00:00:00+00'
  GROUP BY ALL
),
c AS (SELECT r.source_type, r.topic, r."partition", r.next_offset, seq.s AS commit_seq FROM r JOIN seq USING (topic)),
h AS (SELECT source_type, topic, "partition", next_offset, commit_seq FROM cursor_commits UNION ALL SELECT * FROM c)
SELECT source_type, topic, "partition", arg_max(next_offset, commit_seq) AS next_offset FROM h GROUP BY ALL
"""
