"""The current state of keyed topics as tables: the last value of each key."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logyard.functions.codec import decode_utf8
from logyard.operators.offsets import open_store
from logyard.plans.extract import catalogue_ends
from logyard.sources.ranges import OffsetRange, scan_ranges
from logyard.sources.tables import LogStore, read_parquet

STATE = "partition int, key binary, offset long, value binary"
POSITIONS = "version long, partition int, next_offset long"


def topic_snapshot(store: LogStore, topic: str) -> DataFrame:
    """Bring the state table of ``topic`` (exact name) up to date and return it.

    Only records after the last version's ends are read. They are reduced to the last of each
    partition and key, merged with the last version of the table, and written as a new version; keys
    whose last value is null are deleted. Records without a key are left out. A version counts once
    its ends are written too, as one file, so a failed run is repeated from the version before."""
    spark = store.spark
    base = store.run_dir("snapshots", quote(topic, safe=""))
    state, positions = (spark.createDataFrame([], kind).schema for kind in (STATE, POSITIONS))
    saved = read_parquet(spark, f"{base}/positions", positions)
    ends = saved.groupBy("version").agg(F.collect_list(F.struct("partition", "next_offset"))).orderBy(F.desc("version")).limit(1).collect() if saved else []
    version, read = (ends[0][0] + 1, dict(map(tuple, ends[0][1]))) if ends else (1, {})
    until = {p: max(end, read.get(p, 0)) for p, end in catalogue_ends(store, topic, read).items()}
    ranges = [OffsetRange(topic, p, read.get(p, 0), end) for p, end in until.items()]
    rows = scan_ranges(store.records(), ranges).where(F.col("key").isNotNull()).select(*state.names)
    if ends:
        rows = rows.unionByName(spark.read.schema(state).parquet(f"{base}/version={version - 1}"))
    last = rows.groupBy("partition", "key").agg(F.max("offset").alias("offset"), F.max_by("value", "offset").alias("value"))
    last.where(F.col("value").isNotNull()).write.mode("overwrite").parquet(f"{base}/version={version}")
    spark.createDataFrame([(version, *p) for p in until.items()], positions).coalesce(1).write.mode("append").parquet(f"{base}/positions")
    current = spark.read.schema(state).parquet(f"{base}/version={version}")
    return current.select("partition", "key", "offset", decode_utf8("value").alias("value"))


def run_topic_snapshot(spark: SparkSession, tables_dir: str, topic: str = "inventory-snapshots") -> DataFrame:
    return topic_snapshot(open_store(spark, tables_dir, "topic_snapshot"), topic)
