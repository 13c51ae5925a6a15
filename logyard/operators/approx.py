"""Cheap estimates for sizing: distinct keys (HyperLogLog++), payload size quantiles
(Greenwald-Khanna) and heavy keys. Each is one aggregation with map-side partial state."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logyard.functions.codec import byte_length
from logyard.operators.offsets import distinct_records, open_store
from logyard.operators.profiles import hot_keys_topk

# Relative standard deviation of the distinct-count sketch: 1 %, so 5 % is five deviations.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error about 1 / 10,000 of the records.
QUANTILE_ACCURACY = 10000


def approx_distinct_keys(log: DataFrame) -> DataFrame:
    """Estimated distinct non-null keys per (topic, partition), plus one row per topic with a
    null partition for the topic as a whole. Repeated rows cannot change a distinct count, so no
    de-duplication is needed."""
    keyed = log.where(F.col("key").isNotNull()).select("topic", "partition", "key")
    est = F.approx_count_distinct("key", DISTINCT_RSD).cast("double").alias("distinct_keys_estimate")
    return (
        keyed.rollup("topic", "partition")
        .agg(est, F.grouping_id().alias("_g"))
        .where(F.col("_g") < 3)
        .select("topic", "partition", "distinct_keys_estimate")
    )


def approx_value_size_quantiles(log: DataFrame) -> DataFrame:
    """Estimated median and 99th percentile of value sizes in bytes per topic (non-null values)."""
    sizes = distinct_records(log.withColumn("_len", byte_length("value")), "_len").where(F.col("_len").isNotNull())
    q = F.percentile_approx("_len", [0.5, 0.99], QUANTILE_ACCURACY)
    return sizes.groupBy("topic").agg(q.alias("_q")).select(
        "topic", F.col("_q")[0].cast("double").alias("p50_bytes"), F.col("_q")[1].cast("double").alias("p99_bytes")
    )


def approx_heavy_keys(log: DataFrame, share: float = 0.05) -> DataFrame:
    """Keys carrying at least ``share`` of their topic's records (unkeyed records count in the
    total). At most 1 / share keys can, so they are among that many busiest ones. Counted exactly
    in one scan with map-side partial counts, so a hot key never lands whole in one task."""
    busiest = hot_keys_topk(log, math.ceil(1 / share))
    return busiest.where(F.col("share") >= share).select("topic", "key", F.col("records").cast("double").alias("records_estimate"))


APPROX_HEAVY_KEYS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, key FROM log_records),
t AS (SELECT topic, count(*) AS total FROM r GROUP BY topic),
k AS (SELECT topic, key, count(*) AS n FROM r WHERE key IS NOT NULL GROUP BY ALL)
SELECT k.topic, k.key, n::DOUBLE AS records_estimate FROM k JOIN t USING (topic) WHERE n >= 0.05 * total
"""


def run_approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_keys(open_store(spark, tables_dir, "approx_distinct_keys").records())


def run_approx_value_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_value_size_quantiles(open_store(spark, tables_dir, "approx_value_size_quantiles").records())


def run_approx_heavy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_heavy_keys(open_store(spark, tables_dir, "approx_heavy_keys").records())
