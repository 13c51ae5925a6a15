"""A made-up keyed sequence, the classic smoke test of a log: records 0..n-1 whose key and
value are both the number as decimal text. Generated by ``spark.range``, so it is distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The producer's default workload: one thousand records.
DEFAULT_COUNT = 1000


def sequence_source(spark: SparkSession, n: int = DEFAULT_COUNT) -> DataFrame:
    """(msg_seq, key, value) for 0..n-1; msg_seq is the publish order."""
    return spark.range(n).select(
        F.col("id").alias("msg_seq"), F.col("id").cast("string").alias("key"), F.col("id").cast("string").alias("value")
    )
