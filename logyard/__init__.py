"""logyard: move records in and out of partitioned, offset-addressed message logs with Spark.

A topic is a set of partitions; a record is named by (topic, partition, offset). The log is held
as Parquet (the "table binding"), laid out by topic and partition, or reached through Spark's
message-broker connector (the "broker binding"). Every operator is a DataFrame transformation or
a Structured Streaming query; only per-partition metadata (cursors, end offsets, ranges) is ever
brought to the driver, and its size is bounded by the number of catalogue partitions.
"""

__version__ = "0.1.0"
