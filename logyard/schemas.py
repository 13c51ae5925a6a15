"""Schemas of the log and its metadata tables.

Column order of RECORDS follows the broker connector: offset, key, value, topic, partition,
then the optional connector columns. Every table is read with an explicit schema, so a topic
named ``0042`` stays text and directory-partition columns never shift other columns.
"""

from pyspark.sql import types as T

HEADER = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]
)

# A log record as the connector delivers it.
RECORDS = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("headers", T.ArrayType(HEADER)),
    ]
)
RECORD_COLUMNS = RECORDS.names
CORE_COLUMNS = ["offset", "key", "value", "topic", "partition"]
RECORD_ID = ["topic", "partition", "offset"]

# Directory layout of a log folder: topic=<t>/partition=<p>/. Partition columns come last in the
# read schema (a stream started on an empty folder otherwise mislabels columns).
LAYOUT_COLUMNS = ["topic", "partition"]
RECORDS_LAYOUT = T.StructType(
    [f for f in RECORDS.fields if f.name not in LAYOUT_COLUMNS]
    + [RECORDS[c] for c in LAYOUT_COLUMNS]
)

# Partition catalogue: one row per (topic, partition), empty partitions included.
PARTITIONS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Append-only cursor history; the row with the greatest commit_seq per key is the cursor.
CURSORS = T.StructType(
    [
        T.StructField("source_type", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("commit_seq", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)
CURSOR_KEY = ["source_type", "topic", "partition"]

# Extraction requests: offset lists as typed by a user.
REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("from_offsets", T.StringType()),
        T.StructField("to_offsets", T.StringType()),
        T.StructField("no_save", T.BooleanType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# Messages waiting to be published.
OUTBOX = T.StructType(
    [
        T.StructField("msg_seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Named consumer groups and their start policy.
GROUPS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("start_from", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Per-partition offsets, and half-open [from, until) ranges.
OFFSETS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
    ]
)
RANGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
    ]
)
