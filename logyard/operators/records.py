"""Record-level transformations: choose a topic, decode or encode key and value, keep only the
value, and render the consumer's printed line. All are built-in column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logyard import schemas
from logyard.functions.codec import Decoder, decode_utf8, encode_utf8, printed_line
from logyard.functions.payloads import decode_payload
from logyard.operators.offsets import distinct_records, open_store


def topic_select(log: DataFrame, topic_arg: str) -> DataFrame:
    """Records of the topic named by the lower-cased argument (not trimmed). The topic column is
    compared exactly and never case-folded, so a topic with capitals is never selected."""
    return log.where(F.col("topic") == F.lit(topic_arg.lower())).select(*schemas.CORE_COLUMNS)


TOPIC_SELECT_SQL = """
SELECT "offset", key, value, topic, "partition" FROM log_records WHERE topic = lower('PAYMENTS')
"""


def decode_strings(log: DataFrame, decoder: Decoder = decode_utf8) -> DataFrame:
    """Key and value bytes as text (UTF-8 by default, or the caller's decoder); every row kept."""
    return log.select(
        "offset", decoder(F.col("key")).alias("key"), decoder(F.col("value")).alias("value"), "topic", "partition"
    )


def encode_strings(messages: DataFrame) -> DataFrame:
    """Message key and value text as UTF-8 bytes, ready to publish; every row kept."""
    return messages.select(
        "msg_seq", "topic", encode_utf8("key").alias("key"), encode_utf8("value").alias("value")
    )


ENCODE_STRINGS_SQL = """
SELECT msg_seq, topic, encode(key) AS key, encode(value) AS value FROM outbox_messages
"""


def project_values(log: DataFrame) -> DataFrame:
    """Only the stored value bytes, one per record; equal values of different records all stay."""
    return distinct_records(log, "value").select("value")


PROJECT_VALUES_SQL = """
SELECT value FROM (SELECT DISTINCT ON (topic, "partition", "offset") value FROM log_records)
"""


def format_records(log: DataFrame, decoder: Decoder = decode_utf8) -> DataFrame:
    """The consumer's line per record: ``Received message: (<key>, <value>) at offset <n>``;
    null prints as ``null``, newlines stay inside the line."""
    return distinct_records(log, "key", "value").select(
        "topic", "partition", "offset", printed_line(decoder(F.col("key")), decoder(F.col("value")), F.col("offset")).alias("line")
    )


# The payload shape of the payments topic: one JSON object per record.
PAYMENTS_SCHEMA = "payment_id string, order_id long, amount decimal(12,2), status string, method string"


def payload_schema_decode(
    log: DataFrame, topic: str, schema: str, fmt: str = "json", sep: str = ","
) -> DataFrame:
    """Typed columns of one topic's payloads (exact topic name), one row per record.

    The payload is decoded with the declared schema first, then repeated deliveries are
    dropped: a hash ``distinct`` over the identity, the key text and the typed fields, so
    copies within one task merge before the shuffle. ``decode_status`` is ``ok``, ``malformed``
    (fields that do not fit are null, the others kept) or ``null_value`` (a tombstone)."""
    decoded = decode_payload(F.col("value"), schema, fmt, sep)
    rows = log.where(F.col("topic") == F.lit(topic)).select(
        *schemas.RECORD_ID,
        decode_utf8(F.col("key")).alias("key"),
        decoded.alias("_p"),
    )
    payload = rows.schema["_p"].dataType
    if fmt == "avro":
        # An Avro record's fields become columns; any other Avro type is one column, value.
        inner = payload["_v"].dataType
        fields = (
            [F.col(f"_p._v.{f}").alias(f) for f in inner.fieldNames()]
            if isinstance(inner, T.StructType)
            else [F.col("_p._v").alias("value")]
        )
    else:
        fields = [F.col(f"_p.{f}").alias(f) for f in payload.fieldNames() if f != "_malformed"]
    status = (
        F.when(F.col("_p").isNull(), "null_value").when(F.col("_p._malformed"), "malformed").otherwise("ok")
    )
    typed = rows.select(*schemas.RECORD_ID, "key", *fields, status.alias("decode_status"))
    if any(isinstance(f.dataType, T.MapType) for f in typed.schema.fields):
        # Map columns cannot be compared, so copies are dropped on the identity alone.
        return typed.dropDuplicates(schemas.RECORD_ID)
    return typed.distinct()


def run_topic_select(spark: SparkSession, tables_dir: str, topic_arg: str = "PAYMENTS") -> DataFrame:
    return topic_select(open_store(spark, tables_dir, "topic_select").records(), topic_arg)


def run_decode_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_strings(open_store(spark, tables_dir, "decode_strings").records())


def run_encode_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = open_store(spark, tables_dir, "encode_strings")
    return encode_strings(s.table("outbox_messages", schemas.OUTBOX))


def run_project_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_values(open_store(spark, tables_dir, "project_values").records())


def run_format_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return format_records(open_store(spark, tables_dir, "format_records").records())


DECODE_STRINGS_BYTES_SQL = """
SELECT "offset", key, value, topic, "partition" FROM log_records
"""
