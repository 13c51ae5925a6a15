"""Text and bytes, the printed line, and key routing."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logyard.functions.codec import decode_utf8, encode_utf8, is_valid_utf8, printed_line
from logyard.functions.routing import route_partition
from logyard.operators.records import format_records
from logyard.sources.sequence import sequence_source
from tests.edge import make_store


def test_decode_replaces_invalid_bytes_and_keeps_null_and_empty(spark):
    df = spark.createDataFrame([(b"a\xffb",), (None,), (b"",), ("é".encode(),), (b"\xe2\x82",)], "b binary")
    got = [r.t for r in df.select(decode_utf8("b").alias("t")).collect()]
    assert got == ["a�b", None, "", "é", "�"]


def test_decode_matches_python_on_awkward_bytes(spark):
    samples = [b"\xc0\xaf", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"ok\xf0\x9f\x98", b"\x80\x80x", b"e\xcc\x81"]
    df = spark.createDataFrame([(s,) for s in samples], "b binary")
    got = [r.t for r in df.select(decode_utf8("b").alias("t")).collect()]
    assert got == [s.decode("utf-8", "replace") for s in samples]


def test_validity_matches_strict_python_decoding(spark):
    samples = [b"\xc0\xaf", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"plain", b"", "日本".encode(), b"\xff"]

    def strict(b):
        try:
            b.decode("utf-8")
            return True
        except UnicodeDecodeError:
            return False

    df = spark.createDataFrame([(s,) for s in samples] + [(None,)], "b binary")
    got = [r.v for r in df.select(is_valid_utf8("b").alias("v")).collect()]
    assert got == [strict(s) for s in samples] + [True]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=10))
def test_encode_then_decode_gives_back_the_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    back = df.select(decode_utf8(encode_utf8("t")).alias("t"), encode_utf8("t").alias("b")).collect()
    assert [r.t for r in back] == texts
    assert [bytes(r.b) for r in back] == [t.encode("utf-8") for t in texts]


def test_printed_line_prints_null_and_empty(spark):
    df = spark.createDataFrame([(None, "", 2), ("k", None, 3000000000)], "k string, v string, o long")
    got = [r.line for r in df.select(printed_line(F.col("k"), F.col("v"), F.col("o")).alias("line")).collect()]
    assert got == ["Received message: (null, ) at offset 2", "Received message: (k, null) at offset 3000000000"]


def test_format_records_keeps_newlines_and_counts_each_record_once(spark):
    store = make_store(spark)
    lines = {(r.topic, r.partition, r.offset): r.line for r in format_records(store.records()).collect()}
    assert len(lines) == 8
    assert lines[("edge", 1, 3000000000)] == "Received message: (c, line one\nline two) at offset 3000000000"
    assert lines[("edge", 1, 7)] == "Received message: (é, a�b) at offset 7"


def test_sequence_routing_splits_the_thousand_records(spark):
    routed = sequence_source(spark).withColumn("p", route_partition(F.col("key"), F.col("msg_seq"), F.lit(4)))
    counts = {r.p: r["count"] for r in routed.groupBy("p").count().collect()}
    assert counts == {0: 255, 1: 261, 2: 241, 3: 243}


def test_null_key_is_routed_by_sequence_text(spark):
    df = spark.createDataFrame([(None, 17), ("17", 99)], "k string, s long")
    got = [r.p for r in df.select(route_partition(F.col("k"), F.col("s"), F.lit(6)).alias("p")).collect()]
    assert got[0] == got[1]


def test_timestamps_are_read_as_utc(spark):
    store = make_store(spark)
    first = store.records().agg(F.min("timestamp").alias("t")).collect()[0].t
    assert first == dt.datetime(2026, 2, 2, 0, 0, 0)
