"""Streaming reads, exactly-once batch sinks, consumer groups and streamed ends."""

import datetime as dt

from pyspark.sql import functions as F

from logyard import schemas
from logyard.plans.publishing import publish_keyed
from logyard.streaming import jobs as j
from logyard.streaming.sinks import read_batches
from tests.edge import make_store

MSGS = "msg_seq long, topic string, key string, value string"


def test_stream_restart_resumes_without_loss_or_repeat(spark):
    store = make_store(spark)
    first = j.stream_subscribe(store, "edge", "earliest")
    assert first.count() == 6
    publish_keyed(store, spark.createDataFrame([(1, "edge", "a", "late")], MSGS), "edge")
    second = j.stream_subscribe(store, "edge", "earliest")
    assert second.count() == 7
    batches = read_batches(spark, store.run_dir("streams", "subscribe", "edge", "rows"), "offset long")
    assert batches.select("batch_id").distinct().count() == 2


def test_latest_start_skips_what_was_there_before(spark):
    store = make_store(spark)
    assert j.stream_subscribe(store, "edge", "latest", name="tail").count() == 0
    publish_keyed(store, spark.createDataFrame([(1, "edge", "k", "v"), (2, "edge", "k", "w")], MSGS), "edge")
    rows = j.stream_subscribe(store, "edge", "latest", name="tail").collect()
    assert sorted(r.value for r in rows) == [b"v", b"w"]


def test_repeated_rows_are_written_once(spark):
    store = make_store(spark)
    rows = j.microbatch_sink(store, "edge").collect()
    assert len(rows) == len({(r.partition, r.offset) for r in rows}) == 6


def test_topic_named_like_a_number_stays_text(spark):
    store = make_store(spark)
    rows = j.stream_subscribe(store, "007", "earliest").collect()
    assert [(r.topic, r.offset) for r in rows] == [("007", 0)]
    assert dict(j.stream_subscribe(store, "007").dtypes)["topic"] == "string"


def test_partition_columns_read_correctly_from_an_empty_folder_start(spark):
    store = make_store(spark)
    q = j.start_end_offsets(store, store.run_dir("streams", "ends"))
    q.awaitTermination()
    publish_keyed(store, spark.createDataFrame([(1, "edge", "a", "x")], MSGS), "edge")
    j.drain(j.start_end_offsets(store, store.run_dir("streams", "ends")))
    ends = {(r.topic, r.partition): r.next_offset for r in j.current_stream_ends(spark, store.run_dir("streams", "ends")).collect()}
    assert ends[("007", 0)] == 1
    assert all(isinstance(t, str) and isinstance(p, int) for t, p in ends)
    assert sum(1 for t, _ in ends if t == "edge") == 2


def test_groups_are_independent_and_resume(spark):
    groups = [
        ("g1", "edge", "earliest", dt.datetime(2026, 1, 1)),
        ("g2", "edge", "Earliest", dt.datetime(2026, 1, 1)),
        ("g3", "edge", None, dt.datetime(2026, 1, 1)),
        ("g4", "nope", "earliest", dt.datetime(2026, 1, 1)),
        ("g5", "edge", "sometime", dt.datetime(2026, 1, 1)),
        ("g6", "edge", "Earliest ", dt.datetime(2026, 1, 1)),
    ]
    store = make_store(spark, extra={"consumer_groups": (groups, schemas.GROUPS)})
    table = store.table("consumer_groups", schemas.GROUPS)
    first = j.group_consume(store, table)
    per_group = {r.group_id: r["count"] for r in first.groupBy("group_id").count().collect()}
    assert per_group == {"g1": 6, "g2": 6}
    rejected = {r.group_id for r in spark.read.parquet(store.run_dir("groups", "_rejected")).collect()}
    assert rejected == {"g4", "g5", "g6"}
    publish_keyed(store, spark.createDataFrame([(9, "edge", "z", "new")], MSGS), "edge")
    again = j.group_consume(store, table)
    per_group = {r.group_id: r["count"] for r in again.groupBy("group_id").count().collect()}
    assert per_group == {"g1": 7, "g2": 7, "g3": 1}
    line = again.where(F.col("group_id") == "g3").collect()[0].line
    assert line.startswith("Received message: (z, new) at offset ")


def test_produce_consume_check_reads_exactly_the_published_records(spark):
    store = make_store(spark)
    rows = j.produce_consume_check(store, "007", 50).collect()
    assert len(rows) == 50
    assert sorted(r.offset for r in rows) == list(range(1, 51))
    assert {r.line for r in rows} >= {"Received message: (0, 0) at offset 1"}


def test_stream_lag_follows_new_records(spark):
    store = make_store(spark, cursors=[("src", "edge", 0, 4, 1)])
    lag = {r.partition: (r.next_offset, r.end_offset, r.lag_offsets) for r in j.stream_consumer_lag(store, "src").collect()}
    assert lag == {0: (4, 6, 2), 1: (0, 3000000001, 3000000001), 2: (0, 0, 0)}


def test_copy_landing_in_a_later_batch_is_not_written_again(spark):
    store = make_store(spark)
    first = j.microbatch_sink(store, "edge").count()
    assert first == 6
    # A second delivery of an already-written record, as at-least-once landing can produce.
    copy = store.records().where((F.col("topic") == "edge") & (F.col("offset") == 7))
    store.append_records(copy)
    rows = j.microbatch_sink(store, "edge").collect()
    assert len(rows) == len({(r.partition, r.offset) for r in rows}) == 6
    extracted = j.stream_extract(store, "edge").count()
    store.append_records(store.records().where((F.col("topic") == "edge") & (F.col("offset") == 0)).limit(1))
    assert j.stream_extract(store, "edge").count() == extracted == 6
