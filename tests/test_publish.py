"""Keyed publishing: key affinity, continuous offsets, quarantine and round trips."""

import datetime as dt

from pyspark.sql import functions as F

from logyard import schemas
from logyard.operators.offsets import end_offsets
from logyard.plans.publishing import outbox_publish, publish_keyed, publish_roundtrip, sequence_publish
from tests.edge import make_store

NOW = dt.datetime(2026, 2, 3)
# Made-up outbox messages, with a repeated message, a null key, an empty value and a topic
# spelled in the wrong case.
OUTBOX = [
    (1, "edge", "a", "one", NOW),
    (2, "edge", "a", "two", NOW),
    (3, "edge", None, "", NOW),
    (3, "edge", None, "", NOW),
    (4, "EDGE", "b", "lost", NOW),
    (5, "edge", "ü", None, NOW),
]


def test_second_publish_continues_from_the_new_ends(spark):
    store = make_store(spark)
    seq = sequence_publish(store, "edge", 30).collect()
    again = sequence_publish(store, "edge", 30).collect()
    for p in (0, 1, 2):
        a = sorted(r.offset for r in seq if r.partition == p)
        b = sorted(r.offset for r in again if r.partition == p)
        base = {0: 6, 1: 3000000001, 2: 0}[p]
        assert a == list(range(base, base + len(a)))
        assert b == list(range(base + len(a), base + 2 * len(a)))
    ends = {r.partition: r.next_offset for r in end_offsets(store.catalogue(), store.records()).where(F.col("topic") == "edge").collect()}
    assert sum(ends[p] - {0: 6, 1: 3000000001, 2: 0}[p] for p in ends) == 60


def test_equal_keys_share_a_partition_and_repeats_are_published(spark):
    store = make_store(spark, extra={"outbox_messages": (OUTBOX, schemas.OUTBOX)})
    rows = publish_keyed(store, store.table("outbox_messages", schemas.OUTBOX), "edge").collect()
    assert len(rows) == 5
    by_seq = {}
    for r in rows:
        by_seq.setdefault(r.msg_seq, []).append(r)
    assert by_seq[1][0].partition == by_seq[2][0].partition
    assert by_seq[1][0].offset < by_seq[2][0].offset
    assert len(by_seq[3]) == 2 and by_seq[3][0].value == b"" and by_seq[3][0].key is None
    assert by_seq[5][0].value is None and bytes(by_seq[5][0].key) == "ü".encode()


def test_unknown_topics_are_quarantined(spark):
    store = make_store(spark, extra={"outbox_messages": (OUTBOX, schemas.OUTBOX)})
    rows = outbox_publish(store).collect()
    lost = [r for r in rows if r.topic == "EDGE"]
    assert len(rows) == 6 and len(lost) == 1 and lost[0].partition is None and lost[0].offset is None
    quarantined = spark.read.parquet(store.run_dir("outbox", "quarantine")).collect()
    assert [r.msg_seq for r in quarantined] == [4]


def test_roundtrip_gives_back_keys_and_values(spark):
    store = make_store(spark, extra={"outbox_messages": (OUTBOX, schemas.OUTBOX)})
    back = publish_roundtrip(store, "edge", "checker").collect()
    sent = sorted(repr((k, v)) for _, t, k, v, _ in OUTBOX if t == "edge")
    assert sorted(repr((r.key, r.value)) for r in back) == sent
    for p in {r.partition for r in back}:
        offs = sorted(r.offset for r in back if r.partition == p)
        assert offs == list(range(offs[0], offs[0] + len(offs)))
