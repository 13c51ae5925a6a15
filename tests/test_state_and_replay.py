"""Snapshots, replays from a moment and schema-framed payloads against plain Python."""

import datetime as dt
import json

import duckdb
import pytest

from logyard.functions.framed_avro import parse_schemas, read_framed
from logyard.plans.publishing import publish_keyed
from logyard.plans.shipments import run_payload_schema_decode
from logyard.plans.snapshots import run_topic_snapshot, topic_snapshot
from tests.edge import make_store

UTC = dt.timezone.utc


def read(tables, query):
    return duckdb.sql(query.replace("LOG", f"'{tables}/log_records.parquet'")).fetchall()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_snapshot_holds_the_last_value_of_each_key(spark, folder, request):
    tables = request.getfixturevalue(folder)
    last = {}
    for p, k, o, v in read(tables, "select partition, key, \"offset\", value from LOG where topic = 'inventory-snapshots' and key is not null"):
        if (p, k) not in last or o >= last[p, k][0]:
            last[p, k] = (o, v)
    expected = {(p, k, o, v.decode("utf-8", "replace")) for (p, k), (o, v) in last.items() if v is not None}
    found = [(r[0], bytes(r[1]), r[2], r[3]) for r in run_topic_snapshot(spark, tables).collect()]
    assert len(found) == len(expected) and {f[:3] for f in found} == {e[:3] for e in expected}


def test_later_snapshots_apply_new_records_only(spark):
    store = make_store(spark)
    state = lambda: {(r.partition, bytes(r.key), r.value) for r in topic_snapshot(store, "edge").collect()}
    before = state()
    assert before == {(0, b"a", "x"), (1, "é".encode(), "a�b"), (1, b"c", "line one\nline two")}
    messages = [(1, "edge", "a", None), (2, "edge", "new", "")]
    published = publish_keyed(store, spark.createDataFrame(messages, "msg_seq long, topic string, key string, value string"), "edge")
    where = {bytes(r.key): r.partition for r in published.collect()}
    expected = (before - {(where[b"a"], b"a", "x")}) | {(where[b"new"], b"new", "")}
    later = state()
    assert later == expected
    assert state() == later


def test_framed_values_are_read_or_refused():
    schema = {"type": "record", "name": "R", "fields": [{"name": "n", "type": "long"}, {"name": "t", "type": ["null", "string"]}]}
    known = parse_schemas({7: json.dumps(schema)})
    head = b"\0" + (7).to_bytes(4)
    assert read_framed(head + b"\x03\x02\x04ab", known) == {"n": -2, "t": "ab"}
    assert read_framed(head + b"\x80\x01\x00", known) == {"n": 64, "t": None}
    for bad in (b"", b"\0", head, head + b"\x03\x02\x04a", head + b"\x03\x00\x00", head + b"\x03\x06", b"\1" + head[1:], b"\0\0\0\0\x08\x03\x00", b'{"n": 1}'):
        assert read_framed(bad, known) is None


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_shipments_are_distinct_and_typed(spark, folder, request):
    tables = request.getfixturevalue(folder)
    known = parse_schemas(dict(duckdb.sql(f"select schema_id, schema from '{tables}/value_schemas.parquet'").fetchall()))
    values = [v for (v,) in duckdb.sql(f"select value from '{tables}/avro_records.parquet' where value is not null").fetchall()]
    records = [r for r in (read_framed(v, known) for v in values) if r]
    expected = {json.dumps({k: x for k, x in sorted(r.items()) if x is not None}, default=str) for r in records}
    found = run_payload_schema_decode(spark, tables)
    assert found.columns == "shipment_id customer insured status weight_g declared_value shipped_at tags".split()
    assert found.count() == len(expected) > 0 and len(records) < len(values)
    assert found.where("shipment_id is null or declared_value is null or status is null").count() == 0
