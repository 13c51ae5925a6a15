"""Results of jobs on one store stay readable and right whatever runs later on it."""

import json

import pytest
from logyard.plans import repartition
from logyard.plans.publishing import publish_keyed
from logyard.plans.shipments import decode_shipments
from logyard.sources.tables import read_parquet
from logyard.streaming import jobs
from tests.edge import make_store

MSGS = "msg_seq long, topic string, key string, value string"


def test_a_tail_whose_first_positions_were_lost_reads_nothing_old(spark):
    store = make_store(spark)
    positions = store.run_dir("streams", "extract-latest", "edge", "positions")
    # What a write that fails before its commit leaves: a folder without a table's rows.
    spark.createDataFrame([], "topic string, partition int, start_offset long").write.parquet(positions)
    assert jobs.stream_extract(store, "edge", "latest").count() == 0
    publish_keyed(store, spark.createDataFrame([(1, "edge", "k", "new")], MSGS), "edge")
    assert [r.value for r in jobs.stream_extract(store, "edge", "latest").collect()] == ["new"]


def zigzag(n: int) -> bytes:
    n, out = n << 1 ^ n >> 127, b""
    while n > 0x7F:
        out, n = out + bytes([n & 0x7F | 0x80]), n >> 7
    return out + bytes([n])


@pytest.mark.parametrize(
    "number, weight, value, fits",
    [(1, -(1 << 31), 10**12 - 1, True), (1 << 64, 1, 1, False), (1, 1 << 31, 1, False), (1, 1, 10**12, False), (1, 1, -(10**12), False)],
)
def test_values_too_large_for_their_type_are_quarantined(spark, tmp_path, number, weight, value, fits):
    decimal = {"type": "bytes", "logicalType": "decimal", "precision": 12, "scale": 2}
    fields = [{"name": n, "type": t} for n, t in (("shipment_id", "long"), ("weight_g", "int"), ("declared_value", decimal))]
    known = spark.createDataFrame([(1, json.dumps({"type": "record", "name": "S", "fields": fields}))], "schema_id long, schema string")

    def framed(*numbers):
        raw = numbers[2].to_bytes(6, signed=True)
        return b"\0\0\0\0\1" + zigzag(numbers[0]) + zigzag(numbers[1]) + zigzag(len(raw)) + raw

    rows = [("shipments", 0, 0, framed(7, 7, 7)), ("shipments", 0, 1, framed(number, weight, value))]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    found = decode_shipments(records, known, str(tmp_path)).collect()
    assert len(found) == 1 + fits
    assert read_parquet(spark, f"{tmp_path}/undecodable", records.select("offset").schema).count() == 1 - fits
