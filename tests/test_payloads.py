"""Typed payload decoding: the payments topic against Python's JSON parser, and made-up odd
payloads through the JSON and delimited decoders."""

import json
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logyard.functions.payloads import decode_payload
from logyard.operators.offsets import open_store
from logyard.operators.records import PAYMENTS_SCHEMA, payload_schema_decode
from tests.edge import make_store

FIELDS = ["payment_id", "order_id", "amount", "status", "method"]


def expected_payments(tables_dir):
    """One row per record of topic payments, decoded with Python's JSON parser."""
    rows = pq.read_table(os.path.join(tables_dir, "log_records.parquet")).to_pylist()
    seen = {}
    for r in rows:
        if r["topic"] != "payments":
            continue
        ident = (r["topic"], r["partition"], r["offset"])
        key = None if r["key"] is None else r["key"].decode("utf-8", "replace")
        v = r["value"]
        if v is None:
            out = (*ident, key, None, None, None, None, None, "null_value")
        else:
            try:
                obj = json.loads(v.decode("utf-8", "replace"), parse_float=Decimal)
            except ValueError:
                obj = None
            if not isinstance(obj, dict):
                out = (*ident, key, None, None, None, None, None, "malformed")
            else:
                amount = obj.get("amount")
                if amount is not None:
                    amount = Decimal(amount).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                out = (*ident, key, obj.get("payment_id"), obj.get("order_id"), amount, obj.get("status"), obj.get("method"), "ok")
        seen[ident] = out
    return sorted(seen.values(), key=lambda t: t[:3])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payments_match_python_json(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = payload_schema_decode(open_store(spark, tables, "payments").records(), "payments", PAYMENTS_SCHEMA)
    assert got.columns == ["topic", "partition", "offset", "key", *FIELDS, "decode_status"]
    rows = sorted((tuple(r) for r in got.collect()), key=lambda t: t[:3])
    assert rows == expected_payments(tables)


def test_odd_json_payloads(spark):
    # Made-up payloads: a good one and its repeated delivery, a field of the wrong type, text
    # that is not JSON, a JSON array, an empty payload and a tombstone.
    recs = [
        ("pay", 0, 0, b"k", b'{"payment_id":"p0","order_id":7,"amount":1.005,"status":"ok","method":"card"}'),
        ("pay", 0, 0, b"k", b'{"payment_id":"p0","order_id":7,"amount":1.005,"status":"ok","method":"card"}'),
        ("pay", 0, 1, b"k", b'{"payment_id":"p1","amount":"n/a"}'),
        ("pay", 0, 2, None, b"not json"),
        ("pay", 0, 3, None, b"[1,2]"),
        ("pay", 1, 0, b"k", b""),
        ("pay", 1, 1, b"k", None),
        ("other", 0, 0, b"k", b'{"payment_id":"x"}'),
    ]
    store = make_store(spark, recs, [("pay", 0), ("pay", 1), ("other", 0)])
    got = {
        (r.partition, r.offset): (r.payment_id, r.order_id, r.amount, r.decode_status)
        for r in payload_schema_decode(store.records(), "pay", PAYMENTS_SCHEMA).collect()
    }
    assert got == {
        (0, 0): ("p0", 7, Decimal("1.01"), "ok"),
        (0, 1): ("p1", None, None, "malformed"),
        (0, 2): (None, None, None, "malformed"),
        (0, 3): (None, None, None, "malformed"),
        (1, 0): (None, None, None, "malformed"),
        (1, 1): (None, None, None, "null_value"),
    }


def test_delimited_payloads(spark):
    # Made-up sensor lines: device; epoch millis; temperature; humidity; pressure.
    lines = [
        b"dev-1;1769990400000;21.7;44.1;1007.4",
        b"dev-2;1769990400000;;44.1;1007.4",
        b"dev-3;1769990400000;warm;44.1;1007.4",
        b"dev-4;1769990400000;21.7",
        b"\xfe\xff",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value binary")
    schema = "device string, ts long, temperature double, humidity double, pressure double"
    decoded = df.select(decode_payload(F.col("value"), schema, "delimited", ";").alias("p")).collect()
    got = [None if r.p is None else tuple(r.p) for r in decoded]
    assert got == [
        ("dev-1", 1769990400000, 21.7, 44.1, 1007.4, False),
        ("dev-2", 1769990400000, None, 44.1, 1007.4, False),
        ("dev-3", 1769990400000, None, 44.1, 1007.4, True),
        ("dev-4", 1769990400000, 21.7, None, None, True),
        ("��", None, None, None, None, True),
        None,
    ]


def test_unknown_format_is_refused(spark):
    with pytest.raises(ValueError):
        decode_payload(F.col("value"), PAYMENTS_SCHEMA, "xml")
