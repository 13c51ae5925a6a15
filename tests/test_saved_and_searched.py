"""Saved key summaries, the archive for lookups, and fields found in payloads."""

import datetime as dt
import glob

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logyard import schemas
from logyard.operators.offsets import open_store
from logyard.plans import difference, lookup, schema_drift
from logyard.plans.difference import log_difference
from logyard.sources.ranges import newer_than
from tests.edge import T0, make_store

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("literal", [0, 256])
def test_new_records_by_literals_and_by_join(spark, monkeypatch, literal):
    monkeypatch.setattr("logyard.sources.ranges.LITERAL_RANGES", literal)
    log = make_store(spark).records()
    offsets = lambda df: sorted({(r.topic, r.partition, r.offset) for r in df.collect()})
    read = {("edge", 0): 2, ("edge", 1): 3000000001}
    assert offsets(newer_than(log, read)) == [("007", 0, 0), ("Edge", 0, 0), ("edge", 0, 2), ("edge", 0, 5)]
    assert offsets(newer_than(log, read, {("edge", 0): 5, ("007", 0): 1})) == [("007", 0, 0), ("edge", 0, 2)]


def test_lookups_leave_most_of_the_archive_unread(spark, sf01):
    store = open_store(spark, sf01, "lookup-test")
    path = store.fresh_dir("archive")
    # As many files as a large log would have.
    many = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {name: spark.conf.get(name) for name in many}
    try:
        for name, value in many.items():
            spark.conf.set(name, value)
        lookup.write_lookup_archive(store.records(), path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert spark.read.schema(lookup.ARCHIVE).parquet(path).count() == store.records().select(*schemas.RECORD_ID).distinct().count()

    key, day = b"cust-000001", dt.datetime(2026, 2, 4, tzinfo=dt.timezone.utc)
    total = hit = 0
    for file in glob.glob(f"{path}/day=*/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        for i in range(meta.num_row_groups):
            group = meta.row_group(i)
            keys = next(group.column(c).statistics for c in range(group.num_columns) if group.column(c).path_in_schema == "key")
            total += group.num_rows
            hit += group.num_rows if keys.has_min_max and keys.min <= key <= keys.max else 0
    assert 0 < hit < total / 3
    plans = [lookup.look_up(spark, path, [key])._jdf.queryExecution().toString(), lookup.look_up(spark, path, None, day, day + DAY)._jdf.queryExecution().toString()]
    assert "PushedFilters: [In(key" in plans[0] or "PushedFilters: [IsNotNull(key), EqualTo(key" in plans[0]
    assert "PartitionFilters: [isnotnull(day" in plans[1]
    files = {r[0] for r in lookup.look_up(spark, path, None, day, day + DAY).select(F.input_file_name()).distinct().collect()}
    assert files and all("day=2026-02-04" in f for f in files)
    everywhere = lookup.look_up(spark, path, [key]).count()
    assert everywhere == duckdb.sql(f"select count(distinct (topic, partition, \"offset\")) from '{sf01}/log_records.parquet' where key = encode('cust-000001')").fetchall()[0][0]


FIELDS = {
    b'{"a": {"b": [1, {"c": null}, [true]]}, "A": "x"}': "a object, a.b array, a.b[] number, a.b[] object, a.b[].c null, a.b[] array, a.b[][] boolean, A string",
    b'{"": {"": 1.5e3}}': " object, . number",
    b"{}": "",
}


def test_fields_of_nested_payloads():
    for value, want in FIELDS.items():
        assert schema_drift.fields_of(value) - {(None, "object")} == {tuple(f.rsplit(" ", 1)) for f in want.split(", ") if f}
    for bad in (b"", b"1", b"[{}]", b'{"a": 1', b'{"a": 1} x', b'{"a": 1, "a": 2}', b'{"a": NaN}', b'{"a": "\xff"}', b"{'a': 1}", b'\xef\xbb\xbf{"a": 1}', b'{"a": ' + b"[" * 10**5):
        assert schema_drift.fields_of(bad) == set()


def test_a_field_is_new_once(spark):
    values = [(b"{}", 0), (b'{"a": 1}', 1), (b'{"a": 2, "b": 1}', 1), (b'{"a": "x"}', 2), (b'{"a": 1}', 2), (b"broken", 2), (None, 3)]
    rows = [("t", 0, i, T0 + day * DAY, v) for i, (v, day) in enumerate(values)]
    records = spark.createDataFrame([*rows, rows[1]], "topic string, partition int, offset long, timestamp timestamp, value binary")
    found = {((r.day - T0.date()).days, r.path, r.json_type): (r.records, r.is_new) for r in schema_drift.topic_schema_drift(records).collect()}
    assert found == {
        (1, "a", "number"): (2, True), (1, "b", "number"): (1, True), (2, "a", "string"): (1, True), (2, "a", "number"): (1, False),
    }


def test_differences_between_copies_of_a_log(spark):
    store = make_store(spark)
    log = store.records()
    header = [("k", None)], [("k", b"")]
    row = lambda offset, key=b"k", value=b"v", headers=None: (offset, key, value, "t", 0, T0, 0, headers)
    left = [row(0), row(1), row(2, None, b"k"), row(3, value=None), row(4, headers=header[0]), row(5), row(5), row(1 << 40)]
    right = [row(0), row(7), row(2, b"k", None), row(3, value=b""), row(4, headers=header[1]), row(5), row(1 << 40), row(1 << 41)]
    sides = [log.unionByName(spark.createDataFrame(rows, schemas.RECORDS)) for rows in (left, right)]
    found = {(r.topic, r.offset): r.difference for r in log_difference(store, *sides).collect()}
    assert found == {("t", 1): "missing", ("t", 7): "extra", ("t", 2): "changed", ("t", 3): "changed", ("t", 4): "changed", ("t", 1 << 41): "extra"}
    assert log_difference(store, log, log.repartition(3).union(log)).count() == 0


def test_a_larger_log_is_compared_in_more_tasks(spark, monkeypatch):
    limit = 1 << 14
    monkeypatch.setattr(difference, "DIGESTS_A_TASK", limit, raising=False)
    store = make_store(spark)
    made_up = {"offset": "id", "topic": "'t'", "partition": "0", "value": "cast(id as string)"}
    log = spark.range(200_000).selectExpr(*(f"cast({made_up.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in schemas.RECORDS))
    assert [tuple(r) for r in log_difference(store, log, log.where("offset <> 7")).collect()] == [("t", 0, 7, "missing")]
    digests = spark.read.parquet(store.run_dir("digests")).groupBy(F.input_file_name()).count()
    assert digests.agg(F.max("count")).first()[0] < 3 * limit
