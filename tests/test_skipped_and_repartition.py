"""Skipped records against brute force, topic copies against SQL, estimates against exact values."""

import collections
import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from logyard.operators import approx, quality
from logyard.operators.offsets import open_store
from logyard.plans import repartition
from logyard.streaming import jobs
from tests.conftest import data_root
from tests.edge import EDGE_RECORDS, make_store
from tests.oracle import assert_same


def request(number, start, end, no_save=False, source="main"):
    return (number, source, "edge", start, end, no_save, dt.datetime(2026, 2, 3))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_a_copied_topic_keeps_keys_together_and_in_order(spark, scale):
    tables = os.path.join(data_root(), scale)
    assert_same(repartition.run_topic_repartition(spark, tables), tables, repartition.TOPIC_REPARTITION_SQL)


def test_a_copied_topic_is_part_of_the_log_and_made_once(spark):
    store = make_store(spark, list(dict.fromkeys(EDGE_RECORDS)))
    moved = repartition.repartition_topic(store, "edge", "wide", 5)
    copied = store.records().where("topic = 'wide'")
    where = ["partition", "offset", "key", "value"]
    assert sorted(map(str, copied.select(*where).collect())) == sorted(map(str, moved.select(*where).collect()))
    assert copied.count() == 6 and store.records().where("topic = 'edge'").count() == 6
    with pytest.raises(ValueError):
        repartition.repartition_topic(store, "edge", "wide", 5)


def test_a_tail_reads_only_what_arrives_in_bounded_batches(spark):
    store = make_store(spark)
    assert jobs.stream_extract(store, "edge", "latest").count() == 0
    for offset in (10, 11, 12):
        late = store.records().where("topic = 'Edge'")
        store.append_records(late.withColumns({"topic": F.lit("edge"), "offset": F.lit(offset).cast("long")}))
    rows = jobs.stream_extract(store, "edge", "latest", files_per_batch=1)
    assert sorted(r.offset for r in rows.collect()) == [10, 11, 12]
    batches = spark.read.parquet(store.run_dir("streams", "extract-latest", "edge", "values"))
    assert batches.select("batch_id").distinct().count() == 3
    assert jobs.stream_extract(store, "edge").count() == 9


def exact(tables, sql):
    return duckdb.connect().execute(sql.format(log=f"read_parquet('{tables}/log_records.parquet')")).fetchall()


def test_key_estimates_are_within_five_percent(spark):
    tables = os.path.join(data_root(), "sf0.01")
    want = exact(
        tables,
        'SELECT topic, "partition", count(DISTINCT key) FROM {log} WHERE key IS NOT NULL '
        'GROUP BY GROUPING SETS ((topic, "partition"), (topic))',
    )
    got = {(r[0], r[1]): r[2] for r in approx.run_approx_distinct_keys(spark, tables).collect()}
    assert got.keys() == {(t, p) for t, p, _ in want}
    assert all(abs(got[t, p] - n) <= 0.05 * n for t, p, n in want)


def test_size_quantiles_are_within_one_percent_of_the_rank(spark):
    tables = os.path.join(data_root(), "sf0.01")
    rows = exact(tables, 'SELECT DISTINCT topic, "partition", "offset", octet_length(value) FROM {log} WHERE value IS NOT NULL')
    sizes = collections.defaultdict(list)
    for topic, _, _, size in rows:
        sizes[topic].append(size)
    got = {r.topic: (r.p50_bytes, r.p99_bytes) for r in approx.run_approx_value_size_quantiles(spark, tables).collect()}
    assert got.keys() == sizes.keys()
    for topic, all_sizes in sizes.items():
        for q, value in zip((0.5, 0.99), got[topic]):
            under, upto = (sum(s < value for s in all_sizes), sum(s <= value for s in all_sizes))
            slack = 0.01 * len(all_sizes) + 1
            assert under - slack <= q * len(all_sizes) <= upto + slack


def test_undecodable_records_are_those_that_python_cannot_decode(spark):
    tables = os.path.join(data_root(), "sf0.01")

    def bad(data):
        try:
            bytes(data or b"").decode()
        except UnicodeDecodeError:
            return True
        return False

    rows = exact(tables, 'SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value FROM {log}')
    want = {(t, p, o, bad(k), bad(v), v) for t, p, o, k, v in rows if bad(k) or bad(v)}
    written = quality.quarantine_undecodable(open_store(spark, tables, "undecodable-test")).collect()
    got = {(*r[:5], None if r[5] is None else bytes(r[5])) for r in written}
    assert want and got == want and len(written) == len(want)
