"""The physical plans: bounds reach the scan, no Python runs per row, shuffles stay few."""

import contextlib
import io
import os
import re

import pytest

from logyard import schemas
from logyard.operators import approx, lag, offsets, profiles, records
from logyard.operators.offsets import open_store
from logyard.sources.ranges import join_ranges
from tests.conftest import data_root
from tests.edge import make_store


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


def test_scans_read_only_the_columns_they_need(spark, tables):
    text = plan(offsets.run_end_offsets(spark, tables))
    schemas_read = [line for line in text.splitlines() if line.startswith("ReadSchema") and "offset" in line]
    assert schemas_read and all("value" not in s and "key" not in s for s in schemas_read)


def test_top_k_is_limited_before_the_shuffle(spark, tables):
    text = plan(profiles.run_hot_keys_topk(spark, tables))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("fn", [profiles.run_hot_keys_topk, approx.run_approx_heavy_keys], ids=lambda f: f.__name__)
def test_keys_and_totals_come_from_one_scan(spark, tables, fn):
    df = fn(spark, tables)
    df.collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    final = buf.getvalue().split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final and final.count("FileScan") == 1


def test_archive_layout_needs_one_shuffle(spark, tables):
    store = open_store(spark, tables, "plan-archive")
    df = (
        store.records()
        .select(*schemas.RECORD_COLUMNS)
        .repartitionByRange("topic", "partition", "offset")
        .dropDuplicates(schemas.RECORD_ID)
        .sortWithinPartitions("topic", "partition", "offset")
    )
    exchanges = [line for line in plan(df).splitlines() if re.match(r"^\(\d+\) Exchange", line)]
    assert len(exchanges) == 1


def test_copies_go_before_records_are_joined_to_ranges(spark):
    ranges = spark.createDataFrame([(i, "edge", 0, 0, 9) for i in range(3)], "rid long, topic string, partition int, from_offset long, until_offset long")
    df = join_ranges(make_store(spark).records(), ranges, ["rid"], records=["value"])
    assert sorted((r.rid, r.offset) for r in df.collect()) == [(i, o) for i in range(3) for o in (0, 1, 2, 5)]
    # The tree is printed from its root: what is above the join handles a row for each range and record.
    text = plan(df)
    assert text.index("Join") < text.index("Aggregate")
