"""The broker binding cannot run without the connector and a broker; its options can be checked."""

import json

import pytest

from logyard import schemas
from logyard.sources.broker import as_records, read_options, stream_options
from logyard.sources.ranges import OffsetRange
from tests.edge import T0


def test_bounded_read_options_name_every_non_empty_range():
    ranges = [
        OffsetRange("click", 0, 5, 30),
        OffsetRange("click", 1, 0, 25),
        OffsetRange("click", 2, 10, 10),
        OffsetRange("click", 3, 3, 20),
    ]
    opts = read_options("broker:9092", ranges)
    assert json.loads(opts["assign"]) == {"click": [0, 1, 3]}
    assert json.loads(opts["startingOffsets"]) == {"click": {"0": 5, "1": 0, "3": 3}}
    assert json.loads(opts["endingOffsets"]) == {"click": {"0": 30, "1": 25, "3": 20}}


def test_negative_offsets_are_never_passed_to_the_connector():
    with pytest.raises(ValueError):
        read_options("b", [OffsetRange("t", 0, -1, 5)])


def test_stream_start_policy():
    assert stream_options("b", "t", "earliest")["startingOffsets"] == "earliest"
    with pytest.raises(ValueError):
        stream_options("b", "t", "Earliest")


def test_connector_rows_become_log_records(spark):
    # A made-up row in the column order of the connector.
    row = (b"k", b"v", "t", 0, 7, T0, 1, [("source", b"app")])
    kind = (
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int, headers array<struct<key: string, value: binary>>"
    )
    records = as_records(spark.createDataFrame([row], kind))
    assert [(f.name, f.dataType) for f in records.schema] == [(f.name, f.dataType) for f in schemas.RECORDS]
    found = records.first()
    assert (found.offset, found.timestamp_type, found.headers[0].key) == (7, 1, "source")
