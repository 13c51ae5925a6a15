"""Which fields and types the JSON payloads of each topic hold day by day, and when new ones appear."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logyard.functions.times import utc_date
from logyard.operators.offsets import distinct_records

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", float: "number"}
FOUND = "topic string, day date, path string, json_type string, records long"


def _once(pairs: list[tuple]) -> dict:
    fields = dict(pairs)
    if len(fields) < len(pairs):
        raise ValueError("a field is named twice")
    return fields


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


# Numbers aren't converted: only their type counts.
_DECODER = json.JSONDecoder(object_pairs_hook=_once, parse_constant=_refuse, parse_int=lambda _: 0.0, parse_float=lambda _: 0.0)


def fields_of(value: bytes) -> set[tuple[str | None, str]]:
    """Each (path, type) in a payload; none if it isn't one well-formed JSON object. Paths name fields from
    the outside in, joined by '.', with '[]' for the elements of an array. The object itself has no path."""
    try:
        read = _DECODER.decode(value.decode())
    except (ValueError, RecursionError):
        return set()
    if not isinstance(read, dict):
        return set()
    found: set[tuple[str | None, str]] = {(None, "object")}
    left: list[tuple[str | None, dict | list]] = [(None, read)]
    while left:
        path, part = left.pop()
        inside = ((k if path is None else f"{path}.{k}", v) for k, v in part.items()) if isinstance(part, dict) else ((f"{path}[]", v) for v in part)
        for name, v in inside:
            found.add((name, KINDS[type(v)]))
            if isinstance(v, (dict, list)):
                left.append((name, v))
    return found


def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records for each topic, day, path and type, counted within a task."""
    counts: Counter = Counter()

    def told() -> pa.RecordBatch:
        rows = [(*k, n) for k, n in counts.items()]
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.string(), pa.date32(), pa.string(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["topic", "day", "path", "json_type", "records"])

    for batch in batches:
        for topic, day, value in zip(*(c.to_pylist() for c in batch.columns)):
            counts.update((topic, day, *field) for field in fields_of(value))
        if len(counts) > 100_000:
            yield told()
            counts.clear()
    yield told()


def topic_schema_drift(records: DataFrame) -> DataFrame:
    """Fields and types by topic and day (UTC) with the number of ``records`` that hold them, and whether
    they are new: found on no earlier day, though the topic had JSON objects on one.

    Nested fields of any depth are found in Python, where each task counts them; only counts are moved.
    Payloads other than one well-formed JSON object are left out, and so is an object that names a field
    twice. Each record counts once."""
    rows = distinct_records(records, "timestamp", "value").where("value is not null")
    counts = rows.select("topic", utc_date("timestamp").alias("day"), "value").mapInArrow(count_fields, FOUND)
    found = counts.groupBy("topic", "day", "path", "json_type").agg(F.sum("records").alias("records"))
    first = F.min("day").over(Window.partitionBy("topic", "path", "json_type"))
    begins = F.min("day").over(Window.partitionBy("topic"))
    return found.select("*", ((F.col("day") == first) & (F.col("day") > begins)).alias("is_new")).where("path is not null")


def run_topic_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = (spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet") for name in ("log_records", "profile_records"))
    columns = ("topic", "partition", "offset", "timestamp", "value")
    log, profiles = (t.select(*columns) for t in tables)
    return topic_schema_drift(log.unionByName(profiles))
