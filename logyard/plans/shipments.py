"""Typed, de-duplicated shipments from a topic whose values are written in several Avro schemas."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logyard.functions.framed_avro import parse_schemas, read_framed
from logyard.session import new_work_dir

SHIPMENT = (
    "shipment_id long, customer string, insured boolean, status string, weight_g int, "
    "declared_value decimal(12,2), shipped_at timestamp, tags array<string>"
)


def decode_shipments(records: DataFrame, schemas: DataFrame, work_dir: str) -> DataFrame:
    """One row for each distinct shipment record among the values of ``records``.

    A field that a value's schema lacks is null. Null values are deletion markers and give no row;
    values that can't be decoded are written to ``undecodable`` in ``work_dir`` with their topic,
    partition and offset."""
    spark = records.sparkSession
    known = parse_schemas({r["schema_id"]: r["schema"] for r in schemas.select("schema_id", "schema").collect()})
    kind = StructType.fromDDL(f"topic string, partition int, offset long, readable boolean, {SHIPMENT}")
    fields = StructType.fromDDL(SHIPMENT).names
    arrow = to_arrow_schema(kind)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                record = read_framed(row.pop("value"), known)
                rows.append(row | {"readable": record is not None} | {f: (record or {}).get(f) for f in fields})
            yield pa.RecordBatch.from_pylist(rows, arrow)

    values = records.where("value is not null").select("topic", "partition", "offset", "value")
    values.mapInArrow(decode, kind).write.parquet(f"{work_dir}/decoded")
    decoded = spark.read.schema(kind).parquet(f"{work_dir}/decoded")
    bad = decoded.where(~F.col("readable")).select("topic", "partition", "offset").distinct()
    bad.write.parquet(f"{work_dir}/undecodable")
    return decoded.where("readable").select(*fields).distinct()


def run_payload_schema_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = (spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet") for name in ("avro_records", "value_schemas"))
    return decode_shipments(*tables, new_work_dir(spark, "shipments"))
