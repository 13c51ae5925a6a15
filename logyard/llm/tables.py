"""Reading the corpus tables, writing intermediate ones, and adding columns computed from text."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from logyard.llm.words import in_slices
from logyard.session import new_work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a fresh shared folder and read it back: later steps start from the files,
    so a lost executor costs no recomputation of what led there."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until the frame has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def add_from_text(
    df: DataFrame, name: str, kind: DataType, compute: Callable[[pa.RecordBatch], pa.Array], text: str = "text"
) -> DataFrame:
    """Append column ``name`` holding ``compute(batch)`` for batches whose texts fill about a MB."""

    def run(batches):
        for batch in in_slices(batches, text):
            yield pa.RecordBatch.from_arrays([*batch.columns, compute(batch)], [*batch.schema.names, name])

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(name, kind)]))


def one_label_each(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) with one row for each labelled document; the lower label wins a conflict."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"))
    )
