"""Tables that a stream keeps up to date, batch by batch.

A batch appends only what it changes: new and changed rows, and marks for removed ones. The latest
change of a key counts. A batch that is run again sees the changes of earlier batches alone and
replaces its own, so neither a failure nor a restart shows in the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logyard.sources.tables import read_parquet

#: After so many batches, a table that is always read as a whole is written as a whole again.
WHOLE_EVERY = 20


@dataclass(frozen=True)
class KeptTable:
    """``columns`` (DDL) and ``key``, whose columns are never null. ``rewrite`` suits tables whose size
    stays small beside the stream: ``old`` and ``new`` are then always all of it, and every so often a
    batch writes all rows, so that earlier ones needn't be read any more."""

    spark: SparkSession
    path: str
    columns: str
    key: tuple[str, ...]
    rewrite: bool = False

    @property
    def schema(self) -> StructType:
        return self.spark.createDataFrame([], self.columns).schema

    def current(self, before: int | None = None, among: Column | None = None) -> DataFrame:
        """The rows as they stand, or stood ``before`` a batch. ``among`` limits the changes read; it must
        hold for all later changes of a key for which it holds once."""
        schema = self.schema
        kept = list(schema.names)
        marks = schema.add("removed", "boolean").add("whole", "boolean").add("batch_id", "long")
        changes = read_parquet(self.spark, self.path, marks)
        if changes is None:
            return self.spark.createDataFrame([], self.columns)
        if before is not None:
            changes = changes.where(F.col("batch_id") < before)
        if self.rewrite:
            whole = changes.where("whole").agg(F.max("batch_id")).first()[0] or 0
            changes = changes.where(F.col("batch_id") >= whole)
        if among is not None:
            changes = changes.where(among)
        rest = [c for c in kept if c not in self.key]
        latest = F.max_by(F.struct("removed", *rest), "batch_id").alias("_last")
        return changes.groupBy(*self.key).agg(latest).where("not _last.removed").select(*self.key, *[f"_last.{c}" for c in rest])

    def update(self, batch_id: int, old: DataFrame, new: DataFrame) -> None:
        """Replace the rows ``old`` of the table with ``new``; only differences are written."""
        rest = [c for c in self.schema.names if c not in self.key]

        def tagged(rows: DataFrame, name: str) -> DataFrame:
            values = F.struct(F.lit(True).alias("_is"), *rest)
            return rows.select(*self.key, *[(values if n == name else F.lit(None)).alias(n) for n in ("_old", "_new")])

        both = tagged(old, "_old").unionByName(tagged(new, "_new")).groupBy(*self.key)
        both = both.agg(F.first("_old", True).alias("_old"), F.first("_new", True).alias("_new"))
        whole = self.rewrite and batch_id % WHOLE_EVERY == 0
        if not whole:
            both = both.where(~F.col("_old").eqNullSafe(F.col("_new")))
        values = F.coalesce("_new", "_old")
        marks = (F.col("_new").isNull().alias("removed"), F.lit(whole).alias("whole"))
        both.select(*self.key, *[values[c].alias(c) for c in rest], *marks).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
