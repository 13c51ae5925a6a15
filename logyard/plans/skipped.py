"""Records that a source never extracted, because a run with explicit start offsets jumped over
them and moved the cursor on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logyard import schemas
from logyard.functions.buckets import locate_points, with_neighbours
from logyard.operators.offsets import distinct_records, open_store
from logyard.plans.extract import plan_replay
from logyard.plans.requests import validated_requests
from logyard.sources.tables import LogStore


def unread_stretches(runs: DataFrame, history: DataFrame) -> DataFrame:
    """The offsets below each source's final cursor that none of its runs and no earlier read
    covers, as from_offset and until_offset.

    ``runs`` has the columns of :func:`logyard.plans.extract.plan_replay`. Everything below the
    greatest cursor ever saved counts as read. Only the ends of reads are sorted, each once, and never
    all of a partition in one task."""
    key = schemas.CURSOR_KEY
    saving = F.when(~F.col("no_save"), F.col("request_id"))
    final = runs.groupBy(*key).agg(F.max_by("until_offset", saving).alias("_final")).where(F.col("_final") > 0)
    reads = runs.select(*key, "from_offset", "until_offset").unionByName(
        history.groupBy(*key).agg(F.max("next_offset").alias("until_offset")).withColumn("from_offset", F.lit(0).cast("long"))
    )

    def edge(at: Column, step: int) -> Column:
        return F.struct(F.least(at, F.col("_final")).alias("at"), F.lit(step).alias("step"))

    opened = (
        reads.where(F.col("from_offset") < F.col("until_offset"))
        .join(final, key)
        .select(*key, F.explode(F.array(edge(F.col("from_offset"), 1), edge(F.col("until_offset"), -1))).alias("_e"))
    )
    whole = final.select(*key, F.explode(F.array(edge(F.lit(0).cast("long"), 0), edge(F.col("_final"), 0))).alias("_e"))
    edges = opened.unionByName(whole).groupBy(*key, F.col("_e.at").alias("from_offset")).agg(F.sum("_e.step").alias("_step"))
    return (
        with_neighbours(edges, key, "from_offset", "_step", "from_offset", "from_offset")
        .where("total_so_far = 0 and row_after is not null")
        .select(*key, "from_offset", F.col("row_after").alias("until_offset"))
    )


def skipped_records(log: DataFrame, unread: DataFrame) -> DataFrame:
    """One row for each longest series of unread records that follow each other in their
    partition: missing offsets don't end a series, a record that was read does.

    Stretches are compared by how many records lie before their ends, so no record is looked at
    again for each source that skipped it."""
    tp, key = ["topic", "partition"], schemas.CURSOR_KEY
    ends = unread.select(*tp, F.explode(F.array("from_offset", "until_offset")).alias("point"))
    located = locate_points(distinct_records(log), ends)
    first = located.select(*tp, F.col("point").alias("from_offset"), F.col("below").alias("_from"), F.col("following").alias("_first"))
    last = located.select(*tp, F.col("point").alias("until_offset"), F.col("below").alias("_until"), F.col("previous").alias("_last"))
    stretches = unread.join(first, [*tp, "from_offset"]).join(last, [*tp, "until_offset"]).where("_from < _until")
    known = with_neighbours(stretches.withColumn("_begins", F.lit(0)), key, "_from", "_begins", "_until", "_until")
    begins = F.coalesce(F.col("row_before") < F.col("_from"), F.lit(True)).cast("int")
    series = known.withColumn("_begins", begins).drop("total_so_far", "row_before", "row_after")
    return (
        with_neighbours(series, key, "_from", "_begins", "_until", "_until")
        .withColumnRenamed("total_so_far", "_series")
        .groupBy(*key, "_series")
        .agg(
            F.min("_first").alias("first_offset"),
            F.max("_last").alias("last_offset"),
            F.sum(F.col("_until") - F.col("_from")).alias("records"),
        )
        .drop("_series")
    )


def skipped_records_report(store: LogStore) -> DataFrame:
    """The records that sources would have skipped once all valid requests had run in order.
    Nothing is extracted or committed; the stretches are written so that they're found once."""
    path = store.fresh_dir("skipped")
    unread_stretches(plan_replay(store, validated_requests(store)), store.cursor_history()).write.parquet(path)
    return skipped_records(store.records(), store.spark.read.parquet(path))


def run_skipped_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skipped_records_report(open_store(spark, tables_dir, "skipped_records_report"))
