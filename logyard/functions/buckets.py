"""Skew-safe counting and numbering along the offset axis.

One log partition may hold a third of all records, so nothing here puts a whole (topic,
partition) into one task. Offsets (or any long ordering column) are cut into fixed-width
buckets; per-bucket counts are small and are summed with a window, and only the rows of one
bucket ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A bucket spans 2**20 consecutive offsets, so one task sees at most about a million of them.
BUCKET_BITS = 20


def bucket_of(c) -> F.Column:
    return F.shiftright(c, BUCKET_BITS)


def number_rows(df: DataFrame, group: list[str], order_col: str, out: str = "seq_no") -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... in ``order_col`` order (ties in any order).

    Equivalent to ``row_number() - 1`` over the group, without sorting a whole group in one task:
    rows are numbered within buckets of ``order_col`` and shifted by the counts of all earlier
    buckets of the group."""
    b = "_bucket"
    rows = df.withColumn(b, bucket_of(F.col(order_col).cast("long")))
    counts = rows.groupBy(*group, b).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    within = F.row_number().over(Window.partitionBy(*group, b).orderBy(order_col)) - 1
    return (
        rows.withColumn("_within", within)
        .join(before, [*group, b])
        .withColumn(out, (F.col("_before") + F.col("_within")).cast("long"))
        .drop(b, "_before", "_within")
    )


def with_neighbours(df: DataFrame, group: list[str], order_col: str, total: str, before: str, after: str) -> DataFrame:
    """Add three columns to rows whose ``order_col`` differs within their group: ``total_so_far``, the sum of
    column ``total`` up to the row, ``row_before``, column ``before`` of the row before it, and
    ``row_after``, column ``after`` of the next one; the last two are null at the group's ends.

    Rows are sorted within buckets, which begin and end with values from one row for each other bucket."""
    b, place = "_bucket", F.col(order_col)
    rows = df.withColumn(b, bucket_of(place))
    each = rows.groupBy(*group, b).agg(
        F.sum(total).alias("_other_sum"), F.max_by(before, place).alias("_other_last"), F.min_by(after, place).alias("_other_first")
    )
    w = Window.partitionBy(*group).orderBy(b)
    around = each.select(
        *group,
        b,
        F.coalesce(F.sum("_other_sum").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_other_sum"),
        F.lag("_other_last").over(w).alias("_other_last"),
        F.lead("_other_first").over(w).alias("_other_first"),
    )
    inside = Window.partitionBy(*group, b).orderBy(order_col)
    so_far = F.sum(total).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rows.withColumns({"_own_sum": so_far, "_own_before": F.lag(before).over(inside), "_own_after": F.lead(after).over(inside)})
    return placed.join(around, [*group, b]).select(
        *df.columns,
        (F.col("_other_sum") + F.col("_own_sum")).alias("total_so_far"),
        F.coalesce("_own_before", "_other_last").alias("row_before"),
        F.coalesce("_own_after", "_other_first").alias("row_after"),
    )


def locate_points(ids: DataFrame, points: DataFrame) -> DataFrame:
    """Where each distinct (topic, partition, point) of ``points`` falls among the ids (distinct
    topic, partition, offset) of its partition. Adds ``below``, the number of ids under the
    point, ``previous``, the greatest of them, and ``following``, the least id at or above it.

    Ids and points of one bucket are sorted together and counted along the way; what lies in
    other buckets comes from one row a bucket. A point given many times is located once, so a
    partition in which very many ranges end is no heavier than another."""
    tp, b = ["topic", "partition"], "_bucket"
    marks = points.where(F.col("point").isNotNull()).select(*tp, F.col("point").alias("offset")).distinct()
    both = (
        ids.select(*tp, "offset", F.lit(1).alias("_id"))
        .unionByName(marks.withColumn("_id", F.lit(0)))
        .withColumn(b, bucket_of(F.col("offset")))
        .withColumn("_at", F.when(F.col("_id") == 1, F.col("offset")))
    )
    buckets = both.groupBy(*tp, b).agg(F.sum("_id").alias("_n"), F.min("_at").alias("_lo"), F.max("_at").alias("_hi"))
    start, here = Window.unboundedPreceding, Window.currentRow
    up = Window.partitionBy(*tp).orderBy(b).rowsBetween(start, -1)
    down = Window.partitionBy(*tp).orderBy(F.col(b).desc()).rowsBetween(start, -1)
    around = buckets.select(
        *tp,
        b,
        F.coalesce(F.sum("_n").over(up), F.lit(0)).alias("_before"),
        F.max("_hi").over(up).alias("_left"),
        F.min("_lo").over(down).alias("_right"),
    )
    # At an equal offset the point comes first on the way up and last on the way down, so the id
    # there is not below it but follows it.
    up = Window.partitionBy(*tp, b).orderBy("offset", "_id").rowsBetween(start, here)
    down = Window.partitionBy(*tp, b).orderBy(F.col("offset").desc(), F.col("_id").desc()).rowsBetween(start, here)
    placed = both.select(
        *tp,
        b,
        "offset",
        "_id",
        F.sum("_id").over(up).alias("_inside"),
        F.max("_at").over(up).alias("_previous"),
        F.min("_at").over(down).alias("_following"),
    )
    return (
        placed.where(F.col("_id") == 0)
        .join(around, [*tp, b])
        .select(
            *tp,
            F.col("offset").alias("point"),
            (F.col("_before") + F.col("_inside")).cast("long").alias("below"),
            F.coalesce("_previous", "_left").alias("previous"),
            F.coalesce("_following", "_right").alias("following"),
        )
    )


def count_in_ranges(
    ids: DataFrame,
    ranges: DataFrame,
    from_col: str = "from_offset",
    until_col: str = "until_offset",
    out: str = "records",
) -> DataFrame:
    """Add ``out`` = number of ids of the range's (topic, partition) with from <= offset < until,
    0 for an empty or inverted range. ``ids`` holds distinct (topic, partition, offset)."""
    tp = ["topic", "partition"]
    located = locate_points(ids, ranges.select(*tp, F.explode(F.array(from_col, until_col)).alias("point")))
    counted = ranges
    for end, below in ((from_col, "_below_from"), (until_col, "_below_until")):
        counted = counted.join(located.select(*tp, F.col("point").alias(end), F.col("below").alias(below)), [*tp, end], "left")
    inside = F.when(F.col(from_col) < F.col(until_col), F.col("_below_until") - F.col("_below_from"))
    return counted.select(*ranges.columns, F.coalesce(inside, F.lit(0)).cast("long").alias(out))
