"""Find the records that differ between two copies of a log, such as the log and its archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logyard import schemas
from logyard.sources.tables import LogStore

#: Offsets are compared in buckets of 2 ** BUCKET_BITS.
BUCKET_BITS = 10

#: About as many digests go to one task, which holds them in memory to drop copies and compare them.
DIGESTS_A_TASK = 1 << 18


def record_digest() -> Column:
    """A 64-bit hash of a record's columns, in which a null differs from an empty value."""
    parts: list[Column] = []
    for name in schemas.RECORD_COLUMNS:
        # Hashes of several columns pass over nulls, so each column also says whether it has a value.
        parts += [F.col(name).isNull(), F.to_json(name) if name == "headers" else F.col(name)]
    return F.xxhash64(*parts)


def log_difference(store: LogStore, log: DataFrame, archive: DataFrame) -> DataFrame:
    """The records that aren't the same in ``log`` and ``archive``: topic, partition, offset and
    ``difference``, which is 'missing' if the archive lacks the record, 'extra' if the log does, else
    'changed'. Repeated rows and their order don't matter.

    Each side is counted, which takes no column of a Parquet table, then read once. It leaves a table of
    digests, which is a small part of the log however large its payloads are. A larger log is dealt to more
    tasks, not to larger ones. A bucket of offsets is the same on both sides if its digests cancel out; only the
    digests of other buckets are compared one by one."""
    bucket = ["topic", "partition", "_bucket"]
    sides = [
        df.select(*schemas.RECORD_ID, F.shiftright("offset", BUCKET_BITS).alias("_bucket"), record_digest().alias("digest"), F.lit(side).alias("archived"))
        for df, side in ((log, False), (archive, True))
    ]
    tasks = 1 + (log.count() + archive.count()) // DIGESTS_A_TASK
    path = store.fresh_dir("digests")
    # Dealt by bucket, copies of a row and all of its bucket lie in one task.
    sides[0].unionByName(sides[1]).repartition(tasks, *bucket).distinct().write.parquet(path)
    digests = store.spark.read.parquet(path)
    differing = store.fresh_dir("differing_buckets")
    digests.groupBy(*bucket).agg(F.bit_xor("digest").alias("_rest")).where("_rest <> 0").select(*bucket).write.parquet(differing)

    def on(archived: bool) -> Column:
        return F.max(F.when(F.col("archived") == archived, F.col("digest")))

    found = digests.join(store.spark.read.parquet(differing), bucket, "left_semi").repartition(tasks, *bucket).groupBy(*bucket, "offset")
    found = found.agg(on(False).alias("_log"), on(True).alias("_archive")).where(~F.col("_log").eqNullSafe(F.col("_archive")))
    difference = F.when(F.col("_archive").isNull(), "missing").when(F.col("_log").isNull(), "extra").otherwise("changed")
    return found.select(*schemas.RECORD_ID, difference.alias("difference"))
