"""The table binding: a log, its partition catalogue and its cursor history held as Parquet.

A :class:`LogStore` names read-only segments (for example a landed connector dump) and one
writable folder. Writes go only to the writable folder:

- ``log/``      records appended by publishing, laid out as ``topic=<t>/partition=<p>/`` and
                sorted by offset inside each file, so that topic and partition filters prune
                folders and offset bounds prune row groups;
- ``cursors/``  cursor commits, one file per commit job (a commit is all-or-nothing);
- ``runs/``     outputs of extraction runs, quarantine tables and stream checkpoints.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logyard import schemas

#: Files a stream reads at once from each segment of the log.
FILES_PER_BATCH = 1000


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """Read a Parquet path with an explicit schema, or None if the path does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def stream_glob(path: str) -> str:
    """A glob naming exactly ``path``: the file stream source accepts a glob for a single file
    where it rejects the bare file path. Works for folders as well."""
    head, _, last = path.rstrip("/").rpartition("/")
    if not last or last[0] in "[]*?{}\\":
        return path
    return f"{head}/[{last[0]}]{last[1:]}"


@dataclass(frozen=True)
class LogStore:
    spark: SparkSession
    work_dir: str
    log_segments: tuple[str, ...] = ()
    catalogue_path: str | None = None
    cursor_segments: tuple[str, ...] = ()
    extra_tables: dict[str, str] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str, work_dir: str) -> "LogStore":
        """Bind a folder of landed tables (read-only) plus a writable work folder."""
        t = tables_dir.rstrip("/")
        return cls(
            spark=spark,
            work_dir=work_dir.rstrip("/"),
            log_segments=(f"{t}/log_records.parquet",),
            catalogue_path=f"{t}/topic_partitions.parquet",
            cursor_segments=(f"{t}/cursor_commits.parquet",),
            extra_tables={
                name: f"{t}/{name}.parquet"
                for name in ("extract_requests", "outbox_messages", "consumer_groups")
            },
        )

    # -- folders ---------------------------------------------------------------------------
    @property
    def log_dir(self) -> str:
        return f"{self.work_dir}/log"

    @property
    def cursor_dir(self) -> str:
        return f"{self.work_dir}/cursors"

    def run_dir(self, *parts: str) -> str:
        return "/".join([self.work_dir, "runs", *parts])

    def fresh_dir(self, *parts: str) -> str:
        """A run folder that nothing else writes to, for tables that a result goes on reading. The
        folder above it reads as one table of all runs."""
        return self.run_dir(*parts, f"run={uuid4().hex}")

    # -- reads -----------------------------------------------------------------------------
    def records(self) -> DataFrame:
        """Every landed and appended record row, repeated deliveries included."""
        frames = [self.spark.read.schema(schemas.RECORDS).parquet(p) for p in self.log_segments]
        appended = read_parquet(self.spark, self.log_dir, schemas.RECORDS_LAYOUT)
        if appended is not None:
            frames.append(appended.select(*schemas.RECORD_COLUMNS))
        if not frames:
            return self.spark.createDataFrame([], schemas.RECORDS)
        return union_all(frames)

    def records_stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """The same rows as an unbounded stream; files landing later arrive in later batches.
        A batch takes at most ``files_per_batch`` files of each segment, so a reader that starts
        far behind catches up in batches of bounded size."""
        self._ensure_log_dir()
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        frames = [
            reader.schema(schemas.RECORDS).parquet(stream_glob(p)) for p in self.log_segments
        ]
        frames.append(
            reader.schema(schemas.RECORDS_LAYOUT).parquet(self.log_dir).select(*schemas.RECORD_COLUMNS)
        )
        return union_all(frames)

    def catalogue(self) -> DataFrame:
        if self.catalogue_path is None:
            return self.spark.createDataFrame([], schemas.PARTITIONS)
        return self.spark.read.schema(schemas.PARTITIONS).parquet(self.catalogue_path)

    def cursor_history(self) -> DataFrame:
        frames = [self.spark.read.schema(schemas.CURSORS).parquet(p) for p in self.cursor_segments]
        appended = read_parquet(self.spark, self.cursor_dir, schemas.CURSORS)
        if appended is not None:
            frames.append(appended)
        if not frames:
            return self.spark.createDataFrame([], schemas.CURSORS)
        return union_all(frames)

    def table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.extra_tables[name])

    # -- writes ----------------------------------------------------------------------------
    def append_records(self, records: DataFrame, in_order: bool = False) -> None:
        """Append records to the log folder, laid out by topic and partition, offset-sorted.
        Rows that already lie ``in_order`` across the tasks aren't moved between them again."""
        rows = records.select(*schemas.RECORD_COLUMNS)
        (
            (rows if in_order else rows.repartitionByRange(*schemas.RECORD_ID))
            .sortWithinPartitions(*schemas.RECORD_ID)
            .write.mode("append")
            .partitionBy(*schemas.LAYOUT_COLUMNS)
            .parquet(self.log_dir)
        )

    def append_commit(self, commit: DataFrame, single_file: bool = True) -> None:
        """Append cursor commits. With ``single_file`` (the default, for commits bounded by the
        partition catalogue) they land as one file, so a reader sees all of a commit or none.
        Large batches of commits (one per request of a replay) are written in parallel and
        become visible together when the write job commits."""
        rows = commit.select(*schemas.CURSORS.names)
        rows = rows.coalesce(1) if single_file else rows.hint("rebalance")
        rows.write.mode("append").parquet(self.cursor_dir)

    def _ensure_log_dir(self) -> None:
        if read_parquet(self.spark, self.log_dir, schemas.RECORDS_LAYOUT) is None:
            (
                self.spark.createDataFrame([], schemas.RECORDS_LAYOUT)
                .write.mode("append")
                .partitionBy(*schemas.LAYOUT_COLUMNS)
                .parquet(self.log_dir)
            )


def with_commit_time(df: DataFrame) -> DataFrame:
    return df.withColumn("committed_at", F.current_timestamp())
