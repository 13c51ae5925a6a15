"""When keys of a topic are active: visits made of records in quick succession, and silences.

Records may arrive in any order and however late: what was written before is corrected, and once a
log has been read, the results are those of the complete log. Records of a key that lie in the same
stretch of the clock as long as the allowed gap belong together whatever lies between them, so they
are first reduced to one row for each key and stretch. A key with a third of all records is then no
longer than any other.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logyard.operators.offsets import open_store
from logyard.sources.tables import FILES_PER_BATCH, LogStore, read_parquet
from logyard.streaming.jobs import SINGLE_TOPIC_ID, drain
from logyard.streaming.kept import KeptTable
from logyard.streaming.reader import subscribe
from logyard.streaming.sinks import batch_writer, start_stream

#: A visit ends when no record follows within this time.
VISIT_GAP_MINUTES = 30
#: A device is silent when no record follows within this time.
SILENCE_MINUTES = 6 * 60

RECORDS = "partition int, offset long, timestamp timestamp, key binary"


def minutes(n: int) -> Column:
    return F.make_dt_interval(mins=F.lit(n))


def moment(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def stretches(records: DataFrame, gap_minutes: int) -> DataFrame:
    """Records (key, timestamp) as one row for each key and stretch of the clock: key, first, last, records."""
    stretch = F.floor(F.unix_micros("timestamp") / (gap_minutes * 60_000_000))
    times = (F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("records"))
    return records.where("key is not null").groupBy("key", stretch.alias("_stretch")).agg(*times).drop("_stretch")


def join_close(rows: DataFrame, gap_minutes: int) -> DataFrame:
    """Join rows (key, first, last, records) of a key that begin within the gap after another's end."""
    w = Window.partitionBy("key").orderBy("first", "last")
    before = F.max("last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > before + minutes(gap_minutes), F.lit(True)).cast("long")
    numbered = rows.withColumn("_opens", opens).withColumn("_number", F.sum("_opens").over(w))
    times = (F.min("first").alias("first"), F.max("last").alias("last"), F.sum("records").alias("records"))
    return numbered.groupBy("key", "_number").agg(*times).drop("_number")


def start_sessions(
    store: LogStore,
    topic: str,
    gap_minutes: int = VISIT_GAP_MINUTES,
    processing_time: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> tuple[StreamingQuery, KeptTable]:
    """Group the records of each key of ``topic`` (exact name) into sessions while they stream in.

    A batch reads only the sessions that its records may touch by time, so finished ones cost nothing.
    Records without a key are left out; repeated deliveries count once. Returns the running query and
    the table of sessions: key, first, last, records."""
    base = store.run_dir("streams", "sessions", quote(topic, safe=""))
    sessions = KeptTable(store.spark, f"{base}/sessions", "key binary, first timestamp, last timestamp, records long", ("key", "first"))
    write_new = batch_writer(f"{base}/records", id_cols=SINGLE_TOPIC_ID)
    schema = store.spark.createDataFrame([], RECORDS).schema

    def update(batch: DataFrame, batch_id: int) -> None:
        write_new(batch, batch_id)
        records = read_parquet(store.spark, f"{base}/records/batch_id={batch_id}", schema)
        if records is None:
            return
        times = records.agg(F.unix_micros(F.min("timestamp")).alias("lo"), F.unix_micros(F.max("timestamp")).alias("hi")).first()
        if times.lo is None:
            return
        # Sessions only ever grow, so all later changes of one that overlaps these times do as well.
        gap = minutes(gap_minutes)
        near = (F.col("last") >= moment(times.lo) - gap) & (F.col("first") <= moment(times.hi) + gap)
        touched = sessions.current(batch_id, near).join(records.select("key").distinct(), "key", "left_semi")
        sessions.update(batch_id, touched, join_close(stretches(records, gap_minutes).unionByName(touched), gap_minutes))

    stream = subscribe(store, topic, "earliest", files_per_batch=files_per_batch).where("key is not null")
    query = start_stream(stream.select("partition", "offset", "timestamp", "key"), update, f"{base}/checkpoint", processing_time)
    return query, sessions


def stream_sessions(store: LogStore, topic: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Read all that has arrived, then stop; returns the sessions as they stand."""
    query, sessions = start_sessions(store, topic, files_per_batch=files_per_batch)
    drain(query)
    return sessions.current().select("key", F.col("first").alias("session_start"), F.col("last").alias("session_end"), "records")


def start_silences(
    store: LogStore,
    topic: str,
    silence_minutes: int = SILENCE_MINUTES,
    processing_time: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> tuple[StreamingQuery, KeptTable]:
    """Report keys of ``topic`` (exact name) without a record for more than ``silence_minutes``.

    The topic's greatest timestamp is the clock. A silence is reported by the first batch after which it
    has lasted so long, without ``back_at``, and once more when the key is back. Each batch writes what
    it changes: a silence that a late record shortens, splits or removes is corrected. What is kept for
    a key is the times between its silences. Returns the running query and the table of silences: key,
    silent_since, back_at."""
    base = store.run_dir("streams", "silences", quote(topic, safe=""))
    spark = store.spark
    active = KeptTable(spark, f"{base}/active", "key binary, first timestamp, last timestamp, records long", ("key", "first"), rewrite=True)
    silences = KeptTable(spark, f"{base}/silences", "key binary, silent_since timestamp, back_at timestamp", ("key", "silent_since"), rewrite=True)
    clock = KeptTable(spark, f"{base}/clock", "topic string, time timestamp", ("topic",), rewrite=True)

    def update(batch: DataFrame, batch_id: int) -> None:
        # Least and greatest times don't change with repeated deliveries, so these needn't be dropped.
        latest = batch.agg(F.lit(topic).alias("topic"), F.max("timestamp").alias("time"))
        clock_before, active_before, reported = (t.current(batch_id) for t in (clock, active, silences))
        now = clock_before.unionByName(latest).groupBy("topic").agg(F.max("time").alias("time"))
        clock.update(batch_id, clock_before, now)
        active.update(batch_id, active_before, join_close(stretches(batch, silence_minutes).unionByName(active_before), silence_minutes))
        time = clock.current(batch_id + 1).select(F.unix_micros("time")).first()[0]
        back_at = F.lead("first").over(Window.partitionBy("key").orderBy("first"))
        found = active.current(batch_id + 1).select("key", F.col("last").alias("silent_since"), back_at.alias("back_at"))
        lasting = F.col("back_at").isNotNull() | (F.col("silent_since") + minutes(silence_minutes) < moment(time))
        silences.update(batch_id, reported, found.where(lasting))

    stream = subscribe(store, topic, "earliest", files_per_batch=files_per_batch).select("timestamp", "key")
    return start_stream(stream, update, f"{base}/checkpoint", processing_time), silences


def silent_keys(store: LogStore, topic: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Read all that has arrived, then stop; returns the silences as they stand."""
    query, silences = start_silences(store, topic, files_per_batch=files_per_batch)
    drain(query)
    return silences.current()


def run_stream_sessions(spark: SparkSession, tables_dir: str, topic: str = "page-views") -> DataFrame:
    return stream_sessions(open_store(spark, tables_dir, "stream_sessions"), topic)


def run_silent_keys(spark: SparkSession, tables_dir: str, topic: str = "sensor.readings") -> DataFrame:
    return silent_keys(open_store(spark, tables_dir, "silent_keys"), topic)


STREAM_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", key, "timestamp" AS t FROM log_records WHERE topic = 'page-views' AND key IS NOT NULL),
s AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY key ORDER BY t) > INTERVAL 30 MINUTE, true) AS opens FROM r),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY key ORDER BY t) AS number FROM s)
SELECT key, min(t) AS session_start, max(t) AS session_end, count(*) AS records FROM n GROUP BY key, number
"""

SILENT_KEYS_SQL = """
WITH r AS (SELECT DISTINCT key, "timestamp" AS t FROM log_records WHERE topic = 'sensor.readings'),
s AS (SELECT key, t, lead(t) OVER (PARTITION BY key ORDER BY t) AS later FROM r WHERE key IS NOT NULL)
SELECT key, t AS silent_since, later AS back_at FROM s
WHERE coalesce(later, (SELECT max(t) FROM r)) - t > INTERVAL 6 HOUR
"""
