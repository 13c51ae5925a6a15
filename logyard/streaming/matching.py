"""Match the records of one topic with those that follow in another, while both stream in."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logyard import schemas
from logyard.operators.offsets import open_store
from logyard.sources.tables import FILES_PER_BATCH, LogStore, read_parquet
from logyard.streaming.activity import minutes, moment
from logyard.streaming.jobs import drain
from logyard.streaming.kept import KeptTable
from logyard.streaming.sinks import batch_writer, read_batches, start_stream

WITHIN_MINUTES = 60

ORDER = "order_partition int, order_offset long, key binary, order_time timestamp"
PAIR = f"{ORDER}, payment_partition int, payment_offset long, payment_time timestamp"
RECORDS = "topic string, partition int, offset long, timestamp timestamp, key binary"


def named(records: DataFrame, topic: str, side: str) -> DataFrame:
    names = {"partition": f"{side}_partition", "offset": f"{side}_offset", "timestamp": f"{side}_time", "batch_id": f"{side}_batch"}
    return records.where(F.col("topic") == F.lit(topic)).drop("topic").withColumnsRenamed(names)


def pairs_within(orders: DataFrame, payments: DataFrame, within_minutes: int) -> DataFrame:
    """Each order with the payments of its key from its own time on, up to ``within_minutes`` later. Keys
    are cut into stretches of time as long as that, so a hot one is spread over tasks."""

    def stretch(time: str) -> Column:
        return F.floor(F.unix_micros(time) / (within_minutes * 60_000_000))

    asked = orders.withColumn("_at", F.explode(F.array(stretch("order_time"), stretch("order_time") + 1)))
    late = F.col("payment_time") - F.col("order_time")
    inside = (late >= minutes(0)) & (late <= minutes(within_minutes))
    return asked.join(payments.withColumn("_at", stretch("payment_time")), ["key", "_at"]).where(inside).drop("_at")


def start_matching(
    store: LogStore,
    orders: str,
    payments: str,
    within_minutes: int = WITHIN_MINUTES,
    processing_time: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> tuple[StreamingQuery, str, KeptTable]:
    """Match ``orders`` with the ``payments`` (exact topic names) of the time after them.

    Records are written as they arrive, once each. A batch looks for partners of its own records, and
    for orders whose time has passed, only among records of the times in question; older ones aren't
    read again unless a late record asks for them. The greatest timestamp of both topics is the clock:
    orders it has left behind without a payment are written as unpaid, and taken back if a late one
    turns up. Returns the running query, the folder of pairs and the table of unpaid orders."""
    spark = store.spark
    base = store.run_dir("streams", "matching", quote(orders, safe=""), quote(payments, safe=""))
    unpaid = KeptTable(spark, f"{base}/unpaid", ORDER, ("order_partition", "order_offset"))
    clock = KeptTable(spark, f"{base}/clock", "name string, time timestamp", ("name",), rewrite=True)
    write_new = batch_writer(f"{base}/records")
    records_kind, pairs_kind = (spark.createDataFrame([], f"{kind}, batch_id long").schema for kind in (RECORDS, PAIR))
    within = minutes(within_minutes)

    def update(batch: DataFrame, batch_id: int) -> None:
        write_new(batch, batch_id)
        times = batch.agg(F.min("timestamp").alias("time"), F.max("timestamp").alias("latest"))
        before = clock.current(batch_id)
        now = before.unionByName(times.select(F.lit("latest").alias("name"), F.col("latest").alias("time"))).groupBy("name").agg(F.max("time").alias("time"))
        clock.update(batch_id, before, now)
        told = [clock.current(n).select(F.unix_micros("time")).first() for n in (batch_id, batch_id + 1)]
        least = times.select(F.unix_micros("time")).first()[0]
        if least is None:
            return
        earlier, latest = (moment(row[0]) if row else moment(least) for row in told)
        since = F.least(moment(least), earlier) - within

        near = read_parquet(spark, f"{base}/records", records_kind)
        near = near.where((F.col("batch_id") <= batch_id) & (F.col("timestamp") >= since))
        asked = named(near, orders, "order")
        found = pairs_within(asked, named(near, payments, "payment"), within_minutes)
        found = found.where(F.greatest("order_batch", "payment_batch") == batch_id).drop("order_batch", "payment_batch")
        found.write.mode("overwrite").parquet(f"{base}/pairs/batch_id={batch_id}")

        passed = (F.col("order_time") >= since) & (F.col("order_time") + within < latest)
        order_id = ["order_partition", "order_offset"]
        paid = spark.read.schema(pairs_kind).parquet(f"{base}/pairs").where((F.col("batch_id") <= batch_id) & passed)
        open_orders = asked.where(passed).drop("order_batch").join(paid.select(*order_id), order_id, "left_anti")
        unpaid.update(batch_id, unpaid.current(batch_id, passed), open_orders)

    stream = store.records_stream(files_per_batch).where(F.col("topic").isin(orders, payments))
    query = start_stream(stream.select(*schemas.RECORD_ID, "timestamp", "key"), update, f"{base}/checkpoint", processing_time)
    return query, f"{base}/pairs", unpaid


def match_payments(store: LogStore, orders: str, payments: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Read all that has arrived, then stop; returns pairs and unpaid orders as they stand."""
    query, pairs, unpaid = start_matching(store, orders, payments, files_per_batch=files_per_batch)
    drain(query)
    columns = store.spark.createDataFrame([], PAIR).columns
    return read_batches(store.spark, pairs, PAIR).select(*columns).unionByName(unpaid.current(), True)


def run_stream_interval_join(spark: SparkSession, tables_dir: str, orders: str = "orders", payments: str = "payments") -> DataFrame:
    return match_payments(open_store(spark, tables_dir, "stream_interval_join"), orders, payments)


STREAM_INTERVAL_JOIN_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition" AS p, "offset" AS o, key, "timestamp" AS t FROM log_records WHERE topic IN ('orders', 'payments'))
SELECT a.p AS order_partition, a.o AS order_offset, a.key, a.t AS order_time, b.p AS payment_partition, b.o AS payment_offset, b.t AS payment_time
FROM (FROM r WHERE topic = 'orders') a
LEFT JOIN (FROM r WHERE topic = 'payments') b ON b.key = a.key AND b.t BETWEEN a.t AND a.t + INTERVAL 1 HOUR
WHERE b.p IS NOT NULL OR a.t + INTERVAL 1 HOUR < (SELECT max(t) FROM r)
"""
