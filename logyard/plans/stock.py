"""Give order lines the stock last reported before the order, so that sales beyond stock show."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logyard.functions.json_objects import integer_field, json_object, text_field
from logyard.operators.offsets import distinct_records, open_store
from logyard.sources.tables import LogStore

#: Width of the stretches of time that are sorted on their own.
STRETCH_SECONDS = 3600


def latest_before(rows: DataFrame, reports: DataFrame, key: str, time: str, order: list[str], value: str) -> DataFrame:
    """Add to ``rows`` the column ``value`` of the last of ``reports`` with the same ``key`` whose
    ``time`` is the row's own or earlier; of reports at one time the last in ``order`` counts.

    Both sides are sorted together, each key cut into stretches of time. A stretch begins with the last
    report of those before it, found among one row for each stretch, so a key with a third of all rows
    is spread over tasks. Rows without a key or an earlier report get null."""
    stretch = F.floor(F.unix_micros(F.col(time)) / (STRETCH_SECONDS * 1_000_000))
    place = F.struct(time, *order)
    known = reports.select(key, stretch.alias("_stretch"), place.alias("_place"), F.struct(value).alias("_report"))
    # Reports sort before rows of the same time.
    after = F.struct(F.col(time).alias(time), *[F.lit(None).cast(reports.schema[c].dataType).alias(c) for c in order])
    asked = rows.withColumns({"_stretch": stretch, "_place": after, "_asks": F.lit(True)})

    last = known.groupBy(key, "_stretch").agg(F.max_by("_report", "_place").alias("_report"))
    needed = asked.where(F.col(key).isNotNull()).select(key, "_stretch").distinct()
    earlier = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        last.join(needed.withColumn("_asks", F.lit(True)), [key, "_stretch"], "full")
        .withColumn("_report", F.last("_report", ignorenulls=True).over(earlier))
        .where("_asks and _report is not null")
        .drop("_asks")
    )
    both = asked.unionByName(known, True).unionByName(carried, True)
    turn = [F.col(f"_place.{time}").asc_nulls_first(), F.col("_asks").asc_nulls_first(), "_place"]
    so_far = Window.partitionBy(key, "_stretch").orderBy(*turn).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_found", F.last("_report", ignorenulls=True).over(so_far)).where("_asks")
    report = F.when(F.col(key).isNotNull(), F.col(f"_found.{value}"))
    return found.withColumn(value, report).select(*rows.columns, value)


def order_lines(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row for each element of the array ``lines`` in orders (partition, offset, timestamp, value), and
    the records whose value has no such array."""
    read = orders.withColumn("_lines", F.try_variant_get(json_object(F.col("value")), "$.lines", "array<variant>"))
    unreadable = read.where("_lines is null and value is not null").select("partition", "offset", "value")
    lines = read.select("partition", "offset", F.col("timestamp").alias("order_time"), F.posexplode("_lines").alias("line", "_line"))
    sku, qty = text_field(F.col("_line"), "sku"), integer_field(F.col("_line"), "qty")
    return lines.select("partition", "offset", (F.col("line") + 1).alias("line"), "order_time", sku.alias("sku"), qty.alias("qty")), unreadable


def stock_at_order(store: LogStore, orders_topic: str, stock_topic: str) -> DataFrame:
    """The lines of every order with the stock that its article had by the last report up to the order.

    A line without an article or an earlier report has no stock; a report without a whole number, such
    as a removed article's, gives its time alone. Orders that can't be read are written to their own
    table."""

    def topic(name: str) -> DataFrame:
        return distinct_records(store.records().where(F.col("topic") == F.lit(name)), "key", "timestamp", "value").drop("topic")

    lines, unreadable = order_lines(topic(orders_topic).drop("key"))
    unreadable.write.parquet(store.fresh_dir("quarantine", "orders"))
    stock: Column = F.struct(F.col("timestamp").alias("time"), integer_field(json_object(F.col("value")), "qty").alias("qty"))
    reports = topic(stock_topic).where("key is not null").select(
        F.col("key").alias("_article"), F.col("timestamp").alias("order_time"), "partition", "offset", stock.alias("stock")
    )
    asked = lines.withColumn("_article", F.col("sku").cast("binary"))
    found = latest_before(asked, reports, "_article", "order_time", ["partition", "offset"], "stock")
    return found.select(*lines.columns, F.col("stock.time").alias("stock_time"), F.col("stock.qty").alias("stock_qty"))


def run_asof_enrich(
    spark: SparkSession, tables_dir: str, orders_topic: str = "orders", stock_topic: str = "inventory-snapshots"
) -> DataFrame:
    return stock_at_order(open_store(spark, tables_dir, "asof_enrich"), orders_topic, stock_topic)


ASOF_ENRICH_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM log_records WHERE topic IN ('orders', 'inventory-snapshots')),
j AS (SELECT * REPLACE (CASE WHEN json_valid(try(decode(value))) THEN decode(value)::JSON END AS value) FROM r),
o AS (
  SELECT "partition", "offset", "timestamp" AS order_time, unnest(from_json(value -> '$.lines', '["JSON"]')) AS l,
         generate_subscripts(from_json(value -> '$.lines', '["JSON"]'), 1)::INT AS line
  FROM j WHERE topic = 'orders' AND json_type(value) = 'OBJECT' AND json_type(value -> '$.lines') = 'ARRAY'
),
a AS (
  SELECT "partition", "offset", line, order_time, CASE WHEN json_type(l -> '$.sku') = 'VARCHAR' THEN l ->> '$.sku' END AS sku,
         CASE WHEN json_type(l -> '$.qty') IN ('UBIGINT', 'BIGINT') THEN (l ->> '$.qty')::BIGINT END AS qty
  FROM o
),
s AS (SELECT key, "timestamp" AS t, "partition" AS p, "offset" AS o, value FROM j WHERE topic = 'inventory-snapshots'),
m AS (
  SELECT a."partition", a."offset", a.line, arg_max(s.t, (s.t, s.p, s.o)) AS stock_time, max((s.t, s.p, s.o)) AS last
  FROM a JOIN s ON s.key = encode(a.sku) AND s.t <= a.order_time GROUP BY ALL
)
SELECT a.*, m.stock_time, CASE WHEN json_type(s.value -> '$.qty') IN ('UBIGINT', 'BIGINT') THEN (s.value ->> '$.qty')::BIGINT END AS stock_qty
FROM a LEFT JOIN m USING ("partition", "offset", line)
LEFT JOIN s ON s.p = m.last[2] AND s.o = m.last[3]
"""
