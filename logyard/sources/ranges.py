"""Reading half-open offset ranges [from, until) of partitions.

With a handful of ranges the predicate is a literal OR of per-partition bounds, which reaches
the Parquet scan: topic and partition prune folders of a laid-out log, offset bounds prune row
groups. With many ranges (more than fit in a readable predicate) the ranges become a DataFrame
joined on (topic, partition, bucket width, offset bucket): each range is clamped to the
stretches of offsets its partition holds and cut into buckets of a width fitted to its length, so the join key spreads a
hot partition over many tasks and a record is only compared with ranges that nearly reach it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Above this many non-empty ranges, scan through a join instead of a literal predicate.
LITERAL_RANGES = 256

# Bucket widths (in bits of offset) a range may be cut into: 2**8 up to 2**20 offsets, the
# widest being the most offsets one join key ever holds.
JOIN_LEVELS = (8, 12, 16, 20)


@dataclass(frozen=True)
class OffsetRange:
    topic: str
    partition: int
    from_offset: int
    until_offset: int

    @property
    def empty(self) -> bool:
        return self.from_offset >= self.until_offset


def ranges_predicate(ranges: list[OffsetRange]) -> Column:
    """OR of (topic = t AND partition = p AND from <= offset < until) over non-empty ranges."""
    terms = [
        (F.col("topic") == F.lit(r.topic))
        & (F.col("partition") == F.lit(r.partition))
        & (F.col("offset") >= F.lit(r.from_offset))
        & (F.col("offset") < F.lit(r.until_offset))
        for r in ranges
        if not r.empty
    ]
    return reduce(lambda a, b: a | b, terms, F.lit(False))


def merge_ranges(ranges: list[OffsetRange]) -> list[OffsetRange]:
    """The same offsets as ranges that neither overlap nor touch, without empty ones."""
    out: list[OffsetRange] = []
    for r in sorted((r for r in ranges if not r.empty), key=lambda r: (r.topic, r.partition, r.from_offset)):
        last = out[-1] if out else None
        if last and (last.topic, last.partition) == (r.topic, r.partition) and r.from_offset <= last.until_offset:
            out[-1] = OffsetRange(r.topic, r.partition, last.from_offset, max(last.until_offset, r.until_offset))
        else:
            out.append(r)
    return out


def scan_ranges(log: DataFrame, ranges: list[OffsetRange]) -> DataFrame:
    """The rows of ``log`` inside any of the ranges, each once however many ranges hold it
    (repeated deliveries kept; callers de-duplicate)."""
    ranges = merge_ranges(ranges)
    if len(ranges) <= LITERAL_RANGES:
        return log.where(ranges_predicate(ranges))
    spark = log.sparkSession
    frame = spark.createDataFrame(
        [(r.topic, r.partition, r.from_offset, r.until_offset) for r in ranges],
        "topic string, partition int, from_offset long, until_offset long",
    )
    return join_ranges(log, frame, []).select(*log.columns)


def newer_than(log: DataFrame, read: dict[tuple[str, int], int], until: dict[tuple[str, int], int] | None = None) -> DataFrame:
    """The rows of ``log`` at or after the offset up to which each (topic, partition) was ``read``; a
    partition without one is new as a whole. With ``until``, only rows before these offsets, and none of
    other partitions."""
    known = set(until) if until is not None else set(read)
    if len(known) > LITERAL_RANGES:
        bounds = [(*place, read.get(place, 0), (until or {}).get(place)) for place in known]
        frame = log.sparkSession.createDataFrame(bounds, "topic string, partition int, _from long, _until long")
        joined = log.join(F.broadcast(frame), ["topic", "partition"], "left" if until is None else "inner")
        inside = (F.col("offset") >= F.coalesce("_from", F.lit(0))) & F.coalesce(F.col("offset") < F.col("_until"), F.lit(True))
        return joined.where(inside).select(*log.columns)

    def place(t: str, p: int) -> Column:
        return (F.col("topic") == F.lit(t)) & (F.col("partition") == F.lit(p))

    terms = [place(*k) & (F.col("offset") >= F.lit(read.get(k, 0))) for k in sorted(known)]
    if until is not None:
        terms = [term & (F.col("offset") < F.lit(until[k])) for term, k in zip(terms, sorted(known))]
    else:
        terms.append(reduce(lambda a, b: a & b, [~place(*k) for k in sorted(known)], F.lit(True)))
    return log.where(reduce(lambda a, b: a | b, terms, F.lit(False)))


def stretches(log: DataFrame) -> DataFrame:
    """The offsets each partition really holds, as (topic, partition, _lo, _hi) with _hi exclusive.
    A jump over whole buckets of the widest width begins a new stretch, so ranges are never cut
    into buckets for offsets that don't exist. Only one row a bucket is sorted."""
    tp = ["topic", "partition"]
    buckets = log.groupBy(*tp, F.shiftright("offset", JOIN_LEVELS[-1]).alias("_b")).agg(
        F.min("offset").alias("_lo"), (F.max("offset") + 1).alias("_hi")
    )
    w = Window.partitionBy(*tp).orderBy("_b")
    opens = F.coalesce(F.col("_b") - F.lag("_b").over(w) > 1, F.lit(True)).cast("int")
    numbered = buckets.withColumn("_opens", opens).withColumn("_s", F.sum("_opens").over(w))
    return numbered.groupBy(*tp, "_s").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")).drop("_s")


def topic_bounds(ranges: DataFrame) -> Column:
    """A literal predicate covering every range, one (topic, overall bounds) term per topic.

    The per-topic bounds are metadata (one row per topic); as literals they reach the Parquet
    scan, which then skips folders of other topics and row groups outside the bounds."""
    rows = (
        ranges.where(F.col("from_offset") < F.col("until_offset"))
        .groupBy("topic")
        .agg(F.min("from_offset").alias("lo"), F.max("until_offset").alias("hi"))
        .collect()
    )
    terms = [
        (F.col("topic") == F.lit(r.topic)) & (F.col("offset") >= F.lit(r.lo)) & (F.col("offset") < F.lit(r.hi))
        for r in rows
    ]
    return reduce(lambda a, b: a | b, terms, F.lit(False))


def join_level(length: Column) -> Column:
    """Bucket width (bits) for a range of ``length`` >= 1 offsets: the widest level of at most
    an eighth of the length. The range then meets at most about 130 buckets (more only when
    capped at the widest level), and its two edge buckets hold at most a quarter of its length
    in offsets outside it, so the pairs compared stay proportional to the pairs kept."""
    lo, step, hi = JOIN_LEVELS[0], JOIN_LEVELS[1] - JOIN_LEVELS[0], JOIN_LEVELS[-1]
    bits = F.floor(F.log2(length.cast("double"))) - 3
    return F.least(F.lit(hi), F.greatest(F.lit(lo), F.floor((bits - lo) / step) * step + lo)).cast("int")


def join_ranges(log: DataFrame, ranges: DataFrame, keep: list[str], records: list[str] | None = None) -> DataFrame:
    """Rows of ``log`` inside each range of a ranges DataFrame (topic, partition, from_offset,
    until_offset, *keep); a row appears once per range holding it, with that range's ``keep``
    columns.

    With ``records`` (the payload columns to keep), each record is returned once for each range
    holding it, however often it was delivered; ``keep`` then has to tell the ranges of a partition
    apart. Ranges meet blocks of offsets alone, and payloads are moved once, to the blocks found.
    Copies go before that, so nothing is moved or held in memory for each range a record lies in.

    Each range is cut into buckets of its own width (:func:`join_level`); a record is joined
    once per width its topic's ranges use (at most four), so many short ranges inside one wide
    bucket never meet all of that bucket's records."""
    tp = ["topic", "partition"]
    log = log.where(topic_bounds(ranges))
    spans = stretches(log)
    # What ranges are joined to: records, or the blocks they lie in, each within one bucket of any width.
    first = last = F.col("offset")
    points = log
    if records is not None:
        block = F.shiftright("offset", JOIN_LEVELS[0]).alias("_block")
        first = F.shiftleft("_block", JOIN_LEVELS[0])
        last = first + ((1 << JOIN_LEVELS[0]) - 1)
        points = log.select(*tp, block).distinct()
        ranges = ranges.distinct()
    clamped = (
        ranges.join(spans, tp)
        .withColumn("_f", F.greatest("from_offset", "_lo"))
        .withColumn("_u", F.least("until_offset", "_hi"))
        .where(F.col("_f") < F.col("_u"))
        .withColumn("_k", join_level(F.col("_u") - F.col("_f")))
        .withColumn("_b", F.explode(F.sequence(F.expr("shiftright(_f, _k)"), F.expr("shiftright(_u - 1, _k)"))))
        .select(*tp, "_k", "_b", "_f", "_u", "from_offset", "until_offset", *keep)
    )
    # At most topics x widths rows, so it is broadcast.
    levels = F.broadcast(clamped.select("topic", "_k").distinct())
    found = (
        points.join(levels, "topic")
        .withColumn("_first", first)
        .withColumn("_b", F.expr("shiftright(_first, _k)"))
        .join(clamped, [*tp, "_k", "_b"])
        .where((last >= F.col("_f")) & (F.col("_first") < F.col("_u")))
        .drop("_k", "_b", "_f", "_u", "_first")
    )
    if records is None:
        return found
    # Dealt by block, copies of a record lie in one task, and the join moves no payload again.
    payloads = log.select(*tp, block, "offset", *records).repartition(*tp, "_block").distinct()
    inside = (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset"))
    return payloads.join(found, [*tp, "_block"]).where(inside).drop("_block")
