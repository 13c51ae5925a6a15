"""Mix sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue. A document's virtual finish time is the words
of its source up to and including it, divided by the source's target. Taking documents in order
of that time serves all sources in proportion to their targets, and the order is cut where the
mix reaches its total budget. A queue may be gone through more than once; each pass repeats it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from logyard.llm.tables import add_from_text, free_name, read_table, stored
from logyard.llm.words import split_words

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
PASSES = 2
SHUFFLE_SEED = 20
#: A queue is summed in so many parts, so that no task holds a large source.
QUEUE_PARTS = 4096
TIME_SLOTS = 4096


def word_counts(batch: pa.RecordBatch) -> pa.Array:
    return pa.array(np.diff(split_words(batch.column("text")).first).astype(np.int64))


def share_out(sizes: list[int], weights: list[float], budget: float, passes: int = PASSES) -> list[float]:
    """Share ``budget`` by weight, no share above ``passes`` times its size; what a full share
    can't take is shared among the others in the same way until none is above."""
    size, weight = np.array(sizes, float), np.array(weights, float)
    most = size * passes
    out = np.zeros(len(size))
    open_ = most > 0
    left = min(float(budget), float(most.sum()))
    while open_.any() and left > 0:
        share = np.where(open_, left * weight / weight[open_].sum(), 0.0)
        full = open_ & (share >= most)
        if not full.any():
            out[open_] = share[open_]
            break
        out[full] = most[full]
        left -= float(most[full].sum())
        open_ &= ~full
    return out.tolist()


def place(docs: DataFrame) -> Column:
    """A document's place in its source's shuffled queue; equal rows share one."""
    return F.xxhash64(F.lit(SHUFFLE_SEED), "doc_id", "source", "text")


def schedule(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """Decide how often the mix takes each document of ``docs`` (doc_id, source, text).

    Sources, in code point order with null last, get ``weights`` in turn. Returns doc_id, place,
    size (words), source_size, target and copies (0 to PASSES). A null text has no words; a null
    source is a source; equal rows share one decision; without any words nothing is taken."""
    rows = add_from_text(docs.select("doc_id", "source", "text", place(docs).alias("place")), "size", LongType(), word_counts)
    rows = stored(rows.drop("text"), "mix-sizes")
    # One row a source reaches the driver, never one a document.
    totals = sorted(rows.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in totals]
    goals = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], budget * sum(sizes))
    kind = StructType([StructField("of", StringType()), StructField("source_size", LongType()), StructField("target", DoubleType())])
    targets = rows.sparkSession.createDataFrame([(r[0], r[1], g) for r, g in zip(totals, goals)], kind)

    part = F.shiftrightunsigned("place", 64 - QUEUE_PARTS.bit_length() + 1)
    queued = rows.withColumn("part", part)
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = queued.groupBy("source", "part").agg(F.sum("size").alias("words"))
    parts = parts.select(F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("earlier"))
    # Equal places are peers of one window row, so they finish together.
    within = F.sum("size").over(Window.partitionBy("source", "part").orderBy("place"))
    timed = (
        queued.withColumn("within", within)
        .join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "place", "size", "source_size", "target", (F.col("earlier") + F.col("within")).alias("words_by_then"))
    )
    timed = stored(timed, "mix-times")
    cut = F.lit(closing_time(timed, sum(goals)))
    copies = sum(((F.col("size") > 0) & (finish(k) < cut)).cast("int") for k in range(PASSES))
    return timed.select("doc_id", "place", "size", "source_size", "target", F.coalesce(copies, F.lit(0)).alias("copies"))


def finish(k: int) -> Column:
    """Virtual finish time in pass ``k`` of the queue; null without a target."""
    return (F.col("words_by_then") + k * F.col("source_size")) / F.when(F.col("target") > 0, F.col("target"))


def closing_time(timed: DataFrame, total: float) -> float:
    """The virtual time before which documents finish whose words together stay within ``total``.
    Sums over equal slots of time find the slot where the total is reached; that slot is cut into
    slots in turn, until its documents can't be told apart by time."""
    tickets = timed.where("size > 0").select("size", F.explode(F.array(*[finish(k) for k in range(PASSES)])).alias("t"))
    start, width, taken = 0.0, 2.0 / TIME_SLOTS, 0
    for _ in range(4):
        slot = F.least(F.floor((F.col("t") - start) / width), F.lit(TIME_SLOTS)).cast("int")
        inside = tickets.where((F.col("t") >= start) & (F.col("t") < start + width * TIME_SLOTS))
        sums = sorted(inside.groupBy(slot.alias("slot")).agg(F.sum("size"), F.count("size")).collect())
        for at, words, n in sums:
            if taken + words > total:
                start += at * width
                break
            taken += words
        else:
            return start + width * TIME_SLOTS
        if n == 1:
            break
        width /= TIME_SLOTS
    return start


def mix_sources(docs: DataFrame, **goals) -> DataFrame:
    """The rows of ``docs`` that the mix takes, columns unchanged, a row for each time it is taken."""
    plan = schedule(docs, **goals).where("copies > 0").select(F.col("place").alias("mix_place"), "copies").distinct()
    key, times = free_name(docs, "queue_place"), free_name(docs, "times_taken")
    plan = plan.select(F.col("mix_place").alias(key), F.sequence(F.lit(1), "copies").alias(times))
    # The plan has a row for each document, so it is no side to broadcast.
    taken = docs.withColumn(key, place(docs)).join(plan.hint("merge"), key)
    return taken.withColumn(times, F.explode(times)).select(*docs.columns)


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    plan = schedule(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))
