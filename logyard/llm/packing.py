"""Pack tokenized documents into sequences of a fixed length with hardly any room left over.

Only lengths matter, so the packing is planned on their histogram: at most one count for each
length up to the sequence's. Starting from the longest, each length is completed by one, two or
three others that fill its sequence exactly, found in an index of the sums of available lengths;
a combination is used as often as its lengths are available. What finds no exact complement goes
where the least room remains. The plan is then dealt out to the documents by their rank among
those of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logyard.llm.tables import read_table, stored
from logyard.llm.tokens import END_ID, share_tokenizer

SEQUENCE_TOKENS = 4096
#: Ranks are counted in so many parts of each length, so that no task holds all of a common one.
RANK_PARTS = 64
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())])


class LengthSums:
    """Which lengths are available and which sums two of them have, as bits of whole numbers."""

    def __init__(self, counts: dict[int, int]):
        self.left = {n: c for n, c in counts.items() if c > 0}
        self.changed = True

    def refresh(self) -> None:
        if self.changed:
            self.singles = sum(1 << n for n in self.left)
            self.pairs = 0
            for n in self.left:
                self.pairs |= self.singles << n
            self.longest_first = sorted(self.left, reverse=True)
            self.changed = False

    def times(self, lengths: tuple[int, ...]) -> int:
        """How often the combination can be taken."""
        return min((self.left.get(n, 0) // k for n, k in Counter(lengths).items()), default=0)

    def take(self, lengths: tuple[int, ...], times: int) -> None:
        for n, k in Counter(lengths).items():
            self.left[n] -= k * times
            if not self.left[n]:
                del self.left[n]
                self.changed = True

    def complement(self, first: int, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that sum to ``gap`` beside one of ``first``."""
        self.refresh()
        if gap == 0:
            return ()
        if self.singles >> gap & 1 and self.times((first, gap)):
            return (gap,)
        if self.pairs >> gap & 1:
            for a in self.longest_first:
                if a < gap and self.singles >> (gap - a) & 1 and self.times((first, a, gap - a)):
                    return (a, gap - a)
        for a in self.longest_first:
            if a < gap and self.pairs >> (gap - a) & 1:
                for b in self.longest_first:
                    if b < gap - a and self.singles >> (gap - a - b) & 1 and self.times((first, a, b, gap - a - b)):
                        return (a, b, gap - a - b)
        return None


Plan = list[tuple[tuple[int, ...], int]]


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> Plan:
    """Combine ``counts`` pieces of each length into sequences: (lengths, number of sequences).

    With few pieces, exact combinations can use up the short ones that the long ones need. Those of
    the most pieces are then undone, a part at a time, until best fit alone would need no fewer sequences."""
    exact, rest = fill_exactly(counts, capacity)
    plan = exact + best_fit(rest, capacity)
    enough = sequences(best_fit(Counter(counts), capacity))
    kept = sorted(exact, key=lambda group: len(group[0]))
    while sequences(plan) > enough:
        cut = len(kept) - max(1, len(kept) // 16)
        for lengths, times in kept[cut:]:
            for length in lengths:
                rest[length] += times
        kept = kept[:cut]
        plan = kept + best_fit(rest, capacity)
    return plan


def sequences(plan: Plan) -> int:
    return sum(times for _, times in plan)


def fill_exactly(counts: dict[int, int], capacity: int) -> tuple[Plan, Counter]:
    """Combinations that fill their sequences, and the pieces of each length that are left."""
    sums, plan, rest = LengthSums(counts), [], Counter()
    for first in range(capacity, 0, -1):
        while first in sums.left:
            others = sums.complement(first, capacity - first)
            if others is None:
                rest[first] = sums.left[first]
                sums.take((first,), rest[first])
                break
            lengths = (first, *others)
            times = sums.times(lengths)
            sums.take(lengths, times)
            plan.append((lengths, times))
    return plan, rest


def best_fit(rest: Counter, capacity: int) -> Plan:
    """Put each piece, longest first, where the least room remains, on groups of equal sequences."""
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length, left in sorted(rest.items(), reverse=True):
        while left:
            room = min((r for r in open_ if r >= length), default=None)
            if room is None:
                each = min(left, capacity // length)
                lengths, times = (length,) * each, left // each
            else:
                lengths, times = open_[room].pop()
                if not open_[room]:
                    del open_[room]
                each = min(left, room // length)
                used = min(times, left // each)
                if used < times:
                    open_.setdefault(room, []).append((lengths, times - used))
                lengths, times = lengths + (length,) * each, used
            left -= each * times
            open_.setdefault(capacity - sum(lengths), []).append((lengths, times))
    return [group for groups in open_.values() for group in groups]


def cut_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenize ``docs`` and cut only texts of more than ``capacity`` ids, into pieces of that size."""
    ids_of = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = ids_of()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                data = ids.of_text(text, end_id)
                for k, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at : at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every piece of ``docs`` (doc_id, text) in a sequence of at most ``capacity`` tokens.

    Returns the pieces with sequence_id and offset. A null or empty text is a piece of one id;
    null and repeated doc_ids are packed like any others; without rows there is nothing."""
    pieces = stored(cut_pieces(docs, tokenizer, capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    rows, sequence = [], 0
    ranks: Counter = Counter()
    for lengths, times in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    # A few rows for each possible length: ranks from ``rank`` on go to sequences from ``sequence`` on.
    slots = np.array(sorted(rows), np.int64).reshape(-1, 4)
    slots = docs.sparkSession.sparkContext.broadcast(((slots[:, 0] << 48) + slots[:, 1], slots))

    @F.pandas_udf(PLACED)
    def place(length, rank):
        import pandas as pd

        keys, table = slots.value
        row = table[np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + rank.to_numpy() - row[:, 1], "offset": row[:, 3]})

    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_PARTS)))
    parts = parted.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = parted.withColumn("within", within).join(parts, ["length", "part"])
    placed = ranked.withColumn("at", place("length", F.col("earlier") + F.col("within")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document."""
    return pack(read_table(spark, tables_dir, "documents"))
