"""Group documents whose texts are nearly the same, without missing a pair.

Two documents are linked when their sets of five-word shingles have a Jaccard likeness of 0.8 or
more; groups are what links reach. Sets of sizes a and b that are linked differ in (a + b) / 9
shingles at most, which parity sketches make use of:

1. The space of shingle hashes is cut into blocks, more of them for larger sets, and a block's
   sketch is the XOR of the hashes in it. A shingle in one set alone changes the sketch of one
   block, so the number of blocks whose sketches differ is never above the number of shingles
   that do. Linked sets therefore keep some blocks' sketches in common, and only as many are
   compared as are needed to be sure of one: the fullest blocks, which unrelated texts hardly share.
2. Sets with a block sketch in common are compared by sketches of SKETCH_BITS bits, in which each
   shingle flips one. The bits that differ are never more than the shingles that do.
3. Within what remains connected, the sets themselves are compared.

Steps 2 and 3 look for what each set reaches among those not reached yet, so a large group of near
copies costs little more than its size, and no list of its pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logyard.llm.linking import Near, link, link_texts, near_texts, row_key, set_name, text_sets
from logyard.llm.tables import free_name, read_table, stored
from logyard.llm.words import in_slices, mix

SHINGLE_WORDS = 5
SKETCH_BITS = 512
LEAST_BLOCKS = 64
#: Sets that a task compares by their sketches.
SKETCHES_IN_TASK = 8192
_EVERY = 1 << 31


def most_changed(size: int) -> int:
    """Most shingles in which a set of this size differs from a linked one, which has a quarter more at most."""
    return size // 4


def block_sketches(hashes: np.ndarray, blocks: int, level: int) -> tuple[np.ndarray, bool]:
    """Sketches of the fullest blocks, as many as can change and one more, and whether there are that many."""
    block = (hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
    starts = np.concatenate([[0], np.flatnonzero(block[1:] != block[:-1]) + 1])
    parity = np.bitwise_xor.reduceat(hashes, starts)
    counts = np.diff(np.append(starts, len(hashes)))
    # The order of sketches must be the same for all sets: fullest first, then by value.
    order = (255 - np.minimum(counts, 255)).astype(np.uint64) << np.uint64(56)
    keys = order | mix(parity ^ mix(block[starts] + np.uint64(level << 40))) >> np.uint64(8)
    changed = most_changed(len(hashes))
    return (np.partition(keys, changed)[: changed + 1], True) if len(keys) > changed else (keys, False)


def sketches(hashes: np.ndarray) -> np.ndarray:
    """The block sketches by which a set is found. The number of blocks depends on the size band of
    the larger of two sets, so a set near the end of its band also gets the next band's. A set too
    small to fill enough blocks is also cut into single shingles."""
    size = len(hashes)
    out = []
    for level in {size.bit_length(), (size * 5 // 4).bit_length()}:
        keys, enough = block_sketches(hashes, max(LEAST_BLOCKS, int(0.3 * (1 << level))), level)
        out.append(keys)
        if not enough:
            out.append(block_sketches(hashes, _EVERY, 0)[0])
    return np.concatenate(out)


def flipped_bits(hashes: np.ndarray) -> bytes:
    odd = np.bincount((hashes & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row its set's size, name (a hash of it) and sketches. Only the first of equal sets in
    a task gets block sketches: copies needn't be found again."""
    seen: set[int] = set()
    for batch in in_slices(batches):
        sizes, names, bits, blocks = [], [], [], []
        for s in text_sets(batch.column("text"), SHINGLE_WORDS):
            name = set_name(s)
            new = name is not None and name not in seen
            seen.add(name)
            sizes.append(len(s))
            names.append(name)
            bits.append(flipped_bits(s) if len(s) else None)
            blocks.append(sketches(s).astype(np.int64) if new else None)
        columns = [pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(bits, pa.binary()), pa.array(blocks, pa.list_(pa.int64()))]
        kept = [batch.column("doc_id"), batch.column("row_key")]
        yield pa.RecordBatch.from_arrays([*kept, *columns], ["doc_id", "row_key", "size", "name", "bits", "blocks"])


SETS = "doc_id long, row_key long, size long, name long, bits binary, blocks array<long>"


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows ordered by block sketch, the sets that share one: (meeting, name). Meetings of the
    same sets get the same number, so that most of them can be dropped later."""
    held_block, held_name = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def emit(block, name):
        starts = np.concatenate([[0], np.flatnonzero(block[1:] != block[:-1]) + 1])
        order = np.lexsort((name, np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(block))))))
        block, name = block[order], name[order]
        new = np.concatenate([[True], (block[1:] != block[:-1]) | (name[1:] != name[:-1])])
        block, name = block[new], name[new]
        starts = np.concatenate([[0], np.flatnonzero(block[1:] != block[:-1]) + 1])
        counts = np.diff(np.append(starts, len(block)))
        number = np.repeat(np.add.reduceat(mix(name.view(np.uint64)), starts).view(np.int64), counts)
        shared = np.repeat(counts, counts) > 1
        return pa.RecordBatch.from_arrays([pa.array(number[shared]), pa.array(name[shared])], ["meeting", "name"])

    for batch in batches:
        block = np.concatenate([held_block, batch.column("block").to_numpy()])
        name = np.concatenate([held_name, batch.column("name").to_numpy()])
        if not len(block):
            continue
        last = int(np.searchsorted(block, block[-1]))
        if last:
            yield emit(block[:last], name[:last])
        held_block, held_name = block[last:], np.unique(name[last:])
        held_block = held_block[: len(held_name)]
    if len(held_block):
        yield emit(held_block, held_name)


def may_be_near_in(table: pa.Table) -> Near:
    size = table.column("size").to_numpy()
    bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        differ = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
        a, b = size[i], size[others]
        # Linked sets share 4/9 of a + b at least, and no more than the smaller one holds.
        return (9 * differ <= a + b) & (9 * np.minimum(a, b) >= 4 * (a + b))

    return near


def group_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Describe every row of ``docs`` (doc_id, text) and find the linked sets.

    Returns the rows as (doc_id, row_key, size, name) and the components of linked sets as (node,
    root), both by set name. Null and empty texts have size 0 and no name."""
    rows = docs.select(F.col("doc_id").cast("long"), "text").withColumn("row_key", row_key())
    rows = stored(rows.mapInArrow(describe, SETS), "text-sets")
    sets = rows.where("name is not null").groupBy("name")
    sets = stored(sets.agg(F.min("row_key").alias("row_key"), F.first("size").alias("size"), F.first("bits").alias("bits")), "distinct-sets")
    blocks = rows.where("blocks is not null").select(F.explode("blocks").alias("block"), "name")
    met = blocks.repartition("block").sortWithinPartitions("block").mapInArrow(meetings, "meeting long, name long")
    met = stored(met.distinct(), "meetings")
    clusters = link(met.join(sets.drop("row_key"), "name"), "meeting", may_be_near_in, SKETCHES_IN_TASK)
    linked = link_texts(docs, sets, clusters, near_texts(SHINGLE_WORDS, may_be_near_in))
    return rows.select("doc_id", "row_key", "size", "name"), linked


def with_groups(rows: DataFrame, linked: DataFrame) -> DataFrame:
    """Add ``root`` to rows: the name of the group's root set; null for a text without words."""
    roots = linked.select(F.col("node").alias("name"), "root")
    return rows.join(roots, "name", "left").withColumn("root", F.coalesce("root", "name"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's set size and the least doc_id of its group."""
    rows = with_groups(*group_texts(read_table(spark, tables_dir, "documents")))
    rows = stored(rows.select("doc_id", "size", "root"), "grouped-texts")
    least = stored(rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least")), "group-ids")
    return rows.join(least, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Keep the row with the least doc_id of each group (null ids last) and every text without words;
    of rows equal in id and text one stays. Columns are unchanged."""
    rows = with_groups(*group_texts(docs)).select("row_key", "root", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key").alias("rank"))
    first = rows.where("root is not null").groupBy("root").agg(F.min("rank").alias("rank")).select("rank.row_key")
    kept = stored(first.union(rows.where("root is null").select("row_key")).distinct(), "kept-rows")
    key, turn = free_name(docs, "row_key"), free_name(docs, "turn")
    # There is a kept row for nearly every document, so this is no side to broadcast.
    chosen = docs.withColumn(key, row_key()).join(kept.withColumnRenamed("row_key", key).hint("merge"), key, "left_semi")
    return chosen.withColumn(turn, F.row_number().over(Window.partitionBy(key).orderBy(key))).where(F.col(turn) == 1).select(*docs.columns)
