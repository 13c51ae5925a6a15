"""Link sets that may be alike, without comparing all pairs of a large group.

Rows come in groups of sets that may be alike. A large group is dealt to tasks in parts, and a few
of its sets go to every part: near copies then meet through these, and the work grows with the
group's size alone. What no chain of links has joined to the group's largest class by then is
compared with all the rest of the group, so no link between two classes is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logyard.llm.components import components
from logyard.llm.tables import stored
from logyard.llm.words import FOLDED_VALUES, in_slices, mix, shingles, split_words

LEAST_PERCENT = 80
#: Sets that a task compares, and the most members that these sets have together (one set more may
#: come on top). Larger groups are dealt in parts.
PART_SETS, PART_MEMBERS = 200, 1 << 22
#: Sets of a large group, on average, that go to all of its parts.
SHARED_SETS = 8

#: For thing i, which of some others it is linked to.
Near = Callable[[int, np.ndarray], np.ndarray]


def text_sets(column: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    t = split_words(column)
    hashes, first = shingles(t.hashes(FOLDED_VALUES), t.first, shingle_words)
    return (np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:]))


def set_name(hashes: np.ndarray) -> int | None:
    """A positive number that only equal sets share; None for an empty set."""
    if not len(hashes):
        return None
    return int(mix(np.array([np.bitwise_xor.reduce(mix(hashes)) + np.uint64(len(hashes))]))[0] >> np.uint64(1))


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def reach(known: np.ndarray, near: Near) -> np.ndarray:
    """For each thing the first that links lead from. Things with equal ``known`` values are linked
    already. Each thing is compared only with those that nothing has reached yet."""
    found = np.arange(len(known))
    left = found.copy()
    while len(left):
        root = left[0]
        same = known[left] == known[root]
        queue, left = left[same].tolist(), left[~same]
        while queue and len(left):
            hit = near(queue.pop(), left)
            if hit.any():
                found[left[hit]] = root
                hit = np.isin(known[left], known[left[hit]])
                queue += left[hit].tolist()
                left = left[~hit]
    return found


def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows ordered by ``task``, one table for each task."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        task = batch.column("task").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist(), len(task)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and held[-1].column("task")[0].as_py() != task[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def links_in_tasks(rows: DataFrame, near_in: Callable[[pa.Table], Near]) -> DataFrame:
    """Links (a, b) between the rows (task, known, name, ...) of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_task(batches):
            name = table.column("name").to_numpy()
            found = reach(table.column("known").to_numpy(), near_in(table))
            hit = found != np.arange(len(found))
            yield pa.RecordBatch.from_arrays([pa.array(name[found[hit]]), pa.array(name[hit])], ["a", "b"])

    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(run, "a long, b long")


def part_count(sets: Column, members: Column, part_sets: int | None) -> Column:
    if part_sets:
        return F.ceil(sets / part_sets).cast("int")
    return F.ceil(F.greatest(sets / PART_SETS, members / PART_MEMBERS)).cast("int")


def numbers_below(n: Column) -> Column:
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def link(rows: DataFrame, group: str, near_in: Callable[[pa.Table], Near], part_sets: int | None = None) -> DataFrame:
    """The classes of sets that links join, as (node, root).

    ``rows`` has the column named by ``group``, ``name`` and ``size`` of each set, and whatever
    ``near_in`` needs to tell which sets of a table are linked. A set may be in several groups, once in
    each. Sets without a link aren't returned. ``part_sets`` replaces
    PART_SETS and PART_MEMBERS where rows are small whatever their sets' sizes, and large groups may hold
    few links: parts of sets that stay apart all meet each other, so fewer parts make fewer rows."""
    total = (F.count(F.lit(1)).alias("sets"), F.sum("size").alias("members"))
    groups = stored(rows.groupBy(group).agg(*total).where("sets > 1"), "group-sizes")
    parts = part_count(F.col("sets"), F.col("members"), part_sets)
    own = F.pmod(F.xxhash64("name"), parts).cast("int")
    everywhere = F.pmod(F.xxhash64("name", F.lit(1)), F.col("sets")) < SHARED_SETS
    dealt = rows.join(groups.select(group, "sets", parts.alias("parts"), "members"), group)
    dealt = dealt.withColumn("part", F.explode(F.when(everywhere, numbers_below(F.col("parts"))).otherwise(F.array(own))))
    dealt = dealt.withColumns({"task": F.xxhash64(group, "part"), "known": F.col("name")})
    found = components(links_in_tasks(dealt.drop(group, "sets", "members", "parts", "part"), near_in))

    large = groups.where(parts > 1).select(group)
    if large.isEmpty():
        return found
    roots = found.withColumnRenamed("node", "name")
    classed = rows.join(large, group).join(roots, "name", "left").withColumn("known", F.coalesce("root", "name")).drop("root")
    classes = classed.groupBy(group, "known").agg(*total)
    main = F.max_by(F.struct("known", "sets", "members"), "sets")
    split = classes.groupBy(group).agg(main.alias("main"), F.sum("sets").alias("sets"), F.sum("members").alias("members"))
    split = stored(split.where("sets > main.sets"), "split-groups")
    if split.isEmpty():
        return found
    in_main = F.col("known") == F.col("main.known")
    main_parts = part_count(F.col("main.sets"), F.col("main.members"), part_sets)
    other_parts = part_count(F.col("sets") - F.col("main.sets"), F.col("members") - F.col("main.members"), part_sets)
    own = F.pmod(F.xxhash64("name"), F.when(in_main, main_parts).otherwise(other_parts)).cast("int")

    def task(kind: str, a: Column, b: Column) -> Column:
        return F.xxhash64(group, F.lit(kind), a, b)

    with_others = F.transform(numbers_below(other_parts), lambda i: task("both", F.col("own"), i))
    tasks = F.when(in_main, with_others).otherwise(
        F.concat(
            F.transform(numbers_below(main_parts), lambda i: task("both", i, F.col("own"))),
            F.transform(numbers_below(other_parts), lambda i: task("others", F.least(i, F.col("own")), F.greatest(i, F.col("own")))),
        )
    )
    again = classed.join(split, group).withColumn("own", own).withColumn("task", F.explode(tasks))
    more = links_in_tasks(again.drop(group, "main", "sets", "members", "own"), near_in)
    return components(found.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))


def near_texts(shingle_words: int, may_be_near_in: Callable[[pa.Table], Near]) -> Callable[[pa.Table], Near]:
    """Compare whole shingle sets of column ``text`` where ``may_be_near_in`` leaves it open: linked sets
    share LEAST_PERCENT of the members that either has."""

    def near_in(table: pa.Table) -> Near:
        maybe = may_be_near_in(table)
        sets = [s for part in table.to_batches() for piece in in_slices([part]) for s in text_sets(piece.column("text"), shingle_words)]

        def near(i: int, others: np.ndarray) -> np.ndarray:
            hit = maybe(i, others)
            own = sets[i]
            for k in np.flatnonzero(hit):
                other = sets[others[k]]
                at = np.searchsorted(own, other)
                common = int((own[np.minimum(at, len(own) - 1)] == other).sum())
                hit[k] = 100 * common >= LEAST_PERCENT * (len(own) + len(other) - common)
            return hit

        return near

    return near_in


def link_texts(docs: DataFrame, sets: DataFrame, clusters: DataFrame, near_in: Callable[[pa.Table], Near]) -> DataFrame:
    """Compare the texts of each cluster (node, root) of sets. ``sets`` has the ``row_key`` of one of the
    documents with that set, its ``name``, ``size`` and what ``near_in`` needs."""
    members = clusters.select(F.col("node").alias("name"), F.col("root").alias("cluster")).join(sets, "name")
    # On large inputs Spark's runtime filter drops most texts before this join's shuffle.
    texts = docs.select(row_key().alias("row_key"), "text").join(members, "row_key").dropDuplicates(["name"]).drop("row_key")
    return link(stored(texts, "cluster-texts"), "cluster", near_in)
