"""Group near copies by SuperMinHash signatures.

Every member of a set (here: shingles of a text) deals itself to the signature's places in an order of
its own, its rank 0 going to the first place, rank 1 to the next and so on; a random fraction is added
to each rank, and a place keeps the least value it gets. Since one member's ranks differ between
places, signatures estimate likeness with less variance than independent hashes. Once every place
holds a value below the next rank, later ranks can't change anything and the dealing stops, for most
texts after a few ranks.

Places are taken together in bands. Texts that agree in a band are compared by their whole signatures,
and those that may be alike by their sets. Sets with LEAST_PERCENT in common miss each other in all
bands with a chance of about 5 in 100 million at the limit, and less above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logyard.llm.linking import LEAST_PERCENT, Near, link, link_texts, near_texts, row_key, set_name, text_sets
from logyard.llm.tables import read_table, stored
from logyard.llm.vectors import packed
from logyard.llm.words import in_slices, mix

SHINGLE_WORDS = 4
BANDS, BAND_PLACES = 32, 4
PLACES = BANDS * BAND_PLACES
#: Members dealt at once, which bounds memory: each takes PLACES bytes.
DEALT = 1 << 17
#: Signatures of linked sets agree in so many places; by chance they wouldn't once in 10 ** 9 pairs.
LEAST_EQUAL = 74

#: Makes a member draw anew for each rank.
STEPS = mix(np.arange(PLACES, dtype=np.uint64))
_FRACTION = np.uint64((1 << 40) - 1)


def signatures(members: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The signatures (rank << 40 | fraction) of sets members[first[i]:first[i + 1]], none of them empty."""
    out = np.full((len(first) - 1, PLACES), np.iinfo(np.uint64).max, np.uint64)
    of = np.repeat(np.arange(len(out)), np.diff(first))
    # A member's own order of places: a shuffle carried on by one place for each rank.
    order = np.broadcast_to(np.arange(PLACES, dtype=np.uint8), (len(members), PLACES)).copy()
    for rank in range(PLACES):
        drawn = mix(members + STEPS[rank])
        at = rank + (drawn >> np.uint64(40)) % np.uint64(PLACES - rank)
        rows = np.arange(len(members))
        place = order[rows, at.astype(np.int64)]
        order[rows, at.astype(np.int64)] = order[:, rank]
        np.minimum.at(out.reshape(-1), of * PLACES + place, np.uint64(rank << 40) | drawn & _FRACTION)
        open_sets = out.max(axis=1) >= np.uint64((rank + 1) << 40)
        going_on = open_sets[of]
        if not going_on.any():
            break
        if not going_on.all():
            members, of, order = members[going_on], of[going_on], order[going_on]
    return out


def batches_of_sets(sets: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    held: list[np.ndarray] = []
    size = 0
    for s in sets:
        if held and size + len(s) > DEALT:
            yield held
            held, size = [], 0
        held.append(s)
        size += len(s)
    if held:
        yield held


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row its set's size and name; for the first of equal sets in a task also the low byte of
    each place of its signature, and its bands."""
    seen: set[int] = set()
    for batch in in_slices(batches):
        sizes, names, new = [], [], {}
        for i, s in enumerate(text_sets(batch.column("text"), SHINGLE_WORDS)):
            name = set_name(s)
            sizes.append(len(s))
            names.append(name)
            if name is not None and name not in seen:
                seen.add(name)
                new[i] = s
        prints, bands = [None] * len(sizes), [None] * len(sizes)
        rows = iter(new)
        for group in batches_of_sets(list(new.values())):
            found = signatures(np.concatenate(group), np.cumsum([0, *map(len, group)]))
            keys = np.zeros((len(found), BANDS), np.uint64)
            for place in range(BAND_PLACES):
                keys = mix(keys + found[:, place::BAND_PLACES])
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            for low, key, i in zip(packed(found.astype(np.uint8)).to_pylist(), keys, rows):
                prints[i], bands[i] = low, key
        columns = [pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), *columns], ["doc_id", "row_key", "size", "name", "signature", "bands"])


SETS = "doc_id long, row_key long, size long, name long, signature binary, bands array<long>"


def may_be_near_in(table: pa.Table) -> Near:
    size = table.column("size").to_numpy()
    places = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, PLACES)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        a, b = size[i], size[others]
        fits = 100 * np.minimum(a, b) >= LEAST_PERCENT * np.maximum(a, b)
        fits[fits] = (places[others[fits]] == places[i]).sum(axis=1) >= LEAST_EQUAL
        return fits

    return near


def group_texts(docs: DataFrame) -> DataFrame:
    """Give every row of ``docs`` (doc_id, text) its set's ``size`` and ``root``, which all near copies
    share: (doc_id, size, root).

    Null texts and texts without words have size 0 and no root. Rows equal in id and text are returned
    as often as they occur."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = stored(docs.withColumn("row_key", row_key()).mapInArrow(describe, SETS), "text-sets")
    described = rows.where("signature is not null")
    sets = described.groupBy("name").agg(*[F.min_by(c, "row_key").alias(c) for c in ("row_key", "size", "signature")])
    sets = stored(sets, "distinct-sets")
    in_band = described.select(F.explode("bands").alias("band"), "name")
    # Bands with the same least and greatest set mostly hold the same sets, and are joined to one group.
    shared = in_band.groupBy("band").agg(F.min("name").alias("lo"), F.max("name").alias("hi")).where("lo < hi")
    groups = in_band.join(shared, "band").select(F.xxhash64("lo", "hi").alias("met"), "name").distinct()
    clusters = link(stored(groups.join(sets.drop("row_key"), "name"), "shared-bands"), "met", may_be_near_in)
    linked = link_texts(docs, sets, clusters, near_texts(SHINGLE_WORDS, may_be_near_in))
    roots = linked.withColumnRenamed("node", "name")
    return rows.join(roots, "name", "left").select("doc_id", "size", F.coalesce("root", "name").alias("root"))


def run_minhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's set size, the least doc_id of its group, and whether it is that one."""
    rows = stored(group_texts(read_table(spark, tables_dir, "documents")), "grouped-texts")
    least = stored(rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least")), "group-ids")
    group = F.coalesce("least", "doc_id")
    return rows.join(least, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), group.alias("component_id"), group.eqNullSafe(F.col("doc_id")).alias("kept")
    )
