"""Fixed-size fingerprints of documents whose likeness estimates that of their texts.

A text's set of five-word shingles is hashed once. The top bits of a hash name one of BINS bins
and each bin keeps its least hash (one-permutation MinHash). An empty bin takes over the value of
the first filled one in a random order of bins that is the same for every text, which keeps the
chance of agreement equal to the Jaccard likeness however small the set. Only BITS low-order bits
of each bin's hash are stored; the estimate takes off the agreements that so few bits make by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logyard.llm.tables import add_from_text, read_table
from logyard.llm.words import FOLDED_VALUES, in_slices, mix, shingles, split_words

SHINGLE_WORDS = 5
BINS = 512
BITS = 4
_SHIFT = np.uint64(64 - BINS.bit_length() + 1)


def fill_empty(values: np.ndarray, filled: np.ndarray) -> None:
    """Fill the empty bins of each row (one with a filled bin at least) from others of the row."""
    rows, bins = np.nonzero(~filled)
    trial = 0
    while len(rows):
        trial += 1
        source = (mix(bins.astype(np.uint64) + np.uint64(trial * BINS)) % np.uint64(BINS)).astype(np.int64)
        hit = filled[rows, source]
        values[rows[hit], bins[hit]] = values[rows[hit], source[hit]]
        rows, bins = rows[~hit], bins[~hit]


def bin_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The BITS-bit value of each text's bins, and which texts have words at all."""
    t = split_words(texts)
    hashes, first = shingles(t.hashes(FOLDED_VALUES), t.first, SHINGLE_WORDS)
    n = len(t)
    least = np.full(n * BINS, np.iinfo(np.uint64).max, np.uint64)
    at = np.repeat(np.arange(n) * BINS, np.diff(first)) + (hashes >> _SHIFT).astype(np.int64)
    np.minimum.at(least, at, hashes)
    filled = np.zeros(n * BINS, bool)
    filled[at] = True
    worded = np.diff(first) > 0
    some = least.reshape(n, BINS)[worded]
    fill_empty(some, filled.reshape(n, BINS)[worded])
    # Bins that share a hash still draw their stored bits apart, so chance agreements stay rare.
    values = np.zeros((n, BINS), np.uint8)
    values[worded] = mix(some + np.arange(BINS, dtype=np.uint64)) & np.uint64((1 << BITS) - 1)
    return values, worded


def packed(values: np.ndarray, worded: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text; empty for a text without words."""
    both = (values[:, ::2] << 4 | values[:, 1::2]).astype(np.uint8)
    return [row.tobytes().hex() if w else "" for row, w in zip(both, worded)]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated Jaccard likeness of the shingle sets; texts without words are alike only to each other."""
    chance = 0.5**BITS
    estimate = np.clip(((a[0] == b[0]).mean(axis=1) - chance) / (1 - chance), 0, 1)
    return np.where(a[1] & b[1], estimate, (~a[1] & ~b[1]).astype(float))


def map_with_next(docs: DataFrame, compute: Callable[[list, list[str]], pa.RecordBatch], schema: str) -> DataFrame:
    """Run ``compute(ids, texts)`` over documents in ascending order of doc_id, where ``texts`` has
    one more than ``ids``: the text that follows. The first document follows the last.

    Documents are dealt out by ranges of ids that each begin at an existing id, and the documents
    at a range's beginning are also sent to the range before. Null ids come first; documents with
    the same id are ordered by text; a null text counts as empty."""
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    least = -(1 << 63)
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.withColumn("key", F.coalesce("doc_id", F.lit(least)))
    shares = [i / n for i in range(n)]
    found = keyed.agg(F.min("key"), F.percentile_approx("key", shares, 100 * n)).first()
    starts = sorted({found[0], *found[1]}) if found[1] else [0]
    bounds = np.array(starts)

    @F.pandas_udf("int")
    def range_of(key):
        import pandas as pd

        return pd.Series(np.searchsorted(bounds, key.to_numpy(), "right") - 1).astype("int32")

    own = F.struct(F.col("range").alias("to"), F.lit(False).alias("follows"))
    before = F.struct(F.pmod(F.col("range") - 1, F.lit(len(starts))).alias("to"), F.lit(True).alias("follows"))
    places = F.when(F.col("key").isin(starts), F.array(own, before)).otherwise(F.array(own))
    dealt = keyed.withColumn("range", range_of("key")).withColumn("at", F.explode(places))
    ordered = (
        dealt.select("doc_id", "text", "key", "at.to", "at.follows")
        .repartitionById(len(starts), "to")
        .sortWithinPartitions("follows", "key", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = [], []
        for batch in in_slices(batches):
            follows = batch.column("follows").to_pylist()
            own = follows.index(True) if True in follows else len(follows)
            texts += batch.column("text").slice(0, own + 1).to_pylist()
            ids += batch.column("doc_id").slice(0, own).to_pylist()
            ready = len(texts) - 1
            if ready > 0:
                yield compute(ids[:ready], texts)
                ids, texts = ids[ready:], texts[ready:]
            if own < len(follows):
                return

    return ordered.mapInArrow(run, schema)


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_edited(ids: list, texts: list[str]) -> pa.RecordBatch:
    """Fingerprint each text, and the same with its second half replaced by the next one's beginning."""
    edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:])]
    values, worded = bin_values(pa.array(texts, pa.large_string()))
    own, following = (values[:-1], worded[:-1]), (values[1:], worded[1:])
    other = bin_values(pa.array(edited, pa.large_string()))
    columns = (
        pa.array(ids, pa.int64()),
        pa.array(map(len, texts[:-1]), pa.int64()),
        [hashlib.sha256(e.encode()).hexdigest() for e in edited],
        packed(*own),
        packed(*other),
        likeness(own, other),
        likeness(own, following),
    )
    names = [c.split()[0] for c in RESULT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def add_fingerprints(docs: DataFrame, name: str = "fingerprint") -> DataFrame:
    """Append each text's fingerprint; null and empty texts get an empty one."""
    return add_from_text(docs, name, StringType(), lambda batch: pa.array(packed(*bin_values(batch.column("text"))), pa.string()))


def run_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text and of its edited form, and how alike they and the next one are."""
    return map_with_next(read_table(spark, tables_dir, "documents"), compare_edited, RESULT)
