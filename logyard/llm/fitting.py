"""Fit small models on bounded samples of labelled documents.

The sample is drawn by a hash of doc_id, so reruns draw the same one, and is fitted in one task;
only the model returns to the driver and from there goes to the tasks that score the corpus.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from logyard.llm.words import FOLDED_VALUES, mix, shingles, split_words

#: Bytes of text that a sample holds at most, about.
SAMPLE_BYTES = 256 << 20
_PARTS = 1 << 20


def remainder(doc_id: Column | str, n: int) -> Column:
    """CRC-32 of an id's decimal text, modulo ``n``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % n


def with_sizes(labelled: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the bytes of each document's text to ``labelled`` (doc_id, label)."""
    return labelled.join(documents.select("doc_id", F.octet_length("text").alias("size")), "doc_id")


def draw(labelled: DataFrame, most_per_label: int, most_bytes: int = SAMPLE_BYTES) -> DataFrame:
    """Draw from ``labelled`` (doc_id, label, size) about ``most_per_label`` rows of each label, or all, but
    fewer where texts are so long that the sample would hold more than about ``most_bytes``."""
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).collect()  # one row a label
    share = F.lit(0)
    for row in counts:
        part = min(1, most_per_label / row["n"], most_bytes / len(counts) / max(1, row["size"] or 0))
        share = F.when(F.col("label") == row["label"], F.lit(int(_PARTS * part))).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(_PARTS)) < share)
    return chosen.groupBy("doc_id").agg(F.min("label").alias("label"))


def sampled(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """The documents of ``sample`` (doc_id, label) as (turn, text, label), ``turn`` being a hash that
    depends on the row alone. ``sample`` is bounded by what drew it."""
    chosen = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return chosen.select(F.xxhash64("doc_id", "text").alias("turn"), "text", "label")


def fit(rows: DataFrame, train: Callable[[pa.Table], Any]) -> Any:
    """Call ``train`` in one task on all ``rows``, a bounded sample, ordered by ``turn``."""
    kind = to_arrow_schema(rows.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches) or [pa.RecordBatch.from_pylist([], kind)])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(table.sort_by("turn")))])], ["model"])

    found = rows.repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else train(pa.Table.from_pylist([], kind))


def copy_keys(texts: pa.Array, pairs: int = 12) -> pa.Array:
    """Keys of each text, one of which near copies have in common as good as always: pairs of least shingle
    hashes. Texts without words have none."""
    t = split_words(texts)
    hashes, first = shingles(t.hashes(FOLDED_VALUES), t.first, 5)
    full = np.diff(first) > 0
    keys = np.zeros((int(full.sum()), pairs), np.uint64)
    for k in range(2 * pairs if len(keys) else 0):
        keys[:, k // 2] = mix(keys[:, k // 2] + np.minimum.reduceat(mix(hashes + np.uint64(k)), first[:-1][full]))
    offsets = np.concatenate([[0], np.cumsum(full * pairs)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.ravel().view(np.int64)))


def first_of_copies(keys: pa.ChunkedArray) -> list[bool]:
    """Whether each text is the first of its near copies, given their ``copy_keys``."""
    seen: set = set()
    out = []
    for own in keys.to_pylist():
        own = set(enumerate(own))
        out.append(not own & seen)
        seen |= own
    return out
