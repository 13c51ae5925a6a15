"""Token ids of a corpus as flat binary files that training jobs map into memory.

A data set is a folder of shards in ascending order of doc_id. A shard has three flat files of
little-endian integers: ``.tokens`` (unsigned, 16 bits if the vocabulary allows, else 32),
``.starts`` (64-bit, where each document begins in the shard, and its end) and ``.docs`` (64-bit
document ids). The table of shards names them and gives each shard's base: the tokens of all
shards before it, a prefix sum. A document's global start is its shard's base plus its local start.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logyard.llm.tables import read_table, stored
from logyard.llm.tokens import END_ID, share_tokenizer
from logyard.session import new_work_dir

SHARDS = "shard string, least_id long, null_ids long, n_docs long, n_tokens long, width int"
DOCS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into shards under ``folder``, which all executors reach, and
    return the table of shards.

    Each text is followed by ``end_id``; a null or empty text gives that id alone. Null ids come
    first; rows with the same id stay side by side. A shard's files carry a name of their task's
    own, and only the table says which shards count, so a repeated task leaves unused files but
    never a wrong data set. Without rows there are no shards."""
    ids_of = share_tokenizer(docs.sparkSession, tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, target, base = ids_of(), None, uuid.uuid4().hex
        lengths, names, least, nulls = [], [], None, 0
        for batch in batches:
            if target is None:
                store, path = fs.FileSystem.from_uri(folder)
                store.create_dir(path)
                target = store.open_output_stream(f"{path}/{base}.tokens")
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                tokens = np.frombuffer(ids.of_text(text, end_id), "<u4")
                target.write(tokens.astype(f"<u{ids.width}").tobytes())
                lengths.append(len(tokens))
                names.append(doc_id or 0)
                nulls += doc_id is None
                least = doc_id if least is None else least
        if target is None:
            return
        target.close()
        for suffix, values in (("starts", np.concatenate([[0], np.cumsum(lengths)])), ("docs", names)):
            with store.open_output_stream(f"{path}/{base}.{suffix}") as f:
                f.write(np.asarray(values, "<i8").tobytes())
        row = {"shard": base, "least_id": least, "null_ids": nulls, "n_docs": len(names), "n_tokens": sum(lengths), "width": ids.width}
        yield pa.RecordBatch.from_pylist([row], SHARD_FIELDS)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = stored(ordered.mapInArrow(write, SHARDS), "token-shards")
    # Null ids sort first and all lie in one shard; there is one row a shard.
    order = Window.orderBy((F.col("null_ids") == 0), "least_id").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))


SHARD_FIELDS = pa.schema(
    [("shard", pa.string()), ("least_id", pa.int64()), ("null_ids", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32())]
)


def map_file(folder: str, name: str, kind: str) -> np.ndarray:
    """A flat file as an array: mapped into memory if it is on a mounted disk, else read."""
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        with pa.memory_map(f"{path}/{name}") as f:
            return np.frombuffer(f.read_buffer(), kind)
    with store.open_input_file(f"{path}/{name}") as f:
        return np.frombuffer(f.read_buffer(), kind)


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Read the shards back: each document's global start, number of tokens, and the CRC-32 of its
    ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            tokens = map_file(folder, f"{row['shard']}.tokens", f"<u{row['width']}")
            starts, docs = (map_file(folder, f"{row['shard']}.{x}", "<i8") for x in ("starts", "docs"))
            for a in range(0, len(docs), 10_000):
                at = starts[a : a + 10_001]
                crc = [zlib.crc32(tokens[s:e].astype("<u4").tobytes()) for s, e in zip(at[:-1], at[1:])]
                names = pa.array(docs[a : a + 10_000], mask=np.arange(a, a + len(crc)) < row["null_ids"])
                columns = [names, pa.array(at[:-1] + row["base"]), pa.array(np.diff(at)), pa.array(crc, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    n = max(1, shards.count())
    return shards.repartition(n, "shard").mapInArrow(read, DOCS)


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids to token files and read them back."""
    folder = new_work_dir(spark, "token-files")
    return read_token_files(write_token_files(read_table(spark, tables_dir, "documents"), folder), folder)
