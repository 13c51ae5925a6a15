"""Extraction runs and cursor commits: multi-run behaviour, failures, and brute-force checks."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from logyard.operators.cursors import commit_offsets, current_cursors
from logyard.operators.offsets import committed_offsets, end_offsets
from logyard.sources.tables import read_parquet
from tests.edge import  make_store


def cursors_of(store, source, topic):
    rows = current_cursors(store.cursor_history()).where(
        (F.col("source_type") == source) & (F.col("topic") == topic)
    ).collect()
    return {r.partition: r.next_offset for r in rows}


def ids(df):
    return sorted((r.topic, r.partition, r.offset) for r in df.select("topic", "partition", "offset").collect())


def test_a_rewind_wins(spark):
    store = make_store(spark, cursors=[("main", "edge", 0, 40, 1), ("main", "edge", 1, 25, 1), ("main", "edge", 0, 30, 2)])
    got = {r.partition: r.next_offset for r in committed_offsets(store.cursor_history(), store.catalogue()).where(F.col("topic") == "edge").collect()}
    assert got == {0: 30, 1: 25, 2: 0}
    lower = spark.createDataFrame([("main", "edge", 1, 3)], "source_type string, topic string, partition int, next_offset long")
    commit_offsets(store, lower)
    assert cursors_of(store, "main", "edge") == {0: 30, 1: 3}


def test_end_offsets_are_not_record_counts(spark):
    store = make_store(spark)
    ends = {(r.topic, r.partition): r.next_offset for r in end_offsets(store.catalogue(), store.records()).collect()}
    assert ends == {("edge", 0): 6, ("edge", 1): 3000000001, ("edge", 2): 0, ("Edge", 0): 1, ("007", 0): 1}


def _duck(tables):
    con = duckdb.connect()
    for t in ("log_records", "topic_partitions", "cursor_commits", "extract_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t)}.parquet')")
    return con


def brute_force_replay(tables, validation):
    """Replay the ok requests one by one with a Python dict as the cursor state."""
    con = _duck(tables)
    state = {
        (s, t, p): n
        for s, t, p, n in con.execute(
            'SELECT source_type, topic, "partition", arg_max(next_offset, commit_seq) FROM cursor_commits GROUP BY ALL'
        ).fetchall()
    }
    parts = {}
    for t, p, e in con.execute(
        'SELECT c.topic, c."partition", coalesce(max(l."offset") + 1, 0) FROM (SELECT DISTINCT topic, "partition" FROM topic_partitions) c '
        'LEFT JOIN log_records l ON l.topic = c.topic AND l."partition" = c."partition" GROUP BY ALL'
    ).fetchall():
        parts.setdefault(t, {})[p] = e
    offsets = {}
    for t, p, o in con.execute('SELECT DISTINCT topic, "partition", "offset" FROM log_records').fetchall():
        offsets.setdefault((t, p), []).append(o)
    reqs = con.execute("SELECT request_id, source_type, from_offsets, to_offsets, no_save FROM extract_requests ORDER BY request_id").fetchall()
    out = []
    for rid, source, fl, tl, no_save in reqs:
        topic, status = validation[rid]
        if status != "ok":
            continue

        def items(text):
            if text is None or text == "-1":
                return None
            return [int(v) for v in text.rstrip(",").split(",")]

        fv, tv = items(fl), items(tl)
        for p, end in sorted(parts[topic].items()):
            lo = fv[p] if fv else state.get((source, topic, p), 0)
            hi = tv[p] if tv else end
            n = sum(1 for o in offsets.get((topic, p), []) if lo <= o < hi) if lo < hi else 0
            out.append((rid, topic, p, lo, hi, n))
        if not no_save:
            for p, end in parts[topic].items():
                state[(source, topic, p)] = tv[p] if tv else end
    return sorted(out)
