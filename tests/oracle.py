"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "log_records",
    "topic_partitions",
    "cursor_commits",
    "extract_requests",
    "outbox_messages",
    "consumer_groups",
]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    # Through Arrow, which keeps dates and decimal numbers as they are.
    return con.sql(sql).to_arrow_table().to_pandas()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v).to_pydatetime()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    data = [tuple(_norm(x) for x in r) for r in sdf.collect()]
    columns = sdf.columns
    return columns, sorted(data, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(sdf, tables_dir: str, sql: str) -> None:
    columns, got = spark_rows(sdf)
    expected_df = duck(tables_dir, sql)
    assert list(expected_df.columns) == columns, (list(expected_df.columns), columns)
    expected = rows(expected_df, columns)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)


def decode_bytes(v):
    if _norm(v) is None:
        return None
    return bytes(v).decode("utf-8", "replace")


def assert_same_decoded(sdf, tables_dir: str, sql: str, decoded: list[str]) -> None:
    """Like assert_same, for a query returning bytes that the Spark job returns as text."""
    columns, got = spark_rows(sdf)
    expected_df = duck(tables_dir, sql)
    for c in decoded:
        expected_df[c] = [decode_bytes(v) for v in expected_df[c]]
    assert list(expected_df.columns) == columns, (list(expected_df.columns), columns)
    expected = rows(expected_df, columns)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
