"""Streams whose records arrive late and in any order, with restarts in between: what stands in the end is
what the complete log gives, and each batch writes only what it changes."""

import dataclasses
import datetime as dt
import random

import pytest

from logyard import schemas
from logyard.streaming import activity, matching
from logyard.streaming.jobs import drain
from logyard.streaming.kept import KeptTable
from tests.edge import T0, make_store

MINUTE = dt.timedelta(minutes=1)


def made_up_log(topics, hours=60, n=160):
    """(topic, partition, offset, key, time) with one busy key, ties, null keys and records a whole gap apart."""
    draw = random.Random(5)
    rows = []
    for topic in topics:
        offsets = [0, 0]
        for _ in range(n):
            part = draw.randrange(2)
            key = draw.choice([b"busy"] * 3 + [b"a", b"A", b"a ", b"\xff", None])
            rows.append((topic, part, offsets[part], key, T0 + draw.randrange(hours * 6) * 10 * MINUTE))
            offsets[part] += draw.choice([1, 1, 3])
    return rows


def stored(rows):
    return [(o, k, None, t, p, time, 0, None) for t, p, o, k, time in rows]


def in_parts(spark, rows, run, parts=4):
    """Append shuffled parts of the log, some records twice, and run the job after each."""
    store = dataclasses.replace(make_store(spark), log_segments=())
    mixed = rows + rows[::7]
    random.Random(8).shuffle(mixed)
    for i in range(parts):
        store.append_records(spark.createDataFrame(stored(mixed[i::parts]), schemas.RECORDS))
        result = run(store)
    return [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in result.collect()]


def by_key(rows):
    times = {}
    for _, _, _, key, time in rows:
        if key is not None:
            times.setdefault(key, []).append(time)
    return {k: sorted(v) for k, v in times.items()}


def test_sessions_equal_those_of_the_complete_log(spark):
    rows = made_up_log(["views"])
    want = []
    for key, times in by_key(rows).items():
        cuts = [0, *[i for i in range(1, len(times)) if times[i] - times[i - 1] > 30 * MINUTE], len(times)]
        want += [(key, times[a], times[b - 1], b - a) for a, b in zip(cuts, cuts[1:])]
    assert sorted(in_parts(spark, rows, lambda s: activity.stream_sessions(s, "views"))) == sorted(want)


def test_silences_equal_those_of_the_complete_log(spark):
    rows = made_up_log(["devices"], hours=300)
    end = max(r[4] for r in rows)
    want = []
    for key, times in by_key(rows).items():
        want += [(key, a, b) for a, b in zip(times, [*times[1:], None]) if (b or end) - a > 360 * MINUTE]
    assert sorted(in_parts(spark, rows, lambda s: activity.silent_keys(s, "devices")), key=str) == sorted(want, key=str)


def test_pairs_equal_those_of_the_complete_log(spark):
    rows = made_up_log(["orders", "payments"])
    end = max(r[4] for r in rows)
    want = []
    for _, p, o, key, time in (r for r in rows if r[0] == "orders"):
        paid = [r for r in rows if r[0] == "payments" and r[3] == key and key and time <= r[4] <= time + 60 * MINUTE]
        want += [(p, o, key, time, r[1], r[2], r[4]) for r in paid]
        if not paid and time + 60 * MINUTE < end:
            want.append((p, o, key, time, None, None, None))
    found = in_parts(spark, rows, lambda s: matching.match_payments(s, "orders", "payments"))
    assert sorted(found, key=str) == sorted(want, key=str)


def test_a_silence_is_reported_while_it_lasts_and_once(spark):
    store = dataclasses.replace(make_store(spark), log_segments=())
    times = iter(range(100))

    def arrive(*records):
        rows = [("devices", 0, next(times), key, T0 + dt.timedelta(hours=hour)) for key, hour in records]
        store.append_records(spark.createDataFrame(stored(rows), schemas.RECORDS))
        query, silences = activity.start_silences(store, "devices")
        drain(query)
        return query.lastProgress["batchId"], spark.read.parquet(silences.path), silences

    arrive((b"a", 0), (b"b", 0))
    batch, changes, silences = arrive((b"b", 5), (b"b", 10))
    assert [(bytes(r.key), r.back_at) for r in changes.where(f"batch_id = {batch}").collect()] == [(b"a", None)]
    batch, changes, _ = arrive((b"b", 11))
    assert changes.where(f"batch_id = {batch}").count() == 0
    batch, changes, _ = arrive((b"a", 12))
    assert [r.back_at for r in changes.where(f"batch_id = {batch}").collect()] == [T0 + dt.timedelta(hours=12)]
    arrive((b"a", 6))  # a late record, after which no silence is left
    assert silences.current().count() == 0


def test_finished_sessions_are_not_read_again(spark):
    store = dataclasses.replace(make_store(spark), log_segments=())
    for day in range(3):
        rows = [("views", 0, day, b"a", T0 + dt.timedelta(days=day))]
        store.append_records(spark.createDataFrame(stored(rows), schemas.RECORDS))
        query, sessions = activity.start_sessions(store, "views")
        drain(query)
    assert spark.read.parquet(sessions.path).groupBy("batch_id").count().where("count > 1").count() == 0
    assert sessions.current().count() == 3


@pytest.mark.parametrize("rewrite", [False, True])
def test_kept_tables_hold_the_latest_rows(spark, tmp_path, rewrite, monkeypatch):
    monkeypatch.setattr("logyard.streaming.kept.WHOLE_EVERY", 3)
    table = KeptTable(spark, f"{tmp_path}/table", "k int, v string", ("k",), rewrite)
    states = [{1: "a", 2: None}, {1: "b", 2: None}, {2: None}, {2: "c", 3: "d"}, {3: "d"}, {3: "d"}, {1: "e"}, {1: "e", 3: "f"}]
    frame = lambda rows: spark.createDataFrame(list(rows.items()), table.columns)
    before = {}
    for batch, state in enumerate(states):
        for _ in range(2):  # a batch that failed runs again
            table.update(batch, table.current(batch), frame(state))
        assert dict(map(tuple, table.current().collect())) == state
        assert dict(map(tuple, table.current(batch).collect())) == before
        before = state
