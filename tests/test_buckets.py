"""Skew-safe counting and numbering against brute force, with offsets spread over several
buckets and ranges that start or end on bucket edges."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from logyard.functions.buckets import BUCKET_BITS, count_in_ranges, locate_points, number_rows, with_neighbours

STEP = 1 << BUCKET_BITS

# Offsets near the start and the end of the first buckets, and far above 32 bits.
AROUND = [0, 1, 2, STEP - 2, STEP - 1, STEP, STEP + 1, 2 * STEP, 3 * STEP - 1, 5 * STEP + 7, (1 << 33) + 3]


def brute_counts(ids, ranges):
    return {
        (rid,): sum(1 for t, p, o in ids if t == topic and p == part and lo <= o < hi) if lo < hi else 0
        for rid, topic, part, lo, hi in ranges
    }


@settings(max_examples=8, deadline=None)
@given(
    ids=st.sets(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 1), st.sampled_from(AROUND)), max_size=20),
    bounds=st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 2), st.sampled_from(AROUND), st.sampled_from(AROUND)),
        min_size=1,
        max_size=12,
    ),
)
def test_count_in_ranges_matches_brute_force(spark, ids, bounds):
    ranges = [(i, t, p, lo, hi) for i, (t, p, lo, hi) in enumerate(bounds)]
    ids_df = spark.createDataFrame(sorted(ids), "topic string, partition int, offset long")
    ranges_df = spark.createDataFrame(
        ranges, "range_id int, topic string, partition int, from_offset long, until_offset long"
    )
    got = {(r.range_id,): r.records for r in count_in_ranges(ids_df, ranges_df).collect()}
    assert got == brute_counts(ids, ranges)


def test_count_in_ranges_with_many_points_in_one_bucket(spark):
    # Made-up: 2,000 ids of one partition and 300 overlapping ranges inside a single bucket.
    rng = random.Random(7)
    offsets = sorted(rng.sample(range(STEP), 2000))
    ids = [("hot", 0, o) for o in offsets]
    ranges = []
    for i in range(300):
        lo, hi = sorted(rng.sample(range(STEP), 2))
        ranges.append((i, "hot", 0, lo, hi))
    ranges.append((300, "hot", 0, offsets[5], offsets[5]))
    ranges.append((301, "hot", 0, offsets[9], offsets[3]))
    ids_df = spark.createDataFrame(ids, "topic string, partition int, offset long")
    ranges_df = spark.createDataFrame(
        ranges, "range_id int, topic string, partition int, from_offset long, until_offset long"
    )
    got = {(r.range_id,): r.records for r in count_in_ranges(ids_df, ranges_df).collect()}
    assert got == brute_counts(ids, ranges)


def test_points_find_their_neighbours_across_buckets(spark):
    ids = [("a", 0, o) for o in AROUND[1::2]]
    points = [("a", 0, p) for p in (*AROUND, STEP * 4, 1 << 40)] + [("a", 1, 5), ("a", 0, 1), ("a", 0, None)]
    located = locate_points(
        spark.createDataFrame(ids, "topic string, partition int, offset long"),
        spark.createDataFrame(points, "topic string, partition int, point long"),
    )
    want = set()
    for t, p, point in points[:-1]:
        offsets = [o for tt, pp, o in ids if (tt, pp) == (t, p)]
        below, above = [o for o in offsets if o < point], [o for o in offsets if o >= point]
        want.add((t, p, point, len(below), max(below, default=None), min(above, default=None)))
    got = [tuple(r) for r in located.collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_number_rows_across_buckets(spark):
    rows = [("g", o) for o in AROUND] + [("h", o) for o in AROUND[::3]]
    df = spark.createDataFrame(rows, "g string, o long")
    got = {(r.g, r.o): r.seq_no for r in number_rows(df, ["g"], "o").collect()}
    want = {}
    for g in ("g", "h"):
        for i, o in enumerate(sorted(o for gg, o in rows if gg == g)):
            want[(g, o)] = i
    assert got == want


def test_neighbours_and_totals_across_buckets(spark):
    rows = [(g, at, i % 3 - 1) for g in ("a", "b") for i, at in enumerate(AROUND) if g == "a" or i % 4]
    df = spark.createDataFrame(rows, "g string, at long, n int").repartition(3)
    found = {(r.g, r["at"]): tuple(r)[3:] for r in with_neighbours(df, ["g"], "at", "n", "at", "at").collect()}
    for group in ("a", "b"):
        own = [r for r in rows if r[0] == group]
        for i, (_, at, _) in enumerate(own):
            before, after = own[i - 1][1] if i else None, own[i + 1][1] if i + 1 < len(own) else None
            assert found[group, at] == (sum(n for _, _, n in own[: i + 1]), before, after)
