"""Range scans: the literal predicate and the bucketed join against a brute-force reading."""

import bisect
import random

from pyspark.sql import functions as F

from logyard.sources.ranges import JOIN_LEVELS, LITERAL_RANGES, OffsetRange, join_ranges, scan_ranges
from tests.edge import make_store


def made_up_log(seed: int = 7):
    """Offsets spread over several widest buckets, with a dense run, gaps and repeated rows."""
    rng = random.Random(seed)
    top = 3 << JOIN_LEVELS[-1]
    offsets = {
        0: sorted(set(rng.randrange(top) for _ in range(3000)) | set(range(1000, 1400))),
        1: sorted(set(rng.randrange(top) for _ in range(500))),
    }
    rows = [("t", p, o, b"k", b"v") for p, offs in offsets.items() for o in offs]
    rows += [("t", 0, o, b"k", b"v") for o in offsets[0][::50]]
    return offsets, rows


def made_up_ranges(offsets, count: int, seed: int = 11):
    """Ranges from one offset long to wider than the widest bucket, some empty or beyond the log."""
    rng = random.Random(seed)
    out = []
    for i in range(count):
        p = rng.choice(sorted(offsets))
        length = int(2 ** rng.uniform(0, JOIN_LEVELS[-1] + 3))
        start = rng.randrange(-10, (4 << JOIN_LEVELS[-1]))
        if i % 17 == 0:
            length = 0
        out.append((i, "t", p, max(start, 0), max(start, 0) + length))
    return out


def brute_force(offsets, ranges):
    pairs = []
    for rid, _, p, lo, hi in ranges:
        offs = offsets[p]
        pairs += [(rid, p, o) for o in offs[bisect.bisect_left(offs, lo) : bisect.bisect_left(offs, hi)]]
    return sorted(pairs)


def test_join_ranges_matches_brute_force(spark):
    offsets, rows = made_up_log()
    store = make_store(spark, rows, [("t", 0), ("t", 1)])
    ranges = made_up_ranges(offsets, 120)
    frame = spark.createDataFrame(ranges, "rid long, topic string, partition int, from_offset long, until_offset long")
    got = join_ranges(store.records(), frame, ["rid"], records=["value"]).select("rid", "partition", "offset").collect()
    assert sorted(tuple(r) for r in got) == brute_force(offsets, ranges)


def test_many_ranges_scan_like_a_literal_predicate(spark):
    offsets, rows = made_up_log(3)
    store = make_store(spark, rows, [("t", 0), ("t", 1)])
    # Disjoint ranges per partition, more than the literal predicate takes.
    rng = random.Random(5)
    cuts = sorted(set(rng.randrange(3 << JOIN_LEVELS[-1]) for _ in range(2 * LITERAL_RANGES + 40)))
    ranges = [OffsetRange("t", i % 2, a, b) for i, (a, b) in enumerate(zip(cuts[::2], cuts[1::2]))]
    assert len(ranges) > LITERAL_RANGES
    joined = scan_ranges(store.records(), ranges).select("partition", "offset")
    literal = store.records().where(
        F.expr(" OR ".join(f"(partition = {r.partition} AND offset >= {r.from_offset} AND offset < {r.until_offset})" for r in ranges))
    ).select("partition", "offset")
    got = sorted(tuple(r) for r in joined.collect())
    assert got == sorted(tuple(r) for r in literal.collect())
    assert len(got) > 0

