"""Log profiles on made-up logs, against brute force."""

import random
from collections import Counter

from logyard.operators.profiles import hot_keys_topk
from tests.edge import make_store


def test_top_keys_beyond_the_group_limit_threshold(spark):
    rng = random.Random(13)
    # Made-up keys with uneven counts, many ties, and unkeyed records.
    rows, offset = [], 0
    for i in range(2500):
        for _ in range(1 + rng.randrange(6)):
            rows.append(("t", 0, offset, f"k{i}".encode(), b"v"))
            offset += 1
    rows += [("t", 0, offset + j, None, b"v") for j in range(40)]
    store = make_store(spark, rows, [("t", 0)])
    k = 1200
    got = [(r.rank, r.key, r.records) for r in hot_keys_topk(store.records(), k).orderBy("rank").collect()]
    counts = Counter(key for _, _, _, key, _ in rows if key is not None)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    assert [(g[0], bytes(g[1]), g[2]) for g in got] == [(i + 1, key, n) for i, (key, n) in enumerate(ranked)]
