"""Classes of near copies, in groups small and large, against comparisons of all pairs."""

import re
from itertools import combinations

import numpy as np
import pytest

from logyard.llm import linking, minhash_groups, near_duplicates

RANDOM = np.random.default_rng(11)


def classes(n, linked):
    """Number n things so that those that links join have the same number."""
    of = list(range(n))
    for i, j in combinations(range(n), 2):
        if of[i] != of[j] and linked(i, j):
            a, b = sorted((of[i], of[j]))
            of = [a if c == b else c for c in of]
    return of


def close_in(table):
    x = table.column("x").to_numpy()
    return lambda i, others: np.abs(x[others] - x[i]) <= 1


def spread(n, gaps):
    """Whole numbers in runs without gaps, in random order."""
    steps = np.ones(n, int)
    steps[RANDOM.choice(n, gaps, replace=False)] = 5
    return RANDOM.permutation(np.cumsum(steps)).tolist()


@pytest.mark.parametrize("gaps", [0, 3, 150])
def test_large_groups_lose_no_link(spark, monkeypatch, gaps):
    monkeypatch.setattr(linking, "PART_SETS", 25)
    xs = spread(300, gaps)
    names = RANDOM.permutation(10**6)[: len(xs)].tolist()
    rows = [(1, name, 1, x) for name, x in zip(names, xs)] + [(2, names[0], 1, xs[0]), (3, names[1], 1, xs[1]), (3, names[2], 1, xs[2])]
    found = dict(map(tuple, linking.link(spark.createDataFrame(rows, "near long, name long, size long, x long"), "near", close_in).collect()))
    want = classes(len(xs), lambda i, j: abs(xs[i] - xs[j]) <= 1)
    pairs = {(want[i], found.get(name, name)) for i, name in enumerate(names)}
    assert len(pairs) == len(set(want)) == len({root for _, root in pairs})


def test_work_on_near_copies_grows_with_their_number(spark, monkeypatch):
    monkeypatch.setattr(linking, "PART_SETS", 100)
    compared = []
    plain = linking.links_in_tasks

    def counting(rows, near_in):
        compared.append(rows.count())
        return plain(rows, near_in)

    monkeypatch.setattr(linking, "links_in_tasks", counting)
    for n in (1000, 4000):
        rows = spark.range(n).selectExpr("1L as near", "xxhash64(id) as name", "10L as size", "1L as x")
        assert linking.link(rows, "near", close_in).select("root").distinct().count() == 1
    assert len(compared) == 2 and compared[1] < 6 * compared[0]


def test_long_texts_are_dealt_a_few_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(linking, "PART_MEMBERS", 100)
    rows = spark.range(40).selectExpr("1L as near", "xxhash64(id) as name", "60L as size", "id as x")
    assert linking.link(rows, "near", close_in).select("root").distinct().count() == 1


def word_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def made_up_texts():
    """Texts around a few originals, at all degrees of likeness, with empty, null and very long ones."""
    vocabulary = [a + b for a in "ba ce di fo gu".split() for b in "lan mer nis tok vup rim".split()]
    texts = [None, "", " \n", "é", "one two", "One  TWO", "one two three"]
    for length in (8, 30, 60, 200):
        base = RANDOM.choice(vocabulary, length)
        for changes in range(12):
            copy = base.copy()
            copy[RANDOM.integers(0, length, changes * length // 100 + changes % 3)] = "edited"
            texts.append(" ".join(copy))
    long = " ".join(RANDOM.choice(vocabulary, 30000))
    return [*texts, long, long + " end", long.upper(), *texts[10:14]]


@pytest.mark.parametrize(
    "run, words, extra",
    [(near_duplicates.run_near_duplicates, 5, []), (minhash_groups.run_minhash_groups, 4, ["kept"])],
)
def test_groups_of_a_whole_table(spark, tmp_path, run, words, extra):
    texts = made_up_texts()
    rows = [(i * 7 % 1009, t, "x", 1) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, root string, size int"
    spark.createDataFrame(rows + rows[8:10], schema).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_shingles", "component_id", *extra]
    sets = [word_set(t, words) for t in texts]
    of = classes(len(sets), lambda i, j: sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    least = {c: min(r[0] for r, k in zip(rows, of) if k == c) for c in of}
    want = [(r[0], len(s), least[c]) for r, s, c in zip(rows, sets, of)]
    assert sorted(tuple(r)[:3] for r in found.collect()) == sorted(want + want[8:10])
    if extra:
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.collect())
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert run(spark, f"{tmp_path}/none").count() == 0


def test_signatures_hold_the_least_values_of_all_ranks():
    """Dealing every member to every place gives what the early stop gives."""
    places = minhash_groups.PLACES
    for size in (1, 2, 40, 900):
        members = np.unique(RANDOM.integers(1 << 63, size=size, dtype=np.uint64))
        want = [1 << 63] * places
        for member in members:
            order = list(range(places))
            for rank in range(places):
                drawn = int(minhash_groups.mix(np.array([member]) + minhash_groups.STEPS[rank])[0])
                at = rank + (drawn >> 40) % (places - rank)
                order[rank], order[at] = order[at], order[rank]
                want[order[rank]] = min(want[order[rank]], rank << 40 | drawn & (1 << 40) - 1)
        assert minhash_groups.signatures(members, np.array([0, len(members)])).tolist() == [want]
