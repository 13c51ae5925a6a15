"""The corpus operators on small made-up documents: odd rows, brute-force versions, round trips."""

import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logyard.llm import fingerprints, language, licences, mixing, near_duplicates, packing
from logyard.llm import quality_classifier, quality_rules, token_files, toxicity
from logyard.llm.tokens import WordIds, default_tokenizer
from logyard.session import new_work_dir

# Columns whose names the operators use themselves must come through unharmed.
SCHEMA = "doc_id long, text string, lang string, source string, size long, score double, row_key string, m string"
RANDOM = np.random.default_rng(7)
VOCABULARY = [f"{a}{b}" for a in "ba ce di fo gu".split() for b in "lan mer nis tok vup rim".split()]


def prose(words: int) -> str:
    return " ".join(RANDOM.choice(VOCABULARY, words))


def made_up_rows() -> list[tuple]:
    """Documents with copies, near copies, nulls, repeated rows and a very long text."""
    base = prose(120)
    texts = [None, "", " \n\t", "é", "one two three", base, base, base.upper(), base.replace("balan", "balon", 1), prose(6000)]
    texts += [prose(int(n)) for n in RANDOM.integers(1, 90, 40)]
    texts += [f"{base[:300]} {prose(20)}" for _ in range(3)]
    rows = [(i * 3, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", i, 0.5, "x", None) for i, t in enumerate(texts)]
    return rows + [rows[6], (None, base, None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_measures_equal_counts_by_hand(rows):
    texts = [r[1] for r in rows] + ["a\na\n a\n\nb\r\nb\r\n# | <", "a b c d e f g h " * 2 + "q"]
    for text, got in zip(texts, quality_rules.measure(pa.record_batch([pa.array(texts)], ["text"])).to_pylist()):
        w = words(text)
        seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert got == {
            "n_words": len(w),
            "word_chars": sum(map(len, w)),
            "n_symbols": sum((text or "").count(c) for c in "#*$%&|<>"),
            "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len({j for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}),
        }


def test_cutoffs_are_proven_or_absent():
    good, bad = np.zeros(quality_rules.STEPS + 2, int), np.zeros(quality_rules.STEPS + 2, int)
    good[3], bad[50] = 2000, 100
    assert quality_rules.choose_cutoff(good, bad, 0.01, 0.01) == 49
    assert quality_rules.choose_cutoff(good // 100, bad, 0.01, 0.01) is None  # 20 documents prove nothing
    assert quality_rules.at_most(1, 3, 0.5) == pytest.approx(0.5)


def test_small_strata_get_cutoffs_too(spark):
    # Made-up counts: four languages with a few hundred good documents, two with far fewer.
    sizes = {"aa": 900, "bb": 300, "cc": 300, None: 300, "dd": 150, "ee": 150}
    clean, noisy = (100, 500, 0, 10, 0, 0), (100, 500, 40, 10, 0, 0)
    marks = [(name, clean, 1) for name, n in sizes.items() for _ in range(n)] + [(name, noisy, 0) for name in sizes for _ in range(20)]
    marks += [("ff", noisy, 0)] * 20  # nothing is known about good documents of this one
    rows = [(i, name, m) for i, (name, m, _) in enumerate(marks)]
    measured = spark.createDataFrame(rows, f"doc_id long, stratum string, m struct<{', '.join(f'{m}: long' for m in quality_rules.MEASURES)}>")
    labels = spark.createDataFrame([(i, good) for i, (_, _, good) in enumerate(marks)], "doc_id long, quality int")
    cutoffs = quality_rules.fit_cutoffs(measured, labels)
    rejected = measured.where(cutoffs.rejects(F.col("m"), F.col("stratum"))).groupBy("stratum").count().collect()
    assert {r[0]: r[1] for r in rejected} == dict.fromkeys(sizes, 20)


def test_steps_are_ranked_by_the_poor_they_catch():
    poor = np.zeros((2, 10), int)
    poor[0, 5], poor[1, 8], poor[1, 2] = 50, 10, 1
    ranks = quality_rules.order_steps(poor)
    assert (np.diff(ranks) >= 0).all() and not ranks[0, :5].any() and not ranks[1, :2].any()
    assert ranks[0, 5] > ranks[1, 9] and ranks[1, 8] > ranks[1, 7] > 0


def test_rules_keep_columns_and_good_documents(docs, no_docs, rows, spark):
    labels = spark.createDataFrame([(r[0], 1) for r in rows if r[0]], "doc_id long, quality int")
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert Counter(r[0] for r in kept.collect()) == Counter(r[0] for r in rows if len(words(r[1])) >= 20)
    assert quality_rules.keep_good(no_docs, labels).count() == 0


def test_classifier_learns_marks_and_repeats(spark):
    texts = [prose(60) if i % 2 else " ".join(w + "%%%" for w in prose(60).split()) for i in range(200)]
    model = quality_classifier.train(pa.array(texts, pa.large_string()), [i % 2 for i in range(200)])
    unseen = pa.array([prose(40), " ".join(w + "%%%" for w in prose(40).split()), None, ""])
    good, bad, null, empty = model.score(unseen)
    assert good > 0.9 and bad < 0.1 and null == empty


def test_classifier_without_labels_scores_a_half(docs, no_docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_classifier.fit_classifier(docs, none)
    assert {r[0] for r in quality_classifier.add_scores(docs, model, "s").select("s").collect()} == {0.5}
    assert quality_classifier.keep_good(no_docs, docs, none).columns == docs.columns


def test_groups_equal_those_of_all_pairs(docs, rows):
    sets = [shingle_set(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    found = near_duplicates.with_groups(*near_duplicates.group_texts(docs)).collect()
    size = {(r[0], len(s)) for r, s in zip(rows, sets)}
    assert {(r["doc_id"], r["size"]) for r in found} == size
    expected = Counter(frozenset(str(rows[k][0]) for k in range(len(rows)) if group[k] == g) for g in set(group) if sets[g] or True)
    by_root = {}
    for r in found:
        by_root.setdefault(r["root"] if r["root"] is not None else ("none", r["doc_id"]), set()).add(str(r["doc_id"]))
    assert set(map(frozenset, by_root.values())) == set(expected)


def test_one_of_each_group_stays(docs, no_docs, rows):
    kept = near_duplicates.drop_near_copies(docs)
    assert kept.columns == docs.columns
    ids = [r[0] for r in kept.collect()]
    assert 15 in ids and not {18, 21, 24} & set(ids)  # copies of the text of document 15
    assert {0, 3, 6} <= set(ids)  # without words nothing is a copy
    assert near_duplicates.drop_near_copies(no_docs).count() == 0


def test_sketches_find_every_linked_pair():
    """Sets at the edge of the bound still share a sketch, whatever their size."""
    for size in [*range(1, 40), 63, 64, 65, 127, 130, 500]:
        for _ in range(20):
            common = RANDOM.integers(1 << 63, size=size, dtype=np.uint64)
            changed = size // 4
            a, more = np.unique(common), RANDOM.integers(1 << 63, size=changed, dtype=np.uint64)
            b = np.unique(np.concatenate([a, more]))
            assert np.intersect1d(near_duplicates.sketches(a), near_duplicates.sketches(b)).size


def test_fingerprints_estimate_likeness(docs, no_docs):
    result = fingerprints.map_with_next(docs, fingerprints.compare_edited, fingerprints.RESULT).toPandas()
    assert len(result) == docs.count()
    a = prose(400)
    b = " ".join([*a.split()[:300], *prose(100).split()])
    true = len(shingle_set(a) & shingle_set(b)) / len(shingle_set(a) | shingle_set(b))
    pair = fingerprints.bin_values(pa.array([a, a, b, "", None, "x", "y"]))
    like = lambda i, j: fingerprints.likeness((pair[0][[i]], pair[1][[i]]), (pair[0][[j]], pair[1][[j]]))[0]
    assert like(0, 1) == like(3, 4) == 1 and like(0, 3) == 0 and like(5, 6) < 0.2
    assert like(0, 2) == pytest.approx(true, abs=0.1)
    assert fingerprints.map_with_next(no_docs, fingerprints.compare_edited, fingerprints.RESULT).count() == 0
    assert fingerprints.add_fingerprints(docs, "print").where("print = ''").count() == 4


def test_token_files_round_trip(spark, docs, no_docs, rows):
    folder = new_work_dir(spark, "round-trip")
    found = token_files.read_token_files(token_files.write_token_files(docs, folder), folder).collect()
    with open(default_tokenizer(), encoding="utf-8") as f:
        ids = WordIds(f.read())
    expected, start = [], 0
    for doc_id, text in sorted(((r[0], r[1]) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        data = ids.of_text(text)
        expected.append((doc_id, start, len(data) // 4, zlib.crc32(data)))
        start += len(data) // 4
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected
    folder = new_work_dir(spark, "round-trip")
    assert token_files.read_token_files(token_files.write_token_files(no_docs, folder), folder).count() == 0


def test_plans_fill_sequences_exactly_where_lengths_allow():
    for _ in range(20):
        counts = Counter(RANDOM.integers(1, 101, 400).tolist())
        plan = packing.plan_sequences(counts, 100)
        used = Counter()
        for lengths, times in plan:
            assert sum(lengths) <= 100 and times > 0
            used.update({n: k * times for n, k in Counter(lengths).items()})
        assert used == counts
        rooms: list[int] = []
        for length in sorted(counts.elements(), reverse=True):  # best fit, one piece after another
            fitting = [r for r in rooms if r >= length]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else 100) - length)
        assert sum(times for _, times in plan) <= len(rooms)
    small = Counter(RANDOM.integers(1, 40, 3000).tolist())
    total = sum(n * c for n, c in small.items())
    assert sum(times for _, times in packing.plan_sequences(small, 100)) == -(-total // 100)


def test_exact_combinations_stay_where_best_fit_needs_fewer_sequences():
    random, seen = np.random.default_rng(3), 0
    for _ in range(100):
        counts = Counter(random.integers(1, 101, 400).tolist())
        exact, rest = packing.fill_exactly(counts, 100)
        plain = packing.best_fit(Counter(counts), 100)
        if packing.sequences(exact + packing.best_fit(rest, 100)) > packing.sequences(plain):
            plan = packing.plan_sequences(counts, 100)
            assert packing.sequences(plan) <= packing.sequences(plain)
            assert len(set(plan) & set(exact)) > len(exact) / 2
            seen += 1
    assert seen


def test_packed_pieces_lie_side_by_side(docs, no_docs):
    placed = packing.pack(docs, capacity=512).toPandas().sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (ends - placed.length == placed.offset).all() and ends.max() <= 512
    whole = placed.groupby("doc_id", dropna=False).length.sum()
    assert placed.piece.max() > 0 and len(whole) == docs.select("doc_id").distinct().count()
    assert packing.pack(no_docs).count() == 0


def test_shares_stop_at_twice_the_size():
    assert mixing.share_out([100, 100, 100], [5, 2, 1], 450) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.share_out([10, 0], [1, 1], 15) == [15, 0]
    assert mixing.share_out([], [], 0) == []


def test_mix_comes_near_its_targets_and_repeats(docs, no_docs):
    plan = mixing.schedule(docs).toPandas()
    assert plan.copies.between(0, 2).all() and len(plan) == docs.count()
    taken = (plan["size"] * plan.copies).groupby(plan.source_size).sum()
    for size, target in plan.groupby("source_size").target.first().items():
        assert abs(taken[size] - target) <= plan[plan.source_size == size]["size"].max()
    again = mixing.schedule(docs.repartition(3)).toPandas()
    assert plan.groupby("place").copies.max().equals(again.groupby("place").copies.max())
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixing.mix_sources(no_docs).count() == 0


def test_languages_by_family(docs, no_docs):
    # Made-up words stand in for three languages, two of them close relatives.
    stems = {"en": "the thing was there", "de": "das ding war thier", "fr": "qué voilà où être"}
    texts, labels = zip(*[(" ".join(RANDOM.choice(s.split(), 30)), k) for k, s in stems.items() for _ in range(40)])
    model = language.train(pa.array(texts), list(labels))
    assert [sorted(f) for f in model.families] == [["de", "en"], ["fr"]]
    names, sure = model.predict(pa.array(["there was the thing", "das war ding thier", "où voilà être", None, "", "12 !", "٣"]))
    assert names == ["en", "de", "fr", *["und"] * 4] and (0 <= sure).all() and (sure <= 1).all() and not sure[3:].any()
    assert language.add_languages(no_docs, model, "found").count() == 0
    assert language.fit_languages(no_docs).families == [["und"]]


# Made-up insults, some of them disguised as people do to pass word filters.
DISGUISED = {"gr0mbl3d": "grombled", "g.r.o.m.b.l.e.d": "grombled", "grooooombled": "grombled", "g r o m b l e d": "grombled"}
DISGUISED |= {"grom.bled": "grombled", "gro-mbled": "grombled", "grommbled": "grombled"}
DISGUISED |= {"gr*mbled": "grombled", "gromb*ed": "grombled", "gr(mbled": "grombled", "grom\u200bbled": "grombled", "gro\u00admbled": "grombled"}


def test_disguised_words_are_restored_and_scored():
    corpus = [prose(50) + (" grombled" if i % 4 == 0 else "") for i in range(200)]
    data = toxicity._SYMBOL[np.frombuffer("\n".join(corpus).encode(), np.uint8)]
    triples = np.bincount((data[:-2] * 32 + data[1:-1]) * 32 + data[2:], minlength=32**3).astype(float)
    restore = toxicity.Restorer(toxicity.log_chances(triples))
    assert {w: restore(w).strip() for w in DISGUISED} == DISGUISED
    evidence = toxicity.learn(toxicity.restored_words(pa.array(corpus), restore).to_pylist(), [int(i % 4 == 0) for i in range(200)])
    model = toxicity.ToxicityModel(toxicity.log_chances(triples), evidence)
    bad = model.score(pa.array([f"balan {w} cemer" for w in DISGUISED]))
    fine = model.score(pa.array([None, "", prose(40), "24 7 a b", "x"]))
    assert (bad >= toxicity.TOXIC_SCORE).all() and (fine < 0.5).all()


def test_short_words_are_evidence_as_a_whole():
    # "zug" is a made-up insult.
    corpus = [prose(50) + (" Zug!" if i % 4 == 0 else " zugmer") for i in range(200)]
    chances = toxicity.log_chances(np.ones(toxicity.SYMBOLS**3))
    words = toxicity.restored_words(pa.array(corpus), toxicity.Restorer(chances))
    evidence = toxicity.learn(words.to_pylist(), [int(i % 4 == 0) for i in range(200)])
    scores = toxicity.ToxicityModel(chances, evidence).score(pa.array(["a zug", "balan ZUG cemer", "zu.g", "zugmer", "zu", "zugs"]))
    assert (scores[:3] >= toxicity.TOXIC_SCORE).all() and (scores[3:] < 0.5).all()


def test_long_words_that_differ_late_are_told_apart():
    # Made-up words with the same first 12 letters, one of them an insult.
    corpus = [prose(50) + (" Balancemerdizug!" if i % 4 == 0 else " balancemerdivok") for i in range(200)]
    restore = toxicity.Restorer(toxicity.log_chances(np.ones(toxicity.SYMBOLS**3)))
    evidence = toxicity.learn(toxicity.restored_words(pa.array(corpus), restore).to_pylist(), [int(i % 4 == 0) for i in range(200)])
    bad, *fine = evidence.strongest(pa.array(["a balancemerdizug", "balancemerdivok", "balancemerdizugs", "balancemerdi"]))
    assert bad >= toxicity.TOXIC_SCORE and max(fine) < 0.5


def test_toxicity_without_labels_or_documents(docs, no_docs, spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    for frame in (docs, no_docs):
        scored = toxicity.add_scores(frame, toxicity.fit_toxicity(frame, none), "found")
        assert scored.where("found between 0 and 0.5").count() == frame.count()


def test_licence_notices_are_found_in_place(docs, no_docs):
    _, apache = licences.TEMPLATES[1]
    texts = [None, "", "MIT", f"é {prose(30)}\n# " + apache.replace(" ", "\n# "), "Released under  the MIT license! Licensed under CC BY-NC 4.0."]
    found = licences.Scanner()(pa.array(texts))
    assert [[n["licence"] for n in notices] for notices in found] == [[], [], [], ["Apache-2.0"], ["MIT", "CC-BY-NC-4.0"]]
    for text, notices in zip(texts, found):
        assert all(text[n["start"] :].startswith(n["notice"]) for n in notices)
    assert licences.add_notices(docs, "notices").where(F.size("notices") > 0).count() == 0
    assert licences.add_notices(no_docs, "notices").count() == 0


def test_licences_of_one_family_are_told_apart():
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    work = "This work is licensed under a Creative Commons Attribution-{} License."
    expected = {
        gnu.format("program", "Affero", "3"): "AGPL-3.0-or-later",
        gnu.format("library", "Lesser", "3"): "LGPL-3.0-or-later",
        gnu.format("library", "Lesser", "2.1"): "LGPL-2.1-or-later",
        gnu.format("library", "Library", "2"): "LGPL-2.0-or-later",
        gnu.format("program", "", "2"): "GPL-2.0-or-later",
        gnu.format("program", "", "7"): None,
        "It is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
        "It is licensed under the GNU General Public License, version 2 or later.": "GPL-2.0-or-later",
        "It is licensed under the GPLv3+.": "GPL-3.0-or-later",
        "They wrote about the GNU General Public License.": None,
        "It is licensed under the GNU Lesser General Public License v2.1": "LGPL-2.1-only",
        "Licensed under the Apache License, Version 1.1": "Apache-1.1",
        "Licensed under the Apache License, Version 9.0": None,
        work.format("NonCommercial-ShareAlike 4.0 International"): "CC-BY-NC-SA-4.0",
        work.format("NoDerivs 3.0 Unported"): "CC-BY-ND-3.0",
        "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
        "Licensed under the Eclipse Public License, version 2.0": "EPL-2.0",
    }
    found = licences.Scanner()(pa.array(list(expected)))
    assert {t: [n["licence"] for n in notices] for t, notices in zip(expected, found)} == {t: [x] if x else [] for t, x in expected.items()}


def test_each_template_names_its_licence():
    texts = [text for _, text in licences.TEMPLATES]
    found = licences.Scanner()(pa.array(texts))
    assert [[n["licence"] for n in notices] for notices in found] == [[name] for name, _ in licences.TEMPLATES]
    numbered = dict(licences.TEMPLATES[::-1])["BSD"].replace("Redistributions of", "1. Redistributions of").replace("Redistributions in", "2. Redistributions in")
    assert [n["licence"] for n in licences.Scanner()(pa.array([numbered]))[0]] == ["BSD"]
