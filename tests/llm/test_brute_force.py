"""Corpus operators against slower, plainer versions of themselves."""

import hashlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from logyard.llm import fingerprints, language, mixing, quality_classifier, toxicity

RANDOM = np.random.default_rng(31)
LETTERS = "balnmertokvup"


def made_up_word() -> str:
    return "".join(RANDOM.choice(list(LETTERS), RANDOM.integers(2, 9)))


def test_restored_text_is_the_best_of_all_readings():
    chances = toxicity.log_chances(RANDOM.integers(0, 50, toxicity.SYMBOLS**3).astype(float))
    restore = toxicity.Restorer(chances)

    def cost(readings):
        """The cost of one reading of each character, and of the text that they make."""
        a = b = 0
        total = sum(extra for _, extra in readings)
        for byte in "".join(text for text, _ in readings).encode():
            symbol = int(toxicity._SYMBOL[byte])
            total -= chances[a, b, symbol]
            a, b = b, symbol
        return total - chances[a, b, 0]

    # Made-up disguises.
    for text in ("b4l", "b.a.l", "baal", "b@1n", "ba*n", "b-4l", "m3(r", "t0kk", "va​l"):
        every = [restore.arcs(text, i) for i in range(len(text))]
        best = min(map(cost, product(*every)))
        found = restore(text)
        assert any("".join(t for t, _ in r) == found and cost(r) == pytest.approx(best) for r in product(*every))


def test_edited_texts_take_the_next_document_in_order(spark):
    texts = [None, "", "é", "ab", " ".join(made_up_word() for _ in range(300)), "x" * 9, "ünï cödé"]
    texts += [" ".join(made_up_word() for _ in range(int(n))) for n in RANDOM.integers(1, 60, 80)]
    ids = RANDOM.permutation(1000)[: len(texts)].tolist()
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(7)
    found = {r["doc_id"]: r for r in fingerprints.map_with_next(docs, fingerprints.compare_edited, fingerprints.RESULT).collect()}
    assert len(found) == len(texts)
    rows = sorted((i, t or "") for i, t in zip(ids, texts))
    for (doc_id, text), (following, after) in zip(rows, rows[1:] + rows[:1]):
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        row = found[doc_id]
        assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (row["near_next"] == 1) >= (row["fingerprint"] == found[following]["fingerprint"])
        assert 0 <= row["near_edited"] <= 1


def test_the_mix_equals_a_sort_by_finish_time(spark):
    rows = [(i, None if i % 7 == 0 else f"s{i % 4}", " ".join("w" * int(RANDOM.integers(1, 40)))) for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = mixing.schedule(docs).collect()
    source = {i: s for i, s, _ in rows}
    tickets, words = [], dict.fromkeys(source.values(), 0)
    for r in sorted(plan, key=lambda r: r["place"] % 2**64):
        words[source[r["doc_id"]]] += r["size"]
        done = words[source[r["doc_id"]]]
        tickets += [((done + k * r["source_size"]) / r["target"], r["doc_id"], r["size"]) for k in range(mixing.PASSES)]
    budget, taken = mixing.BUDGET * sum(words.values()), dict.fromkeys(source, 0)
    for _, doc_id, size in sorted(tickets):
        if budget < size:
            break
        budget -= size
        taken[doc_id] += 1
    assert {r["doc_id"]: r["copies"] for r in plan} == taken


def test_a_text_scores_alone_as_among_others():
    texts = [" ".join(made_up_word() for _ in range(int(n))) for n in RANDOM.integers(1, 80, 60)] + ["", None, "one"]
    labels = [i % 2 for i in range(len(texts))]
    column = pa.array(texts, pa.large_string())
    classifier = quality_classifier.train(column, labels)
    speaker = language.train(column.fill_null(""), ["en" if x else "de" for x in labels])
    names, sure = speaker.predict(column)
    for i, score in enumerate(classifier.score(column)):
        alone = column.slice(i, 1)
        assert classifier.score(alone)[0] == pytest.approx(score)
        name, certainty = speaker.predict(alone)
        assert (name[0], certainty[0]) == (names[i], pytest.approx(sure[i], abs=1e-4))


def test_classifier_scores_are_sums_over_words_and_pairs():
    """The same score from one feature after another, in place of array sums."""
    text = "the the thing%% was the thing"
    weights = quality_classifier.Weights(0.25, RANDOM.normal(0, 0.1, quality_classifier.SLOTS).astype(np.float32))
    slots = quality_classifier.features(quality_classifier.split_words(pa.array([text])))
    assert slots.shape == (6, 4)
    # Equal words have equal features, whatever stands around them.
    assert slots[0][0] == slots[1][0] == slots[4][0] and slots[2][0] != slots[5][0]
    total = sum(float(weights.slots[s]) for row in slots for s in row) / slots.size
    assert weights.score(pa.array([text]))[0] == pytest.approx(1 / (1 + np.exp(-(0.25 + 10 * total))))
