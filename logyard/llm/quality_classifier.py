"""Score documents for quality with logistic regression over hashed word n-grams.

A text's features are its words and word pairs, each also with only its marks left ("the%%%" as
"%%%"), hashed into SLOTS weights and counted in proportion to the text's length. The weights are
trained by follow-the-regularised-leader updates, which keep rare features at exactly zero; a
score is the sigmoid of one sparse dot product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from logyard.llm.fitting import draw, fit, remainder, sampled, with_sizes
from logyard.llm.tables import add_from_text, free_name, one_label_each, read_table
from logyard.llm.words import BYTE_VALUES, FOLDED_VALUES, Texts, combine, hash_spans, in_slices, split_words, sum_by_text

SLOTS = 1 << 20
#: Labelled documents used for training, for each label at most.
SAMPLE = 6000
GOOD_SCORE = 0.3

_SHIFT = np.uint64(64 - SLOTS.bit_length() + 1)
_REPEAT = np.uint64(1 << 63)
_SCALE = 10.0

_MARK_VALUES = BYTE_VALUES.copy()
for _a, _b in ((ord("0"), ord("9")), (ord("A"), ord("Z")), (ord("a"), ord("z")), (128, 255)):
    _MARK_VALUES[_a : _b + 1] = 0


def features(t: Texts) -> np.ndarray:
    """Slots of the features that each word brings: the word, its pair with the word before, and
    both again by marks alone. Two equal words in a row share one feature whatever the word."""
    opens = np.zeros(len(t.starts), bool)
    opens[t.first[:-1][np.diff(t.first) > 0]] = True
    out = []
    for words in (t.hashes(FOLDED_VALUES), hash_spans(t.data, t.starts, t.ends, _MARK_VALUES, from_end=True)):
        pairs = words + np.uint64(1)
        if len(words) > 1:
            pairs[1:] = np.where(opens[1:], pairs[1:], combine(words, 2))
            if not out:
                pairs[1:][(words[1:] == words[:-1]) & ~opens[1:]] = _REPEAT
        out += [words, pairs]
    return (np.stack(out, axis=1) >> _SHIFT).astype(np.int32)


@dataclass
class Weights:
    bias: float
    slots: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good; a text without words gets the bias alone."""
        t = split_words(texts)
        sums = sum_by_text(self.slots[features(t)].sum(axis=1, dtype=np.float64), t.first)
        counts = 4 * np.maximum(np.diff(t.first), 1)
        return 1 / (1 + np.exp(-np.clip(self.bias + _SCALE * sums / counts, -30, 30)))


def train(texts: pa.Array, labels: list[int], passes: int = 3, rate: float = 1.0, l1: float = 1e-3, l2: float = 1e-3) -> Weights:
    """Go through the labelled texts ``passes`` times, updating after each text."""
    rows = []
    for part in in_slices([pa.record_batch([texts], ["text"])]):
        t = split_words(part.column("text"))
        found = features(t)
        rows += [np.unique(found[a:b], return_counts=True) for a, b in zip(t.first[:-1], t.first[1:])]
    # The bias is one more slot, always on and not held at zero.
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at < SLOTS, l1, 0), 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / rate + np.where(at < SLOTS, l2, 0))

    for _ in range(passes):
        for (slots, counts), label in zip(rows, labels):
            at = np.append(slots, SLOTS)
            x = np.append(_SCALE * counts / max(1, counts.sum()), 1.0)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - (label > 0)
            g = error * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    w = weights(np.arange(SLOTS + 1))
    return Weights(float(w[-1]), w[:-1].astype(np.float32))


def fit_classifier(documents: DataFrame, labels: DataFrame, usable: Column | None = None, sample: int = SAMPLE) -> Weights:
    """Train on at most about ``sample`` documents of each label among the ``usable`` rows of
    ``labels`` (doc_id, quality). Null ids and labels aren't used; without labels all scores are 0.5."""
    known = one_label_each(labels, "quality")
    known = known.where(usable) if usable is not None else known
    rows = sampled(documents, draw(with_sizes(known, documents), sample))
    return fit(rows, lambda table: train(table["text"].combine_chunks(), table["label"].to_pylist()))


def add_scores(docs: DataFrame, model: Weights, name: str) -> DataFrame:
    weights = docs.sparkSession.sparkContext.broadcast(model)
    return add_from_text(docs, name, DoubleType(), lambda batch: pa.array(weights.value.score(batch.column("text"))))


def keep_good(docs: DataFrame, documents: DataFrame, labels: DataFrame, least: float = GOOD_SCORE) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, columns unchanged."""
    name = free_name(docs, "quality_score")
    return add_scores(docs, fit_classifier(documents, labels), name).where(F.col(name) >= least).drop(name)


def run_quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that has seen no label of a fifth of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 5) == 0
    model = fit_classifier(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    scored = add_scores(docs, model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
