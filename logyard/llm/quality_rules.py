"""Rules that reject low-quality documents, with cutoffs that provably spare good ones.

Every document is measured once (words, symbols, repeated lines, repeated word windows). Plain
base rules reject texts that are too short or mostly repeated. The other rules each compare one
share with a cutoff, and the cutoffs are chosen on labelled documents, separately in each stratum
(language by default): cutoffs count only if an exact binomial test shows that all rules together
reject at most an agreed share of good documents. The rules are tightened in turn, in an order that
only the poor documents decide, and the trial stops at the first test that fails, so the tests need
no correction among themselves; the level is divided by the number of strata alone. Strata with too
few good labelled documents for any proof are pooled and share their cutoffs.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from logyard.llm.tables import add_from_text, free_name, one_label_each, read_table, stored
from logyard.llm.words import SPACE, combine, hash_spans, mix, split_words, sum_by_text

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
MEASURES_TYPE = StructType([StructField(m, LongType()) for m in MEASURES])

#: Shares are compared in steps of 1 / STEPS; the last step holds everything above.
STEPS = 200
#: Up to so many labelled documents, their ids go to every task, so that only they are measured for cutoffs.
SHARED_IDS = 2_000_000
RULES = {
    "symbols for each word": ("n_symbols", "n_words"),
    "repeated words": ("n_repeat_words", "n_words"),
    "repeated lines": ("n_dup_lines", "n_lines"),
}

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def _with_text(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Make equal hashes of different texts differ."""
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    return hashes ^ mix(text + np.uint64(1))


def repeats(keys: np.ndarray, later_only: bool = False) -> np.ndarray:
    """Which keys occur more than once; with ``later_only`` not the first of each."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    if not later_only:
        out[order[:-1][same]] = True
    return out


def measure(batch: pa.RecordBatch) -> pa.Array:
    """The measures of each text; null counts as empty."""
    t = split_words(batch.column("text"))
    letters = ~SPACE[t.data] & ((t.data & 0xC0) != 0x80)

    begin = np.union1d(t.offsets[:-1], np.flatnonzero(t.data == 0x0A) + 1)
    begin = begin[begin < len(t.data)]
    end = np.append(begin[1:], len(t.data))[: len(begin)]
    end = end - (t.data[end - 1] == 0x0A)
    worded = np.searchsorted(t.starts, begin) < np.searchsorted(t.starts, end)
    begin, end = begin[worded], end[worded]
    line_first = np.searchsorted(begin, t.offsets)
    again = repeats(_with_text(hash_spans(t.data, begin, end), line_first), later_only=True)

    runs = combine(t.hashes(), WINDOW_WORDS)
    text = np.repeat(np.arange(len(t)), np.diff(t.first))[: len(runs)]
    at = np.flatnonzero(np.arange(len(runs)) + WINDOW_WORDS <= t.first[1:][text])
    found = at[repeats(runs[at] ^ mix(text[at].astype(np.uint64) + np.uint64(1)))]
    cover = np.zeros(len(t.starts) + WINDOW_WORDS, np.int64)
    cover[found] += 1
    cover[found + WINDOW_WORDS] -= 1
    repeated = np.cumsum(cover)[: len(t.starts)] > 0

    columns = (
        np.diff(t.first),
        sum_by_text(letters, t.offsets),
        sum_by_text(_IS_SYMBOL[t.data], t.offsets),
        np.diff(line_first),
        sum_by_text(again, line_first),
        sum_by_text(repeated, t.first),
    )
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], list(MEASURES))


def base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def step(m: Column, rule: str) -> Column:
    """The rule's share as a whole number of steps, rounded up; 0 where there is nothing to share."""
    part, whole = (m[c] for c in RULES[rule])
    share = F.ceil(F.lit(STEPS) * part / F.when(whole > 0, whole))
    return F.least(F.coalesce(share, F.lit(0)), F.lit(STEPS + 1)).cast("int")


def at_most(k: int, n: int, p: float) -> float:
    """Chance that a binomial count of n trials with chance p is k or less."""
    if k >= n:
        return 1.0
    logs = [
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
        for i in range(k + 1)
    ]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def choose_cutoff(good: np.ndarray, bad: np.ndarray, max_rejected: float, level: float) -> int | None:
    """Pick the step above which documents are rejected, given how many good and bad labelled
    documents lie at each step. Among the proven cutoffs the one with the best difference between
    the shares of bad and of good documents rejected wins, ties going to the more lenient one;
    None if no cutoff is proven or none rejects a larger share of the bad."""
    best, chosen = 0.0, None
    n, n_bad = int(good.sum()), max(1, int(bad.sum()))
    for cutoff in range(len(good) - 2, -1, -1):
        lost = int(good[cutoff + 1 :].sum())
        if not n or at_most(lost, n, max_rejected) > level:
            break
        gain = bad[cutoff + 1 :].sum() / n_bad - lost / n
        if gain > best + 1e-12:
            best, chosen = gain, cutoff
    return chosen


def order_steps(poor: np.ndarray) -> np.ndarray:
    """Rank the steps of all rules, given how many poor documents lie at each (rules x steps): those
    of higher rank are rejected first, those of rank 0 never. Next in turn is always the rule that
    catches the most further poor documents for each step that its cutoff is lowered."""
    ranks = np.zeros(poor.shape, np.int64)
    tops, next_rank = [poor.shape[1]] * len(poor), poor.size
    while True:
        moves = []
        for rule, counts in enumerate(poor):
            caught = np.cumsum(counts[1 : tops[rule]][::-1])
            if caught.any():
                rate = caught / np.arange(1, len(caught) + 1)
                moves.append((rate.max(), -rule, int(rate.argmax()) + 1))
        if not moves:
            return ranks
        _, rule, n = max(moves)
        tops[-rule] -= n
        ranks[-rule, tops[-rule] : tops[-rule] + n] = np.arange(next_rank - n, next_rank)
        next_rank -= n


def pool_small(n_good: dict, max_rejected: float, level: float) -> list[list]:
    """Group strata so that each group has enough good documents to prove a cutoff that rejects none
    of them. As many of the largest as possible stand alone and the others are pooled; strata
    without good documents are left out, as nothing could be proven for them."""
    names = sorted((s for s, n in n_good.items() if n), key=lambda s: (-n_good[s], str(s)))
    for alone in range(len(names), -1, -1):
        groups = [[s] for s in names[:alone]] + [names[alone:]] * (alone < len(names))
        smallest = min((sum(n_good[s] for s in g) for g in groups[-2:]), default=0)
        if groups and at_most(0, smallest, max_rejected) <= level / len(groups):
            return groups
    return []


@dataclass
class Cutoffs:
    """Step above which each rule rejects, by stratum and rule."""

    steps: dict[tuple[str | None, str], int] = field(default_factory=dict)

    def rejects(self, m: Column, stratum: Column) -> Column:
        out = F.lit(False)
        for (name, rule), cutoff in sorted(self.steps.items(), key=str):
            out = out | (stratum.eqNullSafe(F.lit(name)) & (step(m, rule) > cutoff))
        return out


def fit_cutoffs(
    measured: DataFrame, labels: DataFrame, max_false_rejection: float = 0.02, level: float = 0.05
) -> Cutoffs:
    """Choose cutoffs from ``measured`` (doc_id, stratum, m) and ``labels`` (doc_id, quality).

    With probability 1 - level, all rules together reject at most ``max_false_rejection`` of the
    good documents (quality 1) in every stratum, pooled strata counting as one. Documents that the
    base rules reject don't count."""
    known = measured.join(one_label_each(labels, "quality"), "doc_id").where(~base_failed(F.col("m")))
    steps = F.array(*[step(F.col("m"), r) for r in RULES])
    known = stored(known.select("stratum", (F.col("label") > 0).alias("good"), steps.alias("steps")), "labelled-steps")
    counts = known.select("stratum", "good", F.posexplode("steps").alias("rule", "step"))
    n_good: Counter = Counter()
    poor: dict = {}
    for row in counts.groupBy("stratum", "good", "rule", "step").count().collect():  # at most strata x rules x 2 x (STEPS + 2) rows
        if row["good"]:
            n_good[row["stratum"]] += row["count"] * (row["rule"] == 0)
        else:
            poor.setdefault(row["stratum"], np.zeros((len(RULES), STEPS + 2), np.int64))[row["rule"], row["step"]] += row["count"]

    out = Cutoffs()
    groups = pool_small(n_good, max_false_rejection, level)
    ranks = [order_steps(sum((poor[s] for s in g if s in poor), np.zeros((len(RULES), STEPS + 2), np.int64))) for g in groups]
    if not groups:
        return out
    kind = StructType([StructField("of", measured.schema["stratum"].dataType), StructField("group", LongType()), StructField("ranks", ArrayType(ArrayType(LongType())))])
    table = measured.sparkSession.createDataFrame([(s, i, ranks[i].tolist()) for i, g in enumerate(groups) for s in g], kind)
    ranked = known.join(F.broadcast(table), F.col("stratum").eqNullSafe(F.col("of")))
    # The first of its shares to be rejected decides a document's rank.
    rank = F.greatest(*[F.get(F.get("ranks", F.lit(i)), F.get("steps", F.lit(i))) for i in range(len(RULES))])
    found = np.zeros((len(groups), 2, len(RULES) * (STEPS + 2)), np.int64)
    for row in ranked.groupBy("group", "good", rank.alias("rank")).count().collect():  # at most as many rows as found has places
        found[row["group"], int(row["good"]), row["rank"]] = row["count"]
    for group, rank_of, (bad, good) in zip(groups, ranks, found):
        cutoff = choose_cutoff(good, bad, max_false_rejection, level / len(groups))
        for rule, rejected in zip(RULES, rank_of > (len(good) if cutoff is None else cutoff)):
            if rejected.any():
                out.steps.update({(s, rule): int(rejected.argmax()) - 1 for s in group})
    return out


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **limits: float) -> tuple[DataFrame, str, Column]:
    """Measure ``docs`` and fit cutoffs; returns the frame with a struct column of measures, that
    column's name, and the condition under which a document is kept. Any columns may be null: a
    null text has no words and fails the base rules, a null stratum is a stratum of its own."""
    narrow = docs.select("doc_id", F.col(stratum).alias("stratum"), "text")
    labelled = labels.where(F.col("quality").isNotNull()).select("doc_id").distinct()
    if labelled.count() <= SHARED_IDS:
        narrow = narrow.join(F.broadcast(labelled), "doc_id", "left_semi")
    measures = stored(add_from_text(narrow, "m", MEASURES_TYPE, measure).drop("text"), "quality-measures")
    cutoffs = fit_cutoffs(measures, labels, **limits)
    name = free_name(docs, "text_measures")
    m = F.col(name)
    kept = ~base_failed(m) & ~cutoffs.rejects(m, F.col(stratum))
    return add_from_text(docs, name, MEASURES_TYPE, measure), name, kept


def keep_good(docs: DataFrame, labels: DataFrame, **limits: float) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their columns unchanged."""
    measured, name, kept = judge(docs, labels, **limits)
    return measured.where(kept).drop(name)


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured, name, kept = judge(docs, read_table(spark, tables_dir, "labels"))
    m = F.col(name)
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured.select("doc_id", *[m[c].alias(c) for c in shown], base_failed(m).alias("base_failed"), kept.alias("kept"))
