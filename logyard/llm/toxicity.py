"""Score documents for toxicity after undoing the spellings that hide abusive words.

Hidden words are restored as in a noisy channel. A suspicious stretch of text ("1d10t", "s.c.u.m",
"looooser") spans a lattice: a look-alike may stand for a letter, a separator for nothing or for a
word's end, and a repeated letter may be one too many. The Viterbi path through the lattice under
a character language model of the whole corpus is the restored text.

What counts as abusive is learned: the beginnings of words, and whole short or long words, found so much
more often in toxic training documents that chance can't explain it, after correcting for all that were tried. The
strongest evidence in the original and the restored words gives a document's score.
"""

from __future__ import annotations

import hashlib
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from logyard.llm.fitting import copy_keys, draw, first_of_copies, fit, remainder, sampled, with_sizes
from logyard.llm.quality_rules import at_most
from logyard.llm.tables import add_from_text, one_label_each, read_table
from logyard.llm.words import FOLDED_VALUES, hash_spans, in_slices, split_words, text_bytes

TOXIC_SCORE = 0.7
#: Labelled documents used for training, for each label at most.
SAMPLE = 6000
#: Bytes of the word beginnings that can be evidence; shorter and longer words count as a whole too.
BEGINNINGS = range(4, 13)
#: Words whose reading or evidence a task remembers, and their greatest length.
REMEMBERED, REMEMBERED_LENGTH = 200_000, 64

#: Letters that digits and marks stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "co"}
#: Characters that don't show: zero-width ones, marks of direction and the soft hyphen.
INVISIBLE = "\u200b\u200c\u200d\u200e\u200f\u2060\ufeff\u00ad"
SEPARATORS = " .-_*"
COST = {"look-alike": 1.0, "repeat": 2.0, "word's end": 3.0, "word's end at a lone mark": 1.0, "mark": 9.0, "any letter": 3.0}

#: The language model's symbols: 0 for anything but letters, 1-26 for a-z, 27-31 for bytes of others.
SYMBOLS = 32
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:192] = 28 + np.arange(64) % 4
_SYMBOL[192:] = 27
_SYMBOL_OF = _SYMBOL.tolist()
_NOT_LETTER = _SYMBOL == 0
_ASCII_LETTER = (_SYMBOL > 0) & (_SYMBOL < 27)
_DIGIT, _MARK, _SEPARATOR = (np.isin(np.arange(256), [ord(c) for c in s]) for s in ("01345789", "@$!|+", ".-_*("))


def count_triples(documents: DataFrame) -> np.ndarray:
    """How often each three symbols follow one another in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in in_slices(batches):
            s = _SYMBOL[text_bytes(batch.column("text"))[0]]
            total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "n"])

    counts = documents.select("text").mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    out = np.zeros(SYMBOLS**3)
    for row in counts.collect():  # SYMBOLS ** 3 rows at most
        out[row["triple"]] = row["n"]
    return out


def log_chances(triples: np.ndarray) -> np.ndarray:
    """Log chance of a symbol after two others, backing off to the symbol before and to none."""
    c3 = triples.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    c2, c1 = c3.sum(axis=0), c3.sum(axis=(0, 1))
    p1 = (c1 + 1) / (c1.sum() + SYMBOLS)
    p2 = (c2 + 5 * p1) / (c2.sum(axis=1, keepdims=True) + 5)
    return np.log((c3 + 5 * p2) / (c3.sum(axis=2, keepdims=True) + 5))


class Restorer:
    """Finds the most likely text behind a disguised one."""

    def __init__(self, chances: np.ndarray):
        self.chances = chances.tolist()
        self.known: dict[str, str] = {}

    def arcs(self, text: str, i: int) -> list[tuple[str, float]]:
        """What the character may stand for, with the cost of each reading."""
        c = text[i]
        if c in INVISIBLE:
            return [("", 0.0)]
        if c in SEPARATORS:
            # Marks between all letters hide a word; a lone one is more often a hyphen or a full stop.
            lone = not any(x in SEPARATORS for x in text[max(0, i - 2) : max(0, i - 1)] + text[i + 2 : i + 3])
            out = [("", 0.0), (" ", COST["word's end at a lone mark" if lone else "word's end"])]
            # A lone star may also stand for the letter that it replaces.
            return out + [(x, COST["any letter"]) for x in string.ascii_lowercase] if lone and c == "*" else out
        if c in LOOKALIKES:
            out = [(x, COST["look-alike"]) for x in LOOKALIKES[c]] + [(" ", COST["mark"])]
        else:
            out = [(c if c.isalpha() else " ", 0.0)]
        if text[i - 1 : i] == c:
            out.append(("", COST["repeat"]))
        return out

    def __call__(self, text: str) -> str:
        text = text.lower()
        if len(text) > REMEMBERED_LENGTH:
            return self.decode(text)
        if text not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[text] = self.decode(text)
        return self.known[text]

    def decode(self, text: str) -> str:
        # For each last two symbols: the least cost so far and the path, as links back to its start.
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for i in range(len(text)):
            arcs = self.arcs(text, i)
            new: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, path) in paths.items():
                for out, extra in arcs:
                    x, y, total = a, b, cost + extra
                    for symbol in (_SYMBOL_OF[byte] for byte in out.encode()):
                        total -= self.chances[x][y][symbol]
                        x, y = y, symbol
                    if (x, y) not in new or total < new[x, y][0]:
                        new[x, y] = total, (path, out) if out else path
            paths = new
        path = min(((cost - self.chances[a][b][0], path) for (a, b), (cost, path) in paths.items()), key=lambda p: p[0])[1]
        parts = []
        while path:
            path, out = path
            parts.append(out)
        return "".join(reversed(parts))


def suspicious(texts: pa.Array) -> list[list[str]]:
    """The stretches of each text that may hide words: words with a look-alike beside a letter, a
    doubled letter, a mark between letters or an invisible character, and three single characters or more in a row."""
    t = split_words(texts)
    d = np.concatenate([t.data, np.zeros(4, np.uint8)])
    n = len(t.data)
    letter = _ASCII_LETTER[d]
    odd = (_DIGIT | _MARK)[d[:n]] & letter[1 : n + 1]
    odd[1:] |= _DIGIT[d[1:n]] & letter[: max(0, n - 1)]
    odd |= letter[:n] & letter[1 : n + 1] & ((d[:n] | 32) == (d[1 : n + 1] | 32))
    odd |= (d[:n] >= 0xC0) & (d[:n] == d[2 : n + 2]) & (d[1 : n + 1] == d[3 : n + 3])  # letters of two bytes
    shown = (d[:n] == 0xE2) & (d[1 : n + 1] == 0x80) & (d[2 : n + 2] >= 0x8B) & (d[2 : n + 2] <= 0x8F)
    shown |= (d[:n] == 0xE2) & (d[1 : n + 1] == 0x81) & (d[2 : n + 2] == 0xA0)
    odd |= shown | (d[:n] == 0xC2) & (d[1 : n + 1] == 0xAD) | (d[:n] == 0xEF) & (d[1 : n + 1] == 0xBB) & (d[2 : n + 2] == 0xBF)
    odd |= ~_NOT_LETTER[d[:n]] & _SEPARATOR[d[1 : n + 1]] & ~_NOT_LETTER[d[2 : n + 2]]
    word_of = np.searchsorted(t.starts, np.flatnonzero(odd), "right") - 1
    single = (t.ends - t.starts == 1) & (letter | (_DIGIT | _MARK)[d])[t.starts]
    same_text = np.ones(len(t.starts), bool)
    same_text[t.first[:-1][np.diff(t.first) > 0]] = False
    joined = np.append(single[1:] & single[:-1] & same_text[1:], False) if len(single) else single
    runs = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
    spans = [(a, b) for a, b in runs.reshape(-1, 2).tolist() if b - a >= 2] + [(w, w) for w in dict.fromkeys(word_of.tolist())]
    out: list[list[str]] = [[] for _ in range(len(t))]
    first, last = np.array(spans, np.int64).reshape(-1, 2).T
    data, of = t.data.tobytes(), np.searchsorted(t.first, first, "right") - 1
    for i, a, b in zip(of.tolist(), t.starts[first].tolist(), t.ends[last].tolist()):
        out[i].append(data[a:b].decode("utf-8", "replace"))
    return out


def beginnings(word: bytes) -> Iterable[bytes]:
    """What of a word can be evidence. A whole word has a space in it, which no beginning has; of a long one
    the rest counts by its digest, so that evidence is short however long words are."""
    if len(word) < BEGINNINGS[0]:
        return (word + b" ",)
    found = [word[:n] for n in BEGINNINGS if n <= len(word)]
    if len(word) > BEGINNINGS[-1]:
        found.append(found[-1] + b" " + hashlib.blake2b(word, digest_size=8).digest())
    return found


def shorter(beginning: bytes) -> bytes:
    """The beginning that every word with this one has as well."""
    return beginning[: min(len(beginning) - 1, BEGINNINGS[-1])]


def letter_words(text: str) -> set[bytes]:
    """The distinct runs of letters, lower-cased as far as they are ASCII."""
    return set(text.encode("utf-8", "replace").lower().translate(_BLANKED).split())


_BLANKED = bytes(32 if gap else b for b, gap in enumerate(_NOT_LETTER))


@dataclass
class Evidence:
    """Chance of toxicity given each known beginning of a word, and given none of them."""

    chances: dict[bytes, float]
    otherwise: float
    known: dict[bytes, float] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        # A word can only be evidence if its first bytes are those of a known beginning.
        self.possible = np.zeros(1 << 20, bool)
        roots = sorted({b[: BEGINNINGS[0]].rstrip() for b in self.chances})
        joined = np.frombuffer(b"".join(roots), np.uint8)
        ends = np.cumsum([len(r) for r in roots], dtype=np.int64)
        starts = np.concatenate([[0], ends])[:-1]
        self.possible[(hash_spans(joined, starts, ends, FOLDED_VALUES) >> np.uint64(44)).astype(np.int64)] = True

    def of_word(self, word: bytes) -> float:
        chance = self.known.get(word)
        if chance is None:
            chance = max((self.chances.get(b, 0.0) for b in beginnings(word)), default=0.0)
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            if len(word) <= REMEMBERED_LENGTH:
                self.known[word] = chance
        return chance

    def strongest(self, texts: pa.Array) -> np.ndarray:
        t = split_words(texts, _NOT_LETTER)
        root = hash_spans(t.data, t.starts, np.minimum(t.ends, t.starts + BEGINNINGS[0]), FOLDED_VALUES) >> np.uint64(44)
        out = np.full(len(t), self.otherwise)
        found = np.flatnonzero(self.possible[root.astype(np.int64)])
        of = np.searchsorted(t.first, found, "right") - 1
        data = t.data.tobytes().lower()
        for i, a, b in zip(of.tolist(), t.starts[found].tolist(), t.ends[found].tolist()):
            out[i] = max(out[i], self.of_word(data[a:b]))
        return out


def restored_words(texts: pa.Array, restore: Restorer) -> pa.Array:
    """The distinct words of each text, those behind disguises included."""
    hidden = suspicious(texts)
    words = [sorted(letter_words(" ".join([text or "", *map(restore, more)]))) for text, more in zip(texts.to_pylist(), hidden)]
    return pa.array(words, pa.list_(pa.binary()))


def learn(documents: Iterable[list[bytes]], labels: list[int], level: float = 0.5) -> Evidence:
    """Find the beginnings that tell toxic documents, given the words of each. ``level`` is the number of
    beginnings that chance alone is expected to put among them."""
    bags: tuple[list, list] = ([], [])
    for words, label in zip(documents, labels):
        bags[label > 0].append(words)
    clean, toxic = bags
    in_toxic = Counter(b for words in toxic for b in {b for w in words for b in beginnings(w)})
    tried = max(1, len(in_toxic))
    # A beginning that nearly always goes on in the same way says no more than the longer one, but
    # would also match other words.
    longer = Counter()
    for b, n in in_toxic.items():
        longer[shorter(b)] = max(longer[shorter(b)], n)
    candidates = {b: n for b, n in in_toxic.items() if n >= 3 and longer[b] < 0.8 * n}
    in_clean: Counter = Counter()
    for words in clean:
        in_clean.update({b for w in words for b in beginnings(w) if b in candidates})
    share = len(toxic) / max(1, len(clean) + len(toxic))
    chances = {}
    for b, n in candidates.items():
        m = in_clean[b]
        # The chance of n toxic documents or more among the n + m that have it.
        if n / (n + m) > share and at_most(m, n + m, 1 - share) * tried <= level:
            odds = 0.1 * ((n + 0.5) / (len(toxic) + 1)) / ((m + 0.5) / (len(clean) + 1))
            chances[b] = odds / (1 + odds)
    unseen = [sum(not any(b in chances for w in words for b in beginnings(w)) for words in bag) for bag in bags]
    odds = 0.1 * ((unseen[1] + 0.5) / (len(toxic) + 1)) / ((unseen[0] + 0.5) / (len(clean) + 1))
    return Evidence(chances, min(0.5, odds / (1 + odds)))


@dataclass
class ToxicityModel:
    chances: np.ndarray
    evidence: Evidence

    def __post_init__(self):
        self.restore = Restorer(self.chances)

    def score(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1; a null text or one without words scores like any without evidence."""
        restored = pa.array([" ".join(map(self.restore, found)) for found in suspicious(texts)], pa.large_string())
        return np.maximum(self.evidence.strongest(texts), self.evidence.strongest(restored))


def fit_toxicity(documents: DataFrame, labels: DataFrame, usable: Column | None = None, sample: int = SAMPLE) -> ToxicityModel:
    """Count characters over all ``documents``, and learn from at most about ``sample`` documents of
    each label among ``usable`` rows of ``labels`` (doc_id, toxic). Of near copies, repeated rows among
    them, one counts: others would make all its words look like evidence. Words are restored where the
    texts are read, and only these go on to the task that learns."""
    chances = log_chances(count_triples(documents))
    known = one_label_each(labels, "toxic")
    known = known.where(usable) if usable is not None else known
    restore = Restorer(chances)
    rows = sampled(documents, draw(with_sizes(known, documents), sample))
    rows = add_from_text(rows, "keys", ArrayType(LongType()), lambda batch: copy_keys(batch.column("text")))
    rows = add_from_text(rows, "words", ArrayType(BinaryType()), lambda batch: restored_words(batch.column("text"), restore))

    def train(table: pa.Table) -> Evidence:
        table = table.filter(pa.array(first_of_copies(table["keys"]), pa.bool_()))
        return learn(table["words"].to_pylist(), table["label"].to_pylist())

    return ToxicityModel(chances, fit(rows.drop("text"), train))


def add_scores(docs: DataFrame, model: ToxicityModel, name: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_from_text(docs, name, DoubleType(), lambda batch: pa.array(shared.value.score(batch.column("text"))))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with evidence from two thirds of the labelled ones at most."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 3) == 1
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    scored = add_scores(docs, model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
