"""Predict a document's language: first its family, then the language within the family.

Texts are compared by the shares of their byte triples, lower-cased and hashed into SLOTS. One
linear support vector machine for each family tells it from the others. Within a family, one for
each pair of languages decides between the two, and the language that wins most pairs is taken,
so the small differences between close relatives are never weighed against those to the rest.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from logyard.llm.fitting import draw, fit, remainder, sampled
from logyard.llm.tables import add_from_text, read_table
from logyard.llm.words import text_bytes

SLOTS = 1 << 14
#: Documents of each language used for training, at most.
SAMPLE = 300
UNDETERMINED = "und"

#: Languages by family, as ISO 639-1 codes. Languages not listed form one family of their own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "finnic": "et fi",
    "turkic": "az kk ky tr uz",
    "indic": "bn gu hi mr ne pa ur",
}

PREDICTION = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
#: Digits and marks say little about a language: all count as a space.
for _a, _b in ((0, 65), (91, 97), (123, 128)):
    _LOWER[_a:_b] = 32


def profile(texts: pa.Array) -> np.ndarray:
    """For each text the counts of its byte triples by slot, scaled to length 1."""
    data, offsets = text_bytes(texts)
    b = _LOWER[data]
    slot = np.zeros(len(b), np.int64)
    slot[1:-1] = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - SLOTS.bit_length() + 1))
    slot[offsets[:-1][offsets[:-1] < len(b)]] = 0  # triples across two texts
    slot[offsets[1:][offsets[1:] > 0] - 1] = 0
    text = np.repeat(np.arange(len(texts)) * SLOTS, np.diff(offsets))
    counts = np.bincount(text + slot, minlength=len(texts) * SLOTS).reshape(-1, SLOTS).astype(np.float32)
    counts[:, 0] = 0
    return counts / np.maximum(np.sqrt(np.einsum("ij,ij->i", counts, counts)), 1)[:, None]


def separate(x: np.ndarray, positive: np.ndarray, steps: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last is the bias) of a linear support vector machine with squared hinge loss,
    both sides counting alike, by accelerated gradient steps. Rows of ``x`` have length 1."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w, bias = np.zeros(x.shape[1], np.float32), 0.0
    ahead, ahead_bias = w, bias
    for k in range(steps):
        pull = share * y * np.maximum(0, 1 - y * (x @ ahead + ahead_bias))
        new = ahead * (1 - 0.2 * penalty) + 0.4 * (pull @ x)
        new_bias = ahead_bias + 0.4 * float(pull.sum())
        speed = k / (k + 3)
        ahead, ahead_bias = new + speed * (new - w), new_bias + speed * (new_bias - bias)
        w, bias = new, new_bias
    return np.append(w, np.float32(bias))


@dataclass
class LanguageModel:
    """``deciders`` holds a column of weights for each family, then for each pair of languages."""

    families: list[list[str]]
    deciders: np.ndarray = field(repr=False)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and how sure it is, from 0 to 1; ``und`` and 0 for a null text
        or one without letters."""
        x = profile(texts)
        margins = x @ self.deciders[:-1] + self.deciders[-1]
        family = margins[:, : len(self.families)].argmax(axis=1)
        sure = _sigmoid(margins[np.arange(len(x)), family]) if len(self.families) > 1 else np.ones(len(x))
        names = np.empty(len(x), object)
        column = len(self.families)
        for i, languages in enumerate(self.families):
            votes = np.zeros((len(x), len(languages)))
            for a, b in combinations(range(len(languages)), 2):
                first = _sigmoid(margins[:, column])
                votes[:, a] += (first >= 0.5) + first / len(languages)
                votes[:, b] += (first < 0.5) + (1 - first) / len(languages)
                column += 1
            mine = family == i
            best = votes.argmax(axis=1)
            names[mine] = np.array(languages, object)[best[mine]]
            if len(languages) > 1:
                top = votes.max(axis=1) / (len(languages) - 1) / (1 + 1 / len(languages))
                sure[mine] *= top[mine]
        for i, text in enumerate(_without_letters(texts)):
            if text:
                names[i], sure[i] = UNDETERMINED, 0.0
        return names.tolist(), sure


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(4 * margin.astype(np.float64), -30, 30)))


def _without_letters(texts: pa.Array) -> list[bool]:
    data, offsets = text_bytes(texts)
    plain = np.zeros(256, bool)
    plain[65:91] = plain[97:123] = True
    seen = np.concatenate([[0], np.cumsum(plain[data])])[offsets]
    found = seen[1:] > seen[:-1]
    return [not f and not any(map(str.isalpha, texts[i].as_py() or "")) for i, f in enumerate(found)]


def in_groups(texts: pa.Array, rows: int = 256):
    return (texts.slice(a, rows) for a in range(0, len(texts), rows))


def train(texts: pa.Array, labels: list[str]) -> LanguageModel:
    known = sorted(set(labels))
    of = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
    groups: dict[str, list[str]] = {}
    for language in known:
        groups.setdefault(of.get(language, "other"), []).append(language)
    families = list(groups.values()) or [[UNDETERMINED]]
    x = np.concatenate([profile(part) for part in in_groups(texts)] or [np.zeros((0, SLOTS), np.float32)])
    y = np.array(labels, object)
    deciders = [separate(x, np.isin(y, f)) for f in families]
    for f in families:
        for a, b in combinations(f, 2):
            mine = (y == a) | (y == b)
            deciders.append(separate(x[mine], y[mine] == a))
    return LanguageModel(families, np.stack(deciders, axis=1))


def fit_languages(documents: DataFrame, usable: Column | None = None, sample: int = SAMPLE) -> LanguageModel:
    """Train on at most about ``sample`` documents of each value of ``lang`` among ``usable`` rows;
    null ids, languages and texts aren't used."""
    known = documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    known = known.where(usable) if usable is not None else known
    labelled = known.select("doc_id", F.col("lang").alias("label"), F.octet_length("text").alias("size"))
    rows = sampled(documents, draw(labelled, sample))
    return fit(rows, lambda table: train(table["text"].combine_chunks(), table["label"].to_pylist()))


def add_languages(docs: DataFrame, model: LanguageModel, name: str) -> DataFrame:
    """Append a struct of the predicted language and its score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> pa.Array:
        found = [shared.value.predict(part) for part in in_groups(batch.column("text"))]
        names, scores = [n for f in found for n in f[0]], np.concatenate([f[1] for f in found])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return add_from_text(docs, name, PREDICTION, predict)


def run_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model that has seen three quarters of them at most."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = remainder("doc_id", 4) == 2
    found = add_languages(docs.select("doc_id", "text"), fit_languages(docs, ~held_out), "found")
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")
