"""Token ids of texts as flat bytes, made with a pretrained tokenizer."""

from __future__ import annotations

import functools
import os
import string
import unicodedata

import numpy as np
from pyspark.sql import SparkSession

#: Words whose ids a process remembers; at the limit it forgets those not used since the last time.
REMEMBERED_WORDS = 600_000
END_ID = 1

#: Byte-level vocabularies write each byte as one visible character: itself where it is visible in
#: Latin-1, else one of the characters from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
_VISIBLE = {b: 256 + i for i, b in enumerate(_HIDDEN)}


def default_tokenizer() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class WordIds(dict):
    """Maps a word's UTF-8 bytes to its ids as little-endian unsigned 32-bit integers.

    For tokenizers that drop white space and lower-case letters: the ids of a text are then those
    of its words in turn, and most words of a text have been seen before. A new word of Latin
    letters, with or without marks behind it, goes straight to the vocabulary's model, which is
    several times faster than the whole tokenizer; anything else takes the usual way."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.older: dict[bytes, bytes] = {}
        trial = "Plain words, ÉTÉ Maß!! naïve ends%%%"
        if b"".join(map(self.__getitem__, trial.encode().split())) != self.encode(trial):
            raise ValueError("this tokenizer doesn't encode a text word by word")

    def encode(self, text: str) -> bytes:
        return _bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word) or self._new(word.decode("utf-8", "replace"))
        if len(word) <= 64:
            self[word] = ids
        return ids

    def _new(self, word: str) -> bytes:
        stem = word.rstrip(string.punctuation)
        if not stem.isalpha() or max(stem) >= "ɐ":
            return self.encode(word)
        if len(stem) < len(word):
            return self[stem.encode()] + self[word[len(stem) :].encode()]
        lower = "".join(map(str.lower, unicodedata.normalize("NFC", word)))
        if not lower.isalpha():
            return self.encode(word)
        return _bytes([t.id for t in self.model.tokenize(lower.encode().decode("latin-1").translate(_VISIBLE))])

    def of_text(self, text: str | None, end_id: int = END_ID) -> bytes:
        """The ids of a whole text (null: none), then ``end_id``."""
        return b"".join(map(self.__getitem__, (text or "").encode("utf-8", "replace").split())) + _bytes([end_id])


@functools.lru_cache(maxsize=1)
def _ids_of(definition: str) -> WordIds:
    return WordIds(definition)


def share_tokenizer(spark: SparkSession, path: str | None):
    """A function for tasks that returns the WordIds of their process, which later tasks use again.
    The definition is sent along, so executors need no file of their own."""
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    return lambda: _ids_of(definition.value)
