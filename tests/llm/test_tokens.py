"""Word-by-word ids equal those of the whole text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logyard.llm.tokens import WordIds, default_tokenizer


@pytest.fixture(scope="module")
def ids():
    with open(default_tokenizer(), encoding="utf-8") as f:
        return WordIds(f.read())


# Made-up texts with the marks, accents and spaces that could join or part words.
PIECES = ["don't", "'s", "we'll", "Straße", "ÉTÉ", "é", "x́,", "İx", "ΟΔΟΣ", "ab12", "%%%", "a-b", "<|endoftext|>", "foo<|endoftext|>.", "中文", "a b", " ", "ﬁ", "한글", "\x1c", "!!", "Ünï.", "ª", "ǅ"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PIECES), st.text(max_size=6)), max_size=12), st.sampled_from([" ", "\n", "\t ", ""]))
def test_ids_of_words_are_ids_of_the_text(ids, parts, gap):
    text = gap.join(parts)
    assert ids.of_text(text) == ids.encode(text) + b"\x01\x00\x00\x00"


def test_null_and_empty_texts_hold_the_end_id_alone(ids):
    assert ids.of_text(None) == ids.of_text("") == ids.of_text(" \n") == b"\x01\x00\x00\x00"
