"""Tests for word tokenization and hashing against a regex reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.words import Words, tokenize_normalized, tokenize_whitespace


def assert_words_match(words: Words, expected: list[list]) -> None:
    assert words.counts.tolist() == [len(doc) for doc in expected]
    tokens = [word for doc in expected for word in doc]
    assert (
        len(set(zip(tokens, words.hashes.tolist())))
        == len(set(tokens))
        == len(set(words.hashes.tolist()))
    )


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé\x00 \t\n\x0b\x1c\u00a0", max_size=40), max_size=6))
def test_tokenize_whitespace_splits_on_ascii_whitespace_only(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()) for text in texts
    ]
    assert_words_match(
        tokenize_whitespace(pa.array(["passed over", *texts])[1:]), expected
    )


def test_tokenize_normalized_ignores_case_and_punctuation():
    texts = [
        "Été, “ÉTÉ”—été!",
        "",
        "a1\u00a0b。漢字c",
        "abcdefgh12345678 12345678abcdefgh abcdefgh12345678x",
    ]
    expected = [["été"] * 3, [], ["a1", "b", "漢", "字", "c"], texts[3].split()]
    assert_words_match(tokenize_normalized(pa.array(texts)), expected)


def test_ngrams_respect_word_order_and_document_boundaries():
    words = tokenize_whitespace(pa.array(["a b a b", "", "b a", "a b"]))
    expected = [["a", "ab", "ba", "ab"], [], ["b", "ba"], ["a", "ab"]]
    assert_words_match(Words(words.ngrams(2)[1], words.bounds), expected)
