"""Tests that piecewise encoding produces the same token IDs as encoding the full text."""

import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blotter.llm import tokenizing
from blotter.llm.tokenizing import Encoder, Vocabulary
from tests.llm.samples import make_edge_case_documents

FRAGMENTS = [
    *"aZé漢9.'\n\t\r\x00\x1c\x85\u00a0\u1680\u2003\u3000—",
    " ",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary, 7)


def encode(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(encoder, plain_ids, texts):
    assert encode(encoder, texts) == [[*plain_ids(text), 7] for text in texts]


def test_token_ids_are_correct_after_cache_eviction(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 500)
    large_id_encoder = Encoder(vocabulary, 70_000)
    for _, text in make_edge_case_documents():
        assert encode(large_id_encoder, [text or ""]) == [[*plain_ids(text), 70_000]]


def test_non_piecewise_tokenizer_encodes_full_text():
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    vocabulary = Vocabulary.load(path)
    text = "Words, and  MORE words."
    assert not vocabulary.is_piecewise
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode(Encoder(vocabulary, 1), [text, ""]) == [[*expected, 1], [1]]
