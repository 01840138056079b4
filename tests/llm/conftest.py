"""Tokenizer and latent space fixtures shared by the corpus tests."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from blotter.llm.latent import LatentSpace
from blotter.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def plain_ids(vocabulary) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that passes the whole text directly to the tokenizer."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def fitted_spaces(monkeypatch) -> list[LatentSpace]:
    """Capture the latent spaces fitted during the test."""
    spaces, original_fit = [], LatentSpace.fit

    def fit_and_record(*args) -> LatentSpace:
        spaces.append(original_fit(*args))
        return spaces[-1]

    monkeypatch.setattr(LatentSpace, "fit", fit_and_record)
    return spaces
