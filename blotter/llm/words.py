"""Vectorized 64-bit hashing of words and n-grams for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.batches import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    flat_bytes,
    mix64,
    positions_within_runs,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """Concatenated word hashes for a batch of texts, with per-text offsets in `bounds`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def of_text(self, index: int) -> np.ndarray:
        """Return the word hashes of the text at `index`."""
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def ngrams(self, max_n: int) -> list[np.ndarray]:
        """Hash the n-gram ending at each word for n from 1 to `max_n`, truncating at the start of each text."""
        text_starts = self.bounds[:-1][self.counts > 0]
        ngram_hashes = [self.hashes]
        for _ in range(max_n - 1):
            context = np.roll(ngram_hashes[-1], 1)
            context[text_starts] = 0
            ngram_hashes.append(mix64(context * GOLDEN_GAMMA + self.hashes))
        return ngram_hashes


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    data, offsets = flat_bytes(pc.ascii_lower(texts))
    return _hash_runs(
        data, offsets, (data != 0x20) & ~_in_range(data, 0x09, 0x0D), offsets
    )


def tokenize_normalized(texts: pa.Array) -> Words:
    """Lowercase, split on whitespace and common punctuation, and hash each word. Each Han character is one word."""
    data, offsets = flat_bytes(pc.utf8_lower(texts))
    word_mask = (
        _in_range(data, ord("a"), ord("z"))
        | _in_range(data, ord("0"), ord("9"))
        | (data >= 0x80)
    )
    char_starts = np.flatnonzero(data >= 0xC2)
    byte1 = data[char_starts]
    byte2 = data[char_starts + 1]
    # Match by UTF-8 prefix, in order: U+0080 to U+00BF; U+2000 to U+207F and U+3000 to U+303F; U+4000 to U+9FFF.
    two_byte_punct = char_starts[byte1 == 0xC2]
    three_byte_punct = char_starts[
        ((byte1 == 0xE2) & (byte2 <= 0x81)) | ((byte1 == 0xE3) & (byte2 == 0x80))
    ]
    han_starts = char_starts[_in_range(byte1, 0xE4, 0xE9)]
    word_mask[two_byte_punct[:, None] + np.arange(2)] = False
    word_mask[three_byte_punct[:, None] + np.arange(3)] = False
    return _hash_runs(
        data, offsets, word_mask, np.concatenate([offsets, han_starts, han_starts + 3])
    )


def _in_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return (data >= low) & (data <= high)


def _hash_runs(
    data: np.ndarray,
    text_offsets: np.ndarray,
    word_mask: np.ndarray,
    split_points: np.ndarray,
) -> Words:
    """Hash each contiguous run of bytes in `word_mask` in 8-byte blocks, also splitting runs at `split_points`."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
    is_boundary[split_points] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(word_mask[boundaries[:-1]])
    starts = boundaries[word_runs]
    lengths = boundaries[word_runs + 1] - starts

    windows = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def hash_block(start: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            (windows[start] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])
            + bytes_left.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_block(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_blocks)
    offsets = 8 * (positions_within_runs(n_extra_blocks) + 1)
    hashes[long_words] += np.add.reduceat(
        hash_block(starts[word_indices] + offsets, lengths[word_indices] - offsets),
        lengths_to_offsets(n_extra_blocks)[:-1],
    )
    return Words(hashes, np.searchsorted(starts, text_offsets))
