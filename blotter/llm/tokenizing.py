"""Batch tokenization with a `tokenizers` JSON file.

A byte-level BPE tokenizer never merges across the boundaries of its pre-tokenizer regex. Texts are therefore split
into pieces at a subset of those boundaries, and the token ids of each distinct piece are cached per task. The result
is identical to encoding the full text. Other tokenizer types encode full texts without caching.
"""

import json
import os
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from blotter.llm.batches import binary_array, lengths_to_offsets, flat_bytes

DEFAULT_FILE = "byte_bpe_50k.json"
# Target input size for each `Encoder.encode` call.
SLICE_BYTES = 4 << 20

_MAX_REMEMBERED_BYTES = 24 << 20
_PIECES_PER_RUN = 64
_TEXTS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with each task so executors do not need the tokenizer file."""

    definition: str
    token_lengths: np.ndarray
    is_piecewise: bool

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a `tokenizers` JSON file, defaulting to `DEFAULT_FILE` under $TOKENIZER_DIR."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text(encoding="utf-8")
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        token_to_id = (
            vocab
            if isinstance(vocab, dict)
            else {token: index for index, (token, _) in enumerate(vocab)}
        )
        token_to_id = token_to_id | {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        lengths = np.zeros(max(token_to_id.values()) + 1, np.int32)
        lengths[list(token_to_id.values())] = list(map(len, token_to_id))
        return cls(definition, lengths, _is_plain_byte_level(config))

    def id_type(self, end_id: int) -> np.dtype:
        """Return little-endian uint16 if it fits every token id and `end_id`, otherwise uint32."""
        return np.dtype(
            "<u2" if max(len(self.token_lengths) - 1, end_id) < 1 << 16 else "<u4"
        )


class Encoder:
    """Per-task text encoder. Adds no special tokens except `end_id` and treats any in the input as plain text."""

    def __init__(self, vocabulary: Vocabulary, end_id: int):
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._id_type = vocabulary.id_type(end_id)
        self._is_piecewise = vocabulary.is_piecewise
        self._token_bytes = vocabulary.token_lengths
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, with `end_id` appended to each text."""
        ids, offsets = (
            self._encode_by_pieces(texts)
            if self._is_piecewise
            else self._encode_whole(texts)
        )
        # Otherwise Arrow retains the hash table's memory for the lifetime of the Spark worker.
        pa.default_memory_pool().release_unused()
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._piece_ids = pa.array([], pa.binary())

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_pylist()
        id_chunks = [np.empty(0, self._id_type)]
        lengths = []
        for start in range(0, len(strings), _TEXTS_PER_CALL):
            batch = strings[start : start + _TEXTS_PER_CALL]
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            id_chunks.append(np.fromiter(chain.from_iterable(encoded), self._id_type))
            lengths += map(len, encoded)
        return np.concatenate(id_chunks), lengths_to_offsets(lengths)

    def _encode_by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._pieces.nbytes + self._piece_ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        data, text_offsets = flat_bytes(texts)
        is_boundary = _is_word_start(data) | _is_word_end(data)
        is_boundary[text_offsets] = True
        splits = np.flatnonzero(is_boundary)

        n_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays(
            [self._pieces, binary_array(data, splits)]
        ).dictionary_encode()
        self._pieces = dict_encoded.dictionary
        self._piece_ids = pa.concat_arrays(
            [self._piece_ids, self._encode_pieces(self._pieces[n_cached:])]
        )

        id_bytes, id_offsets = flat_bytes(
            self._piece_ids.take(dict_encoded.indices[n_cached:])
        )
        return (
            id_bytes.view(self._id_type),
            id_offsets[np.searchsorted(splits, text_offsets)] // self._id_type.itemsize,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode concatenated pieces to reduce overhead, then split the ids back into pieces by byte offset."""
        data, offsets = flat_bytes(pieces)
        is_run_start = ~_is_word_start(data)[offsets] | (
            np.arange(len(offsets)) % _PIECES_PER_RUN == 0
        )
        ids, _ = self._encode_whole(binary_array(data, offsets[is_run_start]))
        return binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _is_word_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by a known non-whitespace character. These always start a token."""
    next_bytes = data[1:]
    # In UTF-8, every non-ASCII whitespace character has the lead byte C2, E1, E2 or E3.
    is_non_whitespace = (
        (next_bytes > 0x20)
        & (next_bytes != 0xC2)
        & ((next_bytes < 0xE1) | (next_bytes > 0xE3))
    )
    mask = np.zeros(len(data) + 1, bool)
    mask[: len(next_bytes)] = (data[:-1] == 0x20) & is_non_whitespace
    return mask


def _is_word_end(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII non-letters that directly follow an ASCII letter."""
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return mask


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer is a lossless byte-level BPE with the standard split regex and no normalization."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(token["special"] for token in config.get("added_tokens", []))
    )
