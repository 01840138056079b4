"""A network bundled with its fitted feature encoding to prevent training-serving skew."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.model.network import Network
from blotter.model.vectors import to_sparse

# Clipping limit, far above any real value but low enough to avoid overflow. Infinite inputs score 0 or 1, not NaN.
_MAX_SLOT_VALUE = 1e150
_ENCODE_CELLS = 1 << 20


class Slot(NamedTuple):
    """A min-max scaled feature, `(x - low) / (high - low)`, where x is a numeric field or a `category` indicator."""

    field: str
    category: str | None
    low: float
    high: float


class _OneHotBlock(NamedTuple):
    """The one-hot `slots` of a categorical field. `codes` holds each slot's index into the `known` categories."""

    known: pa.Array
    slots: np.ndarray
    codes: np.ndarray


class Classifier:
    """Scores Arrow batches containing every column in `fields`. Unseen categories activate no one-hot slot."""

    def __init__(self, inputs: Sequence[Slot], network: Network):
        if len(inputs) != network.sizes[0]:
            raise ValueError(
                f"{len(inputs)} slots do not fit a network with {network.sizes[0]} inputs"
            )
        self.inputs = tuple(inputs)
        self.network = network
        self.fields = list(dict.fromkeys(slot.field for slot in inputs))
        self._low = np.array([slot.low for slot in inputs], dtype=float)
        self._span = np.array([slot.high - slot.low for slot in inputs], dtype=float)
        self._numbers = [
            index for index, slot in enumerate(inputs) if slot.category is None
        ]
        categorical_fields = dict.fromkeys(
            slot.field for slot in inputs if slot.category is not None
        )
        self._blocks = {field: self._block(field) for field in categorical_fields}

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the probability of label 1 for each row, or NaN if a numeric feature is missing.

        Each category's contribution to the first layer is looked up to avoid materializing one-hot vectors.
        """
        weights = self.network.layers()[0].weights
        numeric_features = self._scaled_numbers(batch)
        numeric_weights = weights[self._numbers]
        lookups = []
        for field, block in self._blocks.items():
            scaled_weights = weights[block.slots] / self._span[block.slots, None]
            contributions = np.tile(
                -self._low[block.slots] @ scaled_weights, (len(block.known) + 1, 1)
            )
            np.add.at(contributions, block.codes, scaled_weights)
            lookups.append((contributions, _encode_categories(batch[field], block)))

        def project_inputs(row_indices: np.ndarray) -> np.ndarray:
            weighted_sums = numeric_features[row_indices] @ numeric_weights
            for contributions, codes in lookups:
                weighted_sums += contributions[codes[row_indices]]
            return weighted_sums

        return self.network.predict_weighted(len(batch), project_inputs)

    def encode(self, batch: pa.RecordBatch) -> pa.StructArray:
        """Encode each row as a sparse feature vector."""
        chunk_size = max(_ENCODE_CELLS // len(self.inputs), 1)
        chunks = (
            batch.slice(start, chunk_size)
            for start in range(0, max(len(batch), 1), chunk_size)
        )
        return pa.concat_arrays(
            [to_sparse(self._slot_values(chunk)) for chunk in chunks]
        )

    def _slot_values(self, batch: pa.RecordBatch) -> np.ndarray:
        features = np.empty((len(batch), len(self.inputs)))
        features[:, self._numbers] = self._scaled_numbers(batch)
        for field, block in self._blocks.items():
            one_hot = _encode_categories(batch[field], block)[:, None] == block.codes
            features[:, block.slots] = (one_hot - self._low[block.slots]) / self._span[
                block.slots
            ]
        return features

    def _scaled_numbers(self, batch: pa.RecordBatch) -> np.ndarray:
        numeric_features = np.empty((len(batch), len(self._numbers)))
        for column, slot in enumerate(self._numbers):
            numeric_features[:, column] = batch[self.inputs[slot].field].to_numpy(
                zero_copy_only=False
            )
        scaled = (numeric_features - self._low[self._numbers]) / self._span[
            self._numbers
        ]
        return np.clip(scaled, -_MAX_SLOT_VALUE, _MAX_SLOT_VALUE)

    def _block(self, field: str) -> _OneHotBlock:
        slots = [
            i
            for i, slot in enumerate(self.inputs)
            if slot.field == field and slot.category is not None
        ]
        categories = pa.array(
            [self.inputs[slot].category for slot in slots]
        ).dictionary_encode()
        return _OneHotBlock(
            categories.dictionary, np.array(slots), categories.indices.to_numpy()
        )


def _encode_categories(values: pa.Array, block: _OneHotBlock) -> np.ndarray:
    """Map values to category indices, using `len(block.known)` for unseen values."""
    return (
        pc.index_in(values, value_set=block.known)
        .fill_null(len(block.known))
        .to_numpy()
    )
