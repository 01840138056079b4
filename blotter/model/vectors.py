"""Task-local sparse feature vectors, with conversions between Arrow lists and small dense blocks."""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from blotter.functions.fields import NUMBER_FIELDS

VECTOR_TYPE = "struct<indices array<int>, values array<double>>"

# Sentinel index used to pad rows to the same length. The corresponding value is 0.
_PADDING = -1
# Numeric features come first in each vector and are populated in nearly every row.
_DENSE_SLOTS = len(NUMBER_FIELDS)
# Up to this many slots per entry, finding active slots with a boolean mask is cheaper than sorting the entries.
_SLOTS_PER_ENTRY = 64
# Mini-batches are densified in groups of about this many entries, small enough to fit in a CPU core's cache.
_ENTRIES_PER_BATCH = 1 << 15


class SparseRows:
    """Fixed-width sparse vectors. Indexing with an array of row indices returns a dense matrix.

    Accepts Arrow list arrays or the padded matrices returned by `to_padded`.
    """

    def __init__(
        self,
        indices: pa.Array | np.ndarray,
        values: pa.Array | np.ndarray,
        width: int,
        dtype: type = np.float64,
    ):
        is_padded = isinstance(indices, np.ndarray)
        self._indices, self._values = (
            (indices, values) if is_padded else to_padded(indices, values, dtype)
        )
        self._width = width

    @classmethod
    def stack(
        cls, chunks: Sequence[tuple[np.ndarray, np.ndarray]], width: int
    ) -> "SparseRows":
        """Concatenate multiple `to_padded` results row-wise."""
        max_length = max(indices.shape[1] for indices, _ in chunks)

        def pad_columns(chunk: np.ndarray, fill_value: int) -> np.ndarray:
            pad_width = max_length - chunk.shape[1]
            return (
                np.pad(chunk, ((0, 0), (0, pad_width)), constant_values=fill_value)
                if pad_width
                else chunk
            )

        indices = np.concatenate([pad_columns(chunk, _PADDING) for chunk, _ in chunks])
        return cls(
            indices,
            np.concatenate([pad_columns(chunk, 0) for _, chunk in chunks]),
            width,
        )

    def __len__(self) -> int:
        return len(self._indices)

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        active_slots, block = self.filled_columns(rows)
        dense = np.zeros((len(rows), self._width), self._values.dtype)
        dense[:, active_slots] = block
        return dense

    def every(self, step: int) -> "SparseRows":
        """Return every `step`-th row, starting with the first."""
        return SparseRows(self._indices[::step], self._values[::step], self._width)

    def filled_columns(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots active in any of the given rows, and a dense matrix of the rows limited to those slots."""
        indices = self._indices.take(rows, axis=0).astype(np.intp)
        if self._width > _SLOTS_PER_ENTRY * indices.size:
            active_slots = np.unique(indices[indices != _PADDING])
        else:
            is_active = np.zeros(self._width + 1, bool)
            is_active[indices.ravel()] = True
            active_slots = is_active[:_PADDING].nonzero()[0]
        # Padding indices are clipped to a scratch element at the end of the buffer.
        buffer = np.zeros(len(rows) * len(active_slots) + 1, self._values.dtype)
        slot_to_column = np.empty(self._width + 1, np.intp)
        slot_to_column[active_slots], slot_to_column[_PADDING] = np.arange(
            len(active_slots)
        ), len(buffer)
        flat_indices = slot_to_column.take(indices)
        flat_indices += (np.arange(len(rows)) * len(active_slots))[:, None]
        buffer.put(flat_indices, self._values.take(rows, axis=0), mode="clip")
        return active_slots, buffer[:-1].reshape(len(rows), len(active_slots))

    def batches(
        self, order: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the `filled_columns` result for each mini-batch of rows in `order`, vectorized across batches."""
        n_entries = batch_size * self._indices.shape[1]
        n_batches = _ENTRIES_PER_BATCH // max(n_entries, self._width, 1)
        n_grouped_rows = (
            len(order) - len(order) % (n_batches * batch_size) if n_batches else 0
        )
        if n_grouped_rows:
            # Each batch has one row in a slot lookup table, with column 0 reserved for padding.
            offsets = np.repeat(
                np.arange(n_batches) * (self._width + 1) - _PADDING, n_entries
            ).reshape(n_batches, n_entries)
            entry_rows = np.repeat(np.arange(batch_size), self._indices.shape[1])
            for rows in order[:n_grouped_rows].reshape(-1, n_batches * batch_size):
                yield from self._lay_out(rows, offsets, entry_rows)
        for start in range(n_grouped_rows, len(order), batch_size):
            yield self.filled_columns(order[start : start + batch_size])

    def times(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Multiply rows by `weights`, using a dense product for leading slots and slot-ordered lookups for the rest."""
        dense_block, sparse_columns = self._leading_and_others
        product = dense_block.take(rows, axis=0) @ weights[: dense_block.shape[1]]
        for slots, factors in sparse_columns:
            slot_weights = weights.take(slots.take(rows), axis=0)
            product += (
                slot_weights
                if factors is None
                else slot_weights * factors.take(rows)[:, None]
            )
        return product

    def _lay_out(
        self, rows: np.ndarray, offsets: np.ndarray, entry_rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield active slots and dense matrices for equal-sized batches. `entry_rows` maps batch entries to rows."""
        batch_size = len(rows) // len(offsets)
        keys = self._indices.take(rows, axis=0).reshape(offsets.shape) + offsets
        is_active = np.zeros((len(offsets), self._width + 1), bool)
        is_active.ravel()[keys.ravel()] = True
        is_active[:, 0] = False
        # Padding is written to a scratch element at the start of the buffer.
        slot_positions = is_active.cumsum(axis=1)
        slot_positions[:, 0] = -batch_size * self._width
        flat_indices = slot_positions.take(keys)
        flat_indices += np.multiply(slot_positions[:, -1:], entry_rows, out=keys)
        np.maximum(flat_indices, 0, out=flat_indices)
        values = self._values.take(rows, axis=0).reshape(offsets.shape)
        for batch_mask, batch_indices, batch_values in zip(
            is_active[:, 1:], flat_indices, values
        ):
            active_slots = batch_mask.nonzero()[0]
            buffer = np.zeros(1 + batch_size * len(active_slots), values.dtype)
            buffer[batch_indices] = batch_values
            yield active_slots, buffer[1:].reshape(batch_size, len(active_slots))

    @cached_property
    def _leading_and_others(
        self,
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray | None]]]:
        """The dense leading slots, plus `(slots, values)` per padded column of the rest. Values are None if all 1."""
        dense_block = np.zeros((len(self), min(_DENSE_SLOTS, self._width)))
        is_sparse = self._indices >= _DENSE_SLOTS
        is_dense = ~is_sparse & (self._indices != _PADDING)
        dense_block[is_dense.nonzero()[0], self._indices[is_dense]] = self._values[
            is_dense
        ]
        indices, values = _pad(
            is_sparse.sum(axis=1), self._indices[is_sparse], self._values[is_sparse]
        )
        columns = zip(indices.T.astype(np.intp, order="C"), values.T.copy())
        return dense_block, [
            (slots, None if (factors == 1).all() else factors)
            for slots, factors in columns
        ]


def to_padded(
    indices: pa.ListArray, values: pa.ListArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Convert index and value lists to two matrices, padded to the length of the longest list."""
    slots = indices.flatten().to_numpy()
    slots = slots.astype(np.min_scalar_type(-int(slots.max(initial=0)) - 1))
    return _pad(
        np.diff(list_offsets(indices)),
        slots,
        values.flatten().to_numpy().astype(dtype, copy=False),
    )


def to_sparse(dense: np.ndarray) -> pa.StructArray:
    """Convert the rows of a dense matrix to sparse vectors of `VECTOR_TYPE`."""
    rows, columns = np.nonzero(dense)
    offsets = np.searchsorted(rows, np.arange(len(dense) + 1))
    indices = pa.ListArray.from_arrays(offsets, columns.astype(np.int32))
    values = pa.ListArray.from_arrays(offsets, dense[rows, columns])
    return pa.StructArray.from_arrays([indices, values], ["indices", "values"])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in `lists.flatten()`, plus the final end offset. Null lists count as empty."""
    return np.concatenate(
        [[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]
    )


def _pad(
    lengths: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    padded_indices = np.full(mask.shape, _PADDING, indices.dtype)
    padded_values = np.zeros(mask.shape, values.dtype)
    padded_indices[mask], padded_values[mask] = indices, values
    return padded_indices, padded_values
