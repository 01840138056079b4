"""Tests for consistency between per-epoch training metrics and metrics computed from row-level scores."""

import numpy as np
import pyarrow as pa
import pytest
from blotter.model.network import Network
from blotter.model.vectors import SparseRows, to_sparse
from blotter.operators.metrics import exact_metrics


def sparse_matrix(n_rows: int, n_cols: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(n_rows, n_cols)) * (
        rng.random((n_rows, n_cols)) < 3 / n_cols
    )


def test_sparse_row_scores_are_bitwise_identical_across_batches():
    dense = sparse_matrix(600, 200)
    network = Network.untrained((200, 32, 16, 1), 1)
    dense[:300] = dense[:300] != 0
    dense[:, :7] = np.random.default_rng(1).random((600, 7))

    def predict_sparse(rows: np.ndarray) -> np.ndarray:
        return network.predict(SparseRows(*to_sparse(rows).flatten(), 200))

    assert predict_sparse(dense) == pytest.approx(network.predict(dense), rel=1e-12)
    for batch_slice in (slice(None, None, -1), slice(5, 300), slice(599, 600)):
        assert np.array_equal(
            predict_sparse(dense[batch_slice]), predict_sparse(dense)[batch_slice]
        )
