"""Linear baseline: class-weighted logistic regression, fitted to convergence."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.severity import LABEL1_WEIGHT
from blotter.learning.aggregation import sum_over_partitions
from blotter.model.network import MAX_PARAMETERS, Network
from blotter.model.newton import TaylorExpansion, logistic_expansion, minimize
from blotter.model.vectors import SparseRows

RIDGE = 0.0005

_BLOCK_ROWS = 1024


def fit_linear(
    features: DataFrame, n_features: int, ridge: float = RIDGE
) -> Network | None:
    """Minimize the mean weighted loss plus `ridge` times the squared weights; the bias is not penalized.

    `features` is a materialized table of `features` and `label`. Each Newton step scans it once, and convergence
    usually takes fewer than ten steps. Returns None unless both classes are present, as there is no minimum otherwise.
    """
    n_params = n_features + 1
    if n_params * n_params > MAX_PARAMETERS:
        raise ValueError(
            f"the curvature matrix of {n_features} slots is too large to hold in every task"
        )
    n_rows, n_positive = features.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_rows):
        return None
    train_df = features.select("features.indices", "features.values", "label")
    penalty = np.append(np.full(n_features, 2 * ridge), 0.0)

    def objective(params: np.ndarray) -> TaylorExpansion:
        means = (
            sum_over_partitions(
                train_df, lambda batches: _compute_partition_objective(params, batches)
            )
            / n_rows
        )
        return TaylorExpansion(
            means[0] + penalty @ params**2 / 2,
            means[1 : n_params + 1] + penalty * params,
            means[n_params + 1 :].reshape(n_params, n_params) + np.diag(penalty),
        )

    initial_params = np.append(
        np.zeros(n_features),
        math.log(LABEL1_WEIGHT * n_positive / (n_rows - n_positive)),
    )
    return Network((n_features, 1), minimize(objective, initial_params))


def _compute_partition_objective(
    params: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Return one partition's loss, gradient and Hessian, concatenated into a flat array."""
    total = np.zeros(1 + len(params) + len(params) ** 2)
    for batch in batches:
        rows = SparseRows(batch["indices"], batch["values"], len(params))
        labels = batch["label"].to_numpy()
        sample_weights = np.where(labels == 1, LABEL1_WEIGHT, 1.0)
        for start in range(0, len(rows), _BLOCK_ROWS):
            row_indices = np.arange(start, min(start + _BLOCK_ROWS, len(rows)))
            design_matrix = rows[row_indices]
            design_matrix[:, -1] = 1
            terms = logistic_expansion(
                params, design_matrix, labels[row_indices], sample_weights[row_indices]
            )
            total += np.concatenate([np.ravel(term) for term in terms])
    return total
