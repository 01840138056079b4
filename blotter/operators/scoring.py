"""Model inference as column expressions. Rows are scored per partition, in Arrow batches and without a shuffle.

The model is serialized in the UDF closure; `Network` guarantees that it is small enough for that.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.frames import evaluate_once
from blotter.functions.fields import field_value
from blotter.functions.json_values import json_object
from blotter.functions.severity import DECISION_THRESHOLD
from blotter.model.classifier import Classifier
from blotter.model.network import Network
from blotter.model.vectors import VECTOR_TYPE, SparseRows, list_offsets
from blotter.operators.reports import report_fields


def severity(
    classifier: Classifier, fields: Mapping[str, Column] | None = None
) -> Column:
    """Predict the probability of label 1. Inputs are read from columns of the same name unless set in `fields`."""

    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        return pa.array(
            classifier.score(pa.record_batch(list(columns), classifier.fields)),
            from_pandas=True,
        )

    return score(
        *[field_value(name, (fields or {}).get(name)) for name in classifier.fields]
    )


def score_reports(reports: DataFrame, classifier: Classifier) -> DataFrame:
    """Add `severity` to decoded reports. It is null for those that are not scorable."""
    score = severity(classifier, report_fields())
    return reports.withColumn("severity", F.when(F.col("reason").isNull(), score))


def build_feature_vector(classifier: Classifier) -> Column:
    """Encode a cleaned row as a sparse feature vector for the classifier's network."""

    @F.arrow_udf(VECTOR_TYPE)
    def encode(*columns: pa.Array) -> pa.Array:
        return classifier.encode(pa.record_batch(list(columns), classifier.fields))

    return encode(*map(field_value, classifier.fields))


def vector_scores(networks: Sequence[Network], vector: Column) -> Column:
    """Return an array with each network's score for a sparse feature vector."""

    @F.arrow_udf("array<double>")
    def score(indices: pa.Array, values: pa.Array) -> pa.Array:
        rows = SparseRows(indices, values, networks[0].sizes[0])
        scores = np.column_stack([network.predict(rows) for network in networks])
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * len(networks), scores.ravel()
        )

    return score(vector["indices"], vector["values"])


def score_requests(requests: DataFrame, network: Network) -> DataFrame:
    """Add a JSON `reply` for each request body of the form `{"data": [[feature values], ...]}`.

    The reply lists one class per row under `crime_severity`, or a single `error` if the body fails validation.
    """
    n_features = network.sizes[0]

    @F.arrow_udf("array<int>")
    def classify(matrices: pa.Array) -> pa.Array:
        scores = network.predict(
            matrices.flatten().flatten().to_numpy().reshape(-1, n_features)
        )
        return pa.ListArray.from_arrays(
            list_offsets(matrices), (scores > DECISION_THRESHOLD).astype(np.int32)
        )

    def is_invalid_row(row: Column) -> Column:
        return (
            row.isNull()
            | (F.size(row) != n_features)
            | F.exists(row, lambda value: value.isNull())
        )

    body = json_object(F.col("body"), "data array<array<double>>", all_or_nothing=True)
    data = F.col("data")
    is_valid = F.col("error").isNull()
    error = (
        F.when(
            data.isNull(),
            "the body must be a JSON object whose data is a list of lists of numbers",
        )
        .when(F.size(data) == 0, "data holds no rows")
        .when(
            F.exists(data, is_invalid_row),
            f"every row of data must hold exactly {n_features} numbers",
        )
    )
    validated = evaluate_once(evaluate_once(requests, data=body["data"]), error=error)
    classes = F.when(is_valid, classify(F.when(is_valid, data))).alias("crime_severity")
    return validated.select(
        *requests.columns, F.to_json(F.struct(classes, "error")).alias("reply")
    )
