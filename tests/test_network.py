"""Tests for the numerical code that runs inside Spark tasks."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from blotter.learning.aggregation import FAN_IN, sum_over_partitions
from blotter.model.classifier import Classifier, Slot
from blotter.model.network import MAX_PARAMETERS, Network
from blotter.model.vectors import SparseRows


def random_network(layer_sizes) -> Network:
    network = Network.untrained(layer_sizes, seed=1)
    network.values += np.random.default_rng(2).uniform(0, 0.05, network.values.size)
    return network


def test_scores_are_bitwise_identical_regardless_of_row_position():
    network = Network.untrained((20, 512, 256, 128, 1), 1)
    features = np.random.default_rng(3).normal(size=(700, 20))
    scores = network.predict(features)
    assert np.array_equal(network.predict(features[::-1]), scores[::-1])
    assert all(
        network.predict(features[[index]])[0] == scores[index]
        for index in (0, 255, 699)
    )


def test_lookup_scoring_matches_scoring_encoded_vectors():
    inputs = [
        Slot("area_name", "North", -1, 3),
        Slot("lat", None, 30, 40),
        Slot("area_name", "South", 0, 1),
    ]
    classifier = Classifier(inputs, random_network((3, 6, 1)))
    batch = pa.record_batch(
        {
            "area_name": ["North", "South", "East", None],
            "lat": [35.0, 30.0, 50.0, np.inf],
        }
    )
    vectors = SparseRows(*classifier.encode(batch).flatten(), 3)
    assert vectors[np.arange(3)].tolist() == [[0.5, 0.5, 0], [0.25, 0, 1], [0.25, 2, 0]]
    assert classifier.score(batch) == pytest.approx(classifier.network.predict(vectors))
    assert (
        len(classifier.score(batch.slice(0, 0)))
        == len(classifier.encode(batch.slice(0, 0)))
        == 0
    )


def test_rejects_network_exceeding_max_parameters():
    with pytest.raises(ValueError, match="parameters"):
        Network((MAX_PARAMETERS, 1))


@pytest.mark.parametrize("n_partitions", [1, FAN_IN, FAN_IN**2 + 1])
def test_sum_over_partitions_aggregates_at_any_tree_depth(spark, n_partitions):
    def count_and_sum(batches):
        return sum(
            (np.array([len(batch), batch["id"].to_numpy().sum()]) for batch in batches),
            np.zeros(2),
        )

    assert sum_over_partitions(
        spark.range(0, 50, 1, n_partitions), count_and_sum
    ).tolist() == [50, 1225]
    assert sum_over_partitions(spark.range(50).limit(0), count_and_sum).tolist() == [
        0,
        0,
    ]
