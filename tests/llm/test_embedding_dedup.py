"""Test embedding deduplication with lattice LSH against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from blotter.llm import embedding_dedup, queries
from blotter.llm.embedding_dedup import find_near_duplicate_vectors
from blotter.llm.lattice import (
    ROOTS,
    LatticeHash,
    nearest_lattice_points,
    probes_primary_cell,
)
from tests.llm.graphs import components_of
from tests.llm.samples import read_sample_rows, table

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_pairs(
    cosine: float, n_pairs: int, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    planes = np.linalg.qr(
        np.random.default_rng(dimension).standard_normal((n_pairs, dimension, 2))
    ).Q
    return planes[:, :, 0], planes @ [cosine, math.sqrt(1 - cosine**2)]


def expected_adjacency_matrix(vectors, labels) -> np.ndarray:
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).uniform(-9, 9, (2000, 8))
    nearest = nearest_lattice_points(points)
    assert ROOTS.shape == (240, 8)
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    assert ((points - nearest) @ ROOTS.T <= 1).all()


@pytest.mark.parametrize(
    ("n_vectors", "dimension"), [(10**3, 8), (10**3, 384), (10**7, 64), (10**9, 64)]
)
def test_recall_at_threshold_holds_across_corpus_sizes(n_vectors, dimension):
    hasher = LatticeHash.design(0.93, n_vectors, recall=0.999)
    left, right = map(hasher.cells, make_vector_pairs(0.93, 1500, dimension))
    assert (probes_primary_cell(left, right) | probes_primary_cell(right, left)).any(
        axis=1
    ).mean() >= 0.99


def test_dense_cells_count_each_edge_once(spark):
    rng = np.random.default_rng(1)
    cluster = rng.standard_normal(32) + rng.uniform(
        0, 0.5, (300, 1)
    ) ** 2 * rng.standard_normal((300, 32))
    angles = np.arange(12) * 0.25
    arc = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))
    vectors = np.vstack(
        [
            cluster,
            cluster[:20],
            3 * cluster[:5],
            arc,
            *make_vector_pairs(0.94, 60, 32),
            *make_vector_pairs(0.929, 90, 32),
        ]
    )
    labels = [int(i % 7 == 0 and i < 300) for i in range(len(vectors))]
    df = table(spark, list(zip(range(len(vectors)), vectors.tolist(), labels)), SCHEMA)
    result = (
        find_near_duplicate_vectors(df, recall=0.999999, tile_rows=64)
        .sort("vec_id")
        .collect()
    )

    adjacency = expected_adjacency_matrix(vectors, labels)
    assert [row.n_links for row in result] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in result] == components_of(
        len(vectors), zip(*np.nonzero(adjacency))
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)


def test_dense_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(2)
    cluster = rng.standard_normal(16) + 0.02 * rng.standard_normal((20_000, 16))
    original_map_tiles = embedding_dedup.map_tiles
    tiled_row_counts = []

    def spy_map_tiles(tiles, *args):
        tiled_row_counts.append(tiles.count())
        return original_map_tiles(tiles, *args)

    monkeypatch.setattr(embedding_dedup, "map_tiles", spy_map_tiles)
    result = find_near_duplicate_vectors(
        table(spark, [(*row, 0) for row in enumerate(cluster.tolist())], SCHEMA)
    )
    assert result.groupBy("n_links", "component_id").count().collect() == [
        (19_999, 0, 20_000)
    ]
    assert tiled_row_counts == [0]


def test_sample_embeddings_match_brute_force(spark, small_data):
    _, vectors, labels = zip(
        *sorted(
            read_sample_rows(small_data, "embeddings", "vec_id", "embedding", "label")
        )
    )
    result = (
        queries.near_duplicate_embeddings(spark, small_data).sort("vec_id").collect()
    )
    assert [row.n_links for row in result] == expected_adjacency_matrix(
        vectors, labels
    ).sum(axis=1).tolist()


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    unmatched_rows = [(i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    unmatched_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 0),
    ]
    matched_rows = [
        (30, [1e200, 1e200], 0),
        (31, [1e-200, 1e-200], 0),
        (31, [1e-200, 1e-200], 0),
        (None, [2.0, 2.0], 0),
    ]
    result = find_near_duplicate_vectors(
        table(spark, unmatched_rows + matched_rows, SCHEMA)
    ).collect()
    expected = [(row[0], 0, row[0], True) for row in unmatched_rows] + [
        (row[0], 3, 30, row[0] == 30) for row in matched_rows
    ]
    assert sorted(map(tuple, result), key=str) == sorted(expected, key=str)


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [], SCHEMA)).collect() == []
