"""Test that sequence packing is lossless, respects capacity limits and leaves little unused space."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from blotter.llm import queries
from blotter.llm.packing import (
    PackingLimits,
    pack_best_fit,
    list_pieces,
    pack_documents,
)
from tests.llm.samples import (
    make_edge_case_documents,
    documents,
    generate_text,
    read_sample_rows,
)


def expected_pieces(rows: list[tuple], tokenize, max_length: int) -> Counter:
    pieces = Counter()
    for doc_id, text in rows:
        token_ids = np.array([*tokenize(text), 2], "<u4")
        for piece_idx, stop in enumerate(
            reversed(range(len(token_ids), 0, -max_length))
        ):
            start = max(stop - max_length, 0)
            pieces[
                doc_id,
                piece_idx,
                start,
                stop - start,
                zlib.crc32(token_ids[start:stop]),
            ] += 1
    return pieces


def sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_sample_documents_are_packed_losslessly_with_high_utilization(
    spark, medium_data, plain_ids
):
    pieces = queries.packed_pieces(spark, medium_data).collect()
    rows = read_sample_rows(medium_data, "documents", "doc_id", "text")
    assert Counter(piece[:5] for piece in pieces) == expected_pieces(
        rows, plain_ids, 1024
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024
    assert len(lengths) <= 1.005 * sum(lengths) / 1024


def test_edge_cases_are_packed_across_multiple_pools(spark, vocabulary, plain_ids):
    boundary_rows = [(300, " a" * 63), (301, " a" * 64), (302, " a" * 127)]
    rows = [
        *make_edge_case_documents(),
        *boundary_rows,
        *[(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(200)],
    ]
    sequences = pack_documents(
        documents(spark, rows), vocabulary, 2, PackingLimits(64, 4), pool_bytes=100_000
    )
    pieces = list_pieces(sequences).collect()
    assert Counter(
        (*piece[:4], zlib.crc32(piece.ids)) for piece in pieces
    ) == expected_pieces(rows, plain_ids, 64)
    assert max(sequence_lengths(pieces)) == 64
    assert max(Counter(piece.sequence_id for piece in pieces).values()) <= 4


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_assigns_each_piece_to_best_feasible_sequence(rule):
    limits = PackingLimits(100, 5, 4000, rule, weights=(1.0, 0.3, 0.7))
    lengths = np.random.default_rng(0).integers(1, 70, 300)
    assignments = pack_best_fit(lengths, limits)
    remaining_capacities = []
    for piece_idx in np.argsort(-lengths, kind="stable"):
        cost = np.array([lengths[piece_idx], 1, lengths[piece_idx] ** 2])
        factor = cost / limits.capacities if rule == "dot" else 1
        scores = [
            (limits.weights * (remaining - cost) / limits.capacities * factor).sum()
            for remaining in remaining_capacities
        ]
        feasible_scores = [
            score
            for score, remaining in zip(scores, remaining_capacities)
            if (remaining >= cost).all()
        ]
        if feasible_scores:
            assert (remaining_capacities[assignments[piece_idx]] >= cost).all()
            assert scores[assignments[piece_idx]] == pytest.approx(min(feasible_scores))
        else:
            assert assignments[piece_idx] == len(remaining_capacities)
            remaining_capacities.append(limits.capacities)
        remaining_capacities[assignments[piece_idx]] -= cost
