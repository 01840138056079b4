"""TF-IDF passage vectors and their latent space, fitted by distributed randomized SVD (Halko et al., 2011)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.learning.aggregation import sum_over_partitions
from blotter.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flat_bytes,
    positions_within_runs,
    run_offsets,
    split_by_text_bytes,
)
from blotter.llm.spreading import deduplicate_with_counts
from blotter.llm.words import Words, tokenize_normalized
from blotter.workspace import materialize

# A passage spans two adjacent segments of a text, so consecutive passages overlap by half.
SEGMENT_WORDS = 16
PASSAGE_WORDS = 2 * SEGMENT_WORDS
# Terms are hashed, so these two constants fix the size of every array aggregated from tasks or sent to them.
N_FREQUENCY_BUCKETS = 1 << 18
N_COLUMNS = 1 << 14

_OVERSAMPLING = 8
_POWER_ITERATIONS = 2
_ENTRIES_PER_BATCH = 512
_SEGMENTS_PER_BATCH = 1 << 15
# Every task returns a full basis matrix, so amortize that cost over many segments.
_SEGMENTS_PER_TASK = 1 << 20
# Below this size a task would return more bytes than it reads, which is not worthwhile even if cores are idle.
_MIN_SEGMENTS_PER_TASK = 1 << 17


class Passages(NamedTuple):
    """Passages for a batch of texts. `segments` holds each segment's distinct terms, padded with zeros."""

    segments: np.ndarray
    first_segment: np.ndarray
    text: np.ndarray
    first_word: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Passages":
        """Split texts into passages covering every word. A short text yields one; a text without words yields none."""
        n_segments = np.where(
            words.counts > 0, np.maximum(-(-words.counts // SEGMENT_WORDS), 2), 0
        )
        segment_offsets = lengths_to_offsets(n_segments)
        segments = np.zeros((segment_offsets[-1], SEGMENT_WORDS), np.uint64)
        shift = np.repeat(
            segment_offsets[:-1] * SEGMENT_WORDS - words.bounds[:-1], words.counts
        )
        segments.ravel()[np.arange(len(shift)) + shift] = words.hashes
        segments.sort(axis=1)
        segments[:, 1:][segments[:, 1:] == segments[:, :-1]] = 0

        n_passages = np.maximum(n_segments - 1, 0)
        text_idx = np.repeat(np.arange(len(n_passages)), n_passages)
        passage_idx = positions_within_runs(n_passages)
        return cls(
            segments,
            segment_offsets[text_idx] + passage_idx,
            text_idx,
            passage_idx * SEGMENT_WORDS,
        )


@dataclass(frozen=True)
class TermWeights:
    """IDF weights computed over the `n_segments` segments of a corpus."""

    idf: np.ndarray
    n_segments: int

    @classmethod
    def count(cls, texts: DataFrame) -> "TermWeights":
        """Compute IDF weights from all terms in the `text` column."""
        return cls.count_coded(encode_texts(texts))

    @classmethod
    def count_coded(cls, corpus: DataFrame) -> "TermWeights":
        """Compute IDF weights from the output of `encode_texts`, weighting each row by `copies`."""

        def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            counts = np.zeros(N_FREQUENCY_BUCKETS + 1, np.int64)
            for batch in batches:
                segments, offsets = _unpack_segment_codes(batch)
                copies = np.repeat(batch["copies"].to_numpy(), np.diff(offsets))
                counts[-1] += copies.sum()
                for start in range(0, len(segments), _SEGMENTS_PER_BATCH):
                    rows = slice(start, start + _SEGMENTS_PER_BATCH)
                    terms = segments[rows].astype(np.int64)
                    np.add.at(
                        counts,
                        _frequency_buckets(terms).ravel(),
                        ((terms != 0) * copies[rows, None]).ravel(),
                    )
            return counts

        counts = sum_over_partitions(
            corpus.select("codes", "copies"), count_terms, np.int64, max_fetched=1
        )
        idf = np.log1p((counts[-1] + 1) / (counts[:-1] + 1))
        return cls(idf.astype(np.float32), int(counts[-1]))

    def of(self, terms: np.ndarray) -> np.ndarray:
        """Return the IDF weight of each term, or 0 for padding."""
        return self.idf[_frequency_buckets(terms)] * (terms != 0)

    def sparse_rows(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return column indices and values for rows of terms. Signed hashing makes collisions cancel on average."""
        signs = (1 | terms.view(np.int64) >> 63).astype(np.float32)
        return terms.view(np.int64) & (N_COLUMNS - 1), self.of(terms) * signs


@dataclass(frozen=True)
class LatentSpace:
    """The leading right singular vectors of a TF-IDF passage matrix."""

    weights: TermWeights
    basis: np.ndarray

    @classmethod
    def fit(
        cls,
        passages: DataFrame,
        weights: TermWeights,
        rank: int,
        seed: int = 0,
        corpus: DataFrame | None = None,
    ) -> "LatentSpace":
        """Fit a truncated SVD to the `terms` from `extract_passage_terms`, scaling each row to its `norm`.

        An optional materialized `corpus` from `encode_texts` adds a unit-norm row for each of its passages.

        Each pass multiplies a thin basis by the Gram matrix, summing per-task partial products by tree aggregation.
        """
        encoded = materialize(_encode_passages(passages))
        if corpus is not None:
            encoded = encoded.unionByName(
                corpus.select("codes", "n_segments", F.lit(1.0).alias("norm"))
            )
        n_segments = encoded.agg(F.sum("n_segments")).first()[0] or 0
        n_cores = min(
            encoded.sparkSession.sparkContext.defaultParallelism,
            n_segments // _MIN_SEGMENTS_PER_TASK + 1,
        )
        encoded = encoded.coalesce(max(n_segments // _SEGMENTS_PER_TASK, n_cores))

        def multiply_by_gram_matrix(basis: np.ndarray) -> np.ndarray:
            def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
                product = np.zeros(basis.shape, np.float32)
                for columns, values, scales in _iter_matrix_slices(batches, weights):
                    loadings = np.zeros((len(columns) + 1, basis.shape[1]), np.float32)
                    segment_vectors = _project(columns, values, basis)
                    np.add(
                        segment_vectors[:-1], segment_vectors[1:], out=loadings[1:-1]
                    )
                    loadings[1:-1] *= scales**2
                    _add_transposed(
                        product,
                        columns,
                        values,
                        np.add(loadings[:-1], loadings[1:], out=segment_vectors),
                    )
                return product

            return sum_over_partitions(
                encoded, multiply_partition, np.float32, max_fetched=1
            ).reshape(basis.shape)

        basis = _orthonormalize(
            np.random.default_rng(seed).standard_normal(
                (N_COLUMNS, rank + _OVERSAMPLING), np.float32
            )
        )
        for _ in range(_POWER_ITERATIONS - 1):
            basis = _orthonormalize(multiply_by_gram_matrix(basis))
        basis, gram_matrix = _nystrom(basis, multiply_by_gram_matrix(basis))
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
        top_indices = np.flatnonzero(eigenvalues >= 1e-5 * eigenvalues[-1])[::-1][:rank]
        return cls(weights, basis @ eigenvectors[:, top_indices])

    def embed(self, passages: Passages) -> np.ndarray:
        """Project each passage into the latent space."""
        segment_vectors = _project(
            *self.weights.sparse_rows(passages.segments), self.basis
        )
        return (
            segment_vectors[passages.first_segment]
            + segment_vectors[passages.first_segment + 1]
        )


def extract_passage_terms(texts: DataFrame) -> DataFrame:
    """Return one row of `terms` per distinct passage in the `text` column."""

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_bytes(batches):
            passages = Passages.of(tokenize_normalized(batch["text"]))
            terms = passages.segments[passages.first_segment[:, None] + [0, 1]]
            yield pa.record_batch(
                {
                    "terms": binary_array(
                        terms.ravel(), np.arange(len(terms) + 1) * PASSAGE_WORDS
                    )
                }
            )

    return (
        texts.select("text").mapInArrow(split_into_passages, "terms binary").distinct()
    )


def encode_texts(texts: DataFrame) -> DataFrame:
    """Encode each `text` that contains words as term `codes` and `n_segments`, deduplicated with a `copies` count.

    The codes are materialized, so the result can be reused without recomputing them.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_bytes(batches):
            passages = Passages.of(tokenize_normalized(batch["text"]))
            offsets = np.append(
                passages.first_segment[passages.first_word == 0], len(passages.segments)
            )
            yield pa.record_batch(_encode_terms(passages.segments, offsets))

    return deduplicate_with_counts(
        texts.select("text").mapInArrow(encode, "codes binary, n_segments long")
    )


def _encode_passages(passages: DataFrame) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = flat_bytes(batch["terms"])[0].view(np.uint64)
            yield pa.record_batch(
                _encode_terms(terms, 2 * np.arange(len(batch) + 1))
                | {"norm": batch["norm"]}
            )

    terms_df = passages.select("terms", F.col("norm").cast("double"))
    return terms_df.mapInArrow(encode, "codes binary, n_segments long, norm double")


def _encode_terms(
    terms: np.ndarray, segment_offsets: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Pack each term into a 32-bit code (frequency bucket, sign and non-padding flag), preserving its weight."""
    terms = terms.ravel()
    codes = (
        _frequency_buckets(terms)
        | N_FREQUENCY_BUCKETS
        | terms.view(np.int64) >> 63 << 31
    ).astype(np.int32) * (terms != 0)
    return {
        "codes": binary_array(codes, segment_offsets * SEGMENT_WORDS),
        "n_segments": np.diff(segment_offsets),
    }


def _unpack_segment_codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of codes per segment, and the row offsets of each text."""
    data, byte_offsets = flat_bytes(batch["codes"])
    segments = data.view(np.int32).reshape(-1, SEGMENT_WORDS)
    return segments, byte_offsets // (SEGMENT_WORDS * segments.itemsize)


def _iter_matrix_slices(
    batches: Iterator[pa.RecordBatch], weights: TermWeights
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield column indices and values for bounded slices of segments, with a scale factor per adjacent pair.

    The factor is 0 at text boundaries. Slices overlap by one segment, so every passage is in exactly one slice.
    """
    for batch in batches:
        segments, offsets = _unpack_segment_codes(batch)
        norms = np.repeat(batch["norm"].to_numpy().astype(np.float32), np.diff(offsets))
        norms[offsets[1:] - 1] = 0
        for start in range(0, len(segments) - 1, _SEGMENTS_PER_BATCH):
            rows = slice(start, start + _SEGMENTS_PER_BATCH + 1)
            columns, values = weights.sparse_rows(segments[rows].astype(np.int64))
            squared_norms = np.einsum("ij,ij->i", values, values)
            yield columns, values, (
                norms[rows][:-1] / np.sqrt(squared_norms[:-1] + squared_norms[1:])
            )[:, None]


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return orthonormal columns with the same span as `matrix`, padded with zero columns if it is rank-deficient.

    Whitening by the small Gram matrix needs a fraction of the memory of a QR decomposition. The second pass corrects
    the rounding errors of the first.
    """
    for _ in range(2):
        blocks = (block.astype(np.float64) for block in np.array_split(matrix, 16))
        eigenvalues, eigenvectors = np.linalg.eigh(
            sum(block.T @ block for block in blocks)
        )
        rank_mask = eigenvalues > 1e-10 * eigenvalues[-1]
        matrix = matrix @ (
            eigenvectors * rank_mask / np.sqrt(np.where(rank_mask, eigenvalues, 1))
        ).astype(np.float32)
    return matrix


def _nystrom(
    input_basis: np.ndarray, product: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a basis for `product` (a Gram matrix times `input_basis`) and that matrix's Nystrom approximation in it.

    Implements Algorithm 5.5 of Halko et al., which avoids another pass over the data.
    """
    basis = _orthonormalize(product)
    coordinates = (basis.T @ product).astype(np.float64)
    core = (input_basis.T @ product).astype(np.float64)
    core_pinv = np.linalg.pinv((core + core.T) / 2, rtol=1e-6, hermitian=True)
    return basis, (coordinates @ core_pinv @ coordinates.T).astype(np.float32)


def _frequency_buckets(terms: np.ndarray) -> np.ndarray:
    return terms.view(np.int64) & (N_FREQUENCY_BUCKETS - 1)


def _project(columns: np.ndarray, values: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Multiply sparse rows by a dense basis, in batches small enough to fit in the CPU cache."""
    product = np.empty((len(columns), 1, basis.shape[1]), np.float32)
    batch_size = max(_ENTRIES_PER_BATCH // columns.shape[1], 1)
    buffer = np.empty((batch_size, columns.shape[1], basis.shape[1]), basis.dtype)
    for start in range(0, len(columns), batch_size):
        rows = slice(start, start + batch_size)
        # Indices are always in range; mode="clip" only avoids the extra copy made by the default mode.
        basis_rows = basis.take(
            columns[rows], axis=0, out=buffer[: len(columns) - start], mode="clip"
        )
        np.matmul(values[rows, None], basis_rows, out=product[rows])
    return product[:, 0]


def _add_transposed(
    product: np.ndarray, columns: np.ndarray, values: np.ndarray, dense: np.ndarray
) -> None:
    """Add `sparse.T @ dense` to `product` in place, batching sparse columns with the same number of nonzeros."""
    nonzero_idx = np.flatnonzero(values != 0)
    column_idx = columns.take(nonzero_idx).astype(np.min_scalar_type(N_COLUMNS - 1))
    nonzero_idx = nonzero_idx[np.argsort(column_idx, kind="stable")]
    counts = np.bincount(column_idx)
    rows = nonzero_idx // columns.shape[1]
    nonzeros = values.take(nonzero_idx)
    offsets = lengths_to_offsets(counts)
    nonempty_columns = np.argsort(counts)[np.count_nonzero(counts == 0) :]
    for start, stop in pairwise(run_offsets(counts[nonempty_columns])):
        batch_columns = nonempty_columns[start:stop]
        positions = offsets[batch_columns, None] + np.arange(counts[batch_columns[0]])
        product[batch_columns] += _project(
            rows.take(positions), nonzeros.take(positions), dense
        )
