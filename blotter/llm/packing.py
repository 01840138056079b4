"""Pack documents into training sequences using best-fit decreasing vector bin packing.

A piece of n tokens uses n tokens, one document slot and n * n attention. Pieces are placed longest first, each into
the best-fitting sequence with enough capacity in all three dimensions. Documents are randomly partitioned into
bounded-size pools, so every pool has the length distribution of the whole corpus and is packed by a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flat_bytes,
    positions_within_runs,
    run_offsets,
    split_by_text_bytes,
)
from blotter.llm.corpus import sanitize_text
from blotter.llm.spreading import assign_buckets
from blotter.llm.tokenizing import SLICE_BYTES, Encoder, Vocabulary

_SEQUENCE_SCHEMA = """
    sequence_id long, ids binary, pieces array<struct<doc_id long, piece int, start long, length long, offset long>>"""
_TOKENS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class PackingLimits:
    """Per-sequence capacity limits and the scoring rule for choosing among feasible sequences.

    `max_attention` bounds the sum of squared piece lengths and defaults to the cost of one full-length piece. With all
    values normalized by capacity, the `norm` rule minimizes the weighted sum of remaining capacity, and `dot` minimizes
    the weighted dot product of remaining capacity and cost. `weights` apply to tokens, documents and attention.
    """

    max_tokens: int = 1024
    max_documents: int = 128
    max_attention: int | None = None
    rule: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] = (1.0, 0.01, 0.002)

    def __post_init__(self):
        if self.capacities.min() < 1 or self.rule not in ("norm", "dot"):
            raise ValueError(
                "capacities must be positive, and the rule either 'norm' or 'dot'"
            )

    @property
    def capacities(self) -> np.ndarray:
        """The token, document and attention capacities of an empty sequence."""
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, self.max_documents, attention], np.float64)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    limits: PackingLimits = PackingLimits(),
    pool_bytes: int = 32 << 20,
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, token `ids` as little-endian 32-bit integers, and ordered `pieces`.

    Each piece has a `doc_id`, a `piece` index, its `start` in the document, its `length` and its `offset` in the
    sequence. Documents are tokenized and terminated with `eos_id`. Only those longer than `max_tokens` are split: the
    first piece holds the remainder and the rest are full-length. A piece over `max_attention` gets its own sequence.

    Null or empty text encodes to just `eos_id`. Every row is packed, even with a null or duplicate id. Length ties are
    broken by id. Other columns are ignored, and empty input returns no sequences.
    """
    pools = assign_buckets(
        documents.select(F.col("doc_id").cast("long"), "text"), "doc_id", pool_bytes
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_by_text_bytes(batches, SLICE_BYTES):
            encoder = encoder or Encoder(vocabulary, eos_id)
            yield batch.drop_columns("text").append_column(
                "ids", binary_array(*encoder.encode(batch["text"]))
            )

    return (
        pools.rows.select("bucket", "doc_id", sanitize_text())
        .mapInArrow(encode, "bucket int, doc_id long, ids binary")
        .repartitionById(pools.n_buckets, "bucket")
        .sortWithinPartitions("doc_id", "ids")
        .mapInArrow(
            partial(_pack_pool, id_type=vocabulary.id_type(eos_id), limits=limits),
            _SEQUENCE_SCHEMA,
        )
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its slice of the token `ids`."""
    ids = F.substring(
        "ids", (4 * F.col("offset") + 1).cast("int"), (4 * F.col("length")).cast("int")
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    return pieces.select(
        "doc_id", "piece", "start", "length", ids.alias("ids"), "sequence_id", "offset"
    )


def pack_best_fit(lengths: np.ndarray, limits: PackingLimits) -> np.ndarray:
    """Return the zero-based index of the sequence assigned to each piece."""
    capacities = limits.capacities
    unit_weights = np.array(limits.weights) / capacities
    assignments = np.empty(len(lengths), np.int64)
    is_full = lengths >= limits.max_tokens
    n_full = np.count_nonzero(is_full)
    assignments[is_full] = np.arange(n_full)

    remaining = np.tile(capacities[:, None], len(lengths) - n_full)
    n_open = 0
    for piece in np.argsort(-lengths, kind="stable")[n_full:].tolist():
        length = float(lengths[piece])
        cost = np.array([length, 1.0, length * length])
        candidates = np.flatnonzero(remaining[0, :n_open] >= length)
        feasible = candidates[
            (remaining[1, candidates] >= cost[1])
            & (remaining[2, candidates] >= cost[2])
        ]
        if len(feasible):
            score_weights = (
                unit_weights * cost / capacities
                if limits.rule == "dot"
                else unit_weights
            )
            seq_idx = feasible[
                (score_weights[:, None] * remaining[:, feasible]).sum(axis=0).argmin()
            ]
        else:
            seq_idx, n_open = n_open, n_open + 1
        remaining[:, seq_idx] -= cost
        assignments[piece] = n_full + seq_idx
    return assignments


def _pack_pool(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, limits: PackingLimits
) -> Iterator[pa.RecordBatch]:
    input_batches = list(batches)
    if not input_batches:
        return
    pool = pa.concat_batches(input_batches)
    id_bytes, byte_offsets = flat_bytes(pool["ids"])
    n_tokens = np.diff(byte_offsets) // id_type.itemsize

    n_pieces = -(-n_tokens // limits.max_tokens)
    doc_idx = np.repeat(np.arange(len(pool)), n_pieces)
    piece_idx = positions_within_runs(n_pieces)
    stop = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * limits.max_tokens
    length = np.minimum(stop, limits.max_tokens)
    piece_tokens = binary_array(id_bytes.view(id_type), lengths_to_offsets(length))

    seq_idx = pack_best_fit(length, limits)
    sort_order = np.argsort(seq_idx, kind="stable")
    batch_offsets = run_offsets(
        seq_idx[sort_order] * limits.max_tokens // _TOKENS_PER_BATCH
    )
    for rows in np.split(sort_order, batch_offsets[1:-1]):
        seq_offsets = run_offsets(seq_idx[rows])
        token_offsets = lengths_to_offsets(length[rows])
        pieces = {
            "doc_id": pool["doc_id"].take(doc_idx[rows]),
            "piece": piece_idx[rows].astype(np.int32),
            "start": stop[rows] - length[rows],
            "length": length[rows],
            "offset": token_offsets[:-1]
            - np.repeat(token_offsets[seq_offsets[:-1]], np.diff(seq_offsets)),
        }
        ids = flat_bytes(piece_tokens.take(rows))[0].view(id_type).astype("<u4")
        yield pa.record_batch(
            {
                "sequence_id": (TaskContext.get().partitionId() << 32)
                + seq_idx[rows[seq_offsets[:-1]]],
                "ids": binary_array(ids, token_offsets[seq_offsets]),
                "pieces": pa.ListArray.from_arrays(
                    seq_offsets.astype(np.int32),
                    pa.record_batch(pieces).to_struct_array(),
                ),
            }
        )
