"""Stupid-backoff language model scores (Brants et al., 2007) as a join of exploded n-grams with their counts.

    explode   count the distinct n-grams in each block of documents, and hash-partition them
    count     aggregate each partition into its slice of the count table, and join the totals back to the entries
    score     look up the totals for each block's n-grams, and sum the log scores per document

No task holds more than one block or one partition of the table, and even the most frequent n-gram has only one entry
per block. A block's entries for one partition are shuffled as a single row of compressed columns, at about five bytes
per entry, since one row per n-gram would shuffle ten times the corpus size. To keep those rows large, a block is split
into at most `fan_out` partitions. A corpus that needs more goes through intermediate aggregation groups (`relay`),
each of which merges the entries of `fan_out` blocks for one partition and splits them into subpartitions.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    flat_bytes,
    positions_within_runs,
    run_offsets,
    split_by_text_bytes,
)
from blotter.llm.corpus import sanitize_text
from blotter.llm.spreading import assign_buckets
from blotter.llm.words import Words, tokenize_normalized

# Width of the n-gram hash keys. With 10 ** 12 distinct n-grams, one in 70,000 collides and shares another's count.
KEY_BITS = 56
# The key of the empty n-gram, which occurs once per word. Its count is the size of the corpus.
_EMPTY_NGRAM_KEY = np.zeros(1, np.uint64)

_BLOCK_SCHEMA = (
    "block int, doc_id long, is_scored boolean, is_counted boolean, packed binary"
)
_ENTRY_SCHEMA = "partition int, block int, keys binary, counts binary"
_TOTAL_SCHEMA = "block int, partition int, totals binary"
_SCORE_SCHEMA = "doc_id long, n_words long, log10_score double, n_unknown_words long, n_full_matches long"


def score_by_stupid_backoff(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 6 << 20,
    fan_out: int = 10_000,
) -> DataFrame:
    """Score each document using n-gram counts from `corpus`, or by default from all other documents (leave-one-out).

    A word scores count(context, word) / count(context) for the longest seen context of up to `order` - 1 words of its
    document, times `backoff` for each word dropped from the context. With no context the denominator is the corpus
    word count, and an unseen word backs off once more, to a count of 1. Texts are tokenized by `tokenize_normalized`.

    Returns `doc_id`, `n_words`, `log10_score`, `n_unknown_words`, `n_full_matches` (words that needed no backoff) and
    `perplexity`, which can rank documents of different lengths even though the scores are not normalized.

    A text that is null or has no words scores 0 with a null perplexity. Texts are never truncated. Every row is a
    separate document, even with a null or duplicate id, so duplicates raise each other's scores. Other columns are
    ignored, and empty input returns no rows.
    """
    if order < 1 or fan_out < 2 or not 0 < backoff <= 1:
        raise ValueError(
            "order must be at least 1, fan_out at least 2, and backoff above 0 and at most 1"
        )
    flag_cols = [
        F.lit(True).alias("is_scored"),
        F.lit(corpus is None).alias("is_counted"),
    ]
    texts = documents.select(F.col("doc_id").cast("long"), *flag_cols, "text")
    if corpus is not None:
        texts = texts.union(
            corpus.select(F.xxhash64("text"), F.lit(False), F.lit(True), "text")
        )
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    bucketed_df, _, _, n_blocks = assign_buckets(
        texts, "doc_id", block_bytes, min_buckets=n_cores, max_buckets=1 << 30
    )
    clean_df = bucketed_df.select(
        F.col("bucket").alias("block"),
        "doc_id",
        "is_scored",
        "is_counted",
        sanitize_text(),
    )
    blocks = clean_df.mapInArrow(_compress_texts, _BLOCK_SCHEMA).groupBy("block")
    n_levels = next(levels for levels in count(1) if fan_out**levels >= n_blocks)
    branch_factor = math.ceil(n_blocks ** (1 / n_levels))
    # Key range size of a partition at each level. Each partition splits into `branch_factor` at the next level.
    spans = [
        ((1 << KEY_BITS) // branch_factor**n_levels + 1) * branch_factor**height
        for height in reversed(range(n_levels))
    ]

    def explode_ngrams(block: pa.Table) -> pa.Table:
        return _partition_counts(
            block["block"][0].as_py(), *_count_block_ngrams(block, order), spans[0]
        )

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _score_block(block, totals, order, backoff)

    totals = _join_totals(
        blocks.applyInArrow(explode_ngrams, _ENTRY_SCHEMA), branch_factor, spans[1:]
    )
    scores = blocks.cogroup(totals.groupBy("block")).applyInArrow(score, _SCORE_SCHEMA)
    return scores.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
    )


def _join_totals(
    entries_df: DataFrame, branch_factor: int, child_spans: list[int]
) -> DataFrame:
    """Return the corpus-wide counts of the keys in each row of `entries_df`."""

    def aggregate_and_join(entries: pa.Table) -> pa.Table:
        counts = _CountTable(entries)
        return counts.answer(counts.totals)

    def merge_and_partition(entries: pa.Table) -> pa.Table:
        counts = _CountTable(entries)
        return _partition_counts(
            entries["relay"][0].as_py(), counts.keys, counts.totals, child_spans[0]
        )

    def join_child_totals(entries: pa.Table, packed_totals: pa.Table) -> pa.Table:
        return _CountTable(entries).answer(_unpack_totals(packed_totals))

    if not child_spans:
        return entries_df.groupBy("partition").applyInArrow(
            aggregate_and_join, _TOTAL_SCHEMA
        )
    groups = entries_df.withColumn(
        "relay", (F.col("block") / branch_factor).cast("int")
    ).groupBy("partition", "relay")
    totals = _join_totals(
        groups.applyInArrow(merge_and_partition, _ENTRY_SCHEMA),
        branch_factor,
        child_spans[1:],
    )
    grouped_totals = totals.withColumn(
        "coarser", (F.col("partition") / branch_factor).cast("int")
    ).groupBy("coarser", "block")
    return groups.cogroup(grouped_totals).applyInArrow(join_child_totals, _TOTAL_SCHEMA)


class _CountTable:
    """Aggregates entry rows into sorted distinct `keys` and the `totals` of their counts."""

    def __init__(self, entries: pa.Table):
        entry_keys = [np.cumsum(_unpack(deltas)) for deltas in entries["keys"]]
        self._senders = entries.select(["block", "partition"])
        self._bounds = lengths_to_offsets(list(map(len, entry_keys)))
        entry_keys = np.concatenate(entry_keys)
        self._by_key = np.argsort(entry_keys)
        self._runs = run_offsets(entry_keys[self._by_key])
        counts = np.concatenate([_unpack(counts) for counts in entries["counts"]])
        self.keys = entry_keys[self._by_key[self._runs[:-1]]]
        self.totals = np.add.reduceat(counts[self._by_key], self._runs[:-1])

    def answer(self, totals: np.ndarray) -> pa.Table:
        """Join `totals`, aligned with `keys`, back to the entry rows, preserving each row's key order."""
        joined = np.empty(len(self._by_key), np.uint64)
        joined[self._by_key] = np.repeat(totals, np.diff(self._runs))
        packed_totals = pa.array(
            [_pack(joined[start:stop]) for start, stop in pairwise(self._bounds)]
        )
        return self._senders.append_column("totals", packed_totals)


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in split_by_text_bytes(batches):
        data, offsets = flat_bytes(batch["text"])
        packed = [
            compressor.compress(data[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        yield batch.drop_columns("text").append_column(
            "packed", pa.array(packed, pa.binary())
        )


def _tokenize_block(block: pa.Table) -> Words:
    texts = pa.array(
        map(zstandard.ZstdDecompressor().decompress, block["packed"].to_pylist()),
        pa.large_string(),
    )
    parts = [
        tokenize_normalized(part["text"])
        for part in split_by_text_bytes([pa.record_batch({"text": texts})])
    ]
    counts = np.concatenate([part.counts for part in parts])
    return Words(
        np.concatenate([part.hashes for part in parts]), lengths_to_offsets(counts)
    )


def _ngram_keys(words: Words, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to `order`, return a mask of the words that end an n-gram, and the keys of those n-grams."""
    positions = positions_within_runs(words.counts)
    masks = [positions >= context_length for context_length in range(order)]
    return [
        (mask, np.maximum(hashes[mask] >> (64 - KEY_BITS), 1))
        for mask, hashes in zip(masks, words.ngrams(order))
    ]


def _count_keys(key_arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, including the empty n-gram's key, and their counts."""
    keys = np.concatenate([_EMPTY_NGRAM_KEY, *key_arrays])
    keys.sort()
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], np.diff(offsets)


def _count_block_ngrams(block: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted n-gram keys and their counts in its `is_counted` documents."""
    words = _tokenize_block(block)
    ngrams = _ngram_keys(words, order)
    is_counted = np.repeat(block["is_counted"].to_numpy(), words.counts)
    keys, counts = _count_keys([ngram_keys for _, ngram_keys in ngrams])
    excluded_keys, excluded_counts = _count_keys(
        [ngram_keys[~is_counted[mask]] for mask, ngram_keys in ngrams]
    )
    counts[np.searchsorted(keys, excluded_keys)] -= excluded_counts
    counts[0] = np.count_nonzero(is_counted)
    return keys, counts


def _partition_counts(
    block_id: int, keys: np.ndarray, counts: np.ndarray, span: int
) -> pa.Table:
    """Range-partition sorted keys and their counts, returning one row per partition of `span` keys."""
    partitions = (keys // np.uint64(span)).astype(np.int32)
    offsets = run_offsets(partitions)
    return pa.table(
        {
            "partition": partitions[offsets[:-1]],
            "block": np.full(len(offsets) - 1, block_id, np.int32),
            "keys": [
                _pack(np.diff(part, prepend=np.uint64(0)))
                for part in np.split(keys, offsets[1:-1])
            ],
            "counts": [_pack(part) for part in np.split(counts, offsets[1:-1])],
        }
    )


def _unpack_totals(packed_totals: pa.Table) -> np.ndarray:
    return np.concatenate(
        [_unpack(packed) for packed in packed_totals.sort_by("partition")["totals"]]
    )


def _score_block(
    block: pa.Table, packed_totals: pa.Table, order: int, backoff: float
) -> pa.Table:
    words = _tokenize_block(block)
    ngrams = _ngram_keys(words, order)
    doc_idx = words.owners
    is_counted = block["is_counted"].to_numpy()
    keys = _count_keys([ngram_keys for _, ngram_keys in ngrams])[0]
    totals = _unpack_totals(packed_totals).view(np.int64)

    context_counts = np.repeat(
        np.maximum(totals[0] - words.counts * is_counted, 1), words.counts
    )
    frequency = 1 / context_counts
    match_lengths = np.zeros(len(doc_idx), np.int16)
    for length, (mask, ngram_keys) in enumerate(ngrams, 1):
        counts = np.zeros(len(doc_idx), np.int64)
        counts[mask] = (
            _look_up(ngram_keys, keys, totals)
            - _count_within_document(ngram_keys, doc_idx[mask])
            * is_counted[doc_idx[mask]]
        )
        is_seen = (counts > 0) & (context_counts > 0)
        np.divide(counts, context_counts, out=frequency, where=is_seen)
        match_lengths[is_seen] = length
        context_counts = np.roll(counts, 1)

    n_backoffs = (
        np.minimum(positions_within_runs(words.counts) + 1, order) - match_lengths
    )
    sum_by_doc = partial(np.bincount, minlength=len(block))
    scores = {
        "doc_id": block["doc_id"],
        "n_words": words.counts,
        "log10_score": sum_by_doc(
            doc_idx, np.log10(frequency) + n_backoffs * math.log10(backoff)
        ).astype(np.float64),
        "n_unknown_words": sum_by_doc(doc_idx[match_lengths == 0]),
        "n_full_matches": sum_by_doc(doc_idx[n_backoffs == 0]),
    }
    return pa.table(scores).filter(block["is_scored"])


def _look_up(
    query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the value for each query key. Searching in sorted order keeps the table in the CPU cache."""
    sort_order = np.argsort(query_keys)
    result = np.empty(len(query_keys), values.dtype)
    result[sort_order] = values[np.searchsorted(keys, query_keys[sort_order])]
    return result


def _count_within_document(keys: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Count the occurrences of each n-gram within its own document."""
    composite_keys = keys + doc_idx.view(np.uint64) * GOLDEN_GAMMA
    sort_order = np.argsort(composite_keys)
    counts = np.empty(len(keys), np.int64)
    lengths = np.diff(run_offsets(composite_keys[sort_order]))
    counts[sort_order] = np.repeat(lengths, lengths)
    return counts


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers, so their leading zeros take almost no space."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), level=1)


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(packed.as_buffer()), np.uint8
    ).reshape(8, -1)
    return np.ascontiguousarray(byte_planes.T).view(np.uint64).ravel()
