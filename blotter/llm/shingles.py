"""Convert texts to sets of hashed word shingles."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.frames import join_skewed
from blotter.llm.batches import run_offsets, split_by_text_bytes
from blotter.llm.words import tokenize_whitespace


def shingle_sets(batch: pa.RecordBatch, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each `text`'s sorted, distinct shingles. A too-short text gives one shingle, or none if it has no words."""
    for chunk in split_by_text_bytes([batch]):
        words = tokenize_whitespace(chunk["text"])
        shingles = words.ngrams(shingle_words)[-1]
        for start, stop in pairwise(words.bounds.tolist()):
            sorted_shingles = np.sort(
                shingles[max(start, min(start + shingle_words, stop) - 1) : stop]
            )
            yield sorted_shingles[run_offsets(sorted_shingles)[:-1]]


def prefix_filter_shingles(
    texts: DataFrame, shingle_words: int, threshold_percent: int
) -> DataFrame:
    """Return (`node`, `shingle`) rows such that any two texts meeting the similarity threshold share a shingle.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). At threshold t, a set of n shingles shares at least
    t * n with any match, so their rarest shared shingle is not among the t * n - 1 most frequent of either set. Those
    are dropped, as are shingles that occur in only one text. Each row also has the shingle's document frequency
    (`n_holders`), its `rank` within the set by descending frequency, and the `size` of that set.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_bytes(batches):
            sets = list(shingle_sets(batch, shingle_words))
            sizes = np.array([len(shingles) for shingles in sets])
            node_columns = {
                "node": np.repeat(batch["node"].to_numpy(), sizes),
                "size": np.repeat(sizes, sizes),
            }
            yield pa.record_batch(
                {**node_columns, "shingle": np.concatenate(sets).view(np.int64)}
            )

    postings = texts.select("node", "text").mapInArrow(
        explode_shingles, "node long, size long, shingle long"
    )
    doc_freqs = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("n_holders"))
        .filter(F.col("n_holders") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("n_holders"), "shingle"
    )
    return (
        join_skewed(postings, doc_freqs, "shingle")
        .withColumn("rank", F.row_number().over(frequency_window).cast("long"))
        .filter(100 * F.col("rank") >= threshold_percent * F.col("size"))
    )
