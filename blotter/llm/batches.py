"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# 2 ** 64 divided by the golden ratio: an odd multiplier that spreads small numbers over all bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array. The array must not contain nulls."""
    large_binary = values.cast(pa.large_binary())
    offsets = np.frombuffer(large_binary.buffers()[1], np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(large_binary.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of a flat array, sliced at `offsets`."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def split_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `max_bytes` of `text`, plus one whole text of any length."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, stop in pairwise(run_offsets(offsets // max_bytes)):
            yield batch.slice(start, stop - start)


def map_tiles(
    rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Repartition rows by `tile` and apply `function` to batches of complete tiles.

    Most tiles hold only two or three rows, so a grouped map's overhead of one Python call per tile would dominate.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_tile_start = run_offsets(batch["tile"].to_numpy())[-2]
            pending = [batch.slice(last_tile_start)]
            if last_tile_start:
                yield function(batch.slice(0, last_tile_start))
        yield from map(function, pending)

    return (
        rows.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(map_partition, schema)
    )


def tile_sides(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of the `left` and `right` rows for each tile in a batch."""
    offsets = run_offsets(batch["tile"].to_numpy())
    left, right = (
        np.flatnonzero(batch[side].to_numpy(zero_copy_only=False))
        for side in ("left", "right")
    )
    spans = zip(
        pairwise(np.searchsorted(left, offsets).tolist()),
        pairwise(np.searchsorted(right, offsets).tolist()),
    )
    for left_span, right_span in spans:
        yield left[slice(*left_span)], right[slice(*right_span)]
