"""Tree aggregation that sums one fixed-size array per task, such as a gradient or a set of weights."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of arrays that any task, or the driver, receives.
FAN_IN = 8

_PARTIAL_SCHEMA = "position int, array binary"


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    dtype: type = np.float64,
    max_fetched: int = FAN_IN,
) -> np.ndarray:
    """Apply `partition_fn` to each partition of `df` and sum the results."""

    def compute_indexed(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        yield TaskContext.get().partitionId(), partition_fn(batches)

    total = sum_by_index(
        df, compute_indexed, df.rdd.getNumPartitions(), dtype, max_fetched
    )
    # Spark schedules no tasks when it knows the input is empty.
    return total if np.ndim(total) else partition_fn(iter([])).astype(dtype)


def sum_by_index(
    df: DataFrame,
    partition_fn: Callable[
        [Iterator[pa.RecordBatch]], Iterator[tuple[int, np.ndarray]]
    ],
    n_partials: int,
    dtype: type = np.float64,
    max_fetched: int = FAN_IN,
) -> np.ndarray:
    """Sum the arrays `partition_fn` yields from the partitions of `df`, each with a unique index below `n_partials`.

    The shape and order of the aggregation tree depend only on the indices, so the sum is the same regardless of which
    task yields which array. The driver collects and sums the last `max_fetched` arrays, trading memory for a shuffle.
    """

    def serialize_partial(index: int, array: np.ndarray) -> pa.RecordBatch:
        packed = array.astype(dtype, copy=False).tobytes()
        return pa.record_batch(
            {"position": pa.array([index], pa.int32()), "array": [packed]}
        )

    def sum_partials(partials: pa.Table) -> np.ndarray:
        return sum(
            np.frombuffer(array.as_buffer(), dtype)
            for array in partials.sort_by("position")["array"]
        )

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, array in partition_fn(batches):
            yield serialize_partial(index, array)

    def merge_partials(partials: pa.Table) -> pa.Table:
        return pa.table(
            serialize_partial(
                partials["position"][0].as_py() // FAN_IN, sum_partials(partials)
            )
        )

    sums = df.mapInArrow(compute_partials, _PARTIAL_SCHEMA)
    while n_partials > max_fetched:
        sums = sums.groupBy(F.floor(F.col("position") / FAN_IN)).applyInArrow(
            merge_partials, _PARTIAL_SCHEMA
        )
        n_partials = -(-n_partials // FAN_IN)
    return sum_partials(sums.toArrow())
