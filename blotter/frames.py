"""General-purpose DataFrame utilities."""

import operator
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Broadcast a join side only if its measured size, including per-row overhead, is within this limit.
MAX_BROADCAST_BYTES = 64 << 20
BROADCAST_ROW_OVERHEAD = 64


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    During predicate pushdown, Catalyst inlines a projected expression into every filter it pushes below the
    projection, which would parse the same JSON or date several times. Generator output is not inlined.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, stack_rows([columns]))


def stack_rows(rows: Sequence[Mapping[str, Column]]) -> Column:
    """Return a generator column that explodes each input row into the given output rows."""
    structs = [
        F.struct(*[value.alias(name) for name, value in row.items()]) for row in rows
    ]
    return F.inline(F.array(*structs))


def all_not_null(*columns: Column | str) -> Column:
    """Return whether all the given columns are non-null."""
    values = [
        F.col(column) if isinstance(column, str) else column for column in columns
    ]
    return reduce(operator.and_, [value.isNotNull() for value in values])


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join on a key that may be skewed in `df` and is unique in `lookup_df`.

    AQE splits a skewed partition only if the join shares no shuffle with an upstream or downstream aggregation.
    Wrapping the join key in an identity expression that is opaque to the optimizer forces separate shuffles.
    """

    def wrap_join_key(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn(on, F.greatest(on, on))

    return wrap_join_key(wrap_join_key(df).join(wrap_join_key(lookup_df), on, how))


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def has_too_few_splits(df: DataFrame) -> bool:
    """Return whether a file scan has at most half as many partitions as the default parallelism."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work. Large scans are not shuffled."""
    if has_too_few_splits(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
