"""Skew-tolerant join and grouping helpers that bound the work per task, even if one key has a third of the rows."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from blotter.frames import BROADCAST_ROW_OVERHEAD, MAX_BROADCAST_BYTES, join_skewed
from blotter.workspace import materialize

# Cap on the bucket count when each bucket is a task, so that a table with one row per bucket can be broadcast.
MAX_BUCKETS = 1 << 22
# Sized so that a table with three numbers per slot stays below `MAX_BROADCAST_BYTES`.
_FINGERPRINT_SLOTS = 1 << 19


class BucketedRows(NamedTuple):
    """Rows with a `bucket` from 0 to `n_buckets` - 1, and the row counts (`bucket`, `count`) of non-empty buckets."""

    rows: DataFrame
    counts: DataFrame
    n_rows: int
    n_buckets: int


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    sizes = [
        (
            F.lit(8)
            if isinstance(field.dataType, NumericType)
            else F.zeroifnull(F.octet_length(df[i].cast("string")))
        )
        for i, field in enumerate(df.schema)
    ]
    return sum(sizes, F.lit(BROADCAST_ROW_OVERHEAD).cast("long"))


def measure_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the estimated total size in bytes."""
    n_rows, n_bytes = df.agg(F.count("*"), F.sum(estimate_row_bytes(df))).first()
    return n_rows, n_bytes or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join, and add a broadcast hint if it is small enough. Larger inputs are shuffled."""
    materialized = materialize(df)
    _, n_bytes = measure_size(materialized)
    return F.broadcast(materialized) if n_bytes <= MAX_BROADCAST_BYTES else materialized


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Materialize `df` and return its distinct rows with their occurrence count in `copies`. Intended for wide rows.

    Row fingerprints are counted first, and duplicates are summarized as one min/max range per slot, over a fixed
    number of hash slots. A row outside its slot's range is unique and skips the shuffle. The rest are grouped by all
    columns, so a wide range or a hash collision adds shuffle cost but never merges different rows.
    """
    hashed = materialize(df.withColumn("fingerprint", F.xxhash64(*df.columns)))
    fingerprint = F.col("fingerprint")
    slot = F.pmod(fingerprint, F.lit(_FINGERPRINT_SLOTS))
    duplicates = hashed.groupBy(fingerprint).count().filter(F.col("count") > 1)
    ranges = duplicates.groupBy(slot.alias("slot")).agg(
        F.min(fingerprint).alias("low"), F.max(fingerprint).alias("high")
    )
    ranges = F.broadcast(materialize(ranges))

    is_candidate = (slot == F.col("slot")) & fingerprint.between(
        F.col("low"), F.col("high")
    )
    unique = hashed.join(ranges, is_candidate, "anti").select(
        *df.columns, F.lit(1).cast("long").alias("copies")
    )
    deduplicated = (
        hashed.join(ranges, is_candidate, "semi")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
    )
    return unique.unionByName(materialize(deduplicated))


def assign_buckets(
    df: DataFrame,
    key: str,
    bucket_bytes: int,
    min_buckets: int = 1,
    max_buckets: int = MAX_BUCKETS,
    seed: int = 0,
) -> BucketedRows:
    """Assign rows uniformly to buckets of about `bucket_bytes` by a seeded hash of `key`, without shuffling them.

    If a hot key overfills its bucket, the rows are materialized with surrogate ids and bucketed by those instead.
    Only in that case does the assignment depend on the input partitioning.
    """
    n_rows, n_bytes = measure_size(df)
    n_buckets = max(min_buckets, math.ceil(n_bytes / bucket_bytes))
    if n_buckets > max_buckets:
        raise ValueError(
            f"{n_bytes} bytes need more than {max_buckets} buckets of {bucket_bytes}: use larger ones"
        )

    def bucket_by(source: DataFrame, key_col: str) -> BucketedRows:
        bucket = F.pmod(F.xxhash64(F.lit(seed), key_col), F.lit(n_buckets)).cast("int")
        bucketed = source.select(*df.columns, bucket.alias("bucket"))
        return BucketedRows(
            bucketed, bucketed.groupBy("bucket").count(), n_rows, n_buckets
        )

    by_key = bucket_by(df, key)
    max_bucket_rows = by_key.counts.agg(F.max("count")).first()[0] or 0
    if max_bucket_rows <= 2 * n_rows / n_buckets + 64:
        return by_key
    return bucket_by(
        materialize(df.withColumn("serial", F.monotonically_increasing_id())), "serial"
    )


def into_tiles(
    members: DataFrame, size: Column, limit: int, *, one_right_block: bool = False
) -> DataFrame:
    """Split the cross product of each group's `left` and `right` members into tiles of bounded size.

    `members` has `group`, `node` and those two flags. Each side of a group is hash-partitioned into blocks with a
    total `size` of about `limit`, and a tile pairs one left block with one right block. A member is replicated to
    every `tile` it belongs to, with flags for its sides in that tile. Groups with nothing to compare produce no tiles.

    `one_right_block` generates only the tiles of each group's first right block, for an initial pass at linear cost.
    """
    left, right = F.col("left"), F.col("right")

    def count_blocks(side: Column) -> Column:
        return F.least(F.ceil(F.sum(F.when(side, size)) / limit), F.count_if(side))

    grid_shapes = members.groupBy("group").agg(
        count_blocks(left).alias("height"),
        count_blocks(right).alias("width"),
        F.count("*").alias("n"),
    )
    height, width = F.col("height"), F.col("width")
    row, column = (F.pmod(F.xxhash64("node"), n_blocks) for n_blocks in (height, width))
    n_columns = F.lit(1) if one_right_block else width
    left_tiles = F.when(left, F.sequence(row * width, row * width + n_columns - 1))
    right_tiles = F.when(
        right & (column < n_columns),
        F.sequence(column, column + (height - 1) * width, width),
    )
    return (
        join_skewed(
            members,
            grid_shapes.filter((height > 0) & (width > 0) & (F.col("n") > 1)),
            "group",
        )
        .withColumn(
            "place",
            F.explode(
                F.array_union(
                    left_tiles.otherwise(F.array()), right_tiles.otherwise(F.array())
                )
            ),
        )
        .select(
            F.xxhash64("group", "place").alias("tile"),
            (left & (F.floor(F.col("place") / width) == row)).alias("left"),
            (right & (F.col("place") % width == column)).alias("right"),
            *members.drop("group", "left", "right").columns,
        )
    )
