"""A two-pass external shuffle into evenly sized shards, using only Spark expressions.

The first pass distributes records uniformly into buckets that fit in memory. The second loads one bucket per task
and permutes it with Spark's `shuffle` function (Fisher-Yates). Concatenating the buckets gives a uniform random
permutation of the table, and each shard is a contiguous range of that permutation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.spreading import assign_buckets

MIN_BUCKETS = 16


def shuffle_into_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Add `shard` and `slot`, the row's zero-based position in its shard. Shard row counts differ by at most one.

    The order depends on the data, `seed` and `bucket_bytes`, but not on the cluster. Every row gets a unique position,
    even with nulls, duplicate keys or duplicate rows; identical texts are shuffled independently. Rows larger than a
    bucket are not split. Existing `shard` and `slot` columns are replaced, and empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    columns = df.drop("shard", "slot").columns
    fields = [f"field_{i}" for i in range(len(columns))]
    records = df.drop("shard", "slot").toDF(*fields)
    bucketed = assign_buckets(
        records, fields[columns.index(key)], bucket_bytes, MIN_BUCKETS, seed=seed
    )

    # The unpartitioned window is safe: there is one row per bucket, and `assign_buckets` caps the bucket count.
    start_offset = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    bucket_offsets = bucketed.counts.select("bucket", start_offset.alias("start"))
    content_hash = F.xxhash64(
        *[F.xxhash64(F.col(field).cast("string")) for field in fields]
    )
    # Spark seeds `shuffle` by partition id, so use the bucket id as the partition id.
    buckets = (
        bucketed.rows.join(F.broadcast(bucket_offsets), "bucket")
        .repartitionById(bucketed.n_buckets, "bucket")
        .groupBy("bucket", "start")
        .agg(
            F.collect_list(F.struct(content_hash.alias("content"), *fields)).alias(
                "records"
            )
        )
    )
    # `collect_list` order is nondeterministic. Sort first so that a retried task produces the same permutation.
    permuted = F.shuffle(F.array_sort("records", _compare_by_content), seed)
    exploded = buckets.select("start", F.posexplode(permuted).alias("index", "record"))

    position = F.col("start") + F.col("index")
    n_rows = F.lit(max(bucketed.n_rows, 1)).cast("long")
    shard = F.call_function("div", position * n_shards, n_rows)
    shard_start = F.call_function(
        "div", shard * n_rows + (n_shards - 1), F.lit(n_shards)
    )
    values = [F.col("record")[field] for field in fields]
    return exploded.select(*values, shard.cast("int"), position - shard_start).toDF(
        *columns, "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of `shuffle_into_shards` to a new directory, and return a DataFrame that reads it back.

    Each shard is a partition directory. Its Parquet files, taken in part-number order, are sorted by `slot`.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def _compare_by_content(one: Column, other: Column) -> Column:
    return (
        F.when(one["content"] < other["content"], -1)
        .when(one["content"] > other["content"], 1)
        .otherwise(0)
    )
