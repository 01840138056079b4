"""Keyless message topics: Kafka in production, and Parquet folders for replays and data exchange without a broker.

Both kinds are read as rows of `MESSAGE_SCHEMA` and accept rows of `message_id` and `payload` for publishing.
"""

import math
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.frames import has_too_few_splits, create_local_df
from blotter.sources.files import Folder
from blotter.sources.tables import MESSAGE_SCHEMA, read_table, table_path
from blotter.workspace import new_folder

# A Kafka message id stores the offset in this many low bits and the partition in the high bits.
_OFFSET_BITS = 48
# Rate limits that split a backlog into separately committed micro-batches small enough for the cluster to cache.
BATCH_BYTES_PER_CORE = 256 << 20
BATCH_MESSAGES_PER_CORE = 1_000_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. `options` are passed to Spark's connector and specify the brokers and any credentials."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Subscribe to the topic. Without a checkpoint, start at the latest offset unless `options` override it."""
        max_offsets = str(
            BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        options = {
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": max_offsets,
            **self.options,
            "subscribe": self.name,
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, batch_id: int | str | None = None) -> None:
        """Publish from the executors with at-least-once delivery: a batch retried after a crash is sent again."""
        values = messages.select(F.col("payload").cast("binary").alias("value"))
        values.write.format("kafka").options(
            **{**self.options, "topic": self.name}
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic. `options`, such as `maxBytesPerTrigger`, are passed to Spark's file reader or writer."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        if not Folder(spark, self.path).exists():
            return create_local_df(spark, [], MESSAGE_SCHEMA)
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream all existing and new messages."""
        # The file source requires an existing folder or a glob pattern. A glob also matches a single file.
        path = self.path.rstrip("/")
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(
            **file_stream_options(spark, self.options)
        )
        return reader.parquet(f"{path[:-1]}[{path[-1]}]", recursiveFileLookup=True)

    def unpublished(self, messages: DataFrame) -> DataFrame:
        """Return the messages whose ids are not on the topic yet."""
        return messages.join(self.read(messages.sparkSession), "message_id", "anti")

    def publish(self, messages: DataFrame, batch_id: int | str | None = None) -> None:
        """Append a batch. An already committed `batch_id` is skipped, so retries do not create duplicates.

        Messages from another topic keep their partition, offset and arrival time.
        """
        batch_path = (
            f"{self.path}/batch-{uuid.uuid4().hex if batch_id is None else batch_id}"
        )
        if Folder(messages.sparkSession, batch_path).exists("_SUCCESS"):
            return
        if "enqueued_at" not in messages.columns:
            messages = messages.withColumn("enqueued_at", F.current_timestamp())
        messages = messages.withColumn("payload", F.col("payload").cast("binary"))
        messages.write.options(**self.options).mode("overwrite").parquet(batch_path)


@dataclass(frozen=True)
class OrderedReplay:
    """Replays recorded messages into the folder topic at `path` in arrival order, regardless of file layout.

    Files written together are unordered, so the stream reads each slice in one micro-batch. Slice size is bounded.
    """

    spark: SparkSession
    path: str

    def read_stream(self) -> DataFrame:
        """Stream the topic without a rate limit."""
        return FolderTopic(
            self.path, {"maxFilesPerTrigger": str(2**31 - 1)}
        ).read_stream(self.spark)

    def play(self, messages: DataFrame, min_slices: int = 1) -> Iterator[DataFrame]:
        """Publish unpublished messages slice by slice, yielding the stream after each for the caller to drain."""
        topic = FolderTopic(self.path)
        arrival_micros = F.unix_micros("enqueued_at")
        pending = topic.unpublished(messages)
        n_bytes = pending.agg(
            F.sum(F.zeroifnull(F.octet_length("payload")) + 1)
        ).first()[0]
        if not n_bytes:
            yield self.read_stream()
            return
        n_slices = max(min_slices, math.ceil(n_bytes / _batch_bytes(self.spark)))
        upper_bounds = pending.agg(
            F.approx_percentile(
                arrival_micros, [(n + 1) / n_slices for n in range(n_slices)]
            )
        ).first()[0]
        slice_index = F.size(
            F.filter(
                F.lit(upper_bounds[:-1]).cast("array<long>"),
                lambda bound: bound < arrival_micros,
            )
        )
        staging_dir = new_folder(self.spark, "slices")
        pending.withColumn("slice", slice_index).write.partitionBy("slice").parquet(
            staging_dir
        )
        for name in filter(
            Folder(self.spark, staging_dir).exists,
            [f"slice={n}" for n in range(n_slices)],
        ):
            topic.publish(
                self.spark.read.schema(MESSAGE_SCHEMA).parquet(f"{staging_dir}/{name}")
            )
            yield self.read_stream()


Topic = KafkaTopic | FolderTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")
        ).alias("message_id"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("enqueued_at"),
        F.col("value").alias("payload"),
    )


def open_topic(address: str, options: Mapping[str, str]) -> Topic:
    """Return a Kafka topic for a `kafka:<name>` address, or a folder topic for any other path."""
    scheme, _, name = address.partition(":")
    return (
        KafkaTopic(name, options)
        if scheme == "kafka"
        else FolderTopic(address, options)
    )


def file_stream_options(
    spark: SparkSession, options: Mapping[str, str]
) -> dict[str, str]:
    """Return file stream options that skip no files and apply a rate limit, unless `options` set their own.

    By default Spark ignores files a week older than the newest one, which could drop a file that is copied in late.
    """
    rate_limit = (
        {}
        if "maxfilespertrigger" in map(str.lower, options)
        else {"maxBytesPerTrigger": str(_batch_bytes(spark))}
    )
    return {"maxFileAge": "36500d", **rate_limit, **options}


def replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a recorded topic from a data folder, repartitioning across all cores if it has too few input splits."""
    stream = FolderTopic(table_path(data_dir, name)).read_stream(spark)
    if has_too_few_splits(read_table(spark, data_dir, name)):
        return stream.repartition(spark.sparkContext.defaultParallelism, "message_id")
    return stream


def _batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
