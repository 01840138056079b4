"""Start a streaming query that feeds one or more batch writers under a single checkpoint."""

import threading
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.session import is_local, temporary_defaults

BatchWriter = Callable[[DataFrame, int], None]
Trigger = Mapping[str, Any]

PROCESSING_TIME_TRIGGER: Trigger = {"processingTime": "10 seconds"}
# Process all available data, then stop.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

_START_LOCK = threading.Lock()
# Late reports are always counted, so most state never expires. RocksDB keeps it on disk, not on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream: DataFrame,
    writers: Sequence[BatchWriter],
    checkpoint_path: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that computes each micro-batch once and passes it to every writer.

    An error in any writer fails the query before the batch is committed. A restart then retries that batch with
    the same id, so writers must be idempotent.
    """

    def write_all(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for writer in writers:
                writer(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    stream_writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        write_all if len(writers) > 1 else writers[0]
    )
    # A query copies the session config when it starts.
    with _START_LOCK, temporary_defaults(
        stream.sparkSession, _stream_defaults(stream.sparkSession)
    ):
        return (
            stream_writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the streaming defaults. State partitions are never coalesced, so Spark's 200 is far too many locally."""
    if is_local(spark):
        return {
            **_STATE_DEFAULTS,
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        }
    return _STATE_DEFAULTS
