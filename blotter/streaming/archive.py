"""The prediction archive: an append-only table, partitioned by event date, for batch queries and dashboards."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.times import utc_date
from blotter.operators.predictions import decode_predictions
from blotter.sources.batch_table import TARGET_FILE_BYTES, BatchTable
from blotter.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    BatchWriter,
    Trigger,
    start_stream,
)
from blotter.streaming.scoring import dead_letter_table

ARCHIVE_SCHEMA = """
    message_id bigint, event_date date, event_time timestamp, crime_type string, lat double, lon double,
    severity double"""
NOT_A_PREDICTION = "not_prediction"
# A running stream compacts about once a day and skips the most recent date partitions.
BATCHES_PER_COMPACTION = 8640
OPEN_PERIOD = timedelta(days=2)


def archive_table(
    spark: SparkSession, folder: str, *, with_area: bool = False
) -> BatchTable:
    """Return the archive in `folder`. Published predictions lack the area, so only the scoring stream can add it."""
    schema = f"{ARCHIVE_SCHEMA}, area_name string" if with_area else ARCHIVE_SCHEMA
    return BatchTable(spark, f"{folder}/archive", schema, partition_column="event_date")


def make_archive_writer(archive: BatchTable) -> BatchWriter:
    """Return a writer that appends predictions by event date, including late ones, and compacts periodically."""

    def write_batch(predictions: DataFrame, batch_id: int) -> None:
        archive.append(
            predictions.withColumn("event_date", utc_date(F.col("event_time"))),
            batch_id,
        )
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            compact_archive(archive, (datetime.now(timezone.utc) - OPEN_PERIOD).date())

    return write_batch


def compact_archive(
    archive: BatchTable, cutoff: date, target_file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact small files in date partitions before `cutoff`. Return the replaced folders written by earlier runs."""
    closed_partitions = [
        value for value in archive.partition_values() if value < cutoff.isoformat()
    ]
    return archive.compact(closed_partitions, target_file_bytes)


def start_archiving(
    messages: DataFrame, folder: str, trigger: Trigger = PROCESSING_TIME_TRIGGER
) -> StreamingQuery:
    """Archive a stream of prediction messages in `folder`, routing all other messages to the dead-letter table."""
    spark = messages.sparkSession
    is_prediction = F.col("is_prediction")
    write_archive = make_archive_writer(archive_table(spark, folder))
    dead_letters = dead_letter_table(spark, folder)

    def write_predictions(batch_df: DataFrame, batch_id: int) -> None:
        write_archive(batch_df.filter(is_prediction), batch_id)

    def write_dead_letters(batch_df: DataFrame, batch_id: int) -> None:
        dead_letters.append(
            batch_df.filter(~is_prediction).withColumn(
                "reason", F.lit(NOT_A_PREDICTION)
            ),
            batch_id,
        )

    decoded = decode_predictions(messages).withColumn(
        "payload", F.when(~is_prediction, F.col("payload"))
    )
    return start_stream(
        decoded,
        [write_predictions, write_dead_letters],
        f"{folder}/checkpoint",
        trigger,
    )
