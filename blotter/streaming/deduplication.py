"""Streaming deduplication: emit each report or alert exactly once, however far apart its duplicates arrive."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.predictions import alerts, read_predictions
from blotter.operators.reports import decode_reports, scorable
from blotter.sources.batch_table import BatchTable
from blotter.streaming.runner import PROCESSING_TIME_TRIGGER, Trigger, start_stream


def unique_report_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the output table of `start_deduplicating`."""
    schema = "crime_type string, lat double, lon double, event_time timestamp, area_name string, victim_age int"
    return BatchTable(spark, f"{folder}/unique_reports", schema)


def start_deduplicating(
    messages: DataFrame, folder: str, trigger: Trigger = PROCESSING_TIME_TRIGGER
) -> StreamingQuery:
    """Write each scorable report once, deduplicating on parsed values rather than the raw payload."""
    table = unique_report_table(messages.sparkSession, folder)
    return _start_deduplication_stream(
        scorable(decode_reports(messages)), table, folder, trigger
    )


def alert_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the output table of `start_alerting`."""
    schema = """
        alert_id string, event_time timestamp, crime_type string, lat double, lon double, has_location boolean,
        p_part1 double"""
    return BatchTable(spark, f"{folder}/alerts", schema)


def start_alerting(
    messages: DataFrame, folder: str, trigger: Trigger = PROCESSING_TIME_TRIGGER
) -> StreamingQuery:
    """Raise one alert per distinct high-severity prediction message, identified by the payload's SHA-256."""
    alerts_df = alerts(read_predictions(messages)).withColumn(
        "alert_id", F.sha2("payload", 256)
    )
    return _start_deduplication_stream(
        alerts_df, alert_table(messages.sparkSession, folder), folder, trigger
    )


def _start_deduplication_stream(
    df: DataFrame, table: BatchTable, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Append each distinct row to the table in the micro-batch in which it first appears.

    A row is new if it is not in the state store. `dropDuplicates` alone would shuffle all duplicates to one task, so
    rows are deduplicated map-side first. This prevents skew from a producer stuck in a retry loop.
    """
    values = df.select(*table.columns)
    # State keys are compared bitwise, so add zero to normalize -0.0 to 0.0.
    values = values.withColumns(
        {name: F.col(name) + 0.0 for name, dtype in values.dtypes if dtype == "double"}
    )
    deduplicated_df = values.mapInArrow(
        _deduplicate_within_batches, table.schema
    ).dropDuplicates()
    return start_stream(
        deduplicated_df, [table.append], f"{folder}/checkpoint", trigger
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()
