"""The scoring stream: every report message produces either a prediction or a dead letter."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.model.classifier import Classifier
from blotter.operators.predictions import prediction_payload
from blotter.operators.reports import decode_reports, scorable, filter_unscorable
from blotter.operators.scoring import score_reports
from blotter.sources.batch_table import BatchTable
from blotter.sources.tables import MESSAGE_SCHEMA
from blotter.sources.topics import Topic
from blotter.streaming.runner import (
    PROCESSING_TIME_TRIGGER,
    BatchWriter,
    Trigger,
    start_stream,
)

DEAD_LETTER_SCHEMA = f"{MESSAGE_SCHEMA}, reason string"


def dead_letter_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the dead-letter table in `folder`, which stores rejected messages with their raw payload and reason."""
    return BatchTable(spark, f"{folder}/dead_letters", DEAD_LETTER_SCHEMA)


def make_prediction_writer(topic: Topic) -> BatchWriter:
    """Return a writer that publishes one JSON message per scored report."""

    def publish(scored: DataFrame, batch_id: int) -> None:
        topic.publish(
            scored.select("message_id", prediction_payload().alias("payload")), batch_id
        )

    return publish


def start_scoring(
    messages: DataFrame,
    classifier: Classifier,
    writers: Sequence[BatchWriter],
    folder: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    *,
    dead_letters: BatchWriter | None = None,
    extra_fields: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Score a stream of report messages and pass the scored reports to each of `writers`.

    `folder` stores the checkpoint and, unless a `dead_letters` writer is given, the dead-letter table.
    """
    write_dead_letters = (
        dead_letters or dead_letter_table(messages.sparkSession, folder).append
    )
    reports = decode_reports(messages, extra_fields)
    # Only dead letters need the raw payload. Nulling it for other rows keeps the cached batch small.
    reports = reports.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )

    def write_scored(batch_df: DataFrame, batch_id: int) -> None:
        for writer in writers:
            writer(scorable(batch_df), batch_id)

    def write_unscored(batch_df: DataFrame, batch_id: int) -> None:
        write_dead_letters(filter_unscorable(batch_df), batch_id)

    scored = score_reports(reports, classifier)
    return start_stream(
        scored, [write_scored, write_unscored], f"{folder}/checkpoint", trigger
    )


def start_screening(
    messages: DataFrame, folder: str, trigger: Trigger = PROCESSING_TIME_TRIGGER
) -> StreamingQuery:
    """Write unscorable report messages to the dead-letter table without scoring the other messages."""
    table = dead_letter_table(messages.sparkSession, folder)
    return start_stream(
        filter_unscorable(decode_reports(messages)),
        [table.append],
        f"{folder}/checkpoint",
        trigger,
    )
