"""Streaming jobs, each run over a recorded topic until it is drained. Results are read back from their sinks."""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.frames import spread
from blotter.functions.times import HOUR
from blotter.jobs import system
from blotter.jobs.training import ModelHome
from blotter.model.settings import COMPACT
from blotter.operators.deliveries import parse_records
from blotter.operators.predictions import parse_raw_predictions
from blotter.plans.inputs import load_serving_model
from blotter.session import small_split_settings, temporary_defaults
from blotter.sources.batch_table import TARGET_FILE_BYTES, BatchTable
from blotter.sources.exports import land_exports
from blotter.sources.tables import read_table
from blotter.sources.topics import FolderTopic, OrderedReplay, replay_table
from blotter.streaming import archive, closed_hours, deduplication, live_tables, scoring
from blotter.streaming.runner import AVAILABLE_NOW_TRIGGER, BatchWriter
from blotter.workspace import new_folder

RESTART_AT = datetime(2025, 1, 8, tzinfo=timezone.utc)
COMPACT_BEFORE = date(2024, 12, 1)
# Minimum number of micro-batches for an arrival-order replay; more are used if they would be too large.
MIN_SLICES = 3

_PREDICTION_SCHEMA = """
    message_id bigint, event_time timestamp, crime_type string, lat double, lon double, severity double"""


def score_report_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score the report topic with the production model and return the published prediction messages."""
    output = output or new_folder(spark, "scoring")
    prediction_topic = FolderTopic(f"{output}/predictions")
    classifier = load_serving_model(spark, data_dir).classifier
    writers = [scoring.make_prediction_writer(prediction_topic)]
    scoring.start_scoring(
        _read_report_stream(spark, data_dir),
        classifier,
        writers,
        output,
        AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return parse_raw_predictions(prediction_topic.read(spark))


def resume_report_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    restart_at: datetime = RESTART_AT,
) -> DataFrame:
    """Score the report topic in three runs sharing one checkpoint, and return which run processed each message.

    The first run stops at `restart_at`, the second processes the rest, and the third is a no-op.
    """
    output = output or new_folder(spark, "scoring")
    topic = FolderTopic(f"{output}/reports")
    classifier = load_serving_model(spark, data_dir).classifier
    prediction_table = BatchTable(
        spark, f"{output}/predictions", f"{_PREDICTION_SCHEMA}, run_no int"
    )
    dead_letter_table = BatchTable(
        spark, f"{output}/dead_letters", f"{scoring.DEAD_LETTER_SCHEMA}, run_no int"
    )

    def run_scoring(run_no: int) -> None:
        def make_run_writer(table: BatchTable) -> BatchWriter:
            return lambda batch_df, batch_id: table.append(
                batch_df.withColumn("run_no", F.lit(run_no)), batch_id
            )

        messages_df = topic.read_stream(spark)
        writers = [make_run_writer(prediction_table)]
        query = scoring.start_scoring(
            messages_df,
            classifier,
            writers,
            output,
            AVAILABLE_NOW_TRIGGER,
            dead_letters=make_run_writer(dead_letter_table),
        )
        query.awaitTermination()

    recorded_df = spread(read_table(spark, data_dir, "report_messages"))
    is_before_restart = F.col("enqueued_at") < restart_at
    for run_no, incoming_df in enumerate(
        (recorded_df.filter(is_before_restart), recorded_df.filter(~is_before_restart)),
        1,
    ):
        topic.publish(topic.unpublished(incoming_df))
        run_scoring(run_no)
    run_scoring(3)
    return (
        prediction_table.read()
        .select("message_id", "run_no", F.lit("scored").alias("outcome"), "severity")
        .union(
            dead_letter_table.read().select(
                "message_id", "run_no", F.lit("dead_letter"), F.lit(None)
            )
        )
    )


def report_dead_letters(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write every unscorable report message to the dead-letter table with its rejection reason."""
    output = output or new_folder(spark, "screening")
    scoring.start_screening(
        _read_report_stream(spark, data_dir), output, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    dead_letters_df = scoring.dead_letter_table(spark, output).read()
    payload_bytes = F.octet_length("payload").alias("payload_bytes")
    return dead_letters_df.select(
        "message_id", "topic_partition", "topic_offset", "reason", payload_bytes
    )


def stream_batch_accounting(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    interval_seconds: int = live_tables.INTERVAL_SECONDS,
) -> DataFrame:
    """Count processed and invalid report messages per interval, and the empty intervals preceding each one."""
    output = output or new_folder(spark, "accounting")
    live_tables.start_accounting(
        _read_report_stream(spark, data_dir),
        output,
        AVAILABLE_NOW_TRIGGER,
        interval_seconds,
    ).awaitTermination()
    return live_tables.describe_intervals(
        live_tables.interval_table(spark, output).read(), interval_seconds
    )


def dedupe_report_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate scorable reports on their parsed fields, regardless of payload formatting."""
    output = output or new_folder(spark, "deduplication")
    deduplication.start_deduplicating(
        _read_report_stream(spark, data_dir), output, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return deduplication.unique_report_table(spark, output).read()


def live_area_trend(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score the report topic and incrementally update hourly counts and mean Part 1 probability per area."""
    output = output or new_folder(spark, "trend")
    classifier = load_serving_model(spark, data_dir).classifier
    live_tables.start_area_trend(
        _read_report_stream(spark, data_dir), classifier, output, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return live_tables.area_trend_table(spark, output).read().drop("day")


def archive_prediction_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append the prediction topic to the date-partitioned archive."""
    output = output or new_folder(spark, "archive")
    archive.start_archiving(
        _read_prediction_stream(spark, data_dir), output, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return archive.archive_table(spark, output).read()


def compact_prediction_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cutoff: date = COMPACT_BEFORE,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Archive messages enqueued before `cutoff`, compact older partitions, archive the rest, and summarize by date."""
    output = output or new_folder(spark, "archive")
    replay = OrderedReplay(spark, f"{output}/topic")
    archive_table = archive.archive_table(spark, output)
    recorded_df = read_table(spark, data_dir, "prediction_messages")
    is_before_cutoff = F.col("enqueued_at") < datetime.combine(
        cutoff, time(), timezone.utc
    )
    for messages_df in replay.play(recorded_df.filter(is_before_cutoff), MIN_SLICES):
        archive.start_archiving(
            messages_df, output, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    archive.compact_archive(archive_table, cutoff, target_file_bytes)
    for messages_df in replay.play(recorded_df.filter(~is_before_cutoff)):
        archive.start_archiving(
            messages_df, output, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    return (
        archive_table.read_with_files()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("n_predictions"),
            F.avg("severity").alias("mean_severity"),
            F.max("event_time").alias("last_event_time"),
            F.count_if("is_compacted").alias("n_compacted"),
            F.count_distinct(F.when(F.col("is_compacted"), F.col("file_path")))
            .cast("int")
            .alias("n_compacted_files"),
        )
    )


def high_severity_alerts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Raise one alert, with its location, for each high-severity prediction."""
    output = output or new_folder(spark, "alerts")
    deduplication.start_alerting(
        _read_prediction_stream(spark, data_dir), output, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return deduplication.alert_table(spark, output).read()


def live_heatmap(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cells_per_degree: int = live_tables.HEATMAP_CELLS_PER_DEGREE,
) -> DataFrame:
    """Incrementally update a daily heatmap from the prediction topic."""
    output = output or new_folder(spark, "heatmap")
    live_tables.start_heatmap(
        _read_prediction_stream(spark, data_dir),
        output,
        AVAILABLE_NOW_TRIGGER,
        cells_per_degree,
    ).awaitTermination()
    return live_tables.heatmap_table(spark, output).read()


def closed_hourly_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tolerance_seconds: int = HOUR,
    lag_seconds: int = closed_hours.LAG_SECONDS,
) -> DataFrame:
    """Emit final hourly aggregates per offence type once, excluding predictions that arrive too early or too late.

    Recorded messages are replayed in arrival order, so windows close batch by batch as they would in a live stream.
    """
    output = output or new_folder(spark, "hours")
    replay = OrderedReplay(spark, f"{output}/topic")
    for messages_df in replay.play(
        read_table(spark, data_dir, "prediction_messages"), MIN_SLICES
    ):
        closed_hours.start_closing_hours(
            messages_df, output, AVAILABLE_NOW_TRIGGER, tolerance_seconds, lag_seconds
        ).awaitTermination()
    closed_hours.close_open_hours(spark, output)
    return closed_hours.closed_hour_table(spark, output).read()


def intake_to_alerts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the streaming pipeline: validate request bodies, publish and score them, and alert on high severity."""
    output = output or new_folder(spark, "alerts")
    classifier = load_serving_model(spark, data_dir).classifier
    requests_df = read_table(spark, data_dir, "intake_requests")
    system.alert_on_requests(
        requests_df, classifier, output, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    return system.request_alert_table(spark, output).read()


def exports_to_live_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    settings: system.SystemSettings = system.SystemSettings(training=COMPACT),
) -> DataFrame:
    """Run the end-to-end pipeline: CSV to features, training, evaluation, registration, stream scoring and archiving.

    Each run registers a new model version, which scores the recorded topic from the beginning into its own directory.
    """
    model_home = ModelHome(spark, output or new_folder(spark, "system"))
    export_files = land_exports(read_table(spark, data_dir, "export_lines"))
    model = system.train_and_promote(
        parse_records(export_files.read(spark)), model_home, settings
    )
    serving_dir = f"{model_home.path}/served/{model.name}-{model.version_no}"
    prediction_topic = FolderTopic(f"{serving_dir}/predictions")
    # A file stream plans each micro-batch with the current session config, so keep it set until the stream is drained.
    with temporary_defaults(spark, small_split_settings(spark)):
        system.serve_and_archive(
            model,
            _read_report_stream(spark, data_dir),
            prediction_topic,
            serving_dir,
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()
    archived_df = archive.archive_table(spark, serving_dir, with_area=True).read()
    return archived_df.select(
        "message_id", "event_time", "crime_type", "area_name", "severity"
    )


def _read_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, "report_messages")


def _read_prediction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, "prediction_messages")
