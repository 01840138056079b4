"""Streaming results match batch results across micro-batch boundaries, restarts and crashes."""

import json
import os
import random
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from blotter.frames import create_local_df
from blotter.operators.predictions import read_predictions, parse_raw_predictions
from blotter.plans import live, live_sql
from blotter.plans.inputs import load_serving_model
from blotter.sources import topics
from blotter.sources.batch_table import BatchTable
from blotter.sources.exports import ExportFolder
from blotter.sources.keyed_table import KeyedTable
from blotter.sources.tables import read_table
from blotter.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from blotter.streaming import archive, closed_hours, deduplication, live_tables, scoring
from blotter.streaming.deliveries import record_table, start_ingestion
from blotter.streaming.runner import AVAILABLE_NOW_TRIGGER
from tests import odd_tables
from tests.comparing import assert_tables_equal, rows, run_sql
from tests.samples import (
    HEADER,
    timestamp_at,
    make_message,
    prediction,
    make_csv_line,
    report,
    table,
)


def start_publishing(messages, classifier, folder, trigger):
    writers = [scoring.make_prediction_writer(FolderTopic(f"{folder}/predictions"))]
    return scoring.start_scoring(messages, classifier, writers, folder, trigger)


def published(spark, folder):
    return parse_raw_predictions(FolderTopic(f"{folder}/predictions").read(spark))


def intervals(spark, folder):
    return live_tables.describe_intervals(
        live_tables.interval_table(spark, folder).read()
    )


def make_reader(table_factory):
    return lambda spark, folder: table_factory(spark, folder).read()


def ignore_model_arg(start_stream):
    return lambda messages, _, folder, trigger: start_stream(messages, folder, trigger)


REPORTS = odd_tables.report_messages
PREDICTIONS = odd_tables.prediction_messages
STREAMS = {
    "SCORE_REPORT_STREAM": (REPORTS, start_publishing, published),
    "LIVE_AREA_TREND": (
        REPORTS,
        live_tables.start_area_trend,
        make_reader(live_tables.area_trend_table),
    ),
    "STREAM_BATCH_ACCOUNTING": (
        REPORTS,
        ignore_model_arg(live_tables.start_accounting),
        intervals,
    ),
    "DEDUPE_REPORT_STREAM": (
        REPORTS,
        ignore_model_arg(deduplication.start_deduplicating),
        make_reader(deduplication.unique_report_table),
    ),
    "ARCHIVE_PREDICTION_STREAM": (
        PREDICTIONS,
        ignore_model_arg(archive.start_archiving),
        make_reader(archive.archive_table),
    ),
    "HIGH_SEVERITY_ALERTS": (
        PREDICTIONS,
        ignore_model_arg(deduplication.start_alerting),
        make_reader(deduplication.alert_table),
    ),
    "LIVE_HEATMAP": (
        PREDICTIONS,
        ignore_model_arg(live_tables.start_heatmap),
        make_reader(live_tables.heatmap_table),
    ),
}


def crash_after_writing(monkeypatch) -> None:
    """Patch every sink to raise after writing, so the batch is persisted but not committed."""

    def with_crash(write):
        def write_and_crash(*args):
            write(*args)
            raise OSError("the job is killed")

        return write_and_crash

    for sink, method in (
        (BatchTable, "append"),
        (KeyedTable, "upsert"),
        (FolderTopic, "publish"),
    ):
        monkeypatch.setattr(sink, method, with_crash(getattr(sink, method)))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_with_shuffled_batches_restarts_and_crash(
    spark, odd_data, tmp_path, monkeypatch, name
):
    make_messages, start_stream, read_output = STREAMS[name]
    topic = FolderTopic(f"{tmp_path}/topic")
    classifier = load_serving_model(spark, odd_data).classifier
    messages = random.Random(0).sample(make_messages(), len(make_messages()))

    def run_stream() -> None:
        start_stream(
            topic.read_stream(spark), classifier, str(tmp_path), AVAILABLE_NOW_TRIGGER
        ).awaitTermination()

    for batch_id in range(3):
        topic.publish(table(spark, "report_messages", messages[batch_id::3]), batch_id)
        if batch_id == 1:
            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException, match="killed"
            ):
                crash_after_writing(patched)
                run_stream()
        run_stream()
    run_stream()
    assert_tables_equal(
        read_output(spark, str(tmp_path)).drop("day"),
        run_sql(getattr(live_sql, name), odd_data),
    )


def test_large_input_is_replayed_in_multiple_batches(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(topics, "BATCH_BYTES_PER_CORE", 1)
    table(spark, "report_messages", REPORTS()).repartition(3).write.parquet(
        f"{tmp_path}/report_messages.parquet"
    )
    dead_letters_df = live.report_dead_letters(
        spark, str(tmp_path), output=str(tmp_path)
    )
    assert_tables_equal(
        dead_letters_df, run_sql(live_sql.REPORT_DEAD_LETTERS, odd_data)
    )
    assert len(list(tmp_path.glob("dead_letters/batch_id=*"))) == 3


def test_running_stream_publishes_messages_readable_by_consumers(
    spark, odd_data, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/topic")
    classifier = load_serving_model(spark, odd_data).classifier
    trigger = {"processingTime": "100 milliseconds"}
    query = start_publishing(
        topic.read_stream(spark), classifier, str(tmp_path), trigger
    )
    try:
        messages = [
            make_message(1, report(timestamp="2025-01-01T00:00:00.25Z")),
            make_message(2, b"\xff\x00"),
        ]
        topic.publish(table(spark, "report_messages", messages))
        query.processAllAvailable()
    finally:
        query.stop()
    predictions_df = FolderTopic(f"{tmp_path}/predictions").read(spark)
    assert json.loads(predictions_df.first().payload) == {
        "coordinates": {"lat": 34.0, "lon": -118.25},
        "severity": read_predictions(predictions_df).first().severity,
        "crime_type": "THEFT",
        "timestamp": "1735689600.25",
        "message_id": 1,
    }
    dead_letters_df = scoring.dead_letter_table(spark, str(tmp_path)).read()
    assert rows(dead_letters_df.select("message_id", "payload", "reason")) == [
        (2, b"\xff\x00", "not_object")
    ]


def close_hours(spark, folder, batches: list[list[dict]], **settings) -> None:
    topic = FolderTopic(f"{folder}/topic")
    for batch in batches:
        topic.publish(
            table(spark, "prediction_messages", batch), batch[0]["message_id"]
        )
        closed_hours.start_closing_hours(
            topic.read_stream(spark), str(folder), AVAILABLE_NOW_TRIGGER, **settings
        ).awaitTermination()


def test_hours_close_incrementally_with_out_of_order_files(spark, small_data, tmp_path):
    messages_df = read_table(spark, small_data, "prediction_messages")
    messages_df.repartition(3, "payload").write.parquet(
        f"{tmp_path}/prediction_messages.parquet"
    )
    expected = run_sql(live_sql.CLOSED_HOURLY_TREND, small_data)
    for _ in range(2):
        assert_tables_equal(
            live.closed_hourly_trend(spark, str(tmp_path), output=str(tmp_path)),
            expected,
        )
    assert len(list(tmp_path.glob("closed_hours/batch_id=*"))) > 2
    n_excluded = (
        closed_hours.excluded_prediction_table(spark, str(tmp_path)).read().count()
    )
    assert (
        n_excluded + sum(expected["n_predictions"].to_pylist())
        == read_predictions(messages_df).count()
    )


def test_future_dated_prediction_does_not_close_hour_of_late_prediction(
    spark, tmp_path
):
    events = enumerate(
        [
            timestamp_at(hours=13, seconds=-1),
            timestamp_at(hours=12),
            timestamp_at(hours=11, seconds=-1),
        ]
    )
    batches = [
        [
            make_message(
                message_id, prediction(event_time), timestamp_at(hours=12, seconds=-1)
            )
        ]
        for message_id, event_time in events
    ]
    close_hours(spark, tmp_path, batches, lag_seconds=0)
    closed_hours.close_open_hours(spark, str(tmp_path))
    hourly_counts = rows(
        closed_hours.closed_hour_table(spark, str(tmp_path))
        .read()
        .select("hour_start", "n_predictions")
    )
    assert [(start.hour, count) for start, count in hourly_counts] == [(10, 1), (12, 2)]


@pytest.mark.parametrize(
    ("lag_hours", "set_aside"), [(5, []), (0, [(1, "hour_closed")])]
)
def test_lagging_partition_rows_are_counted_or_recorded_as_excluded(
    spark, tmp_path, lag_hours, set_aside
):
    batches = [
        [make_message(message_id, prediction(event_time), event_time)]
        for message_id, event_time in enumerate(
            [timestamp_at(hours=15), timestamp_at(hours=10)]
        )
    ]
    close_hours(spark, tmp_path, batches, lag_seconds=lag_hours * 3600)
    closed_hours.close_open_hours(spark, str(tmp_path))
    assert (
        rows(
            closed_hours.excluded_prediction_table(spark, str(tmp_path))
            .read()
            .select("message_id", "reason")
        )
        == set_aside
    )
    assert closed_hours.closed_hour_table(
        spark, str(tmp_path)
    ).read().count() == 2 - len(set_aside)


def test_open_hours_stay_in_state_store_until_watermark_reaches_window_end(
    spark, tmp_path
):
    batch = [
        make_message(
            message_id, prediction(timestamp_at(hours=hour)), timestamp_at(hours=hour)
        )
        for message_id, hour in enumerate([7, 8, 8, 9])
    ]
    close_hours(
        spark,
        tmp_path,
        [[*batch, {**batch[0], "message_id": 4, "enqueued_at": None}]],
        lag_seconds=0,
    )
    state_df = (
        spark.read.format("statestore")
        .load(f"{tmp_path}/checkpoint/stream")
        .sort("key.hour")
    )
    assert [row.value.groupState.n_predictions for row in state_df.collect()] == [
        [2],
        [1],
    ]
    assert rows(
        closed_hours.closed_hour_table(spark, str(tmp_path))
        .read()
        .select("n_predictions")
    ) == [(1,)]

    closed_hours.close_open_hours(spark, str(tmp_path))
    close_hours(
        spark,
        tmp_path,
        [
            [
                make_message(
                    hour, prediction(timestamp_at(hours=hour)), timestamp_at(hours=hour)
                )
                for hour in (9, 20)
            ]
        ],
    )
    assert closed_hours.closed_hour_table(spark, str(tmp_path)).read().count() == 3
    excluded_df = (
        closed_hours.excluded_prediction_table(spark, str(tmp_path))
        .read()
        .select("message_id", "reason")
    )
    assert rows(excluded_df) == [(4, "untimely"), (9, "hour_closed")]


@pytest.mark.parametrize("closing", [False, True])
@pytest.mark.parametrize("committed", [False, True])
def test_hour_is_counted_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, committed, closing
):
    first_message, *later_messages = [
        make_message(n, prediction(timestamp_at(hours=hour)), timestamp_at(hours=hour))
        for n, hour in enumerate([1, 1, 9])
    ]
    original_append = BatchTable.append

    def failing_append(target, batch, batch_id):
        should_crash = not closing or batch.count() > 0
        if committed or not should_crash:
            original_append(target, batch, batch_id)
        if should_crash:
            raise OSError("the job is killed")

    close_hours(spark, tmp_path, [[first_message]])
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="killed"
    ):
        patched.setattr(BatchTable, "append", failing_append)
        close_hours(spark, tmp_path, [later_messages])
    close_hours(spark, tmp_path, [later_messages])
    assert rows(
        closed_hours.closed_hour_table(spark, str(tmp_path))
        .read()
        .select("n_predictions")
    ) == [(2,)]
    assert closed_hours.excluded_prediction_table(spark, str(tmp_path)).read().isEmpty()


def test_archive_stream_auto_compacts_and_reads_files_of_any_age(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "BATCHES_PER_COMPACTION", 3)
    topic = FolderTopic(f"{tmp_path}/topic")
    for batch_id in range(3):
        topic.publish(
            table(spark, "prediction_messages", [make_message(batch_id, prediction())]),
            batch_id,
        )
        for file in tmp_path.glob("topic/batch-2/*"):
            os.utime(file, (0, 0))
        archive.start_archiving(
            topic.read_stream(spark), str(tmp_path), AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    assert rows(spark.read.parquet(f"{tmp_path}/archive").select("message_id")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert len(list(tmp_path.glob("archive/event_date=*/*/part-*"))) == 1


def test_restart_ingests_only_new_deliveries_regardless_of_file_age(spark, tmp_path):
    input_dir = Path(tmp_path, "watched")
    input_dir.mkdir()
    for name, year in (("a.csv", 2024), ("b.csv", 2025)):
        (input_dir / name).write_text(
            f"{HEADER}\n{make_csv_line('C1', date_occ=f'{year}-01-01')}\nnonsense\n"
        )
        if name == "b.csv":
            os.utime(input_dir / name, (0, 0))
        for _ in range(2):
            start_ingestion(
                ExportFolder(str(input_dir)).read_stream(spark),
                str(tmp_path),
                AVAILABLE_NOW_TRIGGER,
            ).awaitTermination()
    ingested_df = record_table(spark, str(tmp_path)).read()
    assert rows(ingested_df.select("file_name", "occ_year")) == [
        ("a.csv", 2024),
        ("b.csv", 2025),
    ]


def test_stream_preserves_session_config_and_leaves_no_active_queries(spark, odd_data):
    original_conf = spark.conf.getAll
    live.live_heatmap(spark, odd_data)
    assert spark.conf.getAll == original_conf
    assert spark.streams.active == []


def test_kafka_records_convert_to_messages_with_distinct_ids(spark):
    partition_offsets = [(0, 1), (1, 0), (1, 1)]
    records = [
        {"partition": p, "offset": o, "timestamp": timestamp_at(), "value": b"{}"}
        for p, o in partition_offsets
    ]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    messages = from_kafka_records(create_local_df(spark, records, schema))
    assert messages.dtypes == table(spark, "report_messages", []).dtypes
    assert messages.select("message_id").distinct().count() == len(partition_offsets)


def test_kafka_topic_reads_from_latest_offset_by_default(spark):
    # The broker address is a placeholder; no connection is made.
    options = {"kafka.bootstrap.servers": "broker.invalid:9092"}
    mock_spark = MagicMock()
    mock_spark.sparkContext.defaultParallelism = 2
    topic = open_topic("kafka:reports", options)
    assert topic == KafkaTopic("reports", options)
    topic.read_stream(mock_spark)
    mock_spark.readStream.format.assert_called_once_with("kafka")
    expected = {
        "subscribe": "reports",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "2000000",
        **options,
    }
    mock_spark.readStream.format().options.assert_called_once_with(**expected)


def test_kafka_topic_publishes_values_without_keys(spark, monkeypatch):
    captured = {}

    def make_recording_stub(*arg_names: str):
        def record_call(writer, *args, **options):
            captured.update(options | dict(zip(arg_names, args)))
            return writer

        return record_call

    monkeypatch.setattr(DataFrameWriter, "format", make_recording_stub("format"))
    monkeypatch.setattr(DataFrameWriter, "options", make_recording_stub())
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: captured.update(records=writer._df.toArrow().to_pylist()),
    )
    KafkaTopic("predictions", {"kafka.acks": "all"}).publish(
        table(spark, "report_messages", [make_message(1, "{}")])
    )
    assert captured == {
        "format": "kafka",
        "kafka.acks": "all",
        "topic": "predictions",
        "records": [{"value": b"{}"}],
    }
