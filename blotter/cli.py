"""Command-line interface for running predefined jobs on a data folder and production steps on explicit paths."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs import system
from blotter.jobs.cases import CaseTable
from blotter.jobs.evaluation import evaluate
from blotter.jobs.feature_table import write_feature_table
from blotter.jobs.publishing import publish_partner_batch, publish_requests
from blotter.jobs.training import ModelHome
from blotter.model.settings import FULL_SIZE, parse_widths
from blotter.model.versions import FULL_MODEL, PRODUCTION, STAGES, ModelVersion
from blotter.operators.cleaning import clean_records
from blotter.operators.deliveries import parse_records
from blotter.plans.catalog import JOBS
from blotter.session import build_session
from blotter.sources.batch_table import TARGET_FILE_BYTES
from blotter.sources.exports import ExportFolder
from blotter.sources.extracts import read_extract
from blotter.sources.feature_store import FeatureStore
from blotter.sources.run_log import RunLog
from blotter.sources.topics import Topic, open_topic
from blotter.streaming import archive, closed_hours, deduplication, live_tables, scoring
from blotter.streaming.deliveries import start_ingestion
from blotter.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    PROCESSING_TIME_TRIGGER,
    Trigger,
)

# Streaming queries that require only a source topic and an output folder.
STREAM_STARTERS = {
    "dead-letters": scoring.start_screening,
    "accounting": live_tables.start_accounting,
    "dedupe": deduplication.start_deduplicating,
    "archive": archive.start_archiving,
    "alerts": deduplication.start_alerting,
    "heatmap": live_tables.start_heatmap,
    "closed-hours": closed_hours.start_closing_hours,
}

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    arguments = _build_parser().parse_args(argv)
    if arguments.action is None:
        for name, job in JOBS.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
    else:
        arguments.action(spark or build_session(config=dict(arguments.conf)), arguments)


def _run(spark: SparkSession, arguments: Arguments) -> None:
    """Run a predefined job on a data folder."""
    job = JOBS[arguments.job]
    result_df = job(spark, arguments.data, **_parse_job_options(job, arguments.set))
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(truncate=False)


def _features(spark: SparkSession, arguments: Arguments) -> None:
    """Build the scaled feature table from incident records and save it with its fitted state."""
    records_df = _read_incident_records(spark, arguments)
    keys = tuple(
        key for key in ("incident_id", "record_no") if key in records_df.columns
    )
    state = write_feature_table(records_df, arguments.output, keys).load_state()
    print(f"{state.n_rows} vectors of width {state.width}")


def _train(spark: SparkSession, arguments: Arguments) -> None:
    """Train a classifier, register it and log its held-out metrics."""
    home = ModelHome(spark, arguments.home)
    settings = _build_settings(arguments)
    if arguments.features:
        model, _ = system.train_from_features(
            FeatureStore(spark, arguments.features), home, settings
        )
    else:
        model = system.train_and_evaluate(
            _read_incident_records(spark, arguments), home, settings
        )
    print(f"registered {model.name} version {model.version_no}")


def _promote(spark: SparkSession, arguments: Arguments) -> None:
    """Transition a registered model version to the given stage."""
    ModelHome(spark, arguments.home).registry.set_stage(
        arguments.model_name, arguments.version, arguments.stage
    )


def _evaluate(spark: SparkSession, arguments: Arguments) -> None:
    """Evaluate a registered model on incident records or a feature table, and log the run."""
    run_log = (
        RunLog(spark, arguments.results)
        if arguments.results
        else ModelHome(spark, arguments.home).runs
    )
    if arguments.features:
        incidents_df = FeatureStore(spark, arguments.features).read_fields()
    else:
        incidents_df = clean_records(_read_incident_records(spark, arguments))
    evaluate(_load_model(spark, arguments), incidents_df, run_log).show(vertical=True)


def _publish(spark: SparkSession, arguments: Arguments) -> None:
    """Publish new intake requests or partner reports, and store the rejected ones."""
    publish = publish_requests if arguments.requests else publish_partner_batch
    batch_df = spark.read.parquet(arguments.requests or arguments.partners)
    publish(batch_df, _open_sink(arguments), arguments.folder)


def _serve(spark: SparkSession, arguments: Arguments) -> None:
    """Score a report topic with a registered model, and publish the predictions."""
    writers = [scoring.make_prediction_writer(_open_sink(arguments))]
    messages_df = _read_source_stream(spark, arguments)
    classifier = _load_model(spark, arguments).classifier
    scoring.start_scoring(
        messages_df, classifier, writers, arguments.folder, arguments.trigger
    ).awaitTermination()


def _trend(spark: SparkSession, arguments: Arguments) -> None:
    """Score a report topic, and keep the hourly trend per area up to date."""
    messages_df = _read_source_stream(spark, arguments)
    classifier = _load_model(spark, arguments).classifier
    live_tables.start_area_trend(
        messages_df, classifier, arguments.folder, arguments.trigger
    ).awaitTermination()


def _follow(spark: SparkSession, arguments: Arguments) -> None:
    """Consume a topic with a streaming query that does not require a model."""
    timing_options = {
        "tolerance_seconds": arguments.tolerance_seconds,
        "lag_seconds": arguments.lag_seconds,
    }
    overrides = {
        name: value for name, value in timing_options.items() if value is not None
    }
    if overrides and arguments.stream != "closed-hours":
        raise SystemExit("only closed-hours has a tolerance and a lag")
    start_stream = STREAM_STARTERS[arguments.stream]
    start_stream(
        _read_source_stream(spark, arguments),
        arguments.folder,
        arguments.trigger,
        **overrides,
    ).awaitTermination()


def _compact_archive(spark: SparkSession, arguments: Arguments) -> None:
    """Compact a prediction archive's closed date partitions, and list the folders that are safe to delete."""
    table = archive.archive_table(spark, arguments.folder, with_area=True)
    print(
        *archive.compact_archive(table, arguments.before, arguments.target_file_bytes),
        sep="\n",
    )


def _compact_cases(spark: SparkSession, arguments: Arguments) -> None:
    """Compact a case table's deltas into its base, and list the folders that are safe to delete."""
    print(*CaseTable(spark, arguments.folder).compact(), sep="\n")


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Watch a folder for CSV deliveries, and append their cleaned records to a table."""
    lines_df = ExportFolder(arguments.deliveries).read_stream(spark)
    start_ingestion(lines_df, arguments.folder, arguments.trigger).awaitTermination()


def _system(spark: SparkSession, arguments: Arguments) -> None:
    """Run the end-to-end pipeline: features, training, evaluation, registration, stream scoring and archiving."""
    home = ModelHome(spark, arguments.folder)
    model = system.train_and_promote(
        _read_incident_records(spark, arguments), home, _build_settings(arguments)
    )
    messages_df = _read_source_stream(spark, arguments)
    system.serve_and_archive(
        model, messages_df, _open_sink(arguments), arguments.folder, arguments.trigger
    ).awaitTermination()


def _read_incident_records(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.deliveries:
        return parse_records(ExportFolder(arguments.deliveries).read(spark))
    if arguments.extract:
        return read_extract(
            spark, arguments.extract, multi_line=not arguments.single_line
        )
    return spark.read.parquet(arguments.incidents)


def _read_source_stream(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return open_topic(arguments.source, dict(arguments.source_option)).read_stream(
        spark
    )


def _open_sink(arguments: Arguments) -> Topic:
    return open_topic(arguments.sink, dict(arguments.sink_option))


def _load_model(spark: SparkSession, arguments: Arguments) -> ModelVersion:
    return ModelHome(spark, arguments.home).registry.load(
        arguments.model_name, arguments.stage
    )


def _build_settings(arguments: Arguments) -> system.SystemSettings:
    names = (
        "hidden",
        "learning_rate",
        "batch_size",
        "max_epochs",
        "patience",
        "n_shares",
        "seed",
    )
    training = replace(
        FULL_SIZE,
        dropout=tuple(arguments.dropout),
        **{name: vars(arguments)[name] for name in names},
    )
    return system.SystemSettings(training, model_name=arguments.model_name)


def _parse_job_options(
    job: Callable[..., DataFrame], overrides: Sequence[tuple[str, str]]
) -> dict[str, Any]:
    """Parse `name=value` pairs into a job's keyword arguments. Dotted names set fields of a settings object."""
    parameters = inspect.signature(job).parameters.values()
    options = {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }
    for name, raw_value in overrides:
        option_name, *field_path = name.split(".")
        if option_name not in options:
            raise SystemExit(
                f"{job.__name__} has no option {option_name!r}; its options are {sorted(options)}"
            )
        options[option_name] = _apply_override(
            options[option_name], field_path, raw_value
        )
    return options


def _apply_override(current: Any, path: Sequence[str], raw_value: str) -> Any:
    """Return `current` with the value at `path` replaced by `raw_value`, parsed based on the existing value's type."""
    if is_dataclass(current):
        if not path or not hasattr(current, path[0]):
            raise SystemExit(f"name one of the settings {sorted(vars(current))}")
        return replace(
            current,
            **{
                path[0]: _apply_override(getattr(current, path[0]), path[1:], raw_value)
            },
        )
    if isinstance(current, datetime):
        timestamp = datetime.fromisoformat(raw_value)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    if isinstance(current, date):
        return date.fromisoformat(raw_value)
    if current is None or isinstance(current, str):
        return raw_value
    value = json.loads(raw_value)
    return tuple(value) if isinstance(value, list) else value


def _build_parser() -> Parser:
    parser = Parser(prog="blotter", description="Incident severity analytics on Spark.")
    _add_key_value_option(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made jobs.").set_defaults(
        action=None
    )

    def add_command(
        name: str, action: Callable, *option_groups: Callable[[Parser], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the list command"
    )
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--result",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    _add_key_value_option(
        run_parser,
        "--set",
        "an option of the job, such as output=FOLDER or settings.max_epochs=30",
    )
    add_command("features", _features, _record_options).add_argument(
        "--output", required=True, help="the folder to write"
    )
    add_command(
        "train", _train, _record_or_feature_options, _home_option, _training_options
    )
    add_command("promote", _promote, _model_options).add_argument(
        "--version", type=int, required=True
    )
    evaluate_parser = add_command(
        "evaluate", _evaluate, _record_or_feature_options, _model_options
    )
    evaluate_parser.add_argument(
        "--results", help="the run log; by default the one in the home folder"
    )
    add_command("publish", _publish, _batch_options, _sink_options)
    add_command(
        "serve", _serve, _model_options, _source_options, _sink_options, _stream_options
    )
    add_command("trend", _trend, _model_options, _source_options, _stream_options)
    follow_parser = add_command("follow", _follow, _source_options, _stream_options)
    follow_parser.add_argument("stream", choices=STREAM_STARTERS)
    follow_parser.add_argument(
        "--tolerance-seconds",
        type=int,
        help="how far a timely event may lie from its arrival",
    )
    follow_parser.add_argument(
        "--lag-seconds",
        type=int,
        help="how far one partition of the topic may be read behind another",
    )
    compact_parser = add_command("compact-archive", _compact_archive)
    compact_parser.add_argument(
        "--folder",
        required=True,
        help="the folder of the stream that wrote the archive",
    )
    compact_parser.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="the first date to leave alone",
    )
    compact_parser.add_argument(
        "--target-file-bytes", type=int, default=TARGET_FILE_BYTES
    )
    add_command("compact-cases", _compact_cases).add_argument(
        "--folder", required=True, help="the case table"
    )
    add_command("ingest", _ingest, _stream_options).add_argument(
        "--deliveries", required=True, help="the folder to watch"
    )
    add_command(
        "system",
        _system,
        _record_options,
        _training_options,
        _source_options,
        _sink_options,
        _stream_options,
    )
    return parser


def _record_or_feature_options(parser: Parser) -> None:
    _record_options(parser, or_features=True)


def _record_options(parser: Parser, *, or_features: bool = False) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    if or_features:
        source_group.add_argument(
            "--features", help="a folder that the features command wrote"
        )
    source_group.add_argument("--incidents", help="a Parquet table of incidents")
    source_group.add_argument("--deliveries", help="a folder of weekly CSV deliveries")
    source_group.add_argument(
        "--extract",
        help="a CSV extract or a folder of them, whose columns are found by their titles",
    )
    parser.add_argument(
        "--single-line",
        action="store_true",
        help="no field of the extract holds a line break",
    )


def _batch_options(parser: Parser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--requests", help="a Parquet table of intake requests")
    source_group.add_argument("--partners", help="a Parquet table of partner reports")
    parser.add_argument(
        "--folder",
        required=True,
        help="the folder that keeps what was published and refused",
    )


def _home_option(parser: Parser) -> None:
    parser.add_argument(
        "--home", required=True, help="the folder of the registry and the run log"
    )


def _model_options(parser: Parser) -> None:
    _home_option(parser)
    parser.add_argument("--model-name", default=FULL_MODEL)
    parser.add_argument("--stage", default=PRODUCTION, choices=STAGES)


def _training_options(parser: Parser) -> None:
    parser.add_argument("--model-name", default=FULL_MODEL)
    parser.add_argument(
        "--hidden",
        type=parse_widths,
        default=FULL_SIZE.hidden,
        help="widths such as 512-256-128",
    )
    parser.add_argument(
        "--dropout",
        type=float,
        nargs="*",
        default=FULL_SIZE.dropout,
        help="one rate per layer",
    )
    parser.add_argument("--learning-rate", type=float, default=FULL_SIZE.learning_rate)
    parser.add_argument("--batch-size", type=int, default=FULL_SIZE.batch_size)
    parser.add_argument("--max-epochs", type=int, default=FULL_SIZE.max_epochs)
    parser.add_argument("--patience", type=int, default=FULL_SIZE.patience)
    parser.add_argument(
        "--n-shares",
        type=int,
        default=FULL_SIZE.n_shares,
        help="copies trained side by side",
    )
    parser.add_argument("--seed", type=int, default=FULL_SIZE.seed)


def _source_options(parser: Parser) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help="the topic to read: kafka:NAME, or a Parquet folder",
    )
    _add_key_value_option(
        parser,
        "--source-option",
        "an option for Spark's reader, such as kafka.bootstrap.servers=HOSTS",
    )


def _sink_options(parser: Parser) -> None:
    parser.add_argument(
        "--sink", required=True, help="the topic to publish to: kafka:NAME, or a folder"
    )
    _add_key_value_option(parser, "--sink-option", "an option for Spark's writer")


def _stream_options(parser: Parser) -> None:
    def seconds(text: str) -> Trigger:
        return {"processingTime": f"{int(text)} seconds"}

    parser.add_argument(
        "--folder",
        required=True,
        help="the folder of this stream's checkpoint and tables",
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every",
        dest="trigger",
        type=seconds,
        metavar="SECONDS",
        help="batch interval (default 10)",
    )
    trigger_group.add_argument(
        "--drain",
        dest="trigger",
        action="store_const",
        const=AVAILABLE_NOW_TRIGGER,
        help="stop when nothing is left",
    )
    parser.set_defaults(trigger=PROCESSING_TIME_TRIGGER)


def _add_key_value_option(parser: Parser, flag: str, help_text: str) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )
