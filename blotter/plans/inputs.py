"""Load the inputs shared by most jobs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blotter.frames import spread
from blotter.model.versions import FULL_MODEL, PRODUCTION, ModelVersion
from blotter.operators.cleaning import clean_records
from blotter.operators.deliveries import parse_records
from blotter.operators.metrics import filter_valid_scores
from blotter.operators.predictions import read_predictions
from blotter.operators.reports import decode_reports
from blotter.sources.registry import load_serving_version
from blotter.sources.tables import read_table


def load_clean_incidents(
    spark: SparkSession, data_dir: str, *, heavy_work: bool = False
) -> DataFrame:
    """Load and clean the incident history.

    Set `heavy_work` to repartition a small input across all cores before expensive operations such as scoring.
    """
    incidents_df = read_table(spark, data_dir, "incidents")
    return clean_records(spread(incidents_df) if heavy_work else incidents_df)


def load_delivery_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weekly deliveries as typed records, each with its `line_id`."""
    return parse_records(spread(read_table(spark, data_dir, "export_lines")))


def load_decoded_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and decode all messages from the report topic."""
    return decode_reports(spread(read_table(spark, data_dir, "report_messages")))


def load_published_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the predictions published to the prediction topic."""
    return read_predictions(spread(read_table(spark, data_dir, "prediction_messages")))


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid labels and scores logged by evaluation runs."""
    return filter_valid_scores(read_table(spark, data_dir, "holdout_scores"))


def epoch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid labels and scores logged by training runs after each epoch."""
    return filter_valid_scores(read_table(spark, data_dir, "epoch_scores"))


def load_serving_model(
    spark: SparkSession, data_dir: str, name: str = FULL_MODEL, stage: str = PRODUCTION
) -> ModelVersion:
    """Load the serving version for a model name and stage from the data directory's registry table."""
    return load_serving_version(
        read_table(spark, data_dir, "model_versions"), name, stage
    )
