"""Apply the prediction form's validation, defaults and scoring to a table of entries in batch."""

from pyspark.sql import DataFrame, SparkSession

from blotter.frames import spread
from blotter.operators import forms
from blotter.plans.inputs import load_serving_model
from blotter.sources.tables import read_table


def form_domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each entry's raw input values against the form's constraints."""
    return forms.validate_limits(read_table(spark, data_dir, "form_entries"))


def complete_form_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in each entry with the form's defaults."""
    return forms.complete(read_table(spark, data_dir, "form_entries"))


def pack_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each entry as the form's JSON scoring request, with dates as day ordinals."""
    return forms.build_scoring_requests(complete_form_entries(spark, data_dir))


def score_form_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each entry with the production model and return the displayed class and risk level."""
    entries_df = forms.complete(spread(read_table(spark, data_dir, "form_entries")))
    return forms.score_entries(
        entries_df, load_serving_model(spark, data_dir).classifier
    )
