"""Clean, validate and split the incident history."""

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.fields import CATEGORY_FIELDS, field_value
from blotter.model.settings import SEED
from blotter.operators import cleaning, monitoring, splitting
from blotter.plans.inputs import load_clean_incidents
from blotter.sources.tables import read_table
from blotter.workspace import materialize


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid incidents with dates as epoch seconds, the normalized time, the hour and the binary label."""
    return load_clean_incidents(spark, data_dir).select(
        "incident_id",
        field_value("date_rptd").alias("rptd_seconds"),
        field_value("date_occ").alias("occ_seconds"),
        "vict_age",
        "time_occ",
        "hour_occ",
        "lat",
        "lon",
        *CATEGORY_FIELDS,
        "label",
    )


def incident_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which model columns cause incidents to be dropped during cleaning."""
    return cleaning.summarize_drop_reasons(read_table(spark, data_dir, "incidents"))


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = splitting.HOLDOUT_SHARE,
    seed: int = SEED
) -> DataFrame:
    """Assign each valid incident to a split, holding out exactly `test_share` of each class."""
    labels_df = materialize(
        load_clean_incidents(spark, data_dir).select("incident_id", "label")
    )
    return splitting.stratified_split(
        labels_df, "incident_id", {splitting.TEST: test_share}, seed
    )


def description_label_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label leakage: how well the offence description alone predicts the label."""
    return monitoring.measure_label_leakage(
        load_clean_incidents(spark, data_dir), "crm_cd_desc"
    )
