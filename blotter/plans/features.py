"""Fit, save and apply the feature state."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.frames import spread
from blotter.functions.fields import NUMBER_FIELDS
from blotter.functions.severity import LABEL1_WEIGHT, encode_label
from blotter.jobs.feature_table import write_feature_table
from blotter.operators.deliveries import parse_records
from blotter.operators.features import (
    fit_feature_state,
    one_hot_index,
    summarize_slots,
    vector_entry,
)
from blotter.operators.reports import report_fields, scorable
from blotter.plans.inputs import load_decoded_reports, load_clean_incidents
from blotter.sources.exports import land_exports
from blotter.sources.feature_store import FeatureStore
from blotter.sources.tables import read_table
from blotter.workspace import new_folder


def build_feature_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the feature table from the CSV deliveries and return its vectors unpacked into columns."""
    output = output or new_folder(spark, "features")
    export_files = land_exports(read_table(spark, data_dir, "export_lines"))
    store = write_feature_table(
        parse_records(export_files.read(spark)), f"{output}/features"
    )
    state = store.load_state()
    vector = F.col("features")
    return store.read_table().select(
        "record_no",
        "part_1_2",
        *[
            vector_entry(vector, slot).alias(f"scaled_{field}")
            for slot, field in enumerate(NUMBER_FIELDS)
        ],
        one_hot_index(vector, state.block("crm_cd_desc")).alias("desc_slot"),
        one_hot_index(vector, state.block("area_name")).alias("area_slot"),
        one_hot_index(vector, state.block("vict_sex")).alias("sex_slot"),
        vector["size"].alias("width"),
    )


def category_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each categorical field by descending frequency and flag the category that one-hot encoding drops."""
    state = fit_feature_state(load_clean_incidents(spark, data_dir), numbers=())
    block_sizes = F.map_from_arrays(
        F.lit(list(state.block_sizes)), F.lit(list(state.block_sizes.values()))
    )
    return state.vocabulary.withColumn(
        "is_dropped", F.col("category_index") >= block_sizes[F.col("field_name")]
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid incident as an unscaled sparse vector of numeric and one-hot categorical features."""
    incidents_df = load_clean_incidents(spark, data_dir)
    state = fit_feature_state(incidents_df)
    return state.encode(incidents_df, scale=False).select(
        "incident_id",
        F.col("features.size").alias("width"),
        F.col("features.indices").alias("slots"),
        F.col("features.values").alias("slot_values"),
    )


def feature_slot_summary(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the historical feature table and summarize each vector slot's feature, range and mean per label."""
    store = _write_history_features(spark, data_dir, output)
    return summarize_slots(
        store.read_table().withColumn("label", encode_label(F.col("part_1_2"))),
        store.load_state(),
    )


def encode_reports_with_saved_state(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit the feature state on the incident history, save and reload it, then use it to encode the live reports."""
    store = FeatureStore(spark, f"{output or new_folder(spark, 'features')}/features")
    store.save_state(
        fit_feature_state(load_clean_incidents(spark, data_dir), drop_last=False)
    )
    state = store.load_state()
    reports_df = scorable(load_decoded_reports(spark, data_dir)).withColumns(
        report_fields()
    )
    return state.with_slots(reports_df.filter(F.lit(state.n_rows > 0))).select(
        "message_id",
        *[state.scaled(field).alias(f"scaled_{field}") for field in NUMBER_FIELDS],
        F.col("crm_cd_desc_slot").alias("desc_slot"),
        F.col("area_name_slot").alias("area_slot"),
        F.lit(state.width).alias("width"),
    )


def dense_training_rows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the stored historical features as dense arrays with labels and class weights, for external trainers."""
    vectors_df = _write_history_features(spark, data_dir, output).read_vectors()
    label = encode_label(F.col("part_1_2"))
    return vectors_df.select(
        "incident_id",
        vector_to_array("features").alias("features"),
        label.alias("label"),
        F.when(label == 1, LABEL1_WEIGHT).otherwise(1.0).alias("weight"),
    )


def _write_history_features(
    spark: SparkSession, data_dir: str, output: str | None
) -> FeatureStore:
    incidents_df = spread(read_table(spark, data_dir, "incidents"))
    output = output or new_folder(spark, "features")
    return write_feature_table(
        incidents_df, f"{output}/features", keys=("incident_id",)
    )
