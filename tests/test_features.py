"""Tests for feature fitting and encoding."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    MinMaxScaler,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from blotter.frames import MAX_BROADCAST_BYTES
from blotter.functions.fields import CATEGORY_FIELDS, NUMBER_FIELDS, field_value
from blotter.jobs.feature_table import write_feature_table
from blotter.operators.cleaning import clean_records
from blotter.operators.features import fit_feature_state
from blotter.plans.inputs import load_clean_incidents
from blotter.sources.tables import read_table
from tests.comparing import assert_tables_equal
from tests.samples import incident, table

_COLUMNS = (
    "date_rptd",
    "date_occ",
    "vict_age",
    "time_occ",
    "lat",
    "lon",
    "crm_cd_desc",
    "area_name",
    "vict_sex",
)
FOUR_INCIDENTS = [
    incident(incident_id, **dict(zip(_COLUMNS, values)))
    for incident_id, values in enumerate(
        [
            ("2020-01-02", "2020-01-01", 20, 5, 34.0, -118.5, "THEFT", "North", "F"),
            (
                "2020-01-04",
                "2020-01-03",
                40,
                930,
                34.25,
                -118.25,
                "THEFT",
                "South",
                "M",
            ),
            ("2020-01-06", "2020-01-05", 60, 2359, 34.5, -118.0, "FRAUD", "North", "M"),
            ("2020-01-10", "2020-01-05", 0, 1200, 34.0, -118.0, "ARSON", "South", "X"),
        ]
    )
]


def collect_feature_matrix(df) -> np.ndarray:
    return np.array(
        [
            row[0]
            for row in df.orderBy("incident_id")
            .select(vector_to_array("features"))
            .collect()
        ]
    )


def test_stored_vectors_match_hand_computed_values(spark, tmp_path):
    store = write_feature_table(
        table(spark, "incidents", FOUR_INCIDENTS), str(tmp_path), ("incident_id",)
    )
    expected = [
        [0, 0, 0.333333, 0, 0, 0, 0, 1, 0, 1, 0, 1],
        [0.25, 0.5, 0.666667, 0.392948, 0.391304, 0.5, 0.5, 1, 0, 0, 1, 0],
        [0.5, 1, 1, 1, 1, 1, 1, 0, 0, 1, 1, 0],
        [1, 1, 0, 0.507647, 0.521739, 0, 1, 0, 1, 0, 0, 0],
    ]
    assert collect_feature_matrix(store.read_vectors()) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_vectors_match_mllib_pipeline(spark, small_data, tmp_path):
    store = write_feature_table(
        read_table(spark, small_data, "incidents"), str(tmp_path), ("incident_id",)
    )
    df = load_clean_incidents(spark, small_data).withColumns(
        {name: field_value(name) for name in NUMBER_FIELDS}
    )
    # MLlib rejects empty-string categories. A constant prefix avoids this and preserves the sort order.
    df = df.withColumns({name: F.concat(F.lit("="), name) for name in CATEGORY_FIELDS})
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in CATEGORY_FIELDS] for suffix in ("code", "block")
    )
    stages = [
        StringIndexer(inputCols=list(CATEGORY_FIELDS), outputCols=index_cols),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*NUMBER_FIELDS, *one_hot_cols], outputCol="raw"),
        MinMaxScaler(inputCol="raw", outputCol="features"),
    ]
    expected_df = Pipeline(stages=stages).fit(df).transform(df)
    np.testing.assert_allclose(
        collect_feature_matrix(store.read_vectors()),
        collect_feature_matrix(expected_df),
        atol=1e-12,
    )


def test_rebuild_overwrites_table_and_constant_features_scale_to_midpoint(
    spark, tmp_path
):
    write_feature_table(
        table(spark, "incidents", FOUR_INCIDENTS), str(tmp_path), ("incident_id",)
    )
    store = write_feature_table(
        table(spark, "incidents", [incident(9)]), str(tmp_path), ("incident_id",)
    )
    assert collect_feature_matrix(store.read_vectors()).tolist() == [[0.5] * 7]
    assert store.load_state().width == 7


def test_vocabulary_indices_are_contiguous_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    category_cols = {
        "crm_cd_desc": (F.col("id") % 3001).cast("string"),
        "area_name": (F.col("id") % 499).cast("string"),
    }
    state = fit_feature_state(
        spark.range(5000).withColumns(category_cols),
        numbers=(),
        categories=list(category_cols),
    )
    assert len(state.vocabulary.inputFiles()) > 2
    for _, vocab_pdf in state.vocabulary.toPandas().groupby("field_name"):
        sorted_pdf = vocab_pdf.sort_values(
            ["n_rows", "category"], ascending=[False, True]
        )
        assert sorted_pdf["category_index"].tolist() == list(range(len(vocab_pdf)))


def test_large_vocabulary_uses_sort_merge_join_with_same_result(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = clean_records(table(spark, "incidents", FOUR_INCIDENTS))
    state = fit_feature_state(df)
    vocabulary_bytes = {
        **state.vocabulary_bytes,
        "crm_cd_desc": MAX_BROADCAST_BYTES + 1,
    }
    sort_merge_df = replace(state, vocabulary_bytes=vocabulary_bytes).encode(df)
    plan = sort_merge_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [crm_cd_desc" in plan and plan.count("BroadcastHashJoin") == 2
    assert_tables_equal(sort_merge_df, state.encode(df))


def test_fits_numeric_ranges_without_categorical_features(spark):
    state = fit_feature_state(
        clean_records(table(spark, "incidents", FOUR_INCIDENTS)), categories=()
    )
    assert (state.width, state.n_rows, state.ranges["vict_age"]) == (7, 4, (0.0, 60.0))
    assert state.slots().count() == 7
