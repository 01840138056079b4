"""Tests for the model registry, endpoint responses, form requests and evaluation logging."""

import json
import math

import numpy as np
import pytest

from blotter.model.classifier import Classifier, Slot
from blotter.model.network import Network
from blotter.plans import forms, serving
from blotter.sources import registry as registry_module
from blotter.sources.registry import Registry, load_in_groups
from blotter.sources.run_log import RunLog
from blotter.sources.tables import read_table
from tests.comparing import assert_tables_equal, rows
from tests.samples import compute_reference_score


def classifier(seed: int) -> Classifier:
    inputs = [Slot("lat", None, 0.0, 90.0), Slot("vict_sex", "F", 0.0, 1.0)]
    return Classifier(inputs, Network.untrained((2, 3, 1), seed))


def test_versions_increment_per_model_name_and_remain_loadable(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    assert [
        registry.register(name, classifier(seed)) for seed, name in enumerate("aab")
    ] == [1, 2, 1]
    first_version = registry.load_version("a", 1).classifier
    assert first_version.inputs == classifier(0).inputs
    assert np.array_equal(first_version.network.values, classifier(0).network.values)


def test_load_returns_latest_version_currently_in_stage(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    registry.register("a", classifier(0), "Production")
    registry.set_stage("a", registry.register("a", classifier(1)), "Production")
    assert registry.load("a").version_no == 2
    registry.set_stage("a", 2, "Archived")
    assert registry.load("a").version_no == 1
    assert rows(registry.stage_changes().select("change_no", "stage")) == [
        (1, "Production"),
        (2, "Archived"),
    ]


def test_unknown_model_or_stage_raises(spark, odd_data, tmp_path):
    registry = Registry(spark, str(tmp_path))
    with pytest.raises(LookupError):
        registry.load("a")
    with pytest.raises(LookupError):
        registry.set_stage("a", 1, "Production")
    with pytest.raises(ValueError):
        registry.register("a", classifier(0), "production")
    with pytest.raises(LookupError):
        serving.score_incident_history(spark, odd_data, model_name="lookup")


def test_compares_versions_in_groups_when_total_exceeds_max_parameters(
    spark, odd_data, monkeypatch
):
    expected_df = serving.compare_model_versions(spark, odd_data)
    monkeypatch.setattr(registry_module, "MAX_PARAMETERS", 100)
    assert len(list(load_in_groups(read_table(spark, odd_data, "model_versions")))) > 1
    assert_tables_equal(serving.compare_model_versions(spark, odd_data), expected_df)


def expected_classes(body: str | None, layers: list[dict]) -> list[int] | None:
    def is_valid_row(row) -> bool:
        return (
            isinstance(row, list)
            and len(row) == 7
            and all(type(value) in (int, float) for value in row)
        )

    try:
        data = json.loads(body)["data"]
    except (TypeError, ValueError, KeyError):
        return None
    if not (isinstance(data, list) and data and all(map(is_valid_row, data))):
        return None
    return [int(compute_reference_score(layers, row) > 0.5) for row in data]


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_scoring_request_returns_class_per_row_or_single_error(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    models_df = read_table(spark, data_dir, "model_versions").where(
        "model_name = 'severity_numeric'"
    )
    layers = (
        models_df.where("stage = 'Production'")
        .orderBy("version_no")
        .toArrow()["layers"]
        .to_pylist()[-1]
    )
    bodies = dict(
        rows(
            read_table(spark, data_dir, "scoring_requests").select("request_id", "body")
        )
    )
    responses = serving.answer_scoring_requests(
        spark, data_dir, output=str(tmp_path)
    ).collect()
    assert sorted(response.request_id for response in responses) == sorted(bodies)
    for response in responses:
        assert response.crime_severity == expected_classes(
            bodies[response.request_id], layers
        )
        assert (
            response.failed == bool(response.error) == (response.crime_severity is None)
        )
    stored_responses = spark.read.parquet(f"{tmp_path}/replies").collect()
    assert {tuple(json.loads(row.reply)) for row in stored_responses} == {
        ("crime_severity",),
        ("error",),
    }


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_serialized_requests_round_trip_to_completed_entries(spark, request, data):
    data_dir = request.getfixturevalue(data)
    completed_df = forms.complete_form_entries(spark, data_dir)
    entries = completed_df.join(
        forms.pack_form_requests(spark, data_dir), "entry_id"
    ).collect()
    assert len(entries) == completed_df.count()
    for entry in entries:
        ordinals = [entry.date_rptd.toordinal(), entry.date_occ.toordinal()]
        location = [
            value if math.isfinite(value) else None for value in (entry.lat, entry.lon)
        ] + [entry.area_name]
        row = [
            ordinals,
            [entry.vict_age, entry.vict_sex],
            [entry.time_occ, entry.hour_occ],
            location,
            entry.crm_cd_desc,
        ]
        assert [entry.rptd_ordinal, entry.occ_ordinal] == ordinals
        assert json.loads(entry.request_json) == {"data": [row]}


def test_each_evaluation_is_logged_as_separate_run(spark, odd_data, tmp_path):
    summary = serving.evaluate_production_model(
        spark, odd_data, output=str(tmp_path)
    ).first()
    run_log = RunLog(spark, f"{tmp_path}/runs")
    assert (
        dict(rows(run_log.read("metrics").drop("run_id")))["roc_auc"] == summary.roc_auc
    )
    assert [row[-1] for row in rows(run_log.read("confusion_matrix"))] == [
        summary.tn,
        summary.fp,
        summary.fn,
        summary.tp,
    ]
    curve = run_log.read("roc_curve").orderBy("fp", "tp").toPandas()
    assert np.trapezoid(curve["tpr"], curve["fpr"]) == pytest.approx(summary.roc_auc)
    curve = run_log.read("precision_recall_curve").orderBy("n_flagged").toPandas()
    assert (curve["recall"].diff() * curve["precision"]).sum() == pytest.approx(
        summary.average_precision
    )

    serving.evaluate_production_model(
        spark, odd_data, output=str(tmp_path), stage="Staging"
    )
    assert rows(
        run_log.read("class_report").groupBy("run_id").count().drop("run_id")
    ) == [(5,), (5,)]
