"""Tests for evaluation metrics, curves and calibration."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.frames import create_local_df
from blotter.operators import curves, metrics
from blotter.operators.calibration import fit_recalibration
from blotter.plans import evaluation
from blotter.plans.inputs import holdout_scores
from blotter.sources.run_log import RunLog
from tests.comparing import rows
from tests.samples import write_table

RUN_KEY = ["run_id"]


@pytest.fixture
def six_scores(spark):
    """Return six scored rows, two of them tied at the decision threshold."""
    pairs = [(0, 0.1), (1, 0.35), (0, 0.4), (1, 0.5), (0, 0.5), (1, 0.8)]
    scores = [{"run_id": "a", "label": label, "score": score} for label, score in pairs]
    return create_local_df(spark, scores, "run_id string, label int, score double")


def test_metrics_match_hand_computed_values(six_scores):
    run = metrics.exact_metrics(six_scores, RUN_KEY).first()
    assert (run.tn, run.fp, run.fn, run.tp) == (3, 0, 2, 1)
    assert (run.accuracy, run.precision, run.recall, run.roc_auc) == pytest.approx(
        (2 / 3, 1, 1 / 3, 13 / 18)
    )
    assert (run.log_loss, run.weighted_log_loss) == pytest.approx(
        (0.545908, 0.873593), abs=1e-6
    )


def test_curves_match_hand_computed_values(six_scores):
    points_df = curves.compute_operating_points(six_scores, RUN_KEY)
    areas = curves.compute_curve_areas(points_df, RUN_KEY).first()
    assert (areas.roc_auc, areas.average_precision) == pytest.approx((13 / 18, 34 / 45))
    assert rows(curves.roc_curve(points_df, RUN_KEY).select("fp", "tp")) == [
        (0, 0),
        (0, 1),
        (1, 2),
        (2, 2),
        (2, 3),
        (3, 3),
    ]


def test_bands_stay_balanced_for_skewed_scores(spark):
    skewed_score = F.when(F.col("id") % 3 == 0, 0.25).otherwise(
        0.5 + F.col("id") * 1e-15
    )
    scores_df = spark.range(60_000).select(
        F.lit("a").alias("run_id"), F.lit(1).alias("label"), skewed_score.alias("score")
    )
    assert (
        curves.count_labels_by_score(scores_df, RUN_KEY)
        .groupBy("band")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 60_000 / 16
    )


def assert_fits_minimize_loss(scores_df, fits) -> None:
    """Assert that each run's fit has converged (near-zero full-batch Newton step) and reports the correct losses."""
    fits = fits.toPandas().set_index("run_id")
    runs = scores_df.toPandas().groupby("run_id")
    assert len(fits) == len(runs)
    for run_id, run in runs:
        fit = fits.loc[run_id]
        labels = run["label"].to_numpy()
        clipped = run["score"].clip(1e-7, 0.9999999)
        design_matrix = np.column_stack(
            [np.log(clipped / (1 - clipped)), np.ones(len(run))]
        )
        fitted_coefs = np.array([fit.slope, fit.intercept])
        calibrated = (1 + np.tanh(design_matrix @ fitted_coefs / 2)) / 2
        gradient = (calibrated - labels) @ design_matrix + fitted_coefs - (1, 0)
        hessian = design_matrix.T @ (
            design_matrix * (calibrated * (1 - calibrated))[:, None]
        ) + np.eye(2)
        assert np.linalg.solve(hessian, gradient) == pytest.approx([0, 0], abs=1e-7)
        losses = [
            np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ coefs)).mean()
            for coefs in ((1, 0), fitted_coefs)
        ]
        assert [fit.n_rows, fit.loss_before, fit.loss_after] == pytest.approx(
            [len(run), *losses], abs=1e-8
        )
        assert fit.loss_after <= fit.loss_before


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_recalibration_minimizes_loss(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_fits_minimize_loss(
        holdout_scores(spark, data_dir),
        evaluation.recalibrate_run_scores(spark, data_dir),
    )


def test_recalibration_fits_steep_slope_for_underconfident_separable_scores(spark):
    score = 0.5 + (F.col("id") - 50_000) * 2e-8
    scores_df = spark.range(100_000).select(
        F.lit("timid").alias("run_id"),
        (F.col("id") > 40_000).cast("int").alias("label"),
        score.alias("score"),
    )
    fits_df = fit_recalibration(scores_df)
    assert fits_df.first().slope > 50
    assert_fits_minimize_loss(scores_df, fits_df)


def test_logging_existing_run_overwrites_only_that_run(spark, tmp_path):
    def log_runs(scores: dict[str, float]):
        score_rows = [
            {"run_id": run_id, "true_label": 1, "score": score}
            for run_id, score in scores.items()
        ]
        data_dir = write_table(tmp_path, "holdout_scores", score_rows)
        return evaluation.log_evaluation_runs(spark, data_dir, output=str(tmp_path))

    log_runs({"a": 0.9, "b": 0.9})
    ranked_df = (
        log_runs({"b": 0.1}).where("metric_name = 'accuracy'").drop("metric_name")
    )
    assert rows(ranked_df) == [("a", 1.0, 1), ("b", 0.0, 2)]
    run_log = RunLog(spark, f"{tmp_path}/runs")
    assert (
        run_log.read("confusion_matrix").count(),
        run_log.read("class_report").count(),
    ) == (8, 10)
