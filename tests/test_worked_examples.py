"""Check results against hand-calculated values on small synthetic datasets."""

import math
from datetime import date

import pytest

from blotter.plans import dashboards, evaluation, monitoring
from tests.comparing import rows
from tests.samples import incident, make_message, report, write_table


def write_holdout_scores(folder, *labelled_scores: tuple[int, float]) -> str:
    scores = [
        {"run_id": "run", "true_label": label, "score": score}
        for label, score in labelled_scores
    ]
    return write_table(folder, "holdout_scores", scores)


def epochs(folder, *score_pairs: tuple[float, float]) -> str:
    """Write the epoch_scores table with one validation row per label (0 and 1) for each epoch."""
    scores = [
        {
            "run_id": "run",
            "epoch_no": epoch_no,
            "split_name": "validation",
            "true_label": label,
            "score": score,
        }
        for epoch_no, pair in enumerate(score_pairs, 1)
        for label, score in enumerate(pair)
    ]
    return write_table(folder, "epoch_scores", scores)


def test_early_stopping_ignores_ties_and_improvements_after_stopping(spark, tmp_path):
    incorrect = (0.9, 0.1)
    tied = (0.5, 0.5)
    correct = (0.1, 0.9)
    result = evaluation.early_stopping_epoch(
        spark, epochs(tmp_path, incorrect, *[tied] * 11, correct)
    )
    assert rows(result) == [("run", 12, True, 2, 0.5)]


def test_best_checkpoint_breaks_ties_by_earliest_epoch(spark, tmp_path):
    folder = epochs(tmp_path, (0.5, 0.5), (0.25, 0.75), (0.25, 0.75), (0.75, 0.25))
    (row,) = rows(evaluation.best_checkpoint_epoch(spark, folder))
    assert row == pytest.approx(("run", 4, 2, -math.log(0.75), 4, math.log(4)))


def test_best_f1_threshold_includes_low_scoring_positive(spark, tmp_path):
    # F1 by threshold: 2/4 at 0.9, 2/5 at 0.6, 4/6 at 0.4, 6/7 at 0.3 and 6/8 at 0.1.
    folder = write_holdout_scores(
        tmp_path, (1, 0.9), (0, 0.6), (1, 0.4), (1, 0.3), (0, 0.1)
    )
    assert rows(evaluation.best_f1_threshold(spark, folder)) == [
        pytest.approx(("run", 0.3, 6 / 7, 3 / 4, 1.0, 2 / 5))
    ]


def test_binned_auc_treats_scores_in_same_bin_as_ties(spark, tmp_path):
    # Of the four positive-negative pairs, three are ranked correctly and one ties in bin 100.
    folder = write_holdout_scores(tmp_path, (1, 0.9), (1, 0.501), (0, 0.5), (0, 0.0))
    assert rows(evaluation.binned_roc_auc(spark, folder)) == [
        ("run", 4, 3.5 / 4, 0.5 / 4)
    ]


def test_feature_drift_is_total_variation_distance(spark, tmp_path):
    incidents = [
        incident(n, crm_cd_desc=name, time_occ=5)
        for n, name in enumerate(["THEFT", "THEFT", "THEFT", "FRAUD"])
    ]
    write_table(tmp_path, "incidents", incidents)
    messages = [
        make_message(1, report(victim_age=39)),
        make_message(2, report(crime_type="ARSON", victim_age=40)),
    ]
    drift_df = monitoring.live_feature_drift(
        spark, write_table(tmp_path, "report_messages", messages)
    )
    expected = [
        ("area_name", 0, 0),
        ("crm_cd_desc", 0.5, 0.5),
        ("hour_occ", 0, 0),
        ("vict_age", 0.5, 0.5),
    ]
    assert rows(drift_df) == [
        (date(2025, 1, 1), name, 2, distance, unseen_share)
        for name, distance, unseen_share in expected
    ]


def test_monthly_trend_fills_gaps_and_includes_prior_year_comparison(spark, tmp_path):
    incidents = [
        incident(1, date_occ="2023-01-31"),
        incident(2),
        incident(3, part_1_2=2),
    ]
    series = rows(
        dashboards.monthly_area_trend(
            spark, write_table(tmp_path, "incidents", incidents)
        )
    )
    empty_months = [
        ("North", date(2023, month, 1), 0, None, None) for month in range(2, 13)
    ]
    assert series == [
        ("North", date(2023, 1, 1), 1, 1.0, None),
        *empty_months,
        ("North", date(2024, 1, 1), 2, 0.5, 1),
    ]
