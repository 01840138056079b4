"""Evaluate a model on labelled incidents and log the results as a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.frames import create_local_df, run_concurrently
from blotter.model.versions import ModelVersion
from blotter.operators.curves import (
    compute_curve_areas,
    compute_operating_points,
    precision_recall_curve,
    roc_curve,
)
from blotter.operators.metrics import class_report, confusion_matrix, decision_metrics
from blotter.operators.scoring import severity
from blotter.sources.run_log import RunLog, new_run_id
from blotter.workspace import materialize

SUMMARY_SCHEMA = """
    version_no int, n_rows bigint, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, precision double,
    recall double, roc_auc double, average_precision double"""

_LOGGED_METRICS = (
    "n_rows",
    "accuracy",
    "precision",
    "recall",
    "roc_auc",
    "average_precision",
)


def evaluate(
    model: ModelVersion,
    incidents_df: DataFrame,
    run_log: RunLog,
    run_id: str | None = None,
) -> DataFrame:
    """Score cleaned incidents once, log the evaluation and return a one-row summary."""
    scores_df = materialize(
        incidents_df.select("label", severity(model.classifier).alias("score"))
    )
    return log_evaluation(model, scores_df, run_log, run_id)


def log_evaluation(
    model: ModelVersion,
    scores_df: DataFrame,
    run_log: RunLog,
    run_id: str | None = None,
) -> DataFrame:
    """Log the metrics, classification report, confusion matrix and curves, and return a one-row summary.

    `scores_df` should be materialized and contain `label` and the model's `score`.
    """
    spark = scores_df.sparkSession
    run_id = run_id or new_run_id("evaluation")
    group_cols = ["run_id"]
    points_df = materialize(
        compute_operating_points(
            scores_df.withColumn("run_id", F.lit(run_id)), group_cols
        )
    )
    areas_row, decision_row = run_concurrently(
        spark,
        [
            compute_curve_areas(points_df, []).first,
            decision_metrics(scores_df, []).first,
        ],
    )
    summary = {
        "version_no": model.version_no,
        **areas_row.asDict(),
        **decision_row.asDict(),
    }
    summary_df = create_local_df(spark, [summary], SUMMARY_SCHEMA)
    run_log.log_run(
        run_id,
        {
            "model_name": model.name,
            "version_no": model.version_no,
            "stage": model.stage,
        },
        {name: summary[name] for name in _LOGGED_METRICS},
        class_report=class_report(summary_df, []),
        confusion_matrix=confusion_matrix(summary_df, []),
        roc_curve=roc_curve(points_df, group_cols),
        precision_recall_curve=precision_recall_curve(points_df, group_cols),
    )
    return summary_df
