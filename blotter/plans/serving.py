"""Batch inference with registered models on historical incidents, endpoint requests and stored reports."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.frames import spread
from blotter.functions.severity import p_part1, predicted_label
from blotter.functions.times import utc_date
from blotter.jobs.evaluation import evaluate
from blotter.jobs.feature_table import write_feature_table
from blotter.jobs.rescoring import score_and_upsert, scored_report_table
from blotter.model.versions import FULL_MODEL, NUMERIC_MODEL, PRODUCTION, STAGING
from blotter.operators.comparison import compare_versions
from blotter.operators.metrics import decision_metrics
from blotter.operators.predictions import with_recommendations
from blotter.operators.reports import decode_partner_reports, scorable
from blotter.operators.scoring import score_requests, score_reports, severity
from blotter.plans.inputs import (
    load_decoded_reports,
    load_delivery_records,
    load_serving_model,
    load_clean_incidents,
)
from blotter.sources.registry import load_in_groups
from blotter.sources.run_log import RunLog
from blotter.sources.tables import read_table, overwrite_table
from blotter.workspace import new_folder

RESCORE_FROM = datetime(2025, 1, 8, tzinfo=timezone.utc)


def score_incident_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    model_name: str = FULL_MODEL,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Score every valid incident with a registered model and write the scores to a table."""
    model = load_serving_model(spark, data_dir, model_name, stage)
    score = F.col("severity")
    scored_df = load_clean_incidents(spark, data_dir, heavy_work=True).withColumn(
        "severity", severity(model.classifier)
    )
    result_df = scored_df.select(
        "incident_id",
        F.lit(model.version_no).alias("version_no"),
        score,
        p_part1(score).alias("p_part1"),
        predicted_label(score).alias("predicted"),
        "label",
    )
    return overwrite_table(result_df, f"{output or new_folder(spark, 'scores')}/scores")


def evaluate_production_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    model_name: str = FULL_MODEL,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Evaluate a registered model on labelled incidents; log metrics, report, confusion matrix and curves as a run."""
    model = load_serving_model(spark, data_dir, model_name, stage)
    run_log = RunLog(spark, f"{output or new_folder(spark, 'evaluation')}/runs")
    return evaluate(
        model, load_clean_incidents(spark, data_dir, heavy_work=True), run_log
    )


def evaluate_from_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    model_name: str = FULL_MODEL,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Build the feature table once from the delivery records, and evaluate a registered model on that table alone."""
    output = output or new_folder(spark, "evaluation")
    model = load_serving_model(spark, data_dir, model_name, stage)
    feature_store = write_feature_table(
        load_delivery_records(spark, data_dir), f"{output}/features"
    )
    summary_df = evaluate(
        model, feature_store.read_fields(), RunLog(spark, f"{output}/runs")
    )
    return summary_df.drop("accuracy", "precision", "recall")


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score historical incidents with every registered model version to decide which one to promote."""
    version_groups = load_in_groups(read_table(spark, data_dir, "model_versions"))
    return compare_versions(
        load_clean_incidents(spark, data_dir, heavy_work=True), version_groups
    )


def monthly_production_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's accuracy, log loss and prediction bias by month of occurrence."""
    scores_df = load_clean_incidents(spark, data_dir, heavy_work=True).select(
        F.trunc(utc_date(F.col("date_occ")), "month").alias("month_start"),
        "label",
        severity(load_serving_model(spark, data_dir).classifier).alias("score"),
    )
    mean_aggs = F.avg("label").alias("label1_share"), F.avg("score").alias("mean_score")
    monthly_metrics_df = decision_metrics(scores_df, ["month_start"], *mean_aggs)
    return monthly_metrics_df.select(
        "month_start", "n_rows", "label1_share", "mean_score", "accuracy", "log_loss"
    )


def answer_scoring_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    model_name: str = NUMERIC_MODEL,
    stage: str = PRODUCTION,
) -> DataFrame:
    """Write one JSON response per endpoint request and return them parsed: a predicted class per row, or one error."""
    network = load_serving_model(spark, data_dir, model_name, stage).classifier.network
    scored_df = score_requests(
        spread(read_table(spark, data_dir, "scoring_requests")), network
    )
    output = output or new_folder(spark, "endpoint")
    responses_df = overwrite_table(
        scored_df.select("request_id", "reply"), f"{output}/replies"
    )
    parsed_response = F.from_json("reply", "crime_severity array<int>, error string")
    return responses_df.select("request_id", parsed_response.alias("reply")).select(
        "request_id",
        F.col("reply.error").isNotNull().alias("failed"),
        "reply.crime_severity",
        "reply.error",
    )


def band_report_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scorable partner report a severity level, a confidence score and a recommended response."""
    reports_df = scorable(
        decode_partner_reports(read_table(spark, data_dir, "partner_reports"))
    )
    recommendations_df = with_recommendations(
        score_reports(reports_df, load_serving_model(spark, data_dir).classifier)
    )
    report_id = F.col("report_id").cast("string")
    return recommendations_df.select(
        report_id, "severity_level", "confidence_score", "recommended_response"
    )


def rescore_archive_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cutoff: datetime = RESCORE_FROM,
) -> DataFrame:
    """Archive reports with production scores, then upsert staging scores for those enqueued at or after `cutoff`."""
    archive_table = scored_report_table(spark, output or new_folder(spark, "rescoring"))
    production_model, staging_model = (
        load_serving_model(spark, data_dir, stage=stage)
        for stage in (PRODUCTION, STAGING)
    )
    unarchived_df = scorable(load_decoded_reports(spark, data_dir)).join(
        archive_table.read(), "message_id", "anti"
    )
    score_and_upsert(archive_table, unarchived_df, production_model)
    score_and_upsert(
        archive_table,
        archive_table.read().filter(F.col("enqueued_at") >= cutoff),
        staging_model,
    )
    return archive_table.read().select(
        "message_id", "event_date", "version_no", "severity"
    )
