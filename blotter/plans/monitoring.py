"""Health checks on the live data: rule violations, feature drift, unseen categories and latency."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import HOUR, clock_hour, parse_clock
from blotter.operators import monitoring
from blotter.operators.forms import LIMITS, SEX_CODES
from blotter.operators.outcomes import match_outcomes
from blotter.operators.reports import scorable, well_formed
from blotter.plans.inputs import (
    load_decoded_reports,
    load_published_predictions,
    load_serving_model,
    load_clean_incidents,
)
from blotter.sources.tables import read_table


def domain_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the form's age, time, hour and sex constraints in historical incidents and live reports."""
    incident_rules = {
        "age": F.col("vict_age").between(*LIMITS["vict_age"]),
        "time": F.col("time_occ").between(*LIMITS["time_occ"]),
        "hour": clock_hour(parse_clock(F.col("time_occ"))).between(*LIMITS["hour_occ"]),
        "sex": F.col("vict_sex").isin(*SEX_CODES.values()),
    }
    report_rules = {"age": F.col("victim_age").between(*LIMITS["vict_age"])}
    partner_ages_df = (
        read_table(spark, data_dir, "partner_reports")
        .select("report_id", "victim_age")
        .distinct()
    )
    checks = {
        "incidents": (read_table(spark, data_dir, "incidents"), incident_rules),
        "report_messages": (
            well_formed(load_decoded_reports(spark, data_dir)),
            report_rules,
        ),
        "partner_reports": (partner_ages_df, report_rules),
    }
    violation_counts = [
        monitoring.count_rule_violations(df, rules).select(
            F.lit(table_name).alias("source_table"), "*"
        )
        for table_name, (df, rules) in checks.items()
    ]
    return reduce(DataFrame.unionByName, violation_counts)


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily feature drift between live reports and the historical training data."""
    return monitoring.measure_feature_drift(
        scorable(load_decoded_reports(spark, data_dir)),
        load_clean_incidents(spark, data_dir),
    )


def unseen_live_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offence types and areas in live reports that are missing from the production model's one-hot encoding."""
    reports_df = well_formed(load_decoded_reports(spark, data_dir))
    return monitoring.find_unseen_categories(
        reports_df, load_serving_model(spark, data_dir).classifier
    )


def approx_arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of report arrival delay, which indicate how long streaming windows must stay open."""
    return monitoring.summarize_arrival_delays(
        scorable(load_decoded_reports(spark, data_dir))
    )


def prediction_latency(
    spark: SparkSession,
    data_dir: str,
    *,
    target_seconds: float = monitoring.LATENCY_TARGET_SECONDS
) -> DataFrame:
    """Count the predictions published within the latency target each day."""
    return monitoring.summarize_publish_latency(
        load_published_predictions(spark, data_dir), target_seconds
    )


def match_predictions_to_outcomes(
    spark: SparkSession, data_dir: str, *, tolerance_seconds: int = HOUR
) -> DataFrame:
    """Match published predictions, which have no incident ID, to recorded incidents to check their correctness."""
    predictions_df = load_published_predictions(spark, data_dir)
    return match_outcomes(
        predictions_df, load_clean_incidents(spark, data_dir), tolerance_seconds
    )
