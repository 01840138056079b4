"""Monitoring checks for rule violations, label leakage, feature drift, unseen categories and latency."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.frames import create_local_df, stack_rows
from blotter.functions.times import seconds_between, utc_date
from blotter.model.classifier import Classifier
from blotter.operators.reports import report_fields
from blotter.workspace import materialize

LATENCY_TARGET_SECONDS = 5
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def count_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count checked and failed rows per rule in one pass. Rows where a rule's condition is null are not checked."""
    rule_counts = [
        {
            "rule_name": F.lit(name),
            "n_checked": F.count(condition),
            "n_failed": F.count_if(~condition),
        }
        for name, condition in rules.items()
    ]
    return df.select(stack_rows(rule_counts)).withColumn(
        "failed_share", F.try_divide("n_failed", "n_checked")
    )


def measure_label_leakage(incidents: DataFrame, field: str) -> DataFrame:
    """Compute label purity per value of `field`, and the accuracy of predicting each value's majority label."""
    n_rows = F.col("n_rows")
    n_label1 = F.col("n_label1")
    n_majority = F.greatest(n_label1, n_rows - n_label1)
    value_counts = incidents.groupBy(field).agg(
        F.count("*").alias("n_rows"), F.sum("label").alias("n_label1")
    )
    return value_counts.select(
        "*",
        (2 * n_label1 > n_rows).cast("int").alias("majority_label"),
        (n_majority / n_rows).alias("purity"),
        value_counts.select(F.sum(n_majority) / F.sum(n_rows))
        .scalar()
        .alias("lookup_accuracy"),
    )


def measure_feature_drift(reports: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute the total variation distance between reports and incidents per arrival day and field.

    Both distributions sum to 1, so the distance is the sum of the positive differences (report share minus incident
    share). Buckets missing from a day contribute nothing, so days need no cross join with the historical buckets.
    """
    bucket_values = {
        "crm_cd_desc": F.col("crm_cd_desc"),
        "area_name": F.col("area_name"),
        "hour_occ": F.col("hour_occ"),
        "vict_age": F.floor(F.col("vict_age") / 10),
    }
    buckets = stack_rows(
        [
            {"field_name": F.lit(name), "bucket": value.cast("string")}
            for name, value in bucket_values.items()
        ]
    )
    bucket_key = ["field_name", "bucket"]
    day_key = ["arrival_date", "field_name"]
    history = materialize(
        incidents.select(buckets)
        .groupBy(*bucket_key)
        .agg(F.count("*").alias("n_history"))
    )
    n_incidents = (history.agg(F.sum("n_history")).first()[0] or 0) // len(
        bucket_values
    )

    live = reports.withColumns(report_fields()).select(_arrival_date(), buckets)
    live = materialize(
        live.groupBy(*day_key, "bucket").agg(F.count("*").alias("n_live"))
    )
    daily_totals = live.groupBy(*day_key).agg(F.sum("n_live").alias("n_reports"))
    n_live = F.col("n_live")
    n_reports = F.col("n_reports")
    n_expected = (
        F.try_divide(F.coalesce("n_history", F.lit(0)), F.lit(n_incidents)) * n_reports
    )
    n_unseen = F.when(F.col("n_history").isNull(), n_live).otherwise(0)
    return (
        live.filter(F.lit(n_incidents > 0))
        .join(daily_totals, day_key)
        .join(history, bucket_key, "left")
        .groupBy(*day_key, "n_reports")
        .agg(
            (F.sum(F.greatest(n_live - n_expected, F.lit(0.0))) / n_reports).alias(
                "distance"
            ),
            (F.sum(n_unseen) / n_reports).alias("unseen_share"),
        )
    )


def find_unseen_categories(reports: DataFrame, classifier: Classifier) -> DataFrame:
    """Find offence types and areas missing from the classifier's vocabulary, with their first and last arrival."""
    source_columns = {"crm_cd_desc": "crime_type", "area_name": "area_name"}
    values = [
        {"field_name": F.lit(field), "category": F.col(source)}
        for field, source in source_columns.items()
    ]
    observed = (
        reports.select("enqueued_at", stack_rows(values))
        .groupBy("field_name", "category")
        .agg(
            F.count("*").alias("n_reports"),
            F.min("enqueued_at").alias("first_seen"),
            F.max("enqueued_at").alias("last_seen"),
        )
    )
    vocabulary = [
        {"field_name": feature.field, "category": feature.category}
        for feature in classifier.inputs
    ]
    known = create_local_df(
        reports.sparkSession, vocabulary, "field_name string, category string"
    )
    return observed.join(known, ["field_name", "category"], "left_anti")


def summarize_arrival_delays(reports: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay in seconds from event time to arrival, per arrival day."""
    delays = reports.select(_arrival_date(), _arrival_delay_seconds().alias("delay"))
    return estimate_percentiles(
        delays, "arrival_date", "delay", (50, 95, 99), count_as="n_reports"
    )


def estimate_percentiles(
    df: DataFrame, by: str, value_col: str, percents: tuple[int, ...], count_as: str
) -> DataFrame:
    """Compute each group's exact row count and, from one mergeable sketch, its approximate `p<percent>` columns."""
    sketch = F.percentile_approx(
        value_col, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    aggregated = df.groupBy(by).agg(
        F.count("*").alias(count_as), sketch.alias("estimates")
    )
    estimates = [
        F.col("estimates")[index].alias(f"p{percent}")
        for index, percent in enumerate(percents)
    ]
    return aggregated.select(by, count_as, *estimates)


def summarize_publish_latency(
    predictions: DataFrame, target_seconds: float = LATENCY_TARGET_SECONDS
) -> DataFrame:
    """Count predictions within the latency target per day, deduplicating replayed payloads to the earliest."""
    deduplicated = predictions.groupBy(
        F.unhex(F.sha2("payload", 256)), "event_time"
    ).agg(F.min("enqueued_at").alias("enqueued_at"))
    latency = _arrival_delay_seconds()
    n_on_time = F.count_if((latency >= 0) & (latency < target_seconds))
    return deduplicated.groupBy(
        utc_date(F.col("enqueued_at")).alias("publish_date")
    ).agg(
        F.count("*").alias("n_predictions"),
        F.count_if(latency < 0).alias("n_early"),
        n_on_time.alias("n_on_time"),
        F.count_if(latency >= target_seconds).alias("n_slow"),
        (n_on_time / F.count("*")).alias("on_time_share"),
        F.max(latency).alias("max_seconds"),
    )


def _arrival_date() -> Column:
    return utc_date(F.col("enqueued_at")).alias("arrival_date")


def _arrival_delay_seconds() -> Column:
    return seconds_between(F.col("event_time"), F.col("enqueued_at"))
