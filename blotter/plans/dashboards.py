"""Jobs that build the dashboard tables: profiles, trends, heatmaps and hotspots."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import utc_date
from blotter.operators import maps, trends
from blotter.operators.monitoring import estimate_percentiles
from blotter.operators.reports import scorable
from blotter.operators.scoring import score_reports
from blotter.plans.inputs import (
    load_decoded_reports,
    load_published_predictions,
    load_serving_model,
    load_clean_incidents,
)
from blotter.sources.tables import read_table
from blotter.streaming.archive import make_archive_writer, archive_table
from blotter.workspace import new_folder


def area_hour_part1_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the incident count and Part 1 share per area and hour of day."""
    return trends.area_hour_profile(load_clean_incidents(spark, data_dir))


def monthly_area_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series per area, with the Part 1 share and the prior-year count."""
    return trends.monthly_area_series(load_clean_incidents(spark, data_dir))


def unified_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine historical incidents and scored live reports into one weekly series per area."""
    reports = score_reports(
        scorable(load_decoded_reports(spark, data_dir)),
        load_serving_model(spark, data_dir).classifier,
    )
    return trends.weekly_area_series(load_clean_incidents(spark, data_dir), reports)


def daily_severity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and rolling seven-day prediction count and mean Part 1 probability per offence type."""
    return trends.daily_type_series(load_published_predictions(spark, data_dir))


def latest_week_from_archive(
    spark: SparkSession, data_dir: str, *, output: str | None = None, n_days: int = 7
) -> DataFrame:
    """Archive the predictions, then count severity levels per offence type in the `n_days` up to the latest message."""
    archive = archive_table(spark, output or new_folder(spark, "archive"))
    make_archive_writer(archive)(load_published_predictions(spark, data_dir), 0)
    messages = read_table(spark, data_dir, "prediction_messages")
    last_day = messages.select(utc_date(F.max("enqueued_at"))).first()[0]
    days = (
        [last_day - timedelta(days=offset) for offset in range(n_days)]
        if last_day
        else []
    )
    return trends.count_levels_by_type(archive.read_partitions(days))


def severity_heatmap(
    spark: SparkSession, data_dir: str, *, zoom_levels: Sequence[int] = maps.ZOOM_LEVELS
) -> DataFrame:
    """Compute the prediction count and mean Part 1 probability per grid cell at each zoom level."""
    return maps.heatmap(load_published_predictions(spark, data_dir), zoom_levels)


def top_hotspots_per_area(
    spark: SparkSession,
    data_dir: str,
    *,
    cells_per_degree: int = maps.HOTSPOT_CELLS_PER_DEGREE,
    per_area: int = 10
) -> DataFrame:
    """Find the grid cells with the most Part 1 incidents in each area."""
    return maps.find_top_hotspots(
        load_clean_incidents(spark, data_dir), cells_per_degree, per_area
    )


def hotspot_regions(
    spark: SparkSession,
    data_dir: str,
    *,
    cells_per_degree: int = maps.HOTSPOT_CELLS_PER_DEGREE
) -> DataFrame:
    """Merge adjacent hotspot cells into connected regions, which may cross area boundaries."""
    return maps.find_hotspot_regions(
        load_clean_incidents(spark, data_dir), cells_per_degree
    )


def approx_severity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of predicted severity per offence type."""
    predictions = load_published_predictions(spark, data_dir)
    return estimate_percentiles(
        predictions, "crime_type", "severity", (10, 50, 90), count_as="n_predictions"
    )


def approx_distinct_cases_and_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cases and locations per area and year, since the history contains duplicate cases."""
    return trends.estimate_distinct_cases_and_locations(
        load_clean_incidents(spark, data_dir)
    )
