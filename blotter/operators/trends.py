"""Time series aggregations of recorded incidents and predictions for the dashboard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import has_valid_point
from blotter.functions.severity import HIGH, LOW, MEDIUM, p_part1, severity_level
from blotter.functions.times import floor_time, utc_date
from blotter.workspace import materialize

# Theta sketches retain 2 ** 14 hashes: exact up to that many distinct values, with about 0.8% error beyond.
_SKETCH_BITS = 14


def count_part1() -> Column:
    """Count Part 1 (more serious) incidents, aliased as `n_part1`."""
    return F.count_if(F.col("part_1_2") == 1).alias("n_part1")


def mean_p_part1() -> Column:
    """Average the predicted probability of a Part 1 offence, aliased as `mean_p_part1`."""
    return F.avg(p_part1(F.col("severity"))).alias("mean_p_part1")


def count_level(level: int) -> Column:
    """Count the predictions at a severity level."""
    return F.count_if(severity_level(F.col("severity")) == level)


def area_hour_profile(incidents: DataFrame) -> DataFrame:
    """Compute the incident count and Part 1 share per area and hour of day."""
    counts = incidents.groupBy("area_name", "hour_occ").agg(
        F.count("*").alias("n_incidents"), count_part1()
    )
    return counts.withColumn("part1_share", F.col("n_part1") / F.col("n_incidents"))


def monthly_area_series(incidents: DataFrame) -> DataFrame:
    """Count incidents per area and month, zero-filled over the full date range, with the prior-year count."""
    month = F.trunc(utc_date(F.col("date_occ")), "month").alias("month_start")
    counts = incidents.groupBy("area_name", month).agg(
        F.count("*").alias("n_incidents"), count_part1()
    )
    counts = materialize(counts)
    month_range = counts.select(
        F.sequence(
            F.min("month_start"), F.max("month_start"), F.expr("interval 1 month")
        )
    )
    areas = (
        counts.select("area_name").distinct().withColumn("months", month_range.scalar())
    )
    date_spine = areas.select("area_name", F.explode("months").alias("month_start"))
    area_window = Window.partitionBy("area_name").orderBy("month_start")
    n_incidents = F.coalesce("n_incidents", F.lit(0))
    return date_spine.join(counts, ["area_name", "month_start"], "left").select(
        "area_name",
        "month_start",
        n_incidents.alias("n_incidents"),
        (F.col("n_part1") / F.col("n_incidents")).alias("part1_share"),
        F.lag(n_incidents, 12).over(area_window).alias("n_year_before"),
    )


def weekly_area_series(incidents: DataFrame, scored_reports: DataFrame) -> DataFrame:
    """Count recorded incidents and live reports per area and week, with the expected Part 1 count across both."""
    recorded = incidents.select(
        "area_name", F.col("date_occ").alias("time"), "part_1_2"
    )
    live = scored_reports.select(
        "area_name", F.col("event_time").alias("time"), "severity"
    )
    week_start = F.trunc(utc_date(F.col("time")), "week").alias("week_start")
    weekly = (
        recorded.unionByName(live, allowMissingColumns=True)
        .groupBy("area_name", week_start)
        .agg(
            F.count("part_1_2").alias("n_recorded"),
            count_part1().alias("n_recorded_part1"),
            F.count("severity").alias("n_live"),
            F.coalesce(F.sum(p_part1(F.col("severity"))), F.lit(0.0)).alias(
                "live_part1"
            ),
        )
    )
    return weekly.withColumn(
        "expected_part1", F.col("n_recorded_part1") + F.col("live_part1")
    ).drop("live_part1")


def daily_type_series(predictions: DataFrame) -> DataFrame:
    """Compute the daily and rolling seven-day prediction count and mean Part 1 probability per offence type."""
    daily = predictions.groupBy(
        "crime_type", utc_date(F.col("event_time")).alias("event_date")
    ).agg(F.count("*").alias("n_predictions"), mean_p_part1())
    window_7d = (
        Window.partitionBy("crime_type")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    n_7d = F.sum("n_predictions").over(window_7d)
    total_7d = F.sum(F.col("n_predictions") * F.col("mean_p_part1")).over(window_7d)
    return daily.withColumns({"n_7d": n_7d, "mean_p_part1_7d": total_7d / n_7d})


def period_series(
    scored: DataFrame, period_seconds: int, by: Sequence[str]
) -> DataFrame:
    """Compute report counts and mean Part 1 probability per group and event-time period, in batch or streaming."""
    period_start = floor_time(F.col("event_time"), period_seconds).alias("period_start")
    return scored.groupBy(*by, period_start).agg(
        F.count("*").alias("n_reports"),
        mean_p_part1(),
        count_level(HIGH).alias("n_high"),
    )


def count_levels_by_type(predictions: DataFrame) -> DataFrame:
    """Count the predictions at each severity level per offence type."""
    return predictions.groupBy("crime_type").agg(
        F.count("*").alias("n_predictions"),
        count_level(LOW).alias("n_low"),
        count_level(MEDIUM).alias("n_medium"),
        count_level(HIGH).alias("n_high"),
        mean_p_part1(),
    )


def estimate_distinct_cases_and_locations(incidents: DataFrame) -> DataFrame:
    """Estimate distinct cases and valid locations per area and year, plus a rollup row per area with a null year.

    The rollup rows merge the yearly sketches, so the incidents are scanned and sketched only once.
    """
    # Adding zero normalizes -0.0 to 0.0, so that both hash to the same location.
    location_hash = F.when(
        has_valid_point(), F.xxhash64(F.col("lat") + 0.0, F.col("lon") + 0.0)
    )
    case_hash = F.when(F.col("record_no").isNotNull(), F.xxhash64("record_no"))
    yearly = incidents.groupBy(
        "area_name", F.year(utc_date(F.col("date_occ"))).alias("occ_year")
    ).agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg(case_hash, _SKETCH_BITS).alias("cases"),
        F.theta_sketch_agg(location_hash, _SKETCH_BITS).alias("places"),
    )
    return yearly.groupingSets(
        [["area_name", "occ_year"], ["area_name"]], "area_name", "occ_year"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.theta_sketch_estimate(F.theta_union_agg("cases", _SKETCH_BITS)).alias(
            "approx_cases"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("places", _SKETCH_BITS)).alias(
            "approx_places"
        ),
    )
