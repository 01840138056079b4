"""Dashboard tables maintained by streaming queries.

Each is a streaming aggregation without a watermark, so late data is always counted. Changed aggregates are upserted
after every micro-batch. They are totals rather than increments, which makes batch retries idempotent.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.geo import grid_cell, has_valid_point
from blotter.functions.times import HOUR, floor_time, utc_date
from blotter.model.classifier import Classifier
from blotter.operators.predictions import read_predictions
from blotter.operators.reports import decode_reports, scorable
from blotter.operators.scoring import score_reports
from blotter.operators.trends import mean_p_part1, period_series
from blotter.sources.keyed_table import KeyedTable
from blotter.streaming.runner import PROCESSING_TIME_TRIGGER, Trigger, start_stream

HEATMAP_CELLS_PER_DEGREE = 64
INTERVAL_SECONDS = 10


def heatmap_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of `start_heatmap`."""
    schema = """
        event_date date, grid_y int, grid_x int, n_predictions bigint, mean_p_part1 double,
        last_event_time timestamp"""
    return KeyedTable(
        spark,
        f"{folder}/heatmap",
        schema,
        ["event_date", "grid_y", "grid_x"],
        "event_date",
    )


def start_heatmap(
    messages: DataFrame,
    folder: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    cells_per_degree: int = HEATMAP_CELLS_PER_DEGREE,
) -> StreamingQuery:
    """Maintain the count and mean Part 1 probability per event date and grid cell from prediction messages."""
    cells = (
        read_predictions(messages)
        .filter(has_valid_point())
        .withColumns(grid_cell(cells_per_degree))
        .groupBy(utc_date(F.col("event_time")).alias("event_date"), "grid_y", "grid_x")
        .agg(
            F.count("*").alias("n_predictions"),
            mean_p_part1(),
            F.max("event_time").alias("last_event_time"),
        )
    )
    return _start_upsert_stream(
        cells, heatmap_table(messages.sparkSession, folder), folder, trigger
    )


def area_trend_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of `start_area_trend`."""
    schema = """
        area_name string, hour_start timestamp, n_reports bigint, mean_p_part1 double, n_high bigint, day date"""
    return KeyedTable(
        spark, f"{folder}/area_trend", schema, ["area_name", "hour_start"], "day"
    )


def start_area_trend(
    messages: DataFrame,
    classifier: Classifier,
    folder: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Score report messages and maintain the count and mean Part 1 probability per area and event hour."""
    scored = score_reports(scorable(decode_reports(messages)), classifier)
    hourly_stats = period_series(scored, HOUR, ["area_name"]).withColumnRenamed(
        "period_start", "hour_start"
    )
    hourly_stats = hourly_stats.withColumn("day", utc_date(F.col("hour_start")))
    return _start_upsert_stream(
        hourly_stats, area_trend_table(messages.sparkSession, folder), folder, trigger
    )


def interval_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of `start_accounting`."""
    schema = "interval_start timestamp, n_messages bigint, n_processed bigint, n_invalid bigint, day date"
    return KeyedTable(spark, f"{folder}/intervals", schema, ["interval_start"], "day")


def start_accounting(
    messages: DataFrame,
    folder: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    interval_seconds: int = INTERVAL_SECONDS,
) -> StreamingQuery:
    """Maintain counts of scorable and invalid report messages per arrival-time interval."""
    intervals = (
        decode_reports(messages)
        .groupBy(
            floor_time(F.col("enqueued_at"), interval_seconds).alias("interval_start")
        )
        .agg(F.count("*").alias("n_messages"), F.count("reason").alias("n_invalid"))
        .withColumn("n_processed", F.col("n_messages") - F.col("n_invalid"))
        .withColumn("day", utc_date(F.col("interval_start")))
    )
    return _start_upsert_stream(
        intervals, interval_table(messages.sparkSession, folder), folder, trigger
    )


def describe_intervals(
    intervals: DataFrame, interval_seconds: int = INTERVAL_SECONDS
) -> DataFrame:
    """Add each stored interval's `status` and the number of empty intervals before it.

    The window over intervals is partitioned by day. Only each day's last interval goes through a global window.
    """
    start = F.unix_seconds("interval_start")
    last_per_day = intervals.groupBy("day").agg(F.max(start).alias("last_start"))
    previous_day_last = last_per_day.select(
        "day", F.lag("last_start").over(Window.orderBy("day")).alias("before_day")
    )
    previous_start = F.coalesce(
        F.lag(start).over(Window.partitionBy("day").orderBy(start)), "before_day"
    )
    n_empty_before = F.coalesce(
        (start - previous_start) / interval_seconds - 1, F.lit(0)
    ).cast("long")
    return intervals.join(previous_day_last, "day").select(
        *intervals.drop("day").columns,
        F.when(F.col("n_processed") == 0, "all_invalid")
        .otherwise("processed")
        .alias("status"),
        n_empty_before.alias("n_empty_before"),
    )


def _start_upsert_stream(
    totals: DataFrame, table: KeyedTable, folder: str, trigger: Trigger
) -> StreamingQuery:
    return start_stream(
        totals,
        [lambda updates, _: table.upsert(updates)],
        f"{folder}/checkpoint",
        trigger,
        "update",
    )
