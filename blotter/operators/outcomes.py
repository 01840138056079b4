"""Nearest-time (as-of) join of published predictions, which have no case number, to incidents recorded later.

The data can be heavily skewed towards one location and offence type, so a pairwise join is avoided. Incidents have
minute precision: they are deduplicated to the lowest id per minute and unioned with the predictions, and a window
finds the previous and next incident for each prediction. The window is partitioned by day, and days without a
prediction are dropped. If the predictions are skewed, only their distinct minutes are unioned, which bounds the
window partition size even for a hot key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import has_valid_point
from blotter.functions.severity import predicted_label
from blotter.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    clock_seconds,
    floor_time,
    seconds_between,
)
from blotter.workspace import materialize

_JOIN_KEYS = ("lat", "lon", "crime_type")


def match_outcomes(
    predictions: DataFrame, incidents: DataFrame, tolerance_seconds: int = HOUR
) -> DataFrame:
    """Match each prediction to the incident of its type and location nearest in time, breaking ties by lowest id."""
    keyed_predictions = materialize(
        predictions.select(
            "message_id",
            *_JOIN_KEYS,
            "event_time",
            F.unix_seconds(floor_time(F.col("event_time"), MINUTE)).alias("minute"),
            predicted_label(F.col("severity")).alias("predicted"),
        )
    )
    candidates = _find_candidate_incidents(
        keyed_predictions, incidents, tolerance_seconds
    )
    if _is_skewed(keyed_predictions):
        # Adaptive execution can split a hot key in a join, but not in a window. This path costs two more shuffles.
        join_keys = [*_JOIN_KEYS, "minute"]
        minutes = _with_adjacent_incidents(
            keyed_predictions.filter(has_valid_point()).select(*join_keys).distinct(),
            candidates,
        )
        enriched = keyed_predictions.join(
            minutes.filter(F.coalesce("before", "after").isNotNull()), join_keys, "left"
        )
    else:
        enriched = _with_adjacent_incidents(keyed_predictions, candidates)

    def match_within_tolerance(incident: Column) -> Column:
        gap = F.abs(
            seconds_between(
                F.col("event_time"), F.timestamp_seconds(incident["minute"])
            )
        ).alias("gap")
        details = [incident[name].alias(name) for name in ("incident_id", "label")]
        return F.when(gap <= tolerance_seconds, F.struct(gap, *details))

    nearest = F.least(
        match_within_tolerance(F.col("before")), match_within_tolerance(F.col("after"))
    )
    return enriched.select(
        "message_id",
        nearest["incident_id"].alias("incident_id"),
        nearest["label"].alias("label"),
        "predicted",
        (nearest["label"] == F.col("predicted")).alias("is_correct"),
    )


def _find_candidate_incidents(
    predictions: DataFrame, incidents: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Return the lowest-id incident per location, type and minute, for each prediction `day` within the tolerance."""
    occurred = F.unix_seconds(floor_time(F.col("date_occ"), DAY)) + clock_seconds(
        F.col("time_occ")
    )
    # An incident close to midnight is replicated into the adjacent day's partition.
    candidate_days = F.sequence(
        _day_bucket(-tolerance_seconds), _day_bucket(tolerance_seconds)
    )
    # Safe to broadcast: one value per calendar day, regardless of the number of predictions.
    prediction_days = F.broadcast(
        predictions.select(_day_bucket().alias("day")).distinct()
    )
    return (
        incidents.filter(has_valid_point() & F.col("incident_id").isNotNull())
        .withColumns({"crime_type": F.col("crm_cd_desc"), "minute": occurred})
        .select(
            *_JOIN_KEYS,
            "minute",
            F.explode(candidate_days).alias("day"),
            "incident_id",
            "label",
        )
        .join(prediction_days, "day", "semi")
        .groupBy(*_JOIN_KEYS, "day", "minute")
        .agg(
            F.min("incident_id").alias("incident_id"),
            F.min_by("label", "incident_id").alias("label"),
        )
    )


def _is_skewed(predictions: DataFrame) -> bool:
    """Check whether shuffling by location, type and day would produce a partition more than twice the mean size."""
    n_partitions = int(
        predictions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partition_sizes = predictions.groupBy(
        F.pmod(F.hash(*_JOIN_KEYS, _day_bucket()), F.lit(n_partitions))
    ).count()
    return bool(
        partition_sizes.agg(F.max("count") > 2 * F.sum("count") / n_partitions).first()[
            0
        ]
    )


def _with_adjacent_incidents(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add `before`, the last incident in or before each row's minute, and `after`, the first incident after it."""
    timeline = candidates.unionByName(
        df.withColumn("day", _day_bucket()), allowMissingColumns=True
    )
    is_incident = F.col("incident_id").isNotNull()
    window = Window.partitionBy(*_JOIN_KEYS, "day").orderBy(
        "minute", F.asc_nulls_last("incident_id")
    )
    incident = F.when(is_incident, F.struct("minute", "incident_id", "label"))
    adjacent_columns = {
        "before": F.last("incident", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "after": F.expr("lead(incident) IGNORE NULLS").over(window),
    }
    enriched = timeline.withColumn("incident", incident).withColumns(adjacent_columns)
    return enriched.filter(~is_incident).select(*df.columns, *adjacent_columns)


def _day_bucket(offset_seconds: int = 0) -> Column:
    return F.floor((F.col("minute") + offset_seconds) / DAY)
