"""Serialize and decode prediction topic messages, and derive recommendations and alerts from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.frames import all_not_null, evaluate_once
from blotter.functions.geo import has_valid_point
from blotter.functions.json_values import as_string, json_object, decode_utf8
from blotter.functions.severity import (
    HIGH,
    LEVEL_THRESHOLDS,
    confidence,
    p_part1,
    recommended_response,
    severity_level,
)
from blotter.functions.times import format_epoch_text, parse_epoch_text

_COORDINATES_SCHEMA = "coordinates struct<lat double, lon double>"


def prediction_payload() -> Column:
    """Serialize a scored report as a JSON topic message. The id lets consumers deduplicate redelivered messages."""
    message = F.struct(
        F.struct("lat", "lon").alias("coordinates"),
        "severity",
        "crime_type",
        format_epoch_text(F.col("event_time")).alias("timestamp"),
        "message_id",
    )
    return F.to_json(message)


def decode_predictions(messages: DataFrame) -> DataFrame:
    """Parse `event_time`, `crime_type`, `lat`, `lon` and `severity` from each payload, and add `is_prediction`.

    A valid prediction has a severity in [0, 1], a type and an event time. The location is optional.
    """
    body = F.col("body")
    schema = (
        f"{_COORDINATES_SCHEMA}, severity double, crime_type variant, timestamp variant"
    )
    parsed = evaluate_once(
        messages, body=json_object(decode_utf8(F.col("payload")), schema)
    )
    parsed = evaluate_once(
        parsed,
        crime_type=as_string(body["crime_type"]),
        time=as_string(body["timestamp"]),
    )
    parsed = evaluate_once(parsed, event_time=parse_epoch_text(F.col("time")))
    has_required_fields = all_not_null(body["severity"], "crime_type", "event_time")
    return parsed.select(
        *messages.columns,
        "event_time",
        "crime_type",
        "body.coordinates.lat",
        "body.coordinates.lon",
        "body.severity",
        (has_required_fields & body["severity"].between(0.0, 1.0)).alias(
            "is_prediction"
        ),
    )


def read_predictions(messages: DataFrame) -> DataFrame:
    """Decode messages and keep only the valid predictions."""
    return decode_predictions(messages).filter("is_prediction")


def parse_raw_predictions(messages: DataFrame) -> DataFrame:
    """Parse the raw fields of published prediction messages without validation."""
    schema = f"message_id bigint, {_COORDINATES_SCHEMA}, severity double, crime_type string, timestamp string"
    return evaluate_once(
        messages, body=F.from_json(F.col("payload").cast("string"), schema)
    ).select(
        "body.message_id",
        "body.coordinates.lat",
        "body.coordinates.lon",
        "body.severity",
        "body.crime_type",
        F.col("body.timestamp").alias("timestamp_text"),
    )


def with_recommendations(
    scored: DataFrame, thresholds: tuple[float, float] = LEVEL_THRESHOLDS
) -> DataFrame:
    """Add `severity_level`, `confidence_score` and `recommended_response` to rows with a `severity`."""
    level = severity_level(F.col("severity"), thresholds)
    return scored.withColumns(
        {
            "severity_level": level,
            "confidence_score": confidence(F.col("severity")),
            "recommended_response": recommended_response(level),
        }
    )


def alerts(scored: DataFrame, min_level: int = HIGH) -> DataFrame:
    """Keep rows at or above `min_level`, even those without a location, and add `p_part1` and `has_location`."""
    severity = F.col("severity")
    urgent = scored.filter(severity_level(severity) >= min_level)
    return urgent.withColumns(
        {"has_location": has_valid_point(), "p_part1": p_part1(severity)}
    )
