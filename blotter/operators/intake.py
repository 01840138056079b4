"""Schema validation for the report bodies posted to the intake service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.frames import all_not_null, evaluate_once
from blotter.functions.json_values import (
    as_string,
    as_whole_number,
    is_absent_or_null,
    json_object,
)
from blotter.functions.times import parse_iso_time, utc_date
from blotter.operators.reports import NOT_OBJECT, decode_reports

# The intake schema. Apart from the `coordinates` object, each required field has a reader that returns null on a
# type mismatch.
_SCALAR_READERS = {
    "crime_type": as_string,
    "timestamp": as_string,
    "area_name": as_string,
    "victim_age": as_whole_number,
}
REQUIRED_FIELDS = ("coordinates", *_SCALAR_READERS)
OPTIONAL_FIELDS = ("victim_sex", "weapon_used")

_POINT_FIELDS = "lat double, lon double"


def validate_requests(
    requests: DataFrame, extra_fields: tuple[str, ...] = ()
) -> DataFrame:
    """Parse each `body` and add its required fields, `is_valid` and `faults` (`field_name` and `reason` per error).

    `coordinates` is a JSON string, and `posted` holds `extra_fields` as variants. Intake only checks types;
    timestamp and location values are validated by the scoring stream.
    """
    parsed_body = F.col("posted")
    variant_ddl = ", ".join(
        f"{name} variant" for name in (*_SCALAR_READERS, *extra_fields)
    )
    parsed = evaluate_once(
        requests,
        posted=json_object(F.col("body"), f"{variant_ddl}, coordinates string"),
    )
    scalars = {name: read(parsed_body[name]) for name, read in _SCALAR_READERS.items()}
    typed = evaluate_once(
        parsed, coordinates=_coordinates_object(parsed_body["coordinates"]), **scalars
    )

    def build_error(name: str, reason: Column) -> Column:
        return F.struct(F.lit(name).alias("field_name"), reason.alias("reason"))

    def get_field_error(name: str) -> Column:
        reason = F.when(
            F.array_contains(F.json_object_keys("body"), name), "wrong_type"
        ).otherwise("missing")
        return F.when(F.col(name).isNull(), build_error(name, reason))

    field_errors = F.array_compact(F.array(*map(get_field_error, REQUIRED_FIELDS)))
    errors = F.when(
        parsed_body.isNull(), F.array(build_error("body", F.lit(NOT_OBJECT)))
    ).otherwise(field_errors)
    return typed.withColumns(
        {"is_valid": all_not_null(*REQUIRED_FIELDS), "faults": errors}
    )


def intake_payload(*extra_columns: str) -> Column:
    """Build a request's topic message from its required fields, with the age as an integer, or null if invalid."""
    json_suffix = F.substr(
        F.to_json(F.struct(*_SCALAR_READERS, *extra_columns)), F.lit(2)
    )
    return F.when(
        F.col("is_valid"),
        F.concat(F.lit('{"coordinates":'), "coordinates", F.lit(","), json_suffix),
    )


def explode_rejection_reasons(requests: DataFrame) -> DataFrame:
    """Return one row per request and validation error. Log rows are deduplicated last, when few remain."""
    return (
        validate_requests(requests)
        .select("request_id", F.inline("faults"), "sender")
        .distinct()
    )


def parse_extended_reports(requests: DataFrame) -> DataFrame:
    """Parse valid bodies whose optional fields are strings, null or absent into reports with an `event_time`."""
    parsed_body = F.col("posted")
    is_valid = F.col("is_valid")
    for name in OPTIONAL_FIELDS:
        is_valid &= (
            is_absent_or_null(parsed_body[name])
            | as_string(parsed_body[name]).isNotNull()
        )
    reports = evaluate_once(
        validate_requests(requests, OPTIONAL_FIELDS).filter(is_valid),
        event_time=parse_iso_time(F.col("timestamp")),
        point=json_object(F.col("coordinates"), _POINT_FIELDS),
    )
    return reports.select(
        "request_id",
        "crime_type",
        "point.lat",
        "point.lon",
        "event_time",
        "area_name",
        "victim_age",
        *[as_string(parsed_body[name]).alias(name) for name in OPTIONAL_FIELDS],
    ).distinct()


def summarize_usage_by_sender(requests: DataFrame) -> DataFrame:
    """Count requests per day and sender: total, rejected, scorable, dropped downstream and duplicate bodies."""
    messages = validate_requests(requests).select(
        "request_id",
        utc_date(F.col("received_at")).alias("received_date"),
        "sender",
        F.unhex(F.sha2("body", 256)).alias("digest"),
        "is_valid",
        intake_payload().alias("payload"),
    )
    # Reuse the scoring stream's decoder so this report stays consistent with the stream.
    decoded = decode_reports(messages).withColumn(
        "is_scorable", F.col("reason").isNull()
    )
    body_counts = decoded.groupBy(
        "received_date", "sender", "digest", "is_valid", "is_scorable"
    ).agg(F.count_distinct("request_id").alias("copies"))
    is_valid = F.col("is_valid")
    is_scorable = F.col("is_scorable")
    has_body = F.col("digest").isNotNull()

    def count_requests_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return body_counts.groupBy("received_date", "sender").agg(
        F.sum("copies").alias("n_requests"),
        count_requests_if(~is_valid).alias("n_rejected"),
        count_requests_if(is_scorable).alias("n_scorable"),
        count_requests_if(is_valid & ~is_scorable).alias("n_lost_later"),
        (count_requests_if(has_body) - F.count_if(has_body)).alias("n_resent"),
    )


def _coordinates_object(text: Column) -> Column:
    """Return the coordinates as a JSON string if they are an object, or null otherwise.

    `text` is Spark's string rendering of the JSON value. It is ambiguous in two rare cases, resolved by re-parsing
    with a typed schema: a string may look like an object, and a double overflow becomes the string "Infinity".
    """

    def disambiguate(point: Column) -> Column:
        restored = text
        for axis in ("lat", "lon"):
            as_number = F.regexp_replace(
                restored, f'("{axis}":)"(?<sign>-?)Infinity"', "$1${sign}1e999"
            )
            restored = F.when(F.abs(point[axis]) == float("inf"), as_number).otherwise(
                restored
            )
        return F.when(point.isNotNull(), restored)

    is_ambiguous = text.contains("Infinity") | F.col("body").rlike(r'"(\{|\\u007[bB])')
    parsed_point = json_object(F.col("body"), f"coordinates struct<{_POINT_FIELDS}>")[
        "coordinates"
    ]
    return F.when(
        is_ambiguous, F.transform(F.array(parsed_point), disambiguate)[0]
    ).when(text.startswith("{"), text)
