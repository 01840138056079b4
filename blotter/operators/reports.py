"""Decode, validate and serialize incident reports from the report topic and from partner agencies."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.frames import all_not_null, evaluate_once
from blotter.functions.geo import has_finite_point
from blotter.functions.json_values import json_object, decode_utf8
from blotter.functions.times import (
    DAY,
    clock_hour,
    floor_time,
    is_valid_epoch,
    parse_iso_time,
    utc_clock,
)

REPORT_COLUMNS = ("crime_type", "lat", "lon", "event_time", "area_name", "victim_age")
# Reasons why a report cannot be scored, in validation order.
NOT_OBJECT = "not_object"
BAD_FIELD = "bad_field"
NO_LOCATION = "no_location"
BAD_TIME = "bad_time"

_MESSAGE_FIELDS = {
    "crime_type": "string",
    "coordinates": "struct<lat double, lon double>",
    "timestamp": "string",
    "area_name": "string",
    "victim_age": "int",
}
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
}


def decode_reports(
    messages: DataFrame, extra_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each payload into `REPORT_COLUMNS` and `event_seconds`, and add the validation failure `reason`.

    No message is dropped: `reason` is null for a scorable report. The timestamp is an ISO string or integer epoch
    seconds; its unit is never inferred. `extra_fields` maps additional JSON fields to parse to their types.
    """
    extra_fields = extra_fields or {}
    text = decode_utf8(F.col("payload"))
    report = F.col("report")
    parsed = evaluate_once(
        messages, report=json_object(text, _to_ddl({**_MESSAGE_FIELDS, **extra_fields}))
    )

    iso_time = F.col("iso_time")
    whole_seconds = F.col("whole_seconds")
    decoded = evaluate_once(parsed, iso_time=parse_iso_time(report["timestamp"]))
    # A string field accepts any value as raw JSON text, so re-parse to accept digits only if sent as a JSON number.
    is_digits = iso_time.isNull() & report["timestamp"].rlike(r"^-?\d+\z")
    decoded = evaluate_once(
        decoded,
        whole_seconds=F.when(
            is_digits, json_object(text, "timestamp double")["timestamp"]
        ),
    )
    seconds = F.coalesce(F.unix_seconds(iso_time), whole_seconds)

    point = report["coordinates"]
    reason = (
        F.when(report.isNull(), NOT_OBJECT)
        .when(
            ~all_not_null(seconds, *[report[name] for name in _MESSAGE_FIELDS]),
            BAD_FIELD,
        )
        .when(~all_not_null(point["lat"], point["lon"]), NO_LOCATION)
        .when(~is_valid_epoch(seconds), BAD_TIME)
    )
    return decoded.select(
        *messages.columns,
        *[
            report[name].alias(name)
            for name in (*extra_fields, "crime_type", "area_name", "victim_age")
        ],
        point["lat"].alias("lat"),
        point["lon"].alias("lon"),
        F.when(
            is_valid_epoch(seconds), F.coalesce(iso_time, F.timestamp_seconds(seconds))
        ).alias("event_time"),
        F.coalesce(F.unix_micros(iso_time) / 1_000_000, whole_seconds).alias(
            "event_seconds"
        ),
        reason.alias("reason"),
    )


def well_formed(reports: DataFrame) -> DataFrame:
    """Keep decoded reports that have all five fields, even if the location or timestamp is invalid."""
    reason = F.coalesce("reason", F.lit(""))
    return reports.filter(~reason.isin(NOT_OBJECT, BAD_FIELD))


def scorable(reports: DataFrame) -> DataFrame:
    """Keep decoded reports that a model can score."""
    return reports.filter(F.col("reason").isNull())


def filter_unscorable(reports: DataFrame) -> DataFrame:
    """Keep decoded reports that a model cannot score."""
    return reports.filter(F.col("reason").isNotNull())


def report_fields() -> dict[str, Column]:
    """Derive the model's input fields from a report, which has fewer fields than an incident record.

    Both dates are set to the event date so that replays and live runs score identically. Victim sex is always null.
    """
    day = floor_time(F.col("event_time"), DAY)
    time_of_day = utc_clock(F.col("event_time"))
    return {
        "date_rptd": day,
        "date_occ": day,
        "vict_age": F.col("victim_age"),
        "time_occ": time_of_day,
        "hour_occ": clock_hour(time_of_day),
        "crm_cd_desc": F.col("crime_type"),
        "vict_sex": F.lit(None).cast("string"),
    }


def decode_partner_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate partner reports and add `REPORT_COLUMNS` and `reason`, as for decoded topic messages."""
    millis = F.col("timestamp_ms")
    flattened = reports.distinct().select(
        "*",
        "coordinates.lat",
        "coordinates.lon",
        F.when(
            is_valid_epoch(millis, per_second=1000), F.timestamp_millis(millis)
        ).alias("event_time"),
    )
    reason = F.when(~has_finite_point(), NO_LOCATION).when(
        F.col("event_time").isNull(), BAD_TIME
    )
    return flattened.withColumn("reason", reason)


def report_payload() -> Column:
    """Serialize `REPORT_COLUMNS` as a topic message. The timestamp is a string: a number would be read as seconds."""
    message = F.struct(
        "crime_type",
        F.struct("lat", "lon").alias("coordinates"),
        F.col("event_time").alias("timestamp"),
        "area_name",
        "victim_age",
    )
    return F.to_json(message, _JSON_TIMESTAMP_OPTIONS)


def parse_raw_reports(messages: DataFrame) -> DataFrame:
    """Parse the raw fields of published report messages without validation."""
    schema = _to_ddl({**_MESSAGE_FIELDS, "victim_age": "bigint"})
    return evaluate_once(
        messages, report=json_object(decode_utf8(F.col("payload")), schema)
    ).select(
        "message_id",
        "report.crime_type",
        "report.coordinates.lat",
        "report.coordinates.lon",
        F.col("report.timestamp").alias("timestamp_text"),
        "report.area_name",
        "report.victim_age",
    )


def union_report_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports with a `source_id` from several named sources, keeping those with a valid event time."""
    optional = ("victim_sex", "weapon_used")
    conformed = []
    for name, reports in sources.items():
        missing_columns = {
            column: F.lit(None).cast("string")
            for column in optional
            if column not in reports.columns
        }
        filled = reports.withColumns(
            {**missing_columns, "victim_age": F.col("victim_age").cast("long")}
        )
        conformed.append(
            filled.select(
                F.lit(name).alias("source_name"),
                "source_id",
                *REPORT_COLUMNS,
                *optional,
            )
        )
    return reduce(DataFrame.unionByName, conformed).filter(
        is_valid_epoch(F.unix_seconds("event_time"))
    )


def _to_ddl(fields: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {type_name}" for name, type_name in fields.items())
