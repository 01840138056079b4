"""JSON edge cases for every job that parses payloads. All payloads are synthetic, some deliberately malformed."""

import json
import math

from blotter.plans import dashboards, live, reports, serving
from tests import odd_tables
from tests.comparing import rows
from tests.samples import timestamp_at, make_message, prediction, report, write_table


def make_json_injections(valid_json: str) -> list[str]:
    """Return invalid JSON strings that would parse if interpolated into an array inside an object."""
    return [valid_json + '],"x":[1', '],"items":[' + valid_json]


def requests(bodies: list[str]) -> list[dict]:
    return [
        {"request_id": n, "received_at": timestamp_at(), "body": body}
        for n, body in enumerate(bodies)
    ]


def test_json_injection_is_rejected_by_all_jobs(spark, tmp_path):
    write_table(tmp_path, "model_versions", odd_tables.model_versions())
    write_table(
        tmp_path,
        "report_messages",
        [
            make_message(*id_and_payload)
            for id_and_payload in enumerate(make_json_injections(report()))
        ],
    )
    write_table(
        tmp_path,
        "prediction_messages",
        [
            make_message(*id_and_payload)
            for id_and_payload in enumerate(make_json_injections(prediction()))
        ],
    )
    write_table(
        tmp_path,
        "scoring_requests",
        requests(make_json_injections(json.dumps({"data": [[0.5] * 7]}))),
    )
    folder = write_table(
        tmp_path, "intake_requests", requests(make_json_injections(report()))
    )

    assert rows(reports.parse_report_messages(spark, folder)) == []
    assert rows(dashboards.daily_severity_trend(spark, folder)) == []
    assert (
        rows(live.report_dead_letters(spark, folder).select("reason"))
        == [("not_object",)] * 2
    )
    assert (
        rows(reports.intake_rejection_reasons(spark, folder).select("reason"))
        == [("not_object",)] * 2
    )
    assert (
        rows(reports.intake_and_publish_reports(spark, folder).select("status"))
        == [("rejected",)] * 2
    )
    assert (
        rows(serving.answer_scoring_requests(spark, folder).select("failed"))
        == [(True,)] * 2
    )


def test_edge_case_bodies_are_validated_by_type_and_published_unchanged(
    spark, tmp_path
):
    def make_body(field: str, raw_json: str) -> str:
        return report(**{field: "@"}).replace('"@"', raw_json)

    cases = [
        (
            make_body("coordinates", '{"lat": 1, "lat": 2, "lon": 3}'),
            ("queued", 2.0, 3.0, 30),
        ),
        (
            make_body("coordinates", '{"x": {"a": 1, "a": 2}, "lon": 3}'),
            ("queued", None, 3.0, 30),
        ),
        (
            make_body("coordinates", '{"lat": 1e999, "lon": -1e999}'),
            ("queued", math.inf, -math.inf, 30),
        ),
        (
            make_body("coordinates", '{"lat": "Infinity", "lon": 1e999}'),
            ("queued", None, math.inf, 30),
        ),
        (make_body("crime_type", '"{odd}"'), ("queued", 34.0, -118.25, 30)),
        (
            make_body("weapon_used", '{"x": {"a": 1, "a": 2}, "victim_age": 7}'),
            ("queued", 34.0, -118.25, 30),
        ),
        (make_body("victim_age", "3e1"), ("queued", 34.0, -118.25, 30)),
        (make_body("victim_age", "1e10"), ("queued", 34.0, -118.25, 10**10)),
        (make_body("coordinates", '"{}"'), ("rejected", None, None, None)),
        (make_body("coordinates", '"\\u007b}"'), ("rejected", None, None, None)),
        (make_body("crime_type", '{"a": 1, "a": 2}'), ("rejected", None, None, None)),
    ]
    folder = write_table(
        tmp_path, "intake_requests", requests([body for body, _ in cases])
    )
    result = reports.intake_and_publish_reports(spark, folder).drop(
        "crime_type", "timestamp_text", "area_name"
    )
    assert rows(result) == [(n, *expected) for n, (_, expected) in enumerate(cases)]
    rejection_reasons = rows(
        reports.intake_rejection_reasons(spark, folder).select("field_name", "reason")
    )
    assert rejection_reasons == [("coordinates", "wrong_type")] * 2 + [
        ("crime_type", "wrong_type")
    ]
