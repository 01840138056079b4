"""Fuzz tests comparing the JSON and CSV readers with their reference SQL on corrupted synthetic input."""

import json
import random

import pytest

from blotter.plans.catalog import JOBS
from tests.comparing import assert_tables_equal, run_sql
from tests.odd_tables import DATES, NAMES
from tests.samples import (
    timestamp_at,
    make_delivery_rows,
    make_message,
    prediction,
    make_csv_line,
    report,
    write_table,
)
from tests.test_sql_results import REFERENCE_QUERIES

N_ROWS = 20_000
SCALARS = [
    None,
    True,
    0,
    -7,
    30,
    30.0,
    0.25,
    1e-9,
    2**31,
    1735689600,
    "30",
    "1.5",
    "NaN",
    "\n",
    "\x00",
    *NAMES,
]
KEYS = [
    "lat",
    "lon",
    "timestamp",
    "victim_age",
    "victim_sex",
    "coordinates",
    "complete",
    "fault",
    "Severity",
    "",
]


def random_json_value(rng: random.Random, depth: int = 0):
    kind = rng.randrange(5 if depth < 2 else 3)
    if kind == 3:
        return [random_json_value(rng, depth + 1) for _ in range(rng.randrange(3))]
    if kind == 4:
        return {
            key: random_json_value(rng, depth + 1)
            for key in rng.sample(KEYS, rng.randrange(3))
        }
    return rng.choice(SCALARS)


def inject_typo(rng: random.Random, text: str) -> str:
    position = rng.randrange(len(text) + 1)
    return (
        text[:position]
        + rng.choice(["", *"0139 -:./TZ+"])
        + text[position + rng.randrange(2) :]
    )


def corrupt_json(rng: random.Random, text: str) -> str:
    fields = json.loads(text)
    fields["coordinates"] = {
        "lat": rng.uniform(-90, 90),
        "lon": round(rng.uniform(-180, 180), 4),
    }
    if rng.random() < 0.3:
        fields["timestamp"] = inject_typo(rng, fields["timestamp"])
    for target in (fields["coordinates"], fields, fields):
        if rng.random() < 0.35:
            key = rng.choice([*target, *KEYS])
            # Engines serialize floats and nested values to JSON differently, so avoid them in name fields.
            is_name_field = key in ("crime_type", "area_name")
            target[key] = (
                rng.choice([None, 7, True, *NAMES])
                if is_name_field
                else random_json_value(rng)
            )
    shuffled = dict(rng.sample(list(fields.items()), len(fields)))
    serialized = json.dumps(
        shuffled, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return (
        serialized.replace('"lat"', '"l\\u0061t"') if rng.random() < 0.1 else serialized
    )


def make_corrupt_csv_line(rng: random.Random) -> str:
    fields = make_csv_line("C1", date_rptd=rng.choice(DATES[:6])).split(",") + ["extra"]
    for position in rng.sample(range(len(fields)), rng.randrange(4)):
        fields[position] = rng.choice(
            [inject_typo(rng, fields[position]), rng.choice([*NAMES, '"', ",", "\\"])]
        )

    def format_field(field: str) -> str:
        needs_quotes = '"' in field or "," in field or rng.random() < 0.1
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    return ",".join(map(format_field, fields[: rng.choice([2, 12, 13, 13, 13, 14])]))


@pytest.fixture(scope="module")
def random_data(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("random")
    timestamps = [
        "2025-01-31T23:59:59Z",
        "2024-02-29 12:00:00.125",
        "2025-01-01T00:30:00.5Z",
    ]
    bodies = [
        corrupt_json(rng, report(timestamp=rng.choice(timestamps)))
        for _ in range(N_ROWS)
    ]
    predictions = [corrupt_json(rng, prediction()) for _ in range(N_ROWS)]
    requests = [
        {"request_id": i, "received_at": timestamp_at(), "body": body}
        for i, body in enumerate(bodies)
    ]
    write_table(data_dir, "intake_requests", requests)
    write_table(
        data_dir, "report_messages", [make_message(*pair) for pair in enumerate(bodies)]
    )
    write_table(
        data_dir,
        "prediction_messages",
        [make_message(*pair) for pair in enumerate(predictions)],
    )
    return write_table(
        data_dir,
        "export_lines",
        make_delivery_rows(
            "a.csv", [make_corrupt_csv_line(rng) for _ in range(N_ROWS)]
        ),
    )


@pytest.mark.parametrize(
    "name",
    [
        "parse_report_messages",
        "report_dead_letters",
        "intake_and_publish_reports",
        "intake_rejection_reasons",
        "daily_severity_trend",
        "high_severity_alerts",
        "load_csv_exports",
        "audit_export_files",
    ],
)
def test_readers_match_reference_sql(spark, random_data, name):
    assert_tables_equal(
        JOBS[name](spark, random_data), run_sql(REFERENCE_QUERIES[name], random_data)
    )
