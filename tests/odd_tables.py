"""Small input tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import json
import math
import random
from datetime import date

from tests.samples import (
    ABSENT,
    HEADER,
    timestamp_at,
    make_delivery_rows,
    incident,
    make_message,
    make_model_version,
    prediction,
    make_csv_line,
    report,
)

# The last two values sort differently by code point than by UTF-16 code unit.
NAMES = [
    "",
    " ",
    "theft",
    "THEFT ",
    "Caf\xe9",
    "Cafe\u0301",
    'say "no", twice',
    "a\\b",
    "\uff5e",
    "\U0001f6b2",
]
DATES = [
    "2024-02-29",
    "2024-03-10 02:30:00",
    "12/31/2023 11:59:59 PM",
    "06/01/2022 12:30:00 PM",
    "06/01/2022 12:30:00 AM",
    "1969-12-31 23:59:59",
    "2023-02-29",
    "13/01/2024 12:00:00 AM",
    "01/01/2024 13:00:00 PM",
    "01/01/2024 00:00:00 AM",
    "01/01/2024 12:00:00 am",
    "1/1/2024 12:00:00 AM",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00:60",
    "2024-01-01T10:00:00",
    "0000-01-01",
    " 2024-01-01",
    "2024-01",
    "today",
    "",
]
CLOCKS = [
    0,
    5,
    45,
    1275,
    2359,
    2400,
    9999,
    12345,
    2147483647,
    -5,
    -45,
    -123,
    -1234,
    -2147483648,
]
POINTS = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (0.0, 5.0),
    (-0.0, 5.0),
    (90.0, -180.0),
    (-90.0, 180.0),
    (-118.25, 34.0),
]
NUMBER_SLOTS = [
    ("date_rptd", None, 1.6e9, 1.8e9),
    ("date_occ", None, 1.6e9, 1.8e9),
    ("vict_age", None, 0.0, 99.0),
    ("time_occ", None, 0.0, 2359.0),
    ("hour_occ", None, 0.0, 23.0),
    ("lat", None, 0.0, 35.0),
    ("lon", None, -119.0, 0.0),
]


def incidents() -> list[dict]:
    cases = [
        {name: text}
        for name in ("date_rptd", "date_occ")
        for text in [*DATES, "2024-01-01\n"]
    ]
    cases += [{"time_occ": hhmm} for hhmm in CLOCKS]
    cases += [
        {"lat": lat, "lon": lon}
        for lat, lon in [*POINTS, (math.nan, 1.0), (1.0, math.nan)]
    ]
    cases += [
        {field: name}
        for field in ("crm_cd_desc", "area_name", "vict_sex")
        for name in NAMES
    ]
    cases += [{name: None} for name in incident(0) if name != "incident_id"]
    cases += [
        {"vict_age": None, "time_occ": -5},
        {"part_1_2": 3},
        {"vict_age": -3},
        {"vict_age": 0},
    ]
    cases += [
        {"record_no": record_no, "vict_age": age}
        for record_no in ("again", "")
        for age in (20, 21, None)
    ]
    # Incidents close in time to the predictions: equidistant ties, two in the same minute, and a next-day rollover.
    cases += [
        {"date_occ": "2025-01-01", "time_occ": hhmm}
        for hhmm in (130, 230, 230, 600, 2430)
    ]
    rng = random.Random(1)
    for _ in range(150):
        day = f"202{rng.randint(2, 4)}-{rng.randint(1, 12):02}-15"
        cases.append(
            {
                "date_rptd": day,
                "date_occ": day,
                "part_1_2": rng.choice([1, 1, 2]),
                "crm_cd_desc": rng.choice(["THEFT", "FRAUD", "ARSON"]),
                "area_name": rng.choice(["North", "South"]),
                "lat": rng.randint(-3, 3) / 256,
                "lon": rng.randint(-4, 4) / 256,
            }
        )
    return [
        incident(incident_id, **overrides)
        for incident_id, overrides in enumerate(cases, -5)
    ]


def export_lines() -> list[dict]:
    numbers = [
        "+7",
        "-0",
        "007",
        "0.5",
        "30.",
        ".5",
        "1e3",
        " 30",
        "2147483648",
        "NaN",
        "ten",
        "\uff13",
        '"42"',
        '""',
    ]
    quoted = ['"' + name.replace('"', '""') + '"' for name in NAMES]
    lines = [make_csv_line(f"N{n}", vict_age=text) for n, text in enumerate(numbers)]
    lines += [make_csv_line(f"P{n}", lat=text) for n, text in enumerate(numbers)]
    lines += [make_csv_line(f"D{n}", date_occ=text) for n, text in enumerate(DATES)]
    lines += [
        make_csv_line(f"T{n}", time_occ=str(hhmm), part_1_2="2")
        for n, hhmm in enumerate(CLOCKS)
    ]
    lines += [make_csv_line(f"Q{n}", crm_cd_desc=text) for n, text in enumerate(quoted)]
    lines += [
        "",
        "   ",
        "\t",
        HEADER,
        "Record No",
        '"Record No",x',
        ",,,,,,,,,,,,",
        "#note",
        "S1,2025-01-01",
    ]
    lines += [
        make_csv_line("L1") + ",more,fields",
        make_csv_line("L2") + ",",
        make_csv_line(""),
        make_csv_line("R1"),
    ] * 2
    lines += [
        make_csv_line("W1", weapon_desc='12" PIPE'),
        make_csv_line("W2", weapon_desc='"' + 'x,""' * 5000 + '"'),
    ]
    lines += [
        make_csv_line("again", vict_age="40"),
        make_csv_line("C100", vict_age="41"),
    ]
    updates = [make_csv_line("again", vict_age=age) for age in ("50", "51", "")] + [
        make_csv_line("R1", area_name="South")
    ]
    return [
        *make_delivery_rows("week 1: 50%=half/a+b%20[c].csv", lines, first_id=1000),
        *make_delivery_rows("007", updates, first_id=1, day=7),
        *make_delivery_rows("", [make_csv_line("E1")], first_id=2000, day=7),
        *make_delivery_rows("only header.csv", [], first_id=3000),
    ]


def extract_lines() -> list[dict]:
    return make_delivery_rows(
        "all.csv", [make_csv_line("C1"), "", make_csv_line("C2", vict_age="old")]
    )


def report_bodies() -> list[str | None]:
    times = [
        "2025-01-01 10:00:00",
        "2025-03-09T02:30:00",
        "2025-01-01T10:00:00.5+05:30",
        "2025-01-01T10:00:00.000001-08:00",
        "2025-01-01T10:00:00.250Z",
        "2024-12-31T16:00:00-08:00",
        "1970-01-01T00:00:00Z",
        "1970-01-01T00:00:00+00:01",
        "1969-12-31T23:59:59.999999Z",
        "9999-12-31T23:59:59.999999Z",
        "9999-12-31T23:59:59-00:01",
        "2025-01-01T10:00:00.1234567Z",
        "2025-02-30T10:00:00Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T10:00Z",
        "2025-01-01T10:00:00+0100",
        "2025-01-01",
        "1735689600",
        "",
    ]
    times += [
        1735689600,
        1735689600000,
        253402300799,
        253402300800,
        0,
        -1,
        2**63 - 1,
        10**20,
        1735689600.0,
        True,
        [],
    ]
    ages = [
        -1,
        0,
        120,
        121,
        30.0,
        100.0,
        30.5,
        "30",
        "-4",
        "old",
        "",
        True,
        [30],
        2**31 - 1,
        2**31,
        2**63 - 1,
        2**63,
    ]
    locations = [
        {},
        {"lat": 1},
        {"lat": "1.5", "lon": 2},
        {"lat": "NaN", "lon": 2},
        {"lat": {"deg": 1}, "lon": [2]},
    ]
    locations += [
        {"lat": None, "lon": True},
        {"lat": 1e-7, "lon": 1e3, "alt": 5},
        [1, 2],
        [],
        "here",
        "",
        5,
    ]
    locations += [{"lat": lat, "lon": lon} for lat, lon in POINTS]
    bodies = [report(timestamp=time) for time in times] + [
        report(victim_age=age) for age in ages
    ]
    bodies += [report(coordinates=location) for location in locations]
    bodies += [
        report(**{field: name})
        for field in ("crime_type", "area_name")
        for name in [*NAMES, 42, True, [1]]
    ]
    bodies += [
        report(**{field: value})
        for field in json.loads(report())
        for value in (None, ABSENT)
    ]
    bodies += [report(victim_sex=value, weapon_used="PIPE") for value in ("F", None, 1)]
    bodies += [
        report(fault="x", items=[1], complete=False, notes="long " * 20_000),
        report(request_id=-1),
    ]
    bodies += [
        report(),
        report(),
        f" \n{report()}\t",
        report().replace("THEFT", "\\u0054HEFT"),
        report().upper(),
    ]
    bodies += [
        report()[:-1],
        report() + " x",
        report() + "]}",
        report() * 2,
        f"{report()},{report()}",
        f"[{report()}]",
    ]
    return [
        *bodies,
        report().replace('"', "'"),
        json.dumps(report()),
        "{}",
        "null",
        "7",
        " ",
        "",
        None,
    ]


def intake_requests() -> list[dict]:
    senders = ["kiosk", "", None]
    rows = [
        {
            "request_id": n,
            "received_at": timestamp_at(hours=n // 4),
            "sender": senders[n // 40 % 3],
            "body": body,
        }
        for n, body in enumerate(report_bodies())
    ]
    return rows + rows[::7]


def report_messages() -> list[dict]:
    payloads = [
        *report_bodies(),
        b"\xff\xfe",
        report().encode().replace(b"THEFT", b"CAF\xc9"),
    ]
    payloads += [report().encode("utf-16")]
    offsets = [
        0,
        9.999999,
        10,
        25,
        86_399,
        86_400,
        7 * 86_400 - 0.000001,
        7 * 86_400,
        9 * 86_400,
    ]
    return [
        make_message(n, payload, timestamp_at(seconds=offsets[n * 9 // len(payloads)]))
        for n, payload in enumerate(payloads)
    ]


def partner_reports() -> list[dict]:
    timestamps_ms = [
        0,
        -1,
        1741487400060,
        1735689600,
        253402300799999,
        253402300800000,
        2**63 - 1,
        -(2**63),
    ]
    locations = [*POINTS, (math.nan, 1.0), (1.0, math.inf), (None, 1.0), (1e-7, 1e21)]
    cases = [{"timestamp_ms": ts} for ts in timestamps_ms] + [
        {"crime_type": name} for name in NAMES
    ]
    cases += [{"coordinates": {"lat": lat, "lon": lon}} for lat, lon in locations] + [
        {"victim_age": 121},
        {},
        {},
    ]
    defaults = json.loads(report(timestamp=ABSENT)) | {
        "received_at": timestamp_at(),
        "timestamp_ms": 1735689600000,
    }
    rows = [
        defaults | {"report_id": n} | overrides for n, overrides in enumerate(cases)
    ]
    return rows + rows[::3]


def prediction_messages() -> list[dict]:
    timestamps = [
        "1735689600",
        "1735689600.000001",
        "0.0",
        "253402300799.999999",
        "253402300800.0",
        "1735689600000.0",
    ]
    timestamps += [
        "1735689600.1234567",
        "-5.0",
        "1.7e9",
        "1735689600.",
        " 1735689600",
        "",
        1735689600,
        None,
        ABSENT,
    ]
    payloads = [prediction(timestamp=ts) for ts in timestamps]
    payloads += [
        prediction(severity=value)
        for value in (0, 1, 0.5, 1 / 3, 2 / 3, 1e-9, -0.1, 1.1, "0.5", True, None)
    ]
    payloads += [prediction(crime_type=name) for name in [*NAMES, 42, None]]
    payloads += [
        prediction(coordinates={"lat": lat, "lon": lon})
        for lat, lon in [*POINTS, (None, 1), ("1", 1)]
    ]
    payloads += [
        prediction(coordinates=location) for location in (None, ABSENT, [1, 2], "here")
    ]
    payloads += [
        prediction()[:-1],
        f"[{prediction()}]",
        prediction() + "x",
        b"\xff",
        "",
        None,
    ]
    rows = [
        make_message(n, payload, timestamp_at(seconds=3))
        for n, payload in enumerate(payloads)
    ]
    delays = (
        0,
        4.999999,
        5,
        -0.000001,
        3600,
        3600.000001,
        -3600,
        -3600.000001,
        6 * 86_400,
    )
    for hours in (0.5, 2, 2.25, 4.999, 5, 7, 7.001, 24.5, 6 * 24, 7 * 24, 8 * 24):
        for delay in delays:
            payload = prediction(timestamp_at(hours=hours), severity=abs(delay) % 0.9)
            rows.append(
                make_message(
                    len(rows), payload, timestamp_at(hours=hours, seconds=delay)
                )
            )
    return rows


def form_entries() -> list[dict]:
    cases = [
        {},
        {"date_rptd": date(1, 1, 1), "date_occ": date(9999, 12, 31)},
        {"time_occ": 1275, "hour_occ": 3},
    ]
    cases += [{"vict_age": age} for age in (-1, 0, 120, 121)] + [
        {"hour_occ": hour} for hour in (-1, 0, 23, 24)
    ]
    cases += [{"time_occ": hhmm} for hhmm in CLOCKS] + [
        {"area_name": name, "crm_cd_desc": name} for name in NAMES
    ]
    cases += [{"vict_sex": sex} for sex in ("Male", "Female", "Other", "male", "M", "")]
    cases += [
        {"lat": math.nan},
        {"lon": -math.inf},
        {"lat": 1e-7, "lon": 500.0},
        {"vict_age": 200, "hour_occ": 99},
    ]
    return [
        {"entry_id": n, "submitted_at": timestamp_at(hours=n)} | overrides
        for n, overrides in enumerate(cases)
    ]


def scoring_requests() -> list[dict]:
    rng = random.Random(2)
    row = [0.5, 0.2, 30, 1200, 14, 34.05, -118.25]
    batch = [[rng.uniform(-3, 3) for _ in row] for _ in range(700)]
    data = [
        [row],
        [row, row],
        batch,
        [],
        [[]],
        row,
        [row[:6]],
        [row + [1]],
        [row, row[:3]],
        [row, None],
        None,
        "rows",
    ]
    data += [
        [[*row[:6], value]]
        for value in (None, "1", "NaN", "", True, [1], {}, 1e3, 10**30)
    ]
    bodies = [json.dumps({"data": rows}) for rows in data] + [
        json.dumps({"trace": {"data": 1}, "data": [row]})
    ]
    bodies += [
        bodies[0][:-1],
        bodies[0] + "}",
        bodies[0].upper(),
        f"[{bodies[0]}]",
        "{}",
        "",
        None,
    ]
    return [
        {"request_id": n, "received_at": timestamp_at(), "body": body}
        for n, body in enumerate(bodies)
    ]


def holdout_scores() -> list[dict]:
    rng = random.Random(3)
    runs = {
        "spread": [
            (label := rng.randint(0, 1), rng.random() ** (2 - label))
            for _ in range(300)
        ],
        "tied/heavily": [
            (rng.randint(0, 1), rng.randint(0, 10) / 10) for _ in range(200)
        ],
        "narrow": [
            (rng.randint(0, 1), 0.5 + rng.randint(-50, 50) * 1e-15) for _ in range(100)
        ],
        "one score": [(0, 0.5), (1, 0.5), (1, 0.5)],
        "2024": [(1, 0.9), (1, 0.2), (1, 1.0)],
        "": [(0, 0.0), (0, -0.0), (0, 1.0)],
        "invalid": [
            (2, 0.5),
            (-1, 0.5),
            (None, 0.5),
            (1, None),
            (1, math.nan),
            (1, 1.01),
            (0, -0.01),
            (1, math.inf),
        ],
    }
    return [
        {
            "run_id": run_id,
            "incident_id": rng.choice([None, *range(-5, 300)]),
            "true_label": label,
            "score": score,
        }
        for run_id, rows in runs.items()
        for label, score in rows
    ]


def epoch_scores() -> list[dict]:
    rng = random.Random(4)

    def make_scores(signal: float) -> list[tuple]:
        return [
            (n % 2, rng.random() * (1 - signal) + n % 2 * signal) for n in range(12)
        ] + [(1, math.nan), (3, 0.5)]

    plateau = make_scores(0.2)
    runs = {
        "late gain": {epoch_no: plateau for epoch_no in range(1, 14) if epoch_no != 4}
        | {14: make_scores(0.9)},
        "stops at its last epoch": dict.fromkeys(range(1, 12), plateau),
        "keeps gaining": {
            epoch_no: make_scores(epoch_no / 60) for epoch_no in range(1, 25)
        },
        "one label": dict.fromkeys(range(1, 13), [(1, 0.0), (1, 1.0)]),
    }
    return [
        {
            "run_id": run_id,
            "epoch_no": epoch_no,
            "split_name": split,
            "true_label": label,
            "score": score,
        }
        for run_id, epochs in runs.items()
        for epoch_no, rows in epochs.items()
        for split in ("train", "validation", "Validation")
        for label, score in rows
    ]


def model_versions() -> list[dict]:
    """Return model versions with shuffled or duplicate feature slots and unusual scaling ranges."""
    categories = [
        ("crm_cd_desc", name, 0.0, 1.0) for name in ("THEFT", "", "Caf\xe9", "THEFT")
    ]
    categories += [
        ("area_name", "North", -1.0, 3.0),
        ("area_name", "South", 0.25, 0.5),
        ("vict_sex", "F", 0.0, 1.0),
    ]
    shuffled_slots = random.Random(5).sample(
        NUMBER_SLOTS + categories, len(NUMBER_SLOTS + categories)
    )
    return [
        make_model_version(
            1, "severity_full", 7, "Production", shuffled_slots, (12, 6)
        ),
        make_model_version(
            2, "severity_full", 2, "Production", NUMBER_SLOTS + categories, (4,)
        ),
        make_model_version(3, "severity_full", 9, "Staging", shuffled_slots[:9], (8,)),
        make_model_version(
            4, "severity_numeric", 1, "Production", NUMBER_SLOTS, (8, 4)
        ),
        make_model_version(5, "lookup", 1, "Archived", categories, ()),
    ]
