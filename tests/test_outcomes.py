"""Tests for matching predictions to incidents when both sides are skewed by location."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.frames import create_local_df
from blotter.operators.cleaning import clean_records
from blotter.operators.outcomes import match_outcomes
from blotter.plans import monitoring, monitoring_sql
from tests.comparing import assert_tables_equal, run_sql
from tests.samples import (
    timestamp_at,
    incident,
    make_message,
    prediction,
    table,
    write_table,
)
from tests.shuffles import counting_shuffles

THEFT = {
    "lat": 34.0,
    "lon": -118.25,
    "crime_type": "THEFT",
    "event_time": timestamp_at(hours=9),
    "severity": 0.1,
}


@pytest.fixture(params=["1", "8"], ids=["even", "crowded"])
def either_plan(request, settings):
    """Run with one shuffle partition (never skewed) and with eight (a hot location skews one of them)."""
    settings({"spark.sql.shuffle.partitions": request.param})


def test_nearest_incident_match_handles_ties_midnight_and_tolerance(
    spark, tmp_path, either_plan
):
    rng = random.Random(0)
    # Thefts are dense around midnight, frauds are sparse, and arsons are only within tolerance across midnight.
    events = [("THEFT", rng.randint(1380, 1500)) for _ in range(300)]
    events += [("FRAUD", rng.randrange(0, 4320, 30)) for _ in range(25)] + [
        ("ARSON", 1380),
        ("ARSON", 2939),
    ]
    incidents = [
        incident(
            incident_id,
            crm_cd_desc=crime_type,
            date_occ=f"{ts:%Y-%m-%d}",
            time_occ=int(f"{ts:%H%M}"),
        )
        for incident_id, (crime_type, minute) in enumerate(
            rng.sample(events, len(events))
        )
        for ts in [timestamp_at(minutes=minute)]
    ]
    offsets = (0, 30, 30.000001, -30, 900, 3600, -3600, 3600.000001, -3600.000001)
    payloads = [
        prediction(timestamp_at(minutes=minute, seconds=offset), crime_type=crime_type)
        for crime_type, minute in events
        for offset in offsets
    ]
    write_table(tmp_path, "incidents", incidents)
    data_dir = write_table(
        tmp_path,
        "prediction_messages",
        [make_message(*pair) for pair in enumerate(payloads)],
    )
    matched_df = monitoring.match_predictions_to_outcomes(spark, data_dir)
    assert_tables_equal(
        matched_df, run_sql(monitoring_sql.MATCH_PREDICTIONS_TO_OUTCOMES, data_dir)
    )
    assert 0 < matched_df.filter("incident_id is null").count() < len(payloads) / 10


def test_shuffles_predictions_once_and_prunes_incidents_from_other_days(spark):
    n_locations = 2000
    history = [
        incident(
            day * n_locations + location,
            lat=1 + location / 64,
            date_occ=f"{timestamp_at(days=-day):%Y-%m-%d}",
        )
        for day in range(5)
        for location in range(0, n_locations, 2)
    ]
    predictions_df = (
        spark.range(n_locations)
        .toDF("message_id")
        .withColumns({name: F.lit(THEFT[name]) for name in THEFT})
    )
    predictions_df = predictions_df.withColumn("lat", 1 + F.col("message_id") / 64)
    with counting_shuffles(spark) as shuffle_stats:
        matched = match_outcomes(
            predictions_df, clean_records(table(spark, "incidents", history))
        ).collect()
    assert sorted(row[:2] for row in matched) == [
        (i, None if i % 2 else i) for i in range(n_locations)
    ]
    n_candidates = n_locations // 2
    assert n_locations <= shuffle_stats.n_rows < 1.1 * (n_locations + 2 * n_candidates)


def test_match_outcomes_preserves_null_and_duplicate_predictions(spark, either_plan):
    history = [
        incident(incident_id, date_occ="2025-01-01", **overrides)
        for incident_id, overrides in [
            (None, {"time_occ": 900}),
            (7, {}),
            (7, {}),
            (8, {"part_1_2": 2}),
            (9, {"lat": 0.0, "lon": 0.0}),
            (10, {"lat": -0.0, "part_1_2": 2}),
            (11, {"crm_cd_desc": None}),
        ]
    ]
    unmatched = [{name: None} for name in ("lat", "crime_type", "event_time")]
    unmatched += [
        {"lat": float("nan")},
        {"lat": 0.0, "lon": 0.0},
        {"event_time": timestamp_at(days=-20_000)},
    ]
    messages = [
        *[(1, {})] * 20,
        (None, {}),
        (2, {"lat": 0.0}),
        (3, {"severity": None}),
        *[(4, overrides) for overrides in unmatched],
    ]
    predictions_df = create_local_df(
        spark,
        [
            THEFT | overrides | {"message_id": message_id}
            for message_id, overrides in messages
        ],
        "message_id long, lat double, lon double, crime_type string, event_time timestamp, severity double",
    )
    matched_df = match_outcomes(
        predictions_df, clean_records(table(spark, "incidents", history))
    )
    assert Counter(map(tuple, matched_df.collect())) == {
        (1, 7, 0, 0, True): 20,
        (None, 7, 0, 0, True): 1,
        (2, 10, 1, 0, False): 1,
        (3, 7, 0, None, None): 1,
        (4, None, None, 0, None): len(unmatched),
    }
