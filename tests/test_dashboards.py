"""Tests for the error bounds of approximate aggregates and for labeling connected regions of any shape."""

import random

import numpy as np
import pytest

from blotter.frames import create_local_df
from blotter.operators.regions import with_regions
from blotter.operators.trends import estimate_distinct_cases_and_locations
from blotter.plans import dashboards, dashboards_sql, monitoring, monitoring_sql
from tests.comparing import assert_tables_equal, rows, run_sql


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
@pytest.mark.parametrize(
    ("job", "sql", "quantiles"),
    [
        (
            dashboards.approx_severity_quantiles,
            dashboards_sql.SEVERITIES_BY_TYPE,
            (0.1, 0.5, 0.9),
        ),
        (
            monitoring.approx_arrival_delay_percentiles,
            monitoring_sql.ARRIVAL_DELAYS,
            (0.5, 0.95, 0.99),
        ),
    ],
    ids=["severities", "delays"],
)
def test_approx_quantiles_are_within_rank_error_bound(
    spark, request, data, job, sql, quantiles
):
    data_dir = request.getfixturevalue(data)
    groups = dict(rows(run_sql(sql, data_dir)))
    result = rows(job(spark, data_dir))
    assert {key: count for key, count, *_ in result} == {
        key: len(values) for key, values in groups.items()
    }
    for key, count, *estimates in result:
        values = np.array(groups[key])
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.001) * count
            assert (values <= estimate).sum() >= (quantile - 0.001) * count


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_distinct_counts_are_exact_for_small_groups(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = run_sql(dashboards_sql.EXACT_CASES_AND_PLACES, data_dir)
    assert rows(dashboards.approx_distinct_cases_and_places(spark, data_dir)) == rows(
        exact_counts
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    cases_df = spark.range(200_000).selectExpr(
        "'North' area_name",
        "string(id) record_no",
        "timestamp_seconds(id) date_occ",
        "1 + id / 1e4 lat",
        "2D lon",
    )
    baseline_df = estimate_distinct_cases_and_locations(cases_df).drop("n_rows")
    assert [
        baseline_df.first().approx_cases,
        baseline_df.first().approx_places,
    ] == pytest.approx([200_000] * 2, rel=0.03)
    assert_tables_equal(
        estimate_distinct_cases_and_locations(
            cases_df.union(cases_df.filter("lat < 9")).repartition(3)
        ).drop("n_rows"),
        baseline_df,
    )


def flood_fill(cells: set[tuple[int, int]]) -> list[tuple]:
    regions = {}
    for seed_cell in sorted(cells):
        frontier = [seed_cell]
        while frontier:
            y, x = cell = frontier.pop()
            if cell in cells and cell not in regions:
                regions[cell] = seed_cell
                frontier += [(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
    return sorted((*cell, *region) for cell, region in regions.items())


def scattered() -> set:
    rng = random.Random(0)
    return {
        (y, x) for y in range(-20, 150) for x in range(-140, 20) if rng.random() < 0.4
    }


def snake() -> set:
    """Return a single connected path that repeatedly crosses small and large tile boundaries."""
    horizontal_cells = {(y, x) for y in range(-4, 5, 2) for x in range(-2100, 2101)}
    return horizontal_cells | {
        (y, 2101 if y % 4 == 1 else -2101) for y in range(-3, 4, 2)
    }


def far_corners() -> set:
    return {
        (-1, -1),
        (0, 0),
        (127, 128),
        (128, 127),
        (23040, 46080),
        (23040, -46080),
        (-23040, -46080),
    }


@pytest.mark.parametrize("shape", [scattered, snake, far_corners, set])
def test_regions_match_flood_fill(spark, shape):
    cells_df = create_local_df(
        spark,
        [{"grid_y": y, "grid_x": x} for y, x in shape()],
        "grid_y int, grid_x int",
    )
    assert rows(with_regions(cells_df)) == flood_fill(shape())
