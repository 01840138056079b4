"""DuckDB SQL reference queries for `dashboards`, including exact baselines for its approximate aggregations."""

from blotter.plans.inputs_sql import (
    IS_HIGH_SEVERITY,
    PREDICTIONS,
    HAS_VALID_COORDINATES,
    REPORTS,
    USABLE_INCIDENTS,
    query,
    scored,
    utc,
)

_CELLS = f"""located AS (
        SELECT *, floor(lat * 256)::INT AS grid_y, floor(lon * 256)::INT AS grid_x FROM usable WHERE {HAS_VALID_COORDINATES})"""

AREA_HOUR_PART1_SHARE = query(
    USABLE_INCIDENTS,
    """SELECT area_name, hour_occ, count(*) AS n_incidents, count(*) FILTER (part_1_2 = 1) AS n_part1,
        n_part1 / n_incidents AS part1_share
    FROM usable GROUP BY area_name, hour_occ""",
)

MONTHLY_AREA_TREND = query(
    USABLE_INCIDENTS,
    "dated AS (SELECT *, date_trunc('month', date_occ)::DATE AS month_start FROM usable)",
    """months AS (
        SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
        FROM dated)""",
    """SELECT area_name, month_start, count(label) AS n_incidents, avg(1 - label) AS part1_share,
        lag(count(label), 12) OVER (PARTITION BY area_name ORDER BY month_start) AS n_year_before
    FROM (FROM months, (SELECT DISTINCT area_name FROM dated)) LEFT JOIN dated USING (area_name, month_start)
    GROUP BY area_name, month_start""",
)

UNIFIED_WEEKLY_TREND = query(
    USABLE_INCIDENTS,
    REPORTS,
    scored("scorable", "message_id"),
    """SELECT area_name, date_trunc('week', date_occ)::DATE AS week_start, count(label) AS n_recorded,
        count(*) FILTER (label = 0) AS n_recorded_part1, count(score) AS n_live,
        sum(1 - coalesce(score, label)) AS expected_part1
    FROM (SELECT area_name, date_occ, label FROM usable
          UNION ALL BY NAME SELECT area_name, date_occ, score FROM scored)
    GROUP BY ALL""",
)

DAILY_SEVERITY_TREND = query(
    PREDICTIONS,
    """SELECT crime_type, event_date, count(*) FILTER (event_time::DATE = event_date) AS n_predictions,
        avg(1 - severity) FILTER (event_time::DATE = event_date) AS mean_p_part1, count(*) AS n_7d,
        avg(1 - severity) AS mean_p_part1_7d
    FROM (SELECT DISTINCT crime_type, event_time::DATE AS event_date FROM predictions)
        JOIN predictions USING (crime_type)
    WHERE event_date - event_time::DATE BETWEEN 0 AND 6 GROUP BY ALL""",
)

LATEST_WEEK_FROM_ARCHIVE = query(
    PREDICTIONS,
    f"""SELECT crime_type, count(*) AS n_predictions, count(*) FILTER (1 - severity < 1 / 3) AS n_low,
        count(*) FILTER (1 - severity >= 1 / 3 AND NOT {IS_HIGH_SEVERITY}) AS n_medium, count(*) FILTER ({IS_HIGH_SEVERITY}) AS n_high,
        avg(1 - severity) AS mean_p_part1
    FROM predictions
    WHERE (SELECT {utc("max(enqueued_at)")}::DATE FROM prediction_messages) - event_time::DATE BETWEEN 0 AND 6
    GROUP BY crime_type""",
)

SEVERITY_HEATMAP = query(
    PREDICTIONS,
    f"""SELECT cells_per_degree, floor(lat * cells_per_degree)::INT AS grid_y,
        floor(lon * cells_per_degree)::INT AS grid_x, count(*) AS n_predictions, avg(1 - severity) AS mean_p_part1,
        count(*) FILTER ({IS_HIGH_SEVERITY}) AS n_high
    FROM predictions, (VALUES (16), (64), (256)) AS levels(cells_per_degree) WHERE {HAS_VALID_COORDINATES} GROUP BY ALL""",
)

TOP_HOTSPOTS_PER_AREA = query(
    USABLE_INCIDENTS,
    _CELLS,
    """SELECT area_name,
        row_number() OVER (PARTITION BY area_name ORDER BY n_part1 DESC, grid_y, grid_x)::INT AS hotspot_rank,
        grid_y, grid_x, n_part1, n_incidents
    FROM (SELECT area_name, grid_y, grid_x, count(*) FILTER (part_1_2 = 1) AS n_part1, count(*) AS n_incidents
          FROM located GROUP BY ALL)
    WHERE n_part1 > 0 QUALIFY hotspot_rank <= 10""",
)

HOTSPOT_REGIONS = query(
    USABLE_INCIDENTS,
    _CELLS,
    """hot AS (
        SELECT grid_y, grid_x, count(*) AS n_part1 FROM located WHERE part_1_2 = 1 GROUP BY grid_y, grid_x
        QUALIFY count(*) > avg(count(*)) OVER ())""",
    """reach(grid_y, grid_x, origin) AS (
        SELECT grid_y, grid_x, [grid_y, grid_x] FROM hot
        UNION
        SELECT h.grid_y, h.grid_x, origin
        FROM reach r, range(-1, 2) AS down(dy), range(-1, 2) AS across(dx), hot h
        WHERE h.grid_y = r.grid_y + dy AND h.grid_x = r.grid_x + dx AND origin < [h.grid_y, h.grid_x])""",
    """SELECT grid_y, grid_x, n_part1, region[1] AS region_y, region[2] AS region_x,
        count(*) OVER (PARTITION BY region) AS region_cells,
        (sum(n_part1) OVER (PARTITION BY region))::BIGINT AS region_part1
    FROM hot JOIN (SELECT grid_y, grid_x, min(origin) AS region FROM reach GROUP BY ALL) USING (grid_y, grid_x)""",
)

SEVERITIES_BY_TYPE = query(
    PREDICTIONS,
    "SELECT crime_type, list(severity) AS severities FROM predictions GROUP BY ALL",
)

EXACT_CASES_AND_PLACES = query(
    USABLE_INCIDENTS,
    f"""SELECT area_name, year(date_occ)::INT AS occ_year, count(*) AS n_rows, count(DISTINCT record_no) AS n_cases,
        count(DISTINCT (lat, lon)) FILTER ({HAS_VALID_COORDINATES}) AS n_places
    FROM usable GROUP BY GROUPING SETS ((area_name, occ_year), (area_name))""",
)
