"""DuckDB SQL reference queries for `history`."""

from blotter.plans.inputs_sql import (
    PADDED_TIME,
    USABLE_INCIDENTS,
    parse_date_sql,
    query,
)

CLEAN_INCIDENTS = query(
    USABLE_INCIDENTS,
    """SELECT incident_id, epoch(date_rptd) AS rptd_seconds, epoch(date_occ) AS occ_seconds, vict_age, time_occ,
        hour_occ, lat, lon, crm_cd_desc, area_name, vict_sex, label
    FROM usable""",
)

INCIDENT_DROP_REASONS = query(
    f"""checks AS (
        SELECT incident_id, unnest(range(1, 11)) AS column_no,
            unnest([date_rptd IS NULL, date_occ IS NULL, time_occ IS NULL, area_name IS NULL, part_1_2 IS NULL,
                    crm_cd_desc IS NULL, vict_age IS NULL, vict_sex IS NULL, isnan(lat) IS NOT false,
                    isnan(lon) IS NOT false]) AS missing,
            unnest([{parse_date_sql("date_rptd")} IS NULL, {parse_date_sql("date_occ")} IS NULL,
                    TRY_CAST({PADDED_TIME} AS INT) IS NULL]) IS true AS unread
        FROM incidents)""",
    "faults AS (SELECT *, count(*) OVER (PARTITION BY incident_id) AS n FROM checks WHERE missing OR unread)",
    """names AS (
        SELECT unnest(range(1, 11)) AS column_no, unnest(['date_rptd', 'date_occ', 'time_occ', 'area_name',
            'part_1_2', 'crm_cd_desc', 'vict_age', 'vict_sex', 'lat', 'lon']) AS column_name)""",
    """SELECT column_name, (SELECT count(*) FROM incidents) AS n_rows, count(*) FILTER (missing) AS n_missing,
        count(*) FILTER (NOT missing) AS n_unreadable, count(*) FILTER (n = 1) AS n_sole_cause,
        (SELECT count(DISTINCT incident_id) FROM faults) AS n_dropped
    FROM names LEFT JOIN faults USING (column_no) GROUP BY column_name""",
)

DESCRIPTION_LABEL_LEAK = query(
    USABLE_INCIDENTS,
    """lookups AS (
        SELECT *, (avg(label) OVER (PARTITION BY crm_cd_desc) > 0.5)::INT AS majority_label FROM usable)""",
    """SELECT crm_cd_desc, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_label1, majority_label,
        avg((label = majority_label)::INT) AS purity,
        (SELECT avg((label = majority_label)::INT) FROM lookups) AS lookup_accuracy
    FROM lookups GROUP BY crm_cd_desc, majority_label""",
)
