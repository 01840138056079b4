"""DuckDB SQL reference queries for `deliveries`."""

from blotter.plans.inputs_sql import (
    RECORDS,
    USABLE_INCIDENTS,
    USABLE_RECORDS,
    parse_date_sql,
    query,
)

_MODEL_COLUMNS = "date_rptd, date_occ, time_occ, area_name, part_1_2, crm_cd_desc, vict_age, vict_sex, lat, lon"

LOAD_CSV_EXPORTS = query(
    RECORDS, f"SELECT file_name, record_no, {_MODEL_COLUMNS} FROM records"
)

INFER_EXPORT_COLUMN_TYPES = query(
    RECORDS,
    """field_values AS (
        SELECT file_name, field_no::INT AS field_no, cells[field_no] AS cell
        FROM records, range(1, 14) AS fields(field_no))""",
    rf"""SELECT file_name, field_no,
        ['record_no', 'date_rptd', 'date_occ', 'time_occ', 'area_name', 'part_1_2', 'crm_cd_desc', 'vict_age',
         'vict_sex', 'premis_desc', 'weapon_desc', 'lat', 'lon'][field_no] AS column_name,
        count(cell) AS n_filled,
        CASE WHEN count(cell) = 0 THEN 'string'
             WHEN count(cell) = count(TRY_CAST(regexp_extract(cell, '^[+-]?\d+$') AS INT)) THEN 'int'
             WHEN bool_and(regexp_full_match(cell, '[+-]?\d+(\.\d+)?')) THEN 'double'
             WHEN count(cell) = count({parse_date_sql("cell")}) THEN 'timestamp'
             ELSE 'string' END AS inferred_type
    FROM field_values GROUP BY file_name, field_no""",
)

AUDIT_EXPORT_FILES = query(
    USABLE_RECORDS,
    """SELECT l.file_name, count(*) AS n_lines, count(*) - count(r.line_id) AS n_skipped,
        count(r.line_id) AS n_records, count(*) FILTER (len(r.cells) < 13) AS n_short,
        count(*) FILTER (len(r.cells) > 13) AS n_long, count(r.line_id) - count(DISTINCT r.line_text) AS n_repeated,
        count(u.line_id) AS n_usable, count(r.line_id) - count(u.line_id) AS n_quarantined
    FROM export_lines l LEFT JOIN records r ON r.line_id = l.line_id
        LEFT JOIN usable_records u ON u.line_id = l.line_id
    GROUP BY l.file_name""",
)

MERGE_EXPORTS_INTO_HISTORY = query(
    USABLE_INCIDENTS,
    USABLE_RECORDS,
    f"""SELECT record_no,
        CASE WHEN line_id IS NULL THEN 'history'
             WHEN count(incident_id) OVER (PARTITION BY record_no) = 0 THEN 'inserted' ELSE 'updated' END AS origin,
        {_MODEL_COLUMNS}
    FROM (SELECT * FROM usable UNION ALL BY NAME SELECT * FROM usable_records) WHERE record_no NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_no
        ORDER BY delivered_at DESC NULLS LAST, line_id DESC, incident_id DESC) = 1""",
)

INGEST_EXPORT_STREAM = query(
    USABLE_RECORDS,
    """SELECT file_name, year(date_occ)::INT AS occ_year, count(*) AS n_records,
        count(*) FILTER (part_1_2 = 1) AS n_part1, min(date_occ) AS first_occ, max(date_occ) AS last_occ
    FROM usable_records GROUP BY ALL""",
)
