"""DuckDB SQL queries that reproduce the results of `reports`."""

from blotter.plans.inputs_sql import (
    IN_TIMESTAMP_RANGE,
    INTAKE,
    PARTNERS,
    POINT,
    REPORTS,
    iso_micros,
    query,
    reports,
    utc,
)

INTAKE_AND_PUBLISH_REPORTS = query(
    INTAKE,
    f"""SELECT request_id, if(doc IS NULL, 'rejected', 'queued') AS status, doc ->> 'crime_type' AS crime_type,
        {POINT}, doc ->> 'timestamp' AS timestamp_text, doc ->> 'area_name' AS area_name, age AS victim_age
    FROM (SELECT request_id FROM requests) LEFT JOIN valid USING (request_id)""",
)

INTAKE_REJECTION_REASONS = query(
    INTAKE,
    """SELECT request_id, 'body' AS field_name, 'not_object' AS reason, sender FROM requests WHERE doc IS NULL
    UNION ALL
    SELECT request_id, field_name, if(json_exists(doc, field_name), 'wrong_type', 'missing'), sender
    FROM requests, (VALUES ('crime_type', 'VARCHAR'), ('timestamp', 'VARCHAR'), ('area_name', 'VARCHAR'),
                           ('coordinates', 'OBJECT'), ('victim_age', NULL)) AS fields(field_name, wanted)
    WHERE doc NOT NULL AND if(wanted IS NULL, age IS NULL, json_type(doc, field_name) IS DISTINCT FROM wanted)""",
)

INTAKE_USAGE_BY_SENDER = query(
    INTAKE,
    reports("intake_messages"),
    f"""SELECT {utc("received_at")}::DATE AS received_date, sender, count(*) AS n_requests,
        count(*) - count(payload) AS n_rejected, count(payload) - count(reason) AS n_scorable,
        count(reason) AS n_lost_later, count(body) - count(DISTINCT body) AS n_resent
    FROM requests LEFT JOIN decoded USING (request_id) GROUP BY ALL""",
)

PARSE_REPORT_MESSAGES = query(
    REPORTS,
    "SELECT message_id, crime_type, lat, lon, micros / 1e6 AS event_seconds, area_name, victim_age FROM well_formed",
)

PUBLISH_PARTNER_REPORTS = query(
    PARTNERS,
    """SELECT crime_type, lat, lon, strftime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ') AS timestamp_text, area_name,
        victim_age
    FROM located_partners""",
)

CONFORM_REPORT_SOURCES = query(
    INTAKE,
    REPORTS,
    PARTNERS,
    f"""SELECT 'intake' AS source_name, request_id AS source_id, doc ->> 'crime_type' AS crime_type, {POINT},
        make_timestamp(micros) AS event_time, doc ->> 'area_name' AS area_name, age AS victim_age,
        doc ->> 'victim_sex' AS victim_sex, doc ->> 'weapon_used' AS weapon_used
    FROM (SELECT *, {iso_micros("(doc ->> 'timestamp')")} AS micros FROM valid)
    WHERE {IN_TIMESTAMP_RANGE} AND coalesce(json_type(doc, 'victim_sex'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(doc, 'weapon_used'), 'NULL') IN ('NULL', 'VARCHAR')
    UNION ALL
    SELECT 'topic', message_id, crime_type, lat, lon, event_time, area_name, victim_age, NULL, NULL
    FROM well_formed WHERE event_time NOT NULL
    UNION ALL
    SELECT 'partner', report_id, crime_type, lat, lon, event_time, area_name, victim_age, NULL, NULL FROM partners""",
)
