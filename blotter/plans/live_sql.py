"""DuckDB SQL batch queries that reproduce the final results of the streaming jobs in `live`."""

from blotter.plans.inputs_sql import (
    IS_HIGH_SEVERITY,
    INTAKE,
    PREDICTIONS,
    HAS_VALID_COORDINATES,
    REPORTS,
    query,
    reports,
    scored,
)

SCORE_REPORT_STREAM = query(
    REPORTS,
    scored("scorable", "message_id"),
    """SELECT message_id, lat, lon, score AS severity, crime_type, (micros // 1000000) || '.'
        || coalesce(nullif(rtrim(printf('%06d', (micros % 1000000)::INT), '0'), ''), '0') AS timestamp_text
    FROM scored""",
)

RESUME_REPORT_STREAM = query(
    REPORTS,
    scored("scorable", "message_id"),
    """SELECT message_id, if(epoch_us(m.enqueued_at) < epoch_us(TIMESTAMP '2025-01-08'), 1, 2) AS run_no,
        if(score IS NULL, 'dead_letter', 'scored') AS outcome, score AS severity
    FROM report_messages m LEFT JOIN scored USING (message_id)""",
)

REPORT_DEAD_LETTERS = query(
    REPORTS,
    """SELECT message_id, topic_partition, topic_offset, reason, octet_length(payload)::INT AS payload_bytes
    FROM decoded WHERE reason NOT NULL""",
)

STREAM_BATCH_ACCOUNTING = query(
    REPORTS,
    """SELECT make_timestamp(tick * 10000000) AS interval_start, count(*) AS n_messages,
        count(*) FILTER (reason IS NULL) AS n_processed, count(reason) AS n_invalid,
        if(n_processed = 0, 'all_invalid', 'processed') AS status,
        coalesce(tick - lag(tick) OVER (ORDER BY tick) - 1, 0) AS n_empty_before
    FROM (SELECT reason, floor(epoch_us(enqueued_at) / 10000000)::BIGINT AS tick FROM decoded) GROUP BY tick""",
)

DEDUPE_REPORT_STREAM = query(
    REPORTS,
    "SELECT DISTINCT crime_type, lat, lon, event_time, area_name, victim_age FROM scorable",
)

LIVE_AREA_TREND = query(
    REPORTS,
    scored("scorable", "message_id"),
    """SELECT area_name, date_trunc('hour', event_time) AS hour_start, count(*) AS n_reports,
        avg(1 - score) AS mean_p_part1, count(*) FILTER (1 - score >= 2 / 3) AS n_high
    FROM scored GROUP BY ALL""",
)

ARCHIVE_PREDICTION_STREAM = query(
    PREDICTIONS,
    "SELECT message_id, event_time::DATE AS event_date, event_time, crime_type, lat, lon, severity FROM predictions",
)

COMPACT_PREDICTION_ARCHIVE = query(
    PREDICTIONS,
    """SELECT event_time::DATE AS event_date, count(*) AS n_predictions, avg(severity) AS mean_severity,
        max(event_time) AS last_event_time,
        count(*) FILTER (greatest(enqueued_at, event_time) < TIMESTAMP '2024-12-01') AS n_compacted,
        (n_compacted > 0)::INT AS n_compacted_files
    FROM predictions GROUP BY event_date""",
)

HIGH_SEVERITY_ALERTS = query(
    PREDICTIONS,
    f"""SELECT DISTINCT sha256(payload) AS alert_id, event_time, crime_type, lat, lon, {HAS_VALID_COORDINATES} AS has_location,
        1 - severity AS p_part1
    FROM predictions WHERE {IS_HIGH_SEVERITY}""",
)

LIVE_HEATMAP = query(
    PREDICTIONS,
    f"""SELECT event_time::DATE AS event_date, floor(lat * 64)::INT AS grid_y, floor(lon * 64)::INT AS grid_x,
        count(*) AS n_predictions, avg(1 - severity) AS mean_p_part1, max(event_time) AS last_event_time
    FROM predictions WHERE {HAS_VALID_COORDINATES} GROUP BY ALL""",
)

CLOSED_HOURLY_TREND = query(
    PREDICTIONS,
    """SELECT crime_type, date_trunc('hour', event_time) AS hour_start, count(*) AS n_predictions,
        avg(1 - severity) AS mean_p_part1
    FROM predictions WHERE abs(epoch_us(enqueued_at) - micros) <= 3600000000 GROUP BY ALL""",
)

INTAKE_TO_ALERTS = query(
    INTAKE,
    reports("intake_messages"),
    scored("scorable", "request_id"),
    """SELECT request_id, event_time, crime_type, area_name, lat, lon, 1 - score AS p_part1
    FROM scored WHERE 1 - score >= 2 / 3""",
)
