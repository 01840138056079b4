"""DuckDB SQL queries that reproduce the results of `monitoring`."""

from blotter.plans.inputs_sql import (
    PADDED_TIME,
    PREDICTIONS,
    HAS_VALID_COORDINATES,
    REPORTS,
    USABLE_INCIDENTS,
    query,
    serving_version_sql,
    utc,
)

_BUCKETS = """unnest(['crm_cd_desc', 'area_name', 'hour_occ', 'vict_age']) AS field_name,
    unnest([crm_cd_desc, area_name, hour_occ::VARCHAR, floor(vict_age / 10)::INT::VARCHAR]) AS bucket"""

DOMAIN_RULE_COUNTS = query(
    REPORTS,
    f"""checks(source_table, rule_name, verdicts) AS (
        SELECT 'incidents', 'age', list(vict_age BETWEEN 0 AND 120) FROM incidents
        UNION ALL SELECT 'incidents', 'time', list(time_occ BETWEEN 0 AND 2359) FROM incidents
        UNION ALL SELECT 'incidents', 'hour', list({PADDED_TIME}[1:2]::INT BETWEEN 0 AND 23) FROM incidents
            WHERE TRY_CAST({PADDED_TIME} AS INT) NOT NULL
        UNION ALL SELECT 'incidents', 'sex', list(vict_sex IN ('M', 'F', 'X')) FROM incidents
        UNION ALL SELECT 'report_messages', 'age', list(victim_age BETWEEN 0 AND 120) FROM well_formed
        UNION ALL SELECT 'partner_reports', 'age', list(victim_age BETWEEN 0 AND 120)
            FROM (SELECT DISTINCT report_id, victim_age FROM partner_reports))""",
    """SELECT source_table, rule_name, coalesce(list_count(verdicts), 0) AS n_checked,
        coalesce(len(list_filter(verdicts, lambda ok: NOT ok)), 0) AS n_failed,
        n_failed / nullif(n_checked, 0) AS failed_share
    FROM checks""",
)

LIVE_FEATURE_DRIFT = query(
    USABLE_INCIDENTS,
    REPORTS,
    f"""history AS (
        SELECT field_name, bucket, count(*) / (SELECT count(*) FROM usable) AS expected
        FROM (SELECT {_BUCKETS} FROM usable) GROUP BY field_name, bucket)""",
    f"""live AS (
        SELECT arrival_date, field_name, bucket, count(*) AS n,
            count(*) / sum(count(*)) OVER (PARTITION BY arrival_date, field_name) AS share
        FROM (SELECT {utc("enqueued_at")}::DATE AS arrival_date, {_BUCKETS} FROM scorable)
        GROUP BY arrival_date, field_name, bucket)""",
    """SELECT arrival_date, field_name, sum(n)::BIGINT AS n_reports,
        sum(abs(coalesce(share, 0) - coalesce(expected, 0))) / 2 AS distance,
        coalesce(sum(share) FILTER (expected IS NULL), 0) AS unseen_share
    FROM live FULL JOIN (FROM history, (SELECT DISTINCT arrival_date FROM live))
        USING (arrival_date, field_name, bucket)
    WHERE EXISTS (FROM usable) GROUP BY arrival_date, field_name""",
)

UNSEEN_LIVE_CATEGORIES = query(
    REPORTS,
    f"slots AS (SELECT unnest(inputs) AS slot FROM {serving_version_sql()})",
    f"""SELECT field_name, category, count(*) AS n_reports, min(seen) AS first_seen, max(seen) AS last_seen
    FROM (SELECT {utc("enqueued_at")} AS seen, unnest(['crm_cd_desc', 'area_name']) AS field_name,
                 unnest([crime_type, area_name]) AS category FROM well_formed)
    WHERE NOT EXISTS (FROM slots WHERE slot.field = field_name AND slot.category = category) GROUP BY ALL""",
)

PREDICTION_LATENCY = query(
    PREDICTIONS,
    f"""SELECT {utc("enqueued_at")}::DATE AS publish_date, count(*) AS n_predictions,
        count(*) FILTER (latency < 0) AS n_early, count(*) FILTER (latency BETWEEN 0 AND 4999999) AS n_on_time,
        count(*) FILTER (latency >= 5000000) AS n_slow, n_on_time / n_predictions AS on_time_share,
        max(latency) / 1e6 AS max_seconds
    FROM (SELECT DISTINCT ON (payload) enqueued_at, epoch_us(enqueued_at) - micros::BIGINT AS latency
          FROM predictions ORDER BY enqueued_at)
    GROUP BY publish_date""",
)

MATCH_PREDICTIONS_TO_OUTCOMES = query(
    USABLE_INCIDENTS,
    PREDICTIONS,
    f"""cases AS (
        SELECT *, epoch_us(date_occ::DATE + to_hours(hour_occ) + to_minutes({PADDED_TIME}[3:4]::INT)) AS occurred
        FROM usable WHERE {HAS_VALID_COORDINATES})""",
    """SELECT message_id, incident_id, label, (severity > 0.5)::INT AS predicted, label = predicted AS is_correct
    FROM predictions p LEFT JOIN cases c ON p.lat = c.lat AND p.lon = c.lon AND crime_type = crm_cd_desc
        AND abs(occurred - micros) <= 3600000000
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY abs(occurred - micros), incident_id) = 1""",
)

ARRIVAL_DELAYS = query(
    REPORTS,
    f"""SELECT {utc("enqueued_at")}::DATE AS arrival_date,
        list((epoch_us(enqueued_at) - micros::BIGINT) / 1e6) AS delays
    FROM scorable GROUP BY ALL""",
)
