"""DuckDB SQL equivalents of the queries in the `serving` module."""

from blotter.plans.inputs_sql import (
    ACCURACY,
    LOSS,
    PARTNERS,
    PRECISION,
    RECALL,
    REPORTS,
    USABLE_INCIDENTS,
    USABLE_RECORDS,
    roc_auc_ctes,
    query,
    scored,
    serving_version_sql,
)

SCORE_INCIDENT_HISTORY = query(
    USABLE_INCIDENTS,
    scored("usable", "incident_id"),
    """SELECT incident_id, version_no, score AS severity, 1 - score AS p_part1, (score > 0.5)::INT AS predicted, label
    FROM scored""",
)

_EVALUATION = f"""SELECT (SELECT version_no FROM {serving_version_sql()}) AS version_no, count(*) AS n_rows,
        count(*) FILTER (label = 0 AND score <= 0.5) AS tn, count(*) FILTER (label = 0 AND score > 0.5) AS fp,
        count(*) FILTER (label = 1 AND score <= 0.5) AS fn, count(*) FILTER (label = 1 AND score > 0.5) AS tp,
        {ACCURACY} AS accuracy, {PRECISION} AS precision, {RECALL} AS recall, (SELECT area FROM pairs) AS roc_auc,
        avg(share) FILTER (label = 1) AS average_precision
    FROM (SELECT label, score, avg(label) OVER (ORDER BY score DESC) AS share FROM scored)"""

EVALUATE_PRODUCTION_MODEL = query(
    USABLE_INCIDENTS,
    scored("usable", "incident_id"),
    roc_auc_ctes("scored", "version_no"),
    _EVALUATION,
)

EVALUATE_FROM_FEATURE_TABLE = query(
    USABLE_RECORDS,
    scored("usable_records", "line_id"),
    roc_auc_ctes("scored", "version_no"),
    f"SELECT * EXCLUDE (accuracy, precision, recall) FROM ({_EVALUATION})",
)

COMPARE_MODEL_VERSIONS = query(
    USABLE_INCIDENTS,
    scored("usable", "incident_id", "model_versions"),
    roc_auc_ctes("scored", "model_name, version_no"),
    """served AS (
        SELECT model_name, incident_id, arg_max(score, version_no) AS served_score
        FROM scored WHERE stage = 'Production' GROUP BY ALL)""",
    f"""SELECT model_name, version_no, stage, count(*) AS n_rows, {ACCURACY} AS accuracy, avg({LOSS}) AS log_loss,
        max(area) AS roc_auc, sum(((score > 0.5) <> (served_score > 0.5))::INT)::BIGINT AS n_changed
    FROM scored LEFT JOIN pairs USING (model_name, version_no) LEFT JOIN served USING (model_name, incident_id)
    GROUP BY model_name, version_no, stage""",
)

MONTHLY_PRODUCTION_QUALITY = query(
    USABLE_INCIDENTS,
    scored("usable", "incident_id"),
    f"""SELECT date_trunc('month', date_occ)::DATE AS month_start, count(*) AS n_rows, avg(label) AS label1_share,
        avg(score) AS mean_score, {ACCURACY} AS accuracy, avg({LOSS}) AS log_loss
    FROM scored GROUP BY month_start""",
)

BAND_REPORT_SEVERITY = query(
    PARTNERS,
    scored("located_partners", "report_id"),
    """SELECT report_id::VARCHAR AS report_id,
        CASE WHEN 1 - score >= 2 / 3 THEN 2 WHEN 1 - score >= 1 / 3 THEN 1 ELSE 0 END AS severity_level,
        greatest(score, 1 - score) AS confidence_score,
        ['File for routine follow-up', 'Send the next free patrol', 'Dispatch a unit immediately'][severity_level + 1]
            AS recommended_response
    FROM scored""",
)

RESCORE_ARCHIVE_UPSERT = query(
    REPORTS,
    scored(
        "scorable",
        "message_id",
        f"({serving_version_sql()} UNION ALL {serving_version_sql(stage='Staging')})",
    ),
    """SELECT message_id, event_time::DATE AS event_date, version_no, score AS severity FROM scored
    WHERE (stage = 'Staging') = (epoch_us(enqueued_at) >= epoch_us(TIMESTAMP '2025-01-08'))""",
)
