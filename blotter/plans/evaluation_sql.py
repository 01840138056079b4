"""DuckDB SQL reference queries for `evaluation`."""

from blotter.plans.inputs_sql import (
    ACCURACY,
    LOSS,
    PRECISION,
    RECALL,
    roc_auc_ctes,
    query,
)

# DuckDB may evaluate numeric predicates from Parquet statistics, which exclude NaN, so filter NaN as a string.
_VALID = (
    "true_label IN (0, 1) AND score BETWEEN 0 AND 1 AND score::VARCHAR NOT LIKE '%nan'"
)
_BIN = "greatest(1, ceil(199 * score))"
_HOLDOUT = (
    f"counted AS (SELECT *, true_label AS label FROM holdout_scores WHERE {_VALID})"
)
_EPOCHS = f"counted AS (SELECT *, true_label AS label FROM epoch_scores WHERE {_VALID})"
_VALIDATION = "validation AS (SELECT * FROM counted WHERE split_name = 'validation')"
_POINTS = """points AS (
        SELECT *, (sum(pos) OVER down)::BIGINT AS tp, (sum(neg) OVER down)::BIGINT AS fp,
            nullif(sum(pos) OVER run, 0) AS positives, nullif(sum(neg) OVER run, 0) AS negatives
        FROM (SELECT run_id, score, sum(label) AS pos, sum(1 - label) AS neg FROM counted GROUP BY ALL)
        WINDOW run AS (PARTITION BY run_id), down AS (PARTITION BY run_id ORDER BY score DESC))"""

CONFUSION_MATRIX = query(
    _HOLDOUT,
    """SELECT run_id, cells.true_label, predicted,
        count(*) FILTER (label = cells.true_label AND (score > 0.5)::INT = predicted) AS n_rows
    FROM counted, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(true_label, predicted) GROUP BY ALL""",
)

CLASSIFICATION_REPORT = query(
    _HOLDOUT,
    """classes AS (
        SELECT run_id, class::VARCHAR AS row_name,
            coalesce(avg((label = class)::INT) FILTER ((score > 0.5)::INT = class), 0) AS p,
            coalesce(avg(((score > 0.5)::INT = class)::INT) FILTER (label = class), 0) AS r,
            coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1, count(*) FILTER (label = class) AS n
        FROM counted, (VALUES (0), (1)) AS labels(class) GROUP BY run_id, class)""",
    f"""SELECT run_id, row_name, p AS precision, r AS recall, f1, n AS support FROM classes
    UNION ALL SELECT run_id, 'accuracy', {ACCURACY}, {ACCURACY}, {ACCURACY}, count(*) FROM counted GROUP BY run_id
    UNION ALL SELECT run_id, 'macro avg', avg(p), avg(r), avg(f1), sum(n)::BIGINT FROM classes GROUP BY run_id
    UNION ALL SELECT run_id, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f1 * n) / sum(n),
        sum(n)::BIGINT FROM classes GROUP BY run_id""",
)

HEADLINE_METRICS = query(
    _HOLDOUT,
    f"""SELECT run_id, count(*) AS n_rows, {ACCURACY} AS accuracy, {PRECISION} AS precision, {RECALL} AS recall
    FROM counted GROUP BY run_id""",
)

LOG_LOSS = query(
    _HOLDOUT,
    f"""SELECT run_id, count(*) AS n_rows, avg({LOSS}) AS log_loss, avg((1 + label) * {LOSS}) AS weighted_log_loss
    FROM counted GROUP BY run_id""",
)

ROC_AUC = query(
    _HOLDOUT,
    roc_auc_ctes("counted", "run_id"),
    """SELECT run_id, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
        area AS roc_auc
    FROM counted LEFT JOIN pairs USING (run_id) GROUP BY ALL""",
)

BINNED_ROC_AUC = query(
    _HOLDOUT,
    roc_auc_ctes("counted", "run_id", _BIN),
    """SELECT run_id, count(*) AS n_rows, area AS binned_auc, tied / 2 AS max_error
    FROM counted LEFT JOIN pairs USING (run_id) GROUP BY ALL""",
)

AVERAGE_PRECISION = query(
    _HOLDOUT,
    """SELECT run_id, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
        avg(share) FILTER (label = 1) AS average_precision
    FROM (SELECT *, avg(label) OVER (PARTITION BY run_id ORDER BY score DESC) AS share FROM counted)
    GROUP BY run_id""",
)

ROC_CURVE = query(
    _HOLDOUT,
    _POINTS,
    """SELECT run_id, tp, fp, score AS threshold, tp / positives AS tpr, fp / negatives AS fpr FROM points
    WINDOW down AS (PARTITION BY run_id ORDER BY score DESC)
    QUALIFY (2 * tp = lag(tp) OVER down + lead(tp) OVER down
         AND 2 * fp = lag(fp) OVER down + lead(fp) OVER down) IS NOT true
    UNION ALL SELECT DISTINCT run_id, 0, 0, NULL, 0 / positives, 0 / negatives FROM points""",
)

PRECISION_RECALL_CURVE = query(
    _HOLDOUT,
    _POINTS,
    """SELECT run_id, tp + fp AS n_flagged, score AS threshold, tp / (tp + fp) AS precision,
        tp / positives AS recall FROM points
    UNION ALL SELECT DISTINCT run_id, 0, NULL, 1, 0 FROM points""",
)

BEST_F1_THRESHOLD = query(
    _HOLDOUT,
    _POINTS,
    """defaults AS (
        SELECT run_id, 2 * count(*) FILTER (label = 1 AND score > 0.5)
            / (count(*) FILTER (label = 1) + count(*) FILTER (score > 0.5)) AS f1_at_default
        FROM counted GROUP BY run_id)""",
    """SELECT run_id, score AS threshold, 2 * tp / (tp + fp + positives) AS f1, tp / (tp + fp) AS precision,
        tp / positives AS recall, f1_at_default
    FROM points JOIN defaults USING (run_id) WHERE positives > 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, score DESC) = 1""",
)

LOG_EVALUATION_RUNS = query(
    _HOLDOUT,
    roc_auc_ctes("counted", "run_id"),
    f"""logged AS (
        SELECT run_id, unnest(['accuracy', 'precision', 'recall', 'roc_auc']) AS metric_name,
            unnest([{ACCURACY}, {PRECISION}, {RECALL}, max(area)]) AS metric_value
        FROM counted LEFT JOIN pairs USING (run_id) GROUP BY run_id)""",
    """SELECT *, CASE WHEN metric_value NOT NULL THEN 1 + (
        SELECT count(*) FROM logged other WHERE other.metric_name = logged.metric_name
            AND round(other.metric_value, 9) > round(logged.metric_value, 9)) END::INT AS run_rank
    FROM logged""",
)

METRICS_BY_SEGMENT = query(
    _HOLDOUT,
    """segments AS (
        SELECT run_id, label, score, unnest(['area_name', 'crm_cd_desc', 'vict_sex']) AS segment_name,
            unnest([area_name, crm_cd_desc, vict_sex]) AS segment_value
        FROM counted JOIN incidents USING (incident_id))""",
    roc_auc_ctes("segments", "run_id, segment_name, segment_value"),
    """SELECT s.run_id, s.segment_name, s.segment_value, count(*) AS n_rows,
        avg((score > 0.5)::INT) FILTER (label = 0) AS false_positive_rate,
        avg((score <= 0.5)::INT) FILTER (label = 1) AS false_negative_rate, area AS roc_auc
    FROM segments s LEFT JOIN pairs p ON s.run_id = p.run_id AND s.segment_name = p.segment_name
        AND s.segment_value IS NOT DISTINCT FROM p.segment_value
    GROUP BY ALL""",
)

SCORE_CALIBRATION = query(
    _HOLDOUT,
    """SELECT run_id, least(floor(10 * score), 9)::INT AS bin_no, count(*) AS n_rows, avg(score) AS mean_score,
        avg(label) AS label1_share, count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS run_share
    FROM counted GROUP BY run_id, bin_no""",
)

TRAINING_HISTORY = query(
    _EPOCHS,
    roc_auc_ctes("counted", "run_id, epoch_no, split_name", _BIN),
    f"""SELECT run_id, epoch_no, split_name, count(*) AS n_rows,
        avg(CASE WHEN split_name = 'train' THEN 1 + label ELSE 1 END * {LOSS}) AS loss, {ACCURACY} AS accuracy,
        {PRECISION} AS precision, {RECALL} AS recall, max(area) AS auc
    FROM counted LEFT JOIN pairs USING (run_id, epoch_no, split_name) GROUP BY run_id, epoch_no, split_name""",
)

EARLY_STOPPING_EPOCH = query(
    _EPOCHS,
    _VALIDATION,
    roc_auc_ctes("validation", "run_id, epoch_no", _BIN),
    """epochs AS (
        SELECT run_id, epoch_no, area, row_number() OVER (PARTITION BY run_id ORDER BY epoch_no) AS step
        FROM (SELECT DISTINCT run_id, epoch_no FROM validation) LEFT JOIN pairs USING (run_id, epoch_no))""",
    """walk(run_id, step, epoch_no, waited, best_epoch, best_auc) AS (
        SELECT DISTINCT run_id, 0, NULL::INT, 0, NULL::INT, NULL::DOUBLE FROM epochs
        UNION ALL
        SELECT run_id, step, epoch_no, if(gains, 0, waited + 1), if(gains, epoch_no, best_epoch),
            if(gains, area, best_auc)
        FROM (SELECT e.*, waited, best_epoch, best_auc, round(area, 9) > coalesce(round(best_auc, 9), -1) AS gains
              FROM walk w JOIN epochs e ON e.run_id = w.run_id AND e.step = w.step + 1 WHERE waited < 10))""",
    """SELECT run_id, epoch_no AS stop_epoch, waited = 10 AS stopped_early, best_epoch, best_auc FROM walk
    QUALIFY step = max(step) OVER (PARTITION BY run_id)""",
)

BEST_CHECKPOINT_EPOCH = query(
    _EPOCHS,
    _VALIDATION,
    f"""SELECT run_id, count(*)::INT AS n_epochs, first(epoch_no ORDER BY round(loss, 9), epoch_no) AS best_epoch,
        first(loss ORDER BY round(loss, 9), epoch_no) AS best_loss, max(epoch_no) AS last_epoch,
        last(loss ORDER BY epoch_no) AS last_loss
    FROM (SELECT run_id, epoch_no, avg({LOSS}) AS loss FROM validation GROUP BY ALL) GROUP BY run_id""",
)
