"""DuckDB SQL equivalents of the monitoring jobs."""

from tablewright.plans.employees_sql import (
    FIRST_RECORDS,
    NUMBERS,
    ratio,
    rounded,
    normalize_text,
    union_each,
    nan_to_null,
)

SCORES = """(
    SELECT *, (actual = 1)::INT AS truth, (score > 0.5)::INT AS guess
    FROM attrition_scores WHERE actual IS NOT NULL AND NOT isnan(score)
)"""
_ESTIMATES = (
    "(SELECT * FROM salary_estimates WHERE NOT isnan(actual) AND NOT isnan(predicted))"
)


def classification_metrics_sql(scores: str, group_keys: str) -> str:
    """Build SQL for confusion counts and classification metrics per group of valid scores."""
    return f"""
        SELECT *,
            {ratio("100 * (tp + tn)", "tn + fp + fn + tp", 1)} AS accuracy_pct,
            coalesce({ratio("100 * tp", "tp + fp", 1)}, 0) AS precision_pct,
            coalesce({ratio("100 * tp", "tp + fn", 1)}, 0) AS recall_pct,
            coalesce({ratio("200 * tp", "2 * tp + fp + fn", 1)}, 0) AS f1_pct
        FROM (
            SELECT {group_keys},
                count(*) FILTER (truth = 0 AND guess = 0) AS tn,
                count(*) FILTER (truth = 0 AND guess = 1) AS fp,
                count(*) FILTER (truth = 1 AND guess = 0) AS fn,
                count(*) FILTER (truth = 1 AND guess = 1) AS tp
            FROM {scores} GROUP BY ALL
        )
    """


def _regression_metrics_sql(estimates: str, group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, row_count, {rounded("absolute", 2)} AS mae, {rounded("squared", 2)} AS mse,
            {rounded("sqrt(squared)", 2)} AS rmse, {rounded("explained", 3)} AS r2
        FROM (
            SELECT {group_keys}, count(*) AS row_count, avg(abs(actual - predicted)) AS absolute,
                avg(pow(actual - predicted, 2)) AS squared,
                IF(count(DISTINCT actual) = 1, (squared = 0)::INT, 1 - squared / var_pop(actual))
                    AS explained
            FROM {estimates} GROUP BY {group_keys}
        )
    """


CONFUSION_MATRICES = f"""
    SELECT model_name, unnest([0, 0, 1, 1]) AS actual_class,
        unnest([0, 1, 0, 1]) AS predicted_class, unnest([tn, fp, fn, tp]) AS row_count
    FROM ({classification_metrics_sql(SCORES, "model_name")})
"""

CLASSIFICATION_METRICS = f"""
    SELECT model_name, tn + fp + fn + tp AS row_count,
        accuracy_pct, precision_pct, recall_pct, f1_pct
    FROM ({classification_metrics_sql(SCORES, "model_name")})
"""

ROC_CURVES = f"""
    WITH steps AS (
        SELECT model_name, score AS threshold, sum(1 - truth) AS across, sum(truth) AS up
        FROM {SCORES} GROUP BY ALL
    ),
    points AS (
        SELECT model_name, threshold, sum(across) OVER falling::BIGINT AS fp,
            sum(up) OVER falling::BIGINT AS tp
        FROM steps WINDOW falling AS (PARTITION BY model_name ORDER BY threshold DESC)
        QUALIFY row_number() OVER falling = 1
            OR across IS DISTINCT FROM lead(across) OVER falling
            OR up IS DISTINCT FROM lead(up) OVER falling
        UNION ALL SELECT DISTINCT model_name, NULL, 0, 0 FROM steps
    )
    SELECT model_name,
        row_number() OVER (model ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no,
        threshold, fp, tp,
        fp / nullif(max(fp) OVER model, 0) AS fpr, tp / nullif(max(tp) OVER model, 0) AS tpr
    FROM points WINDOW model AS (PARTITION BY model_name)
"""

ROC_AUC = f"""
    SELECT model_name, positives, negatives,
        {ratio("doubled_wins", "2 * positives * negatives", 3)} AS auc
    FROM (
        SELECT model_name, sum(truth)::BIGINT AS positives, sum(1 - truth)::BIGINT AS negatives,
            sum(truth * doubled_rank) - positives * (positives + 1) AS doubled_wins
        FROM (
            SELECT *, rank() OVER rising + count(*) OVER rising AS doubled_rank
            FROM {SCORES} WINDOW rising AS (PARTITION BY model_name ORDER BY score)
        )
        GROUP BY model_name
    )
"""

DECODE_PREDICTIONS = """
    WITH codes AS (
        SELECT attrition, row_number() OVER (ORDER BY attrition) - 1 AS code
        FROM employee_outcomes GROUP BY attrition
    )
    SELECT score_id, model_name, predicted,
        (SELECT attrition FROM codes WHERE code = actual) AS actual_label,
        (SELECT attrition FROM codes WHERE code = predicted) AS predicted_label
    FROM (SELECT *, IF(isnan(score), NULL, score > 0.5)::INT AS predicted FROM attrition_scores)
"""

CLASSIFIER_METRICS_BY_CITY = classification_metrics_sql(
    f"{SCORES} LEFT JOIN {FIRST_RECORDS} USING (employee_id)",
    f"model_name, {normalize_text('city')} AS city",
)

REGRESSION_METRICS = _regression_metrics_sql(_ESTIMATES, "model_name")

REGRESSION_ERRORS_BY_DEPARTMENT = _regression_metrics_sql(
    f"{_ESTIMATES} LEFT JOIN {FIRST_RECORDS} USING (employee_id)",
    "model_name, department",
)

PREDICTED_VS_ACTUAL = f"""
    SELECT estimate_id, model_name, actual, predicted,
        least(min(actual) OVER model, min(predicted) OVER model) AS axis_min,
        greatest(max(actual) OVER model, max(predicted) OVER model) AS axis_max
    FROM {_ESTIMATES} WINDOW model AS (PARTITION BY model_name)
"""

BEST_MODELS = f"""
    SELECT task, model_name, metric_value
    FROM (
        SELECT 'classification' AS task, model_name, f1_pct AS metric_value
        FROM ({CLASSIFICATION_METRICS})
        UNION ALL SELECT 'regression', model_name, r2 FROM ({REGRESSION_METRICS})
    ) LEFT JOIN model_catalog USING (model_name)
    QUALIFY row_number() OVER (
        PARTITION BY task ORDER BY metric_value DESC, model_order NULLS LAST, model_name
    ) = 1
"""

DECISION_THRESHOLDS = f"""
    WITH steps AS (
        SELECT model_name, score AS threshold, sum(1 - truth) AS across, sum(truth) AS up
        FROM {SCORES} GROUP BY ALL
    ),
    candidates AS (
        SELECT model_name, threshold,
            (sum(across) OVER model - sum(across) OVER falling)::BIGINT AS tn,
            sum(across) OVER falling::BIGINT AS fp,
            (sum(up) OVER model - sum(up) OVER falling)::BIGINT AS fn,
            sum(up) OVER falling::BIGINT AS tp
        FROM steps
        WINDOW model AS (PARTITION BY model_name),
            falling AS (PARTITION BY model_name ORDER BY threshold DESC)
    )
    SELECT model_name, threshold, tn, fp, fn, tp,
        {ratio("100 * tp", "tp + fp", 1)} AS precision_pct,
        coalesce({ratio("100 * tp", "tp + fn", 1)}, 0) AS recall_pct,
        {ratio("200 * tp", "2 * tp + fp + fn", 1)} AS f1_pct, default_f1_pct
    FROM candidates
    JOIN (SELECT model_name, f1_pct AS default_f1_pct FROM ({CLASSIFICATION_METRICS}))
        USING (model_name)
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY tp / (2 * tp + fp + fn) DESC, threshold DESC
    ) = 1
"""


def _drift_sql(unseen_condition: str, distance_expr: str, window_spec: str) -> str:
    return f"""(
        WITH counts AS (
            SELECT @ AS value, count(*) FILTER (NOT is_current) AS old,
                count(*) FILTER (is_current) AS new
            FROM employees WHERE @ IS NOT NULL GROUP BY @
        ),
        gaps AS (
            SELECT *, {unseen_condition} AS is_unseen,
                sum(old) OVER ({window_spec}) / nullif(sum(old) OVER (), 0)
                - sum(new) OVER ({window_spec}) / nullif(sum(new) OVER (), 0) AS gap
            FROM counts
        )
        SELECT '@' AS feature, coalesce(sum(old), 0)::BIGINT AS labelled_count,
            coalesce(sum(new), 0)::BIGINT AS current_count,
            (SELECT count(*) FROM employees WHERE NOT is_current AND @ IS NULL) AS labelled_missing,
            (SELECT count(*) FROM employees WHERE is_current AND @ IS NULL) AS current_missing,
            coalesce(sum(new) FILTER (is_unseen), 0)::BIGINT AS unseen_count, {distance_expr} AS distance
        FROM gaps
    )"""


_OUT_OF_RANGE = (
    "0 IN (sum(old) OVER (ORDER BY value), sum(old) OVER (ORDER BY value DESC))"
)
_NUMBER_DRIFT = _drift_sql(_OUT_OF_RANGE, "max(abs(gap))", "ORDER BY value")
_TEXT_DRIFT = _drift_sql("old = 0", "sum(abs(gap)) / 2", "PARTITION BY value")
FEATURE_DRIFT = f"""
    WITH employees AS (
        SELECT * REPLACE ({normalize_text("city")} AS city) FROM (
            SELECT * EXCLUDE (attrition), false AS is_current
            FROM {nan_to_null("employee_outcomes")}
            UNION SELECT *, true FROM {nan_to_null("current_employees")}
        )
    )
    {union_each(_NUMBER_DRIFT, NUMBERS)}
    UNION ALL {union_each(_TEXT_DRIFT, ["gender", "department", "city"])}
"""
