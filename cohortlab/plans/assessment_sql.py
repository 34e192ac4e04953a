"""DuckDB reference queries for `assessment`."""

from cohortlab.plans.inputs_sql import (
    FEATURES_CTE,
    SAVED_RELEASE_CTE,
    coded,
    feature_value,
    margins,
    nearest_segment_sql,
)

_CLASSIFIER_PREDICTIONS_CTE = """
classified AS (
    SELECT DISTINCT prediction_id, candidate, split_name, self_made AS actual, probability AS score,
        (probability > 0.5)::INT AS predicted
    FROM holdout_predictions
    WHERE self_made IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1
)"""

_REGRESSOR_PREDICTIONS_CTE = """
estimated AS (
    SELECT DISTINCT prediction_id, candidate, split_name, log_worth, log_worth_predicted,
        log_worth - log_worth_predicted AS error
    FROM holdout_predictions WHERE isfinite(log_worth) AND isfinite(log_worth_predicted)
)"""

_R2 = """CASE WHEN count(*) = 1 THEN NULL
    WHEN min(log_worth) = max(log_worth) THEN (max(abs(error)) = 0)::DOUBLE
    ELSE 1 - avg(error * error) / var_pop(log_worth) END"""

_ERROR_METRICS = (
    f"avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, {_R2} AS r2"
)


def _classifier_metrics_sql(group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, count(*) AS n_rows,
        (sum(actual * mean_rank) - sum(actual) * (sum(actual) + 1) / 2)
            / nullif(sum(actual) * sum(1 - actual), 0) AS roc_auc,
        avg((actual = predicted)::INT) AS accuracy,
        coalesce(sum(actual * predicted) / nullif(sum(predicted), 0), 0) AS "precision",
        coalesce(sum(actual * predicted) / nullif(sum(actual), 0), 0) AS recall,
        coalesce(2 * sum(actual * predicted) / nullif(sum(actual + predicted), 0), 0) AS f1
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY score)
            + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2 AS mean_rank
        FROM classified
    )
    GROUP BY {group_keys}"""


CLASSIFIER_METRICS = f"WITH {_CLASSIFIER_PREDICTIONS_CTE} {_classifier_metrics_sql('candidate, split_name')}"

CONFUSION_CELLS = f"""
WITH {_CLASSIFIER_PREDICTIONS_CTE}
SELECT candidate, split_name, if(cell // 2 = 1, 'Self-Made', 'Inherited') AS actual_label,
    if(cell % 2 = 1, 'Self-Made', 'Inherited') AS predicted_label,
    count(*) FILTER (2 * actual + predicted = cell) AS n_rows
FROM (SELECT *, unnest(range(4)) AS cell FROM classified) GROUP BY candidate, split_name, cell"""

CLASS_REPORT = f"""
WITH {_CLASSIFIER_PREDICTIONS_CTE},
classes AS (
    SELECT candidate, split_name, class, count(*) FILTER (actual = class) AS size,
        count(*) FILTER (actual = class AND predicted = class) AS hits,
        coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
        coalesce(hits / nullif(size, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM classified) GROUP BY candidate, split_name, class
)
SELECT candidate, split_name, if(class = 1, 'Self-Made', 'Inherited') AS report_row,
    p AS "precision", r AS recall, f AS f1, size AS support
FROM classes
UNION ALL
SELECT candidate, split_name, 'macro avg', avg(p), avg(r), avg(f), sum(size)::BIGINT
FROM classes GROUP BY candidate, split_name
UNION ALL
SELECT candidate, split_name, 'weighted avg', sum(p * size) / sum(size), sum(r * size) / sum(size),
    sum(f * size) / sum(size), sum(size)::BIGINT
FROM classes GROUP BY candidate, split_name
UNION ALL
SELECT candidate, split_name, 'accuracy', NULL, NULL, sum(hits) / sum(size), sum(size)::BIGINT
FROM classes GROUP BY candidate, split_name"""

REGRESSOR_METRICS = f"""
WITH {_REGRESSOR_PREDICTIONS_CTE}
SELECT candidate, split_name, count(*) AS n_rows, {_ERROR_METRICS},
    avg(abs(miss)) AS mae_raw, sqrt(avg(miss * miss)) AS rmse_raw,
    100 * avg(abs(miss) / (abs(exp(log_worth) - 1) + 1e-8)) AS mape_raw
FROM (SELECT *, exp(log_worth) - exp(log_worth_predicted) AS miss FROM estimated)
GROUP BY candidate, split_name"""

ACTUAL_VS_PREDICTED = f"""
WITH {_REGRESSOR_PREDICTIONS_CTE},
tested AS (SELECT * FROM estimated WHERE split_name = 'test'),
frames AS (
    SELECT candidate, min(least(log_worth, log_worth_predicted)) AS axis_low,
        max(greatest(log_worth, log_worth_predicted)) AS axis_high, {_R2} AS r2
    FROM tested GROUP BY candidate
)
SELECT prediction_id, candidate, log_worth, log_worth_predicted, axis_low, axis_high, r2
FROM tested JOIN frames USING (candidate)"""

_ENCODED_PEOPLE_CTE = f"""{FEATURES_CTE}, {SAVED_RELEASE_CTE},
coded AS (
    SELECT record_id AS id, * FROM ({coded("feature_table", "saved_codes")})
    WHERE age IS NOT NULL AND log_worth IS NOT NULL
)"""

SAVED_MODEL_BACKTEST = f"""
WITH RECURSIVE {_ENCODED_PEOPLE_CTE},
complete AS (SELECT * FROM coded WHERE wealth_per_decade IS NOT NULL),
{margins("origin", "complete", "clf")},
{margins("worth", "complete", "reg")},
classified AS (
    SELECT continent, self_made AS actual, round(margin, 9) AS score, (margin > 0)::INT AS predicted
    FROM complete JOIN origin USING (id)
),
estimated AS (SELECT *, log_worth - margin AS error FROM complete JOIN worth USING (id))
SELECT continent, n_rows AS n_people, roc_auc, accuracy, f1, mae, rmse, r2
FROM ({_classifier_metrics_sql("continent")})
JOIN (SELECT continent, {_ERROR_METRICS} FROM estimated GROUP BY continent) USING (continent)"""

SEGMENT_PROFILES = f"""
WITH {_ENCODED_PEOPLE_CTE},
members AS (
    SELECT *, unnest((SELECT list(feature) FROM saved_segments)) AS feature
    FROM coded JOIN ({nearest_segment_sql("coded")}) USING (id)
)
SELECT segment, feature, count(*) AS n_people,
    round(avg({feature_value("feature")}), 3) AS mean_value,
    round(median({feature_value("feature")}), 3) AS median_value
FROM members GROUP BY segment, feature"""
