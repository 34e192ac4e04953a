"""Expected results of the `streams` queries, as DuckDB batch SQL over the full tables."""

from cohortlab.plans.inputs_sql import CLEAN_CTE
from cohortlab.plans.scoring_sql import RESPONSES_CTE, VALIDATED_CTE

STREAM_SCORE_REQUESTS = f"""
WITH RECURSIVE {RESPONSES_CTE},
routed AS (
    SELECT request_id, endpoint, if(
        endpoint IN ('/predict', '/predict/self-made', '/predict/worth', '/predict/cluster'),
        reasons, 'endpoint') AS reasons
    FROM validated
)
SELECT request_id, endpoint, if(routed.reasons = '', 'scored', 'rejected') AS status,
    routed.reasons,
    if(endpoint IN ('/predict', '/predict/self-made'), probability, NULL) AS probability,
    if(endpoint IN ('/predict', '/predict/self-made', '/predict/worth'), prediction, NULL)
        AS prediction,
    if(endpoint IN ('/predict', '/predict/worth'), log_worth_predicted, NULL)
        AS log_worth_predicted,
    if(endpoint IN ('/predict', '/predict/worth'), worth_billion_usd, NULL) AS worth_billion_usd,
    if(endpoint IN ('/predict', '/predict/cluster'), segment, NULL) AS segment
FROM routed LEFT JOIN replies USING (request_id, endpoint)"""

STREAM_CLEAN_PEOPLE = f"WITH {CLEAN_CTE} SELECT * EXCLUDE (record_id) FROM clean"

STREAM_COUNTRY_TOTALS = f"""
WITH {CLEAN_CTE}
SELECT country, coalesce(continent, 'Other') AS continent, iso3, count(*) AS n_people,
    sum(self_made)::BIGINT AS n_self_made, sum(final_worth) / 1000 AS total_worth_billions
FROM clean LEFT JOIN countries USING (country) WHERE country IS NOT NULL GROUP BY ALL"""

STREAM_REQUEST_COUNTS = f"""
WITH {VALIDATED_CTE}
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, endpoint,
    count(*) AS n_requests, count(*) FILTER (reasons = '') AS n_valid,
    count(*) FILTER (reasons = 'body') AS n_unreadable,
    count(*) FILTER (reasons NOT IN ('', 'body')) AS n_bad_fields
FROM validated GROUP BY ALL"""

STREAM_HOLDOUT_METRICS = """
WITH judged AS (
    SELECT candidate, split_name, make_timestamp(epoch_us(logged_at))::DATE AS log_date,
        if(self_made IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1,
            ((probability > 0.5) = (self_made = 1))::INT, NULL) AS hit,
        if(isfinite(log_worth) AND isfinite(log_worth_predicted),
            log_worth - log_worth_predicted, NULL) AS error
    FROM (SELECT DISTINCT * FROM holdout_predictions)
)
SELECT candidate, split_name, log_date, count(hit) AS n_classified, avg(hit) AS accuracy,
    count(error) AS n_estimated, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM judged GROUP BY ALL"""
