"""DuckDB SQL equivalents of the `scoring` queries."""

from cohortlab.plans.inputs_sql import (
    SAVED_RELEASE_CTE,
    coded,
    derive_features_sql,
    finite,
    margins,
    nearest_segment_sql,
    trim,
)

VALIDATED_CTE = f"""
documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
    FROM (SELECT DISTINCT * FROM score_requests)
),
sent AS (
    SELECT request_id, received_at, endpoint, doc,
        {finite("(doc ->> 'finalWorth')")} AS worth_billions,
        {finite("(doc ->> 'age')")} AS age,
        if(json_type(doc, 'category') = 'VARCHAR', {trim("(doc ->> 'category')")}, NULL)
            AS category,
        if(json_type(doc, 'country') = 'VARCHAR', {trim("(doc ->> 'country')")}, NULL) AS country,
        doc ->> 'gender' AS gender
    FROM documents
),
validated AS (
    SELECT * EXCLUDE (doc), if(doc IS NULL, 'body', concat_ws(',',
        if(worth_billions > 0, NULL, 'finalWorth'), if(age > 0 AND age < 130, NULL, 'age'),
        if(category <> '', NULL, 'category'), if(country <> '', NULL, 'country'),
        if(gender IN ('M', 'F'), NULL, 'gender'))) AS reasons
    FROM sent
),
accepted AS (SELECT request_id AS id, * FROM validated WHERE reasons = '')"""


def _request_features_cte(source: str) -> str:
    return f"""{SAVED_RELEASE_CTE},
in_millions AS (SELECT *, worth_billions * 1000 AS final_worth FROM {source}),
measured AS ({derive_features_sql("in_millions")}),
coded AS ({coded("measured", "saved_codes")})"""


def _responses_cte(source: str) -> str:
    return f"""{_request_features_cte(source)},
{margins("origin", "(SELECT *, NULL::INT AS self_made FROM coded)", "clf")},
judged AS (SELECT coded.*, (margin > 0)::INT AS self_made FROM coded JOIN origin USING (id)),
{margins("worth", "judged", "reg")},
placed AS ({nearest_segment_sql("judged")}),
replies AS (
    SELECT judged.*, 1 / (1 + exp(-origin.margin)) AS exact_probability,
        (exp(worth.margin) - 1) / 1000 AS exact_billions,
        round(exact_probability, 4) AS probability, self_made AS prediction,
        if(self_made = 1, 'Self-Made', 'Inherited') AS label,
        round(worth.margin, 4) AS log_worth_predicted,
        round(exact_billions, 4) AS worth_billion_usd,
        segment, (SELECT max(len(centres))::INT FROM saved_segments) AS n_clusters,
        (SELECT round(quality, 4) FROM saved_manifest WHERE model_name = 'cluster') AS silhouette
    FROM judged JOIN origin USING (id) JOIN worth USING (id) JOIN placed USING (id)
)"""


RESPONSES_CTE = f"{VALIDATED_CTE}, {_responses_cte('accepted')}"

REQUEST_VALIDATION = f"""
WITH {VALIDATED_CTE}
SELECT request_id, validated.reasons = '' AS is_valid, validated.reasons, accepted.worth_billions,
    accepted.age, accepted.category, accepted.country, accepted.gender
FROM validated LEFT JOIN accepted USING (request_id)"""

REQUEST_FEATURES = f"""
WITH {VALIDATED_CTE}, {_request_features_cte("accepted")}
SELECT request_id, final_worth, age, log_worth, wealth_per_decade, age_group, continent,
    category_enc, country_enc, gender_enc, continent_enc
FROM coded"""

UNKNOWN_VALUE_REPORT = f"""
WITH {VALIDATED_CTE}, {_request_features_cte("accepted")}
SELECT field_name, field_value, count(*) AS n_requests,
    count(*) / (SELECT count(*) FROM accepted) AS share,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (
    SELECT received_at, unnest(['category', 'country', 'gender', 'continent']) AS field_name,
        unnest([category, country, gender, continent]) AS field_value
    FROM measured
) ANTI JOIN saved_codes USING (field_name, field_value)
GROUP BY field_name, field_value"""

SCORE_ALL_MODELS = f"""
WITH RECURSIVE {RESPONSES_CTE}
SELECT request_id, probability, prediction, label, log_worth_predicted, worth_billion_usd, segment,
    n_clusters, silhouette
FROM replies"""

SCORE_SELF_MADE = f"""
WITH RECURSIVE {RESPONSES_CTE}
SELECT request_id, probability, prediction, label,
    CASE WHEN probability >= 0.6 THEN 'high' WHEN probability >= 0.35 THEN 'medium' ELSE 'low'
    END AS band
FROM replies WHERE endpoint = '/predict/self-made'"""

SCORE_WORTH = f"""
WITH RECURSIVE {RESPONSES_CTE}
SELECT request_id, log_worth_predicted, worth_billion_usd, self_made AS self_made_used
FROM replies WHERE endpoint = '/predict/worth'"""

SCORE_SEGMENT = f"""
WITH RECURSIVE {RESPONSES_CTE}
SELECT request_id, segment, n_clusters, silhouette
FROM replies WHERE endpoint = '/predict/cluster'"""

SEGMENT_DEMAND = f"""
WITH RECURSIVE {RESPONSES_CTE}
SELECT segment,
    ['Emerging Wealth', 'Mid-Tier Magnate', 'Upper Echelon', 'Ultra-High Net Worth'][segment + 1]
        AS segment_name,
    count(*) AS n_requests, avg(exact_probability) AS mean_probability,
    avg(worth_billions) AS mean_stated_billions, avg(exact_billions) AS mean_expected_billions
FROM replies GROUP BY segment"""

SCENARIO_GRID = f"""
WITH RECURSIVE {VALIDATED_CTE},
commonest AS (
    SELECT category, country FROM accepted GROUP BY category, country
    ORDER BY count(*) DESC, category, country LIMIT 1
),
grid AS (
    SELECT id, category, country, 1 + id // 152 / 2 AS worth_billions,
        (25 + id // 2 % 76)::INT AS age, if(id % 2 = 0, 'M', 'F') AS gender
    FROM (SELECT *, unnest(range(399 * 76 * 2)) AS id FROM commonest)
),
{_responses_cte("grid")}
SELECT worth_billions, age, gender, category, country, probability, prediction, worth_billion_usd,
    segment
FROM replies"""
