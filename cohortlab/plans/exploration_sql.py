"""DuckDB reference queries for `exploration`."""

from cohortlab.plans.inputs_sql import CLEAN_CTE, ENCODED_FULL_DATASET_CTE, FEATURES_CTE

EXPLORER_DASHBOARD = f"""
WITH {CLEAN_CTE},
ranked AS (
    SELECT final_worth / 1000 AS worth, self_made, count(*) OVER () AS n,
        row_number() OVER (ORDER BY abs(final_worth)) AS rising,
        row_number() OVER (ORDER BY final_worth DESC) AS falling
    FROM clean
)
SELECT count(*) AS n_people, median(worth) AS median_worth_billions,
    100 * avg(self_made) AS self_made_pct,
    coalesce(2 * sum(rising * abs(worth)) / nullif(max(n) * sum(abs(worth)), 0)
        - (max(n) + 1) / max(n), 0) AS gini,
    100 * sum(worth) FILTER (falling <= greatest(n // 100, 1)) / nullif(sum(worth), 0)
        AS top_one_pct_share
FROM ranked"""

DESCRIBE_EXTENDED = f"WITH {FEATURES_CTE}" + " UNION ALL ".join(f"""
    SELECT '{col}' AS column_name, count({col}) AS n_values, avg({col}) AS mean_value,
        stddev_samp({col}) AS std_dev, min({col}) AS min_value,
        quantile_cont({col}, 0.05) AS p05, quantile_cont({col}, 0.25) AS p25,
        quantile_cont({col}, 0.50) AS p50, quantile_cont({col}, 0.75) AS p75,
        quantile_cont({col}, 0.90) AS p90, quantile_cont({col}, 0.95) AS p95,
        quantile_cont({col}, 0.99) AS p99, max({col}) AS max_value
    FROM feature_table""" for col in ("final_worth", "age", "wealth_per_decade"))

TOP_CATEGORIES_BY_COUNT = f"""
WITH {CLEAN_CTE}
SELECT category, row_number() OVER (ORDER BY count(*) DESC, category)::INT AS place,
    count(*) AS n_people
FROM clean WHERE category IS NOT NULL GROUP BY category QUALIFY place <= 12"""

TOP_CATEGORIES_BY_MEDIAN = f"""
WITH {CLEAN_CTE}
SELECT category, row_number() OVER (ORDER BY median(final_worth) DESC, category)::INT AS place,
    median(final_worth) AS median_worth, avg(final_worth) AS mean_worth, count(*) AS n_people
FROM clean WHERE category IS NOT NULL GROUP BY category QUALIFY place <= 15"""

GENDER_SUMMARY = f"""
WITH {CLEAN_CTE}
SELECT gender, count(*) AS n_people, median(final_worth) AS median_worth,
    ((2000 * sum(self_made) + count(*)) // (2 * count(*))) / 10 AS self_made_pct
FROM clean WHERE gender IS NOT NULL GROUP BY gender"""

SELF_MADE_SUMMARY = f"""
WITH {CLEAN_CTE}
SELECT self_made, if(self_made = 1, 'Self-Made', 'Inherited') AS label, count(*) AS n_people,
    avg(final_worth) AS mean_worth, median(final_worth) AS median_worth
FROM clean GROUP BY self_made"""

COUNTRY_SUMMARY = f"""
WITH {CLEAN_CTE}
SELECT country, count(*) AS n_people, sum(final_worth) AS total_worth,
    median(final_worth) AS median_worth
FROM clean WHERE country IS NOT NULL GROUP BY country"""

COUNTRY_MAP_LAYER = f"""
WITH {CLEAN_CTE}
SELECT country, iso3, count(*) AS n_people, sum(final_worth) / 1000 AS total_worth_billions
FROM clean JOIN countries USING (country) GROUP BY country, iso3"""

GENDER_ORIGIN_HIERARCHY = f"""
WITH {CLEAN_CTE}
SELECT gender, if(self_made = 1, 'Self-Made', 'Inherited') AS label, 2 AS depth,
    count(*) AS n_people, count(*) / sum(count(*)) OVER (PARTITION BY gender) AS share_of_parent
FROM clean WHERE gender IS NOT NULL GROUP BY gender, self_made
UNION ALL
SELECT gender, 'All', 1, count(*), count(*) / sum(count(*)) OVER ()
FROM clean WHERE gender IS NOT NULL GROUP BY gender"""

GENDER_ORIGIN_CROSSTAB = f"""
WITH {CLEAN_CTE}
SELECT gender, count(*) FILTER (self_made = 0) AS n_inherited,
    count(*) FILTER (self_made = 1) AS n_self_made,
    count(*) * sum(sum(1 - self_made)) OVER () / sum(count(*)) OVER () AS expected_inherited,
    count(*) * sum(sum(self_made)) OVER () / sum(count(*)) OVER () AS expected_self_made
FROM clean WHERE gender IS NOT NULL GROUP BY gender"""

TOP_TEN_LEADERBOARD = f"""
WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY final_worth DESC, record_id)::INT AS place, record_id,
    person_name, printf('$%.1fB', round(final_worth / 100) / 10 + 0.0) AS net_worth, category,
    country, if(self_made = 1, 'Yes', 'No') AS self_made, age
FROM clean QUALIFY place <= 10"""

WORTH_SKEWNESS = f"WITH {FEATURES_CTE}" + " UNION ALL ".join(f"""
    SELECT '{col}' AS measure, count({col}) AS n_values, avg({col}) AS mean_value,
        median({col}) AS median_value,
        CASE WHEN count({col}) < 3 THEN NULL WHEN min({col}) = max({col}) THEN 0 ELSE skewness({col})
        END AS skewness
    FROM feature_table""" for col in ("final_worth", "log_worth"))

_CORRELATION_COLUMNS = (
    "final_worth age self_made country_cpi country_life_expectancy country_tax_rate"
    " country_population log_worth wealth_per_decade category_enc country_enc gender_enc"
    " continent_enc"
).split()

CORRELATION_TRIANGLE = f"WITH {ENCODED_FULL_DATASET_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count(*) AS n_pairs,
        if(min({col_a}) < max({col_a}) AND min({col_b}) < max({col_b}), corr({col_a}, {col_b}), NULL) AS correlation
    FROM coded WHERE {col_a} IS NOT NULL AND {col_b} IS NOT NULL"""
    for i, col_a in enumerate(_CORRELATION_COLUMNS)
    for col_b in _CORRELATION_COLUMNS[:i]
)

WORTH_HISTOGRAMS = f"""
WITH {FEATURES_CTE},
long AS (
    SELECT 'final_worth' AS measure, final_worth AS x FROM feature_table
    UNION ALL SELECT 'log_worth', log_worth FROM feature_table WHERE log_worth IS NOT NULL
),
limits AS (SELECT measure, min(x) AS lo, max(x) AS hi FROM long GROUP BY measure),
binned AS (
    SELECT measure, x, if(hi = lo, 0, least(floor(60 * (x - lo) / (hi - lo)), 59))::INT AS bin
    FROM long JOIN limits USING (measure)
)
SELECT measure, bin, lo + bin * (hi - lo) / 60 AS bin_low,
    lo + (bin + 1) * (hi - lo) / 60 AS bin_high, count(x) AS n_people
FROM (SELECT *, unnest(range(60))::INT AS bin FROM limits) LEFT JOIN binned USING (measure, bin)
GROUP BY measure, bin, lo, hi"""

LOG_WORTH_HISTOGRAM_BY_ORIGIN = f"""
WITH {CLEAN_CTE},
logs AS (SELECT self_made, ln(1 + final_worth / 1000) AS x FROM clean WHERE final_worth > -1000),
ranged AS (SELECT *, min(x) OVER () AS lo, max(x) OVER () AS hi FROM logs),
binned AS (
    SELECT self_made, x, if(hi = lo, 0, least(floor(50 * (x - lo) / (hi - lo)), 49))::INT AS bin
    FROM ranged
),
grid AS (
    SELECT *, unnest(range(50))::INT AS bin
    FROM (SELECT *, unnest([0, 1]) AS self_made FROM (SELECT DISTINCT lo, hi FROM ranged))
)
SELECT self_made, bin, lo + bin * (hi - lo) / 50 AS bin_low,
    lo + (bin + 1) * (hi - lo) / 50 AS bin_high, count(x) AS n_people
FROM grid LEFT JOIN binned USING (self_made, bin) GROUP BY self_made, bin, lo, hi"""


def _box_plot_sql(group_keys: str, source_query: str) -> str:
    return f"""
WITH {FEATURES_CTE},
boxed AS ({source_query}),
quartiles AS (
    SELECT {group_keys}, quantile_cont(x, 0.25) AS q1, median(x) AS q2, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM boxed GROUP BY {group_keys}
)
SELECT {group_keys}, count(*) AS n_values, q1, q2, q3,
    min(x) FILTER (x >= low) AS whisker_low, max(x) FILTER (x <= high) AS whisker_high,
    count(*) FILTER (x < low) AS n_below, count(*) FILTER (x > high) AS n_above
FROM boxed JOIN quartiles USING ({group_keys}) WHERE x IS NOT NULL GROUP BY ALL"""


AGE_BOX_BY_ORIGIN = _box_plot_sql("self_made", "SELECT self_made, age AS x FROM clean")

LOG_WORTH_BOX_BY_AGE_GROUP = _box_plot_sql(
    "age_group, group_order",
    """SELECT age_group, log_worth AS x,
        list_position(['<40', '40-54', '55-64', '65-79', '80+'], age_group) AS group_order
    FROM feature_table""",
)
