"""DuckDB SQL equivalents of the `statistics` queries."""

from cohortlab.plans.inputs_sql import CLEAN_CTE

_RANKED_CTE = f"""{CLEAN_CTE},
ranked AS (
    SELECT record_id, final_worth, abs(final_worth) AS v, count(*) OVER () AS n,
        sum(abs(final_worth)) OVER () AS total,
        row_number() OVER rising AS i, sum(abs(final_worth)) OVER rising AS held,
        row_number() OVER (ORDER BY final_worth DESC) AS falling
    FROM clean WINDOW rising AS (ORDER BY abs(final_worth), record_id)
)"""

_GINI = """if(min(v) < max(v),
    2 * sum(i * v) / nullif(count(*) * sum(v), 0) - (count(*) + 1) / nullif(count(*), 0), 0)"""

GINI_COEFFICIENT = f"""
WITH {_RANKED_CTE}
SELECT count(*) AS n_people, coalesce(sum(v), 0) AS total_magnitude, {_GINI} AS gini FROM ranked"""

LORENZ_CURVE = f"""
WITH {_RANKED_CTE}
SELECT i AS point_no, record_id, i / n AS population_share, held / nullif(total, 0) AS wealth_share
FROM ranked
UNION ALL SELECT 0, NULL, 0, 0 / nullif(total, 0) FROM ranked WHERE i = 1"""

SIGNED_LORENZ_CURVE = f"""
WITH {CLEAN_CTE}
SELECT row_number() OVER rising AS point_no, percent_rank() OVER rising AS population_share,
    sum(final_worth) OVER rising / nullif(sum(final_worth) OVER (), 0) AS wealth_share
FROM clean WINDOW rising AS (ORDER BY final_worth, record_id)"""

LORENZ_CHART_POINTS = f"""
WITH {_RANKED_CTE},
points AS (SELECT unnest(range(1001))::INT AS point_no, n AS size FROM ranked WHERE i = 1)
SELECT point_no, point_no / 1000 AS population_share,
    (held - v + (point_no * n - (i - 1) * 1000) / 1000 * v) / nullif(total, 0) AS wealth_share
FROM points JOIN ranked ON i = least(point_no * size // 1000 + 1, size)"""

TOP_SHARE_BY_COUNT = f"""
WITH {_RANKED_CTE},
cuts AS (
    SELECT *, falling <= greatest(n * top_percent // 100, 1) AS counts
    FROM (SELECT *, unnest([1, 10]) AS top_percent FROM ranked)
)
SELECT top_percent, count(*) FILTER (counts) AS n_top,
    min(final_worth) FILTER (counts) AS cut_worth,
    sum(final_worth) FILTER (counts) AS top_worth,
    100 * top_worth / nullif(sum(final_worth), 0) AS share_pct
FROM cuts GROUP BY top_percent"""

TOP_SHARE_BY_QUANTILE = f"""
WITH {CLEAN_CTE},
cuts AS (
    SELECT final_worth, unnest([1, 10]) AS top_percent,
        unnest((SELECT quantile_cont(final_worth, [0.99, 0.90]) FROM clean)) AS cut_worth
    FROM clean
)
SELECT top_percent, cut_worth, count(*) FILTER (final_worth >= cut_worth) AS n_top,
    sum(final_worth) FILTER (final_worth >= cut_worth) AS top_worth,
    100 * top_worth / nullif(sum(final_worth), 0) AS share_pct
FROM cuts GROUP BY top_percent, cut_worth"""

INEQUALITY_BY_COUNTRY = f"""
WITH {CLEAN_CTE},
ranked AS (
    SELECT *, abs(final_worth) AS v, count(*) OVER (PARTITION BY country) AS n,
        row_number() OVER (PARTITION BY country ORDER BY abs(final_worth)) AS i,
        row_number() OVER (PARTITION BY country ORDER BY final_worth DESC) AS falling
    FROM clean WHERE country IS NOT NULL
)
SELECT country, count(*) AS n_people, median(final_worth) AS median_worth,
    100 * avg(self_made) AS self_made_pct, {_GINI} AS gini,
    100 * sum(final_worth) FILTER (falling <= greatest(n // 100, 1)) / nullif(sum(final_worth), 0)
        AS top_one_pct_share
FROM ranked GROUP BY country"""
