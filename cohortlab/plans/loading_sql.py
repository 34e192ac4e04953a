"""DuckDB reference queries for `loading`."""

from cohortlab.plans.inputs_sql import CLEAN_CTE, flag, number, without_nan
from cohortlab.sources.schemas import PEOPLE

NUMERIC_COERCION = f"""
SELECT record_id, {number("final_worth")} AS final_worth, {number("age")} AS age,
    {number("birth_year")} AS birth_year, {flag("self_made")} AS self_made
FROM people"""

CLEAN_PEOPLE = f"WITH {CLEAN_CTE} SELECT * FROM clean"

CLEAN_AUDIT = f"""
WITH {CLEAN_CTE}
SELECT (SELECT count(*) FROM people) AS rows_loaded,
    (SELECT count(*) FROM typed WHERE final_worth IS NULL) AS rows_without_worth,
    count(category_age) FILTER (age IS NULL) AS ages_from_category,
    count(overall_age) FILTER (age IS NULL AND category_age IS NULL) AS ages_from_overall,
    count(*) - (SELECT count(*) FROM clean) AS repeats_removed,
    (SELECT count(*) FROM clean) AS rows_kept
FROM filled"""

IMPUTED_AGES = f"""
WITH {CLEAN_CTE}
SELECT record_id, category, coalesce(category_age, overall_age) AS age,
    CASE WHEN category_age IS NOT NULL THEN 'category' WHEN overall_age IS NOT NULL THEN 'overall'
    END AS filled_from
FROM filled WHERE filled.age IS NULL"""

DUPLICATE_GROUPS = f"""
WITH {CLEAN_CTE}
SELECT kept_record_id, last_record_id, copies, person_name, final_worth
FROM (
    SELECT min(record_id) AS kept_record_id, max(record_id) AS last_record_id, count(*) AS copies,
        * EXCLUDE (record_id)
    FROM tidied GROUP BY ALL
)
WHERE copies > 1"""

_COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{col}' AS column_name, count(*) - count(cell) AS null_count, count(*) AS n_rows,
        '{dtype}' AS data_type, count(DISTINCT cell) AS n_distinct
    FROM (SELECT {without_nan(col) if dtype == "double" else col} AS cell FROM people)"""
    for col, dtype in PEOPLE.columns.items()
)

MISSING_VALUE_PROFILE = f"""
WITH profiles AS (
    SELECT *, ((20000 * null_count + n_rows) // nullif(2 * n_rows, 0)) / 100 AS null_pct
    FROM ({_COLUMN_PROFILES})
)
SELECT column_name, row_number() OVER (ORDER BY null_pct DESC, column_name)::INT AS place,
    null_count, null_pct, data_type, n_distinct
FROM profiles WHERE null_pct > 0"""
