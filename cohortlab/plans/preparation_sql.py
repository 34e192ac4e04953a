"""DuckDB SQL equivalents of the `preparation` queries."""

from cohortlab.plans.inputs_sql import CLEAN_CTE, ENCODED_FULL_DATASET_CTE, FEATURES_CTE

_ENCODED_COLUMNS = "category_enc, country_enc, gender_enc, continent_enc"

PEOPLE_FEATURES = f"""
WITH {FEATURES_CTE}
SELECT record_id, final_worth, age, category, country, gender, self_made, log_worth, age_group,
    wealth_per_decade, continent
FROM feature_table"""

LABEL_ENCODE = (
    f"WITH {ENCODED_FULL_DATASET_CTE} SELECT record_id, {_ENCODED_COLUMNS} FROM coded"
)

MODEL_MATRICES = f"""
WITH {ENCODED_FULL_DATASET_CTE},
known AS (SELECT * FROM coded WHERE age IS NOT NULL AND log_worth IS NOT NULL)
SELECT 'clf' AS model_name, record_id, [age, log_worth, wealth_per_decade, {_ENCODED_COLUMNS}] AS features,
    self_made::DOUBLE AS target
FROM known WHERE wealth_per_decade IS NOT NULL
UNION ALL SELECT 'reg', record_id, [age, self_made, {_ENCODED_COLUMNS}], log_worth FROM known
UNION ALL SELECT 'cluster', record_id, [age, log_worth, self_made, {_ENCODED_COLUMNS}], NULL FROM known"""

_Z_SCORES = ", ".join(
    f"coalesce(({column} - avg({column}) OVER ()) / nullif(stddev_pop({column}) OVER (), 0), 0) AS z_{column}"
    for column in f"age, log_worth, self_made, {_ENCODED_COLUMNS}".split(", ")
)

STANDARDISE_FEATURES = f"""
WITH {ENCODED_FULL_DATASET_CTE}
SELECT record_id, {_Z_SCORES} FROM coded WHERE age IS NOT NULL AND log_worth IS NOT NULL"""

SPLIT_CLASS_BALANCE = f"""
WITH {CLEAN_CTE},
draws AS (
    SELECT count(*) AS n, count(*) FILTER (self_made = 1) AS ones,
        (15 * n + 99) // 100 AS test,
        coalesce((2 * test * ones + n) // nullif(2 * n, 0), 0) AS test_ones,
        n - test AS rest,
        (3 * rest + 16) // 17 AS val,
        coalesce((2 * val * (ones - test_ones) + rest) // nullif(2 * rest, 0), 0) AS val_ones
    FROM clean
),
splits AS (
    SELECT unnest(['train', 'val', 'test']) AS split_name, unnest([rest - val, val, test]) AS size,
        unnest([ones - test_ones - val_ones, val_ones, test_ones]) AS size_of_ones
    FROM draws
)
SELECT split_name, self_made, n_people, n_people / nullif(size, 0) AS class_share
FROM (
    SELECT *, unnest([0, 1]) AS self_made, unnest([size - size_of_ones, size_of_ones]) AS n_people
    FROM splits
)"""
