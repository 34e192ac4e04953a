"""Shared CTEs and SQL builders for the DuckDB reference queries, written for clarity, not speed."""


def trim(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace from `expr`."""
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def number(expr: str) -> str:
    """Build SQL that parses `expr` as a double, accepting decimal numbers and infinity."""
    pattern = r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))"
    return f"try_cast(regexp_extract({trim(expr)}, '^(?:{pattern})$') AS DOUBLE)"


def finite(expr: str) -> str:
    """Build SQL that parses `expr` as a double, returning null unless it is finite."""
    return f"CASE WHEN isfinite({number(expr)}) THEN {number(expr)} END"


def without_nan(expr: str) -> str:
    """Build SQL that replaces NaN in `expr` with null."""
    return f"if(isnan({expr}), NULL, {expr})"


def flag(expr: str) -> str:
    """Build SQL that parses `expr` as a 0/1 flag."""
    return f"CASE WHEN lower({trim(expr)}) = 'true' OR {finite(expr)} <> 0 THEN 1 ELSE 0 END"


def derive_features_sql(table: str) -> str:
    """Build SQL that adds the four derived feature columns to `table`."""
    return f"""
    SELECT t.*,
        CASE WHEN final_worth > -1 THEN ln(1 + final_worth) END AS log_worth,
        CASE WHEN age < 0 THEN NULL WHEN age < 40 THEN '<40' WHEN age < 55 THEN '40-54'
            WHEN age < 65 THEN '55-64' WHEN age < 80 THEN '65-79' WHEN age < 120 THEN '80+'
        END AS age_group,
        final_worth / nullif(age / 10, 0) AS wealth_per_decade,
        coalesce(countries.continent, 'Other') AS continent
    FROM {table} t LEFT JOIN countries ON t.country = countries.country"""


def coded(table: str, codes_table: str) -> str:
    """Build SQL that label-encodes the categorical columns of `table` using `codes_table`."""
    categorical_cols = ("category", "country", "gender", "continent")
    select_list = ", ".join(
        f"coalesce({col}_code.code, -1)::DOUBLE AS {col}_enc"
        for col in categorical_cols
    )
    joins = " ".join(
        f"""LEFT JOIN {codes_table} {col}_code
            ON {col}_code.field_name = '{col}' AND {col}_code.field_value = coalesce(t.{col}, 'nan')"""
        for col in categorical_cols
    )
    return f"SELECT t.*, {select_list} FROM {table} t {joins}"


def margins(cte_name: str, table: str, model_name: str) -> str:
    """Build recursive CTEs that score `table` with a saved model.

    The final CTE, `cte_name`, holds the `margin` for each `id`.
    """
    return f"""
{cte_name}_inputs AS (
    SELECT id, list_transform(features, lambda f: {feature_value("f")}) AS inputs
    FROM {table} JOIN saved_manifest ON model_name = '{model_name}'
),
{cte_name}_walk AS (
    SELECT id, inputs, tree_id, 0 AS node
    FROM {cte_name}_inputs JOIN saved_trees ON model_name = '{model_name}'
    UNION ALL
    SELECT id, inputs, tree_id, if(inputs[feature_pos + 1] < threshold, left_node, right_node)
    FROM {cte_name}_walk JOIN saved_nodes USING (tree_id, node) WHERE feature_pos >= 0
),
{cte_name} AS (
    SELECT id, sum(leaf_value)
        + (SELECT base_score FROM saved_manifest WHERE model_name = '{model_name}') AS margin
    FROM {cte_name}_walk JOIN saved_nodes USING (tree_id, node) WHERE feature_pos < 0 GROUP BY id
)"""


def feature_value(name_expr: str) -> str:
    """Build a CASE expression that selects the feature column named by `name_expr`."""
    features = ["age", "log_worth", "wealth_per_decade", "self_made"]
    features += ["category_enc", "country_enc", "gender_enc", "continent_enc"]
    return (
        f"CASE {name_expr} "
        + " ".join(f"WHEN '{col}' THEN {col}" for col in features)
        + " END"
    )


def nearest_segment_sql(table: str) -> str:
    """Build SQL that assigns each `id` in `table` the `segment` of its nearest saved centroid."""
    return f"""
    SELECT id, first(segment ORDER BY distance, segment)::INT AS segment
    FROM (
        SELECT id, segment,
            sum(pow(({feature_value("feature")} - feature_mean) / feature_scale - centre, 2))
                AS distance
        FROM (
            SELECT *, unnest(centres) AS centre, generate_subscripts(centres, 1) - 1 AS segment
            FROM (
                SELECT *, unnest((SELECT list(s) FROM saved_segments s), recursive := true)
                FROM {table}
            )
        )
        GROUP BY id, segment
    )
    GROUP BY id"""


CLEAN_CTE = f"""
typed AS (
    SELECT * REPLACE (
        {finite("final_worth")} AS final_worth,
        {finite("age")} AS age,
        {finite("birth_year")} AS birth_year,
        {flag("self_made")} AS self_made,
        {without_nan("country_cpi")} AS country_cpi,
        {without_nan("country_life_expectancy")} AS country_life_expectancy,
        {without_nan("country_tax_rate")} AS country_tax_rate
    )
    FROM people
),
by_category AS (
    SELECT *, if(category IS NULL, NULL, median(age) OVER (PARTITION BY category)) AS category_age
    FROM typed WHERE final_worth IS NOT NULL
),
filled AS (SELECT *, median(coalesce(age, category_age)) OVER () AS overall_age FROM by_category),
tidied AS (
    SELECT * EXCLUDE (category_age, overall_age) REPLACE (
        coalesce(age, category_age, overall_age) AS age,
        {trim("person_name")} AS person_name,
        {trim("category")} AS category,
        {trim("country")} AS country,
        {trim("gender")} AS gender,
        {trim("city")} AS city,
        {trim("organization")} AS organization,
        {trim("job_title")} AS job_title,
        {trim("notes")} AS notes
    )
    FROM filled
),
clean AS (SELECT min(record_id) AS record_id, * EXCLUDE (record_id) FROM tidied GROUP BY ALL)"""

FEATURES_CTE = f"{CLEAN_CTE},\nfeature_table AS ({derive_features_sql('clean')})"

ENCODED_FULL_DATASET_CTE = f"""{FEATURES_CTE},
own_codes AS (
    SELECT *, row_number() OVER (PARTITION BY field_name ORDER BY field_value) - 1 AS code
    FROM (
        SELECT DISTINCT unnest(['category', 'country', 'gender', 'continent']) AS field_name,
            unnest(list_transform([category, country, gender, continent],
                lambda x: coalesce(x, 'nan'))) AS field_value
        FROM feature_table
    )
),
coded AS ({coded("feature_table", "own_codes")})"""

SAVED_RELEASE_CTE = """
saved_codes AS (
    SELECT field_name, unnest(known_values) AS field_value,
        generate_subscripts(known_values, 1) - 1 AS code
    FROM saved_vocabularies
),
saved_nodes AS (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
    FROM saved_trees
)"""
