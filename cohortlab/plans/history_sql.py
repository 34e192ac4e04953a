"""DuckDB reference queries for `history`."""

ARTIFACT_CHECK = """
WITH folders AS (
    SELECT run_id, list(file_name) AS names, max(written_at) AS last_written
    FROM run_files GROUP BY run_id
),
checked AS (
    SELECT *, list_filter(
        ['classifier.model', 'regressor.model', 'clusterer.model', 'feature_encoder.model',
            'feature_cols.json', 'metrics.json'],
        lambda name: NOT list_contains(names, name)) AS missing
    FROM folders
)
SELECT run_id, if(len(missing) = 0, 'ok', 'unavailable') AS status,
    coalesce(array_to_string(missing, ','), '') AS missing_files,
    len(names) AS n_files, last_written
FROM checked"""
