"""Helpers for building inputs and comparing tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortlab.sources.schemas import Table
from cohortlab.sources.tables import create_small_table


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame from the given rows."""
    return create_small_table(spark, rows, schema).repartition(3)


def records(spark: SparkSession, rows: Iterable[dict], table_def: Table) -> DataFrame:
    """Create a DataFrame from dicts using the table's schema; omitted columns are null."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in table_def.columns.items()
    )
    return table(
        spark, [[row.get(name) for name in table_def.columns] for row in rows], schema
    )


def make_person_record(record_id: int, **overrides) -> dict:
    """Build a synthetic raw person record from default values and `overrides`."""
    defaults = {
        "record_id": record_id,
        "person_name": f"Person {record_id}",
        "final_worth": "1500",
        "category": "Software",
        "country": "Bubormark",
        "age": "50",
        "gender": "F",
        "self_made": "TRUE",
    }
    return defaults | overrides


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with a view for every Parquet table in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    """Return the result of `run_sql` as a pandas DataFrame."""
    return run_sql(sql, data_dir).to_pandas()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from `data_dir` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def copy_data_dir_with_overrides(
    source: str, target: Path, **overrides: list[dict]
) -> str:
    """Copy the `source` data directory to `target`, replacing the rows of the named tables."""
    target.mkdir(exist_ok=True)
    for path in Path(source).glob("*.parquet"):
        if path.stem in overrides:
            arrow_table = pa.Table.from_pylist(
                overrides[path.stem], pq.read_schema(path)
            )
            pq.write_table(arrow_table, target / path.name)
        else:
            (target / path.name).write_bytes(path.read_bytes())
    return str(target)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    utils = df.sparkSession._jvm.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


def collect_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as plain tuples."""
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(
        zip(*[column.to_pylist() for column in arrow_table.columns], strict=True)
    )


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names and rows match the result of running `sql` in DuckDB."""
    expected = run_sql(sql, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_rows(result_df), collect_rows(expected))


def _row_sort_key(row: Sequence) -> list[tuple]:
    def round_floats(value):
        if isinstance(value, list):
            return [round_floats(item) for item in value]
        return float(f"{value:.7g}") if isinstance(value, float) else value

    return [(value is not None, round_floats(value)) for value in row]


def _values_match(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
