"""Read input tables with their declared schemas and write result tables."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlab.errors import MissingColumnsError, MissingInputError
from cohortlab.sources import files
from cohortlab.sources.schemas import Table
from cohortlab.workspace import run_concurrently


def require_columns(available: Sequence[str], required: Iterable[str]) -> None:
    """Raise an error listing any missing required columns. Extra columns are allowed."""
    missing = set(required) - set(available)
    if missing:
        raise MissingColumnsError(missing, available)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise `MissingInputError` if the input path does not exist."""
    if not files.exists(spark, path):
        raise MissingInputError("The input", [path])


def resolve_schema(spark: SparkSession, path: str, table: Table) -> StructType:
    """Validate the path and columns; return the declared fields present, then any extra fields."""
    require_path(spark, path)
    file_schema = spark.read.parquet(path).schema
    require_columns(file_schema.names, table.required or table.columns)
    declared_schema = StructType.fromDDL(
        ", ".join(
            f"{name} {dtype}"
            for name, dtype in table.columns.items()
            if name in file_schema.names
        )
    )
    return StructType(
        [
            *declared_schema,
            *(field for field in file_schema if field.name not in table.columns),
        ]
    )


def read_path(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the Parquet file or folder at `path` using the schema of `table`."""
    return spark.read.schema(resolve_schema(spark, path, table)).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read `table` from a data folder."""
    return read_path(spark, table.path(data_dir), table)


def write_table(
    df: DataFrame, folder: str, name: str, kind: str = "parquet"
) -> DataFrame:
    """Write a result table and return a DataFrame backed by the written files.

    The write is staged before it replaces an existing table, so a failed run loses no data.
    """
    spark, path = df.sparkSession, f"{folder}/{name}"
    staging_path = f"{folder}/_staging-{uuid.uuid4().hex}"
    df.write.save(staging_path, kind)
    files.archive_existing(spark, path)
    files.move(spark, staging_path, path)
    return spark.read.load(path, kind, df.schema)


def write_tables(
    spark: SparkSession, folder: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and write independent result tables concurrently."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), folder, name)

    written_dfs = run_concurrently(
        spark, *[partial(build_and_write, name) for name in builders]
    )
    return dict(zip(builders, written_dfs, strict=True))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few tuples, such as fitted parameters."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)
