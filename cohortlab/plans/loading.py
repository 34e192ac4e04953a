"""Queries that ingest, profile and clean the people dataset."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.jobs import ingest
from cohortlab.operators import cleaning, deliveries, profiling
from cohortlab.operators.cleaning import Cleaning
from cohortlab.plans.inputs import read_raw_people
from cohortlab.sources import schemas
from cohortlab.sources.tables import read_table
from cohortlab.workspace import new_folder


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV header against the required columns, listing missing and present ones."""
    lines = read_table(spark, data_dir, schemas.PEOPLE_CSV)
    return deliveries.build_header_report(deliveries.check_headers(lines))


def csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed records from all accepted CSV files into one table of string columns."""
    input_path = schemas.PEOPLE_CSV.path(data_dir)
    return ingest.load_csv_files(spark, input_path, new_folder(spark, "load"))


def csv_to_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files, clean the combined records and write them as one typed table."""
    input_path = schemas.PEOPLE_CSV.path(data_dir)
    return ingest.clean_deliveries(spark, input_path, new_folder(spark, "load"))


def numeric_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric and flag string columns of each raw row."""
    return cleaning.coerce_numbers(read_raw_people(spark, data_dir))


def clean_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the full dataset: cast types, impute ages, trim strings and deduplicate."""
    return ingest.clean_list(
        spark, schemas.PEOPLE.path(data_dir), new_folder(spark, "clean")
    )


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows loaded, dropped, imputed, removed as duplicates and kept during cleaning."""
    return Cleaning(read_raw_people(spark, data_dir)).audit()


def imputed_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with an imputed age and its source (category or overall median)."""
    return Cleaning(read_raw_people(spark, data_dir)).filled_ages()


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group of duplicate records with the ID of the record that is kept."""
    return Cleaning(read_raw_people(spark, data_dir)).repeats()


def median_ages_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute non-null and null age counts and the approximate median age per category."""
    return cleaning.estimate_median_ages(read_raw_people(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns with missing values, ranked by descending null percentage."""
    return profiling.missing_values(read_raw_people(spark, data_dir))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null count and approximate distinct count of each raw column."""
    return profiling.approx_distinct_counts(read_raw_people(spark, data_dir))
