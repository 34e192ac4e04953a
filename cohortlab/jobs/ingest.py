"""Ingest and clean people datasets, with an audit trail for dropped rows."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlab.errors import MissingColumnsError
from cohortlab.operators import deliveries
from cohortlab.operators.cleaning import Cleaning
from cohortlab.roles import PEOPLE, ColumnRoles
from cohortlab.sources import csv_files, schemas
from cohortlab.sources.tables import read_path, write_table
from cohortlab.workspace import run_concurrently, materialise, materialise_parquet

log = logging.getLogger(__name__)

_MAX_LOGGED_REJECTIONS = 20


def load_people(spark: SparkSession, people: str, output: str) -> DataFrame:
    """Read raw people data from Parquet, or from CSV with all columns as strings.

    Each CSV file is parsed using its own header, and a missing required column fails the job.
    Records with invalid quoting or extra fields are counted and written to `malformed_records`.
    """
    if not csv_files.contains_csv(spark, people):
        return read_path(spark, people, schemas.PEOPLE)
    lines_df = csv_files.read_records(spark, people)
    headers_df = materialise(deliveries.check_headers(lines_df))
    if invalid_header := headers_df.filter("not accepted").orderBy("file_name").first():
        raise MissingColumnsError(
            invalid_header.missing_columns.split(","),
            invalid_header.names,
            invalid_header.file_name,
        )
    parsed_df = materialise(
        deliveries.parse_records(
            lines_df, headers_df, deliveries.build_column_mapping(headers_df)
        )
    )
    _quarantine_malformed(parsed_df, output)
    return (
        deliveries.get_valid_records(parsed_df)
        .drop("file_name")
        .withColumnRenamed("line_id", PEOPLE.id)
    )


def _quarantine_malformed(parsed_df: DataFrame, output: str) -> None:
    malformed_df = write_table(
        deliveries.get_malformed_records(parsed_df), output, "malformed_records"
    )
    if n_malformed := malformed_df.count():
        log.warning(
            "Left out %d malformed records; see %s/malformed_records",
            n_malformed,
            output,
        )


def materialise_and_audit(
    cleaning: Cleaning, columns: Sequence[str], output: str
) -> DataFrame:
    """Materialise `columns` of the cleaned data for repeated scans, and write `clean_audit`."""
    clean_df = materialise_parquet(cleaning.rows(columns), "clean")
    _write_clean_audit(cleaning, clean_df, output)
    return clean_df


def _write_clean(cleaning: Cleaning, output: str) -> DataFrame:
    clean_df = write_table(cleaning.rows(), output, "clean_people")
    _write_clean_audit(cleaning, clean_df, output)
    return clean_df


def _write_clean_audit(cleaning: Cleaning, clean_df: DataFrame, output: str) -> None:
    audit_df = write_table(cleaning.audit(clean_df), output, "clean_audit")
    log.info("Cleaned the list: %s", audit_df.first().asDict())


def clean_list(spark: SparkSession, people: str, output: str) -> DataFrame:
    """Clean a raw dataset, write `clean_people` and `clean_audit`, and return `clean_people`."""
    return _write_clean(Cleaning(load_people(spark, people, output)), output)


def load_csv_files(spark: SparkSession, records: str, output: str) -> DataFrame:
    """Parse CSV files, or a table of CSV records, into one DataFrame using each file's header.

    Writes `refused_files`, listing missing and available columns, and `malformed_records`.
    """
    if csv_files.contains_csv(spark, records):
        lines_df = csv_files.read_records(spark, records)
    else:
        lines_df = read_path(spark, records, schemas.PEOPLE_CSV)
    headers_df = materialise(deliveries.check_headers(lines_df))
    parsed_df = materialise(deliveries.parse_records(lines_df, headers_df))
    rejected_files_df = deliveries.build_header_report(
        headers_df.filter("not accepted")
    )
    run_concurrently(
        spark,
        lambda: write_table(rejected_files_df, output, "refused_files"),
        lambda: _quarantine_malformed(parsed_df, output),
    )
    for row in rejected_files_df.head(_MAX_LOGGED_REJECTIONS):
        log.warning(
            "Refused %s: it lacks %s and has %s",
            row.file_name,
            row.missing_columns,
            row.available_columns,
        )
    return deliveries.get_valid_records(parsed_df)


def clean_deliveries(spark: SparkSession, records: str, output: str) -> DataFrame:
    """Load CSV files and clean them as a single dataset. Rerunning overwrites the output tables."""
    raw_df = load_csv_files(spark, records, output).drop("file_name")
    return _write_clean(Cleaning(raw_df, ColumnRoles(id="line_id")), output)
