"""Tests for ingesting CSV deliveries. Records are synthetic; some are deliberately malformed."""

import csv
import io

import pytest

from cohortlab.jobs import ingest
from cohortlab.operators import deliveries
from cohortlab.plans import loading, loading_sql
from cohortlab.sources import schemas
from tests.support import (
    assert_same_rows,
    copy_data_dir_with_overrides,
    records,
    collect_rows,
    run_sql,
    read_table_rows,
)

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER = "personName,finalWorth,category,country,age,gender,selfMade"
REQUIRED_COLUMNS = "age,category,country,finalWorth,gender,personName,selfMade"


def create_csv_lines_df(spark, **files):
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines)
        if text is not None
    ]
    return records(
        spark, [row | {"line_id": i} for i, row in enumerate(rows)], schemas.PEOPLE_CSV
    )


def test_validates_headers(spark):
    lines_df = create_csv_lines_df(
        spark,
        marked=[BOM + '"age",' + HEADER, "a", "", '"cut'],
        cased=[HEADER.replace("age", "Age").replace("gender", " gender")],
        absent=[None, "a"],
        empty=[""],
        broken=[HEADER + ',"x'],
    )
    expected = [
        ("marked", True, "", REQUIRED_COLUMNS, 2),
        (
            "cased",
            False,
            "age,gender",
            " gender,Age,category,country,finalWorth,personName,selfMade",
            0,
        ),
        ("absent", False, REQUIRED_COLUMNS, "", 1),
        ("empty", False, REQUIRED_COLUMNS, "", 0),
        ("broken", False, REQUIRED_COLUMNS, "", 0),
    ]
    assert_same_rows(
        collect_rows(
            deliveries.build_header_report(deliveries.check_headers(lines_df))
        ),
        expected,
    )


def test_parses_valid_records_and_reports_malformed_records(spark, either_size):
    long_name = 'x""' * 30_000
    valid_cases = {
        '"A, ""B""\nC", 12 ,"",,n/a,F,1,second age': ('A, "B"\nC', " 12 ", None, "n/a"),
        "Short,5": ("Short", "5", None, None),
        ",": (None, None, None, None),
        f'"{long_name}",7': (long_name.replace('""', '"'), "7", None, None),
        HEADER: ("personName", "finalWorth", "category", "age"),
    }
    malformed_lines = ['A,"cut off', 'A"B,1', '"A"B,1', ' "A",1', "1,2,3,4,5,6,7,8,"]
    lines_df = create_csv_lines_df(
        spark,
        good=[HEADER + ",age", *valid_cases, "", *malformed_lines],
        refused=["age", "40"],
    )
    parsed_df = deliveries.parse_records(lines_df, deliveries.check_headers(lines_df))
    valid_df = deliveries.get_valid_records(parsed_df).select(
        "person_name", "final_worth", "category", "age", "job_title"
    )
    assert_same_rows(
        collect_rows(valid_df), [(*values, None) for values in valid_cases.values()]
    )
    assert {
        row.line_text for row in deliveries.get_malformed_records(parsed_df).collect()
    } == set(malformed_lines)


@pytest.fixture(scope="module")
def read_by_python(medium_data) -> list[dict]:
    def parse_fields(text):
        try:
            return next(csv.reader(io.StringIO(text, newline=""), strict=True), [])
        except csv.Error:
            return []

    lines = read_table_rows(medium_data, "people_csv")
    headers = {
        row["file_name"]: parse_fields(row["line_text"].lstrip(BOM))
        for row in lines
        if not row["line_no"]
    }
    parsed_rows = []
    for line in lines:
        header = headers[line["file_name"]]
        values = parse_fields(line["line_text"])
        is_accepted = set(HEADER.split(",")) <= set(header)
        if is_accepted and line["line_no"] and 0 < len(values) <= len(header):
            values_by_name = dict(zip(header, values, strict=False))
            columns = {
                column: values_by_name.get(name) or None
                for name, column in schemas.CSV_HEADERS.items()
            }
            parsed_rows.append(
                {"line_id": line["line_id"], "file_name": line["file_name"]} | columns
            )
    return parsed_rows


def test_csv_load_matches_python_csv_module(spark, medium_data, read_by_python):
    expected = [tuple(row.values()) for row in read_by_python]
    assert_same_rows(collect_rows(loading.csv_load(spark, medium_data)), expected)


def test_ingest_cleans_records_writes_reports_and_overwrites_output(
    spark, medium_data, read_by_python, tmp_path
):
    people_rows = [
        row
        | {"record_id": row["line_id"], "list_rank": None, "notes": row["list_rank"]}
        for row in read_by_python
    ]
    data_dir = copy_data_dir_with_overrides(
        medium_data, tmp_path / "data", people=people_rows
    )
    columns = """record_id, person_name, final_worth, category, country, age, gender, self_made,
        birth_year, notes, organization, job_title"""
    expected = collect_rows(
        run_sql(f"SELECT {columns} FROM ({loading_sql.CLEAN_PEOPLE})", data_dir)
    )
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        clean_df = ingest.clean_deliveries(
            spark, schemas.PEOPLE_CSV.path(medium_data), output_dir
        )
    assert_same_rows(collect_rows(clean_df), expected)
    audit = spark.read.parquet(f"{output_dir}/clean_audit").first()
    assert (audit.rows_loaded, audit.rows_kept) == (len(read_by_python), len(expected))
    rejected_df = loading.csv_header_check(spark, medium_data).filter("not accepted")
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{output_dir}/refused_files")),
        collect_rows(rejected_df),
    )
    assert spark.read.parquet(f"{output_dir}/malformed_records").first().line_no > 0
