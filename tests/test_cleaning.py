"""Tests for loading and cleaning raw data. Records are synthetic; some are deliberately invalid."""

import math

import pytest

from cohortlab.errors import MissingColumnsError, MissingInputError
from cohortlab.jobs.ingest import load_people
from cohortlab.operators import features, profiling
from cohortlab.operators.cleaning import Cleaning
from cohortlab.roles import ColumnRoles
from cohortlab.sources import schemas
from cohortlab.sources.geography import read_countries
from tests.support import (
    assert_same_rows,
    make_person_record,
    records,
    collect_rows,
    table,
)


def cleaning(spark, *people) -> Cleaning:
    return Cleaning(records(spark, people, schemas.PEOPLE))


def test_imputes_ages_by_raw_category_with_overall_fallback(spark, either_size):
    result = cleaning(
        spark,
        make_person_record(1, category="A", age="30"),
        make_person_record(2, category="A", age="41"),
        make_person_record(3, category="A", age="old"),
        make_person_record(4, category="A", age="inf"),
        make_person_record(5, category="A", age="99", final_worth="n/a"),
        make_person_record(6, category="A ", age=None),
        make_person_record(7, category=None, age="90"),
        make_person_record(8, category=None, age="80"),
        make_person_record(9, category=None, age=None),
        make_person_record(10, category="A", age=None, final_worth=None),
    )
    expected = [
        (3, "A", 35.5, "category"),
        (4, "A", 35.5, "category"),
        (6, "A ", 38.25, "overall"),
        (9, None, 38.25, "overall"),
    ]
    assert_same_rows(collect_rows(result.filled_ages()), expected)
    assert dict(collect_rows(result.rows(["age"])))[7] == 90
    assert collect_rows(result.audit()) == [(10, 2, 2, 2, 0, 8)]


def test_skips_imputation_when_all_ages_are_null(spark):
    result = cleaning(spark, make_person_record(1, age=None))
    assert collect_rows(result.filled_ages()) == [(1, "Software", None, None)]
    assert collect_rows(result.audit()) == [(1, 0, 0, 0, 0, 1)]


def test_deduplication_is_independent_of_selected_columns(spark):
    notes = "n" * 20_000
    original = make_person_record(
        5, notes=notes + "a", country_tax_rate=0.0, city="Oldport"
    )
    result = cleaning(
        spark,
        original,
        original
        | {
            "record_id": 2,
            "final_worth": "+1.5e3",
            "self_made": "1",
            "gender": "\tF\xa0",
        },
        original
        | {
            "record_id": 9,
            "country_cpi": math.nan,
            "country_tax_rate": -0.0,
            "age": None,
        },
        original | {"record_id": 10, "notes": notes + "b"},
        original | {"record_id": 11, "gender": "f"},
        original | {"record_id": 12, "job_title": " "},
        original | {"record_id": 13, "city": None, "organization": "Oldport"},
    )
    for columns in (None, [], ["final_worth", "gender"]):
        assert {row[0] for row in collect_rows(result.rows(columns))} == {
            2,
            10,
            11,
            12,
            13,
        }
    assert collect_rows(result.repeats()) == [(2, 9, 3, "Person 5", 1500.0)]


def test_derived_columns_are_null_where_undefined(spark):
    people = [
        make_person_record(1, final_worth="0", age="0", country="Peru"),
        make_person_record(2, final_worth="-1", age="120", country="peru"),
        make_person_record(3, final_worth="99", age="45", country=None),
        make_person_record(4, final_worth="inf"),
    ]
    features_df = features.derive_features(
        cleaning(spark, *people).rows(), read_countries(spark)
    )
    derived_df = features_df.select(
        "record_id", "log_worth", "age_group", "wealth_per_decade", "continent"
    )
    expected = [
        (1, 0.0, "<40", None, "South America"),
        (2, None, None, -1 / 12, "Other"),
        (3, math.log(100), "40-54", 22.0, "Other"),
    ]
    assert_same_rows(collect_rows(derived_df), expected)


def test_supports_custom_column_names_and_typed_columns(spark):
    raw_df = spark.sql(
        "select 1 k, ' A' who, 2.5D sum, 'T' trade, 'L' land, 40 years, 'F' g, true own, ' x' `a.b`"
    )
    roles = ColumnRoles("k", "who", "sum", "trade", "land", "years", "g", "own")
    assert collect_rows(Cleaning(raw_df, roles).rows()) == [
        (1, "A", 2.5, "T", "L", 40.0, "F", 1, "x")
    ]


def test_missing_input_error_includes_path(spark, tmp_path):
    for name in ("nobody.parquet", "nobody.csv"):
        with pytest.raises(MissingInputError, match=name):
            load_people(spark, str(tmp_path / name), str(tmp_path))


def test_reports_missing_columns_and_allows_extra_columns(spark, tmp_path):
    raw_df = (
        records(spark, [make_person_record(1)], schemas.PEOPLE)
        .drop("notes")
        .selectExpr("*", "7 as extra")
    )
    raw_df.write.parquet(str(tmp_path / "wide"))
    raw_df.drop("age", "gender").write.parquet(str(tmp_path / "narrow"))
    wide_df = load_people(spark, str(tmp_path / "wide"), str(tmp_path))
    assert Cleaning(wide_df).rows().first().extra == 7
    with pytest.raises(
        MissingColumnsError, match="missing: age, gender. Available .* extra"
    ):
        load_people(spark, str(tmp_path / "narrow"), str(tmp_path))


def test_casts_only_fully_numeric_string_columns(spark):
    raw_df = table(
        spark,
        [(" 1.5", "1", None, "7"), (None, "$2", None, "8")],
        "a string, b string, c string, d string",
    )
    assert profiling.numeric_columns(
        profiling.cast_numeric_columns(raw_df, ["a", "b", "c"])
    ) == ["a"]


def test_reads_csv_fields_as_strings(spark, tmp_path):
    path = tmp_path / "list of people.csv"
    record = '"Ann ""Bo""\nCe",1200,"Food, Drink",Peru,n/a,F,True,x\n'
    path.write_text(
        "personName,finalWorth,category,country,age,gender,selfMade,more\n" + 2 * record
    )
    clean_df = Cleaning(load_people(spark, str(path), str(tmp_path))).rows()
    assert collect_rows(clean_df) == [
        (0, 'Ann "Bo"\nCe', 1200.0, "Food, Drink", "Peru", None, "F", 1, "x")
    ]
