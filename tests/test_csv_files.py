"""Tests for reading CSV files from disk. Records are synthetic; some are deliberately malformed."""

import csv
import gzip
import random

import pytest

from cohortlab.errors import MissingColumnsError
from cohortlab.jobs import ingest
from cohortlab.workspace import setting
from tests.support import assert_same_rows, collect_rows

HEADER = "personName,finalWorth,category,country,age,gender,selfMade"


@pytest.fixture
def folder(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lines = [
        HEADER,
        "Surplus,1,200,Tech,US,40,M,1",
        '"Unclosed,300,Tech,US,41,M,1',
        "Next,400,Tech,US,42,F,0",
        '"Two\n\nlines",500,"Food, Drink",US,43,F,1',
        'Stray",600,Tech,US,44,M,1',
    ]
    (input_dir / "a.csv").write_text("\n".join(lines))
    reversed_header = ",".join(reversed(HEADER.split(",")))
    text = f"{reversed_header},defect\r\n1,M,45,Peru,Mining,700,Other,none\r\n"
    (input_dir / "b.csv.gz").write_bytes(gzip.compress(text.encode("utf-8-sig")))
    (input_dir / "readme.txt").write_text("not a delivery")
    return input_dir


def test_every_record_is_loaded_or_reported(spark, folder, tmp_path, caplog):
    raw_df = ingest.load_people(spark, str(folder), str(tmp_path))
    assert_same_rows(
        collect_rows(
            raw_df.select(
                "record_id", "person_name", "final_worth", "category", "defect_"
            )
        ),
        [
            (2, "Next", "400", "Tech", None),
            (3, "Two\n\nlines", "500", "Food, Drink", None),
            (8, "Other", "700", "Mining", "none"),
        ],
    )
    malformed_rows = spark.read.parquet(str(tmp_path / "malformed_records")).collect()
    assert all(row.file_name.endswith("a.csv") for row in malformed_rows)
    assert {row.line_no: row.defect for row in malformed_rows} == {
        1: "more fields than the header",
        2: "broken quoting",
        7: "broken quoting",
    }
    assert "3 malformed records" in caplog.text


def test_invalid_header_fails_clean_list_but_clean_deliveries_skips_file(
    spark, folder, tmp_path
):
    (folder / "c.csv").write_text(
        HEADER.replace("age", "Age") + "\nAnn,1,Tech,US,40,F,1\n"
    )
    with pytest.raises(
        MissingColumnsError, match="c.csv: Required columns are missing: age"
    ):
        ingest.clean_list(spark, str(folder), str(tmp_path))
    assert ingest.clean_deliveries(spark, str(folder), str(tmp_path)).count() == 3
    assert (
        spark.read.parquet(str(tmp_path / "refused_files"))
        .first()
        .file_name.endswith("c.csv")
    )


def test_file_split_across_partitions_round_trips(spark, tmp_path):
    rng = random.Random(0)
    path = tmp_path / "list.csv"
    tokens = ["a", "é", ",", '"', "\n", "\r\n"]
    rows = [["".join(rng.choices(tokens, k=2)) for _ in range(7)] for _ in range(500)]
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([HEADER.split(","), *rows])
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        raw_df = ingest.load_people(spark, str(path), str(tmp_path))
    assert [list(row[1:]) for row in sorted(raw_df.collect())] == rows


def test_reassembles_long_multiline_record(spark, tmp_path):
    name = "\n".join(['Inner ""x"",1,Tech,US,40,F,1'] * 25_000)
    path = tmp_path / "list.csv"
    path.write_text(f'{HEADER}\n"{name}",2,Tech,US,41,M,1\nNext,3,Tech,US,42,F,0\n')
    raw_df = ingest.load_people(spark, str(path), str(tmp_path))
    assert raw_df.count() == 2
    assert [row.person_name for row in sorted(raw_df.collect())] == [
        name.replace('""', '"'),
        "Next",
    ]
    assert spark.read.parquet(str(tmp_path / "malformed_records")).isEmpty()


def test_unbalanced_quotes_around_quoted_field_do_not_drop_valid_records(
    spark, tmp_path
):
    valid_lines = ["Ann,1,Tech,US,40,F,1", 'Bo,2,"Food, Drink",US,41,M,1']
    lines = [
        HEADER,
        '"Unclosed,3,Tech,US,42,M,1',
        *valid_lines,
        'Stray",4,Tech,US,43,M,1',
    ]
    (tmp_path / "list.csv").write_text("\n".join(lines))
    raw_df = ingest.load_people(spark, str(tmp_path / "list.csv"), str(tmp_path))
    assert [row.person_name for row in sorted(raw_df.collect())] == ["Ann", "Bo"]
    assert spark.read.parquet(str(tmp_path / "malformed_records")).count() == 2
