"""Tests for whitespace trimming, number parsing and display labels."""

import itertools
import math
import re

from pyspark.sql import functions as F

from cohortlab.functions import labels
from cohortlab.functions.text import (
    WHITE_SPACE,
    finite_or_null,
    parse_flag,
    parse_number,
    trim,
)
from tests.support import collect_rows, table


def evaluate_expression(spark, values, expression, data_type="string") -> dict:
    return dict(
        collect_rows(
            table(spark, [(x,) for x in values], f"x {data_type}").select(
                "x", expression
            )
        )
    )


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(x)
        for n in range(max_length + 1)
        for x in itertools.product(alphabet, repeat=n)
    ]


def test_parse_number_handles_common_formats_and_invalid_input(spark):
    numbers = {
        "2500": 2500,
        "+1200": 1200,
        "007": 7,
        ".5": 0.5,
        "5.": 5,
        "1.2e+03": 1200,
    }
    padded = {"\xa01.5\n": 1.5, "\t-3 ": -3}
    infinite = {
        "inf": math.inf,
        "-Infinity": -math.inf,
        "+INF": math.inf,
        "1e999": math.inf,
    }
    invalid = dict.fromkeys(
        [None, "", "NaN", "n/a", "1,200", "$5", "15d", "1f", "0x10", "0x1p3", "1٢3"]
    )
    expected = numbers | padded | infinite | invalid
    assert evaluate_expression(spark, expected, parse_number("x")) == expected


def test_parse_number_matches_grammar_for_all_short_strings(spark):
    def parse_with_regex(text):
        stripped = text.strip(" \xa0")
        return (
            float(stripped)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", stripped)
            else None
        )

    inputs = generate_all_strings("01.e-dx \xa0\x00", 4)
    assert evaluate_expression(spark, inputs, parse_number("x")) == {
        x: parse_with_regex(x) for x in inputs
    }


def test_trim_removes_only_unicode_whitespace(spark):
    inputs = generate_all_strings("a~ł \n\xa0\x00\N{ZERO WIDTH SPACE}", 3)
    inputs += [f"{x}a b{x}" for x in WHITE_SPACE]
    assert evaluate_expression(spark, inputs, trim("x")) == {
        text: text.strip() for text in inputs
    }


def test_parse_flag_handles_strings_and_booleans(spark):
    expected = dict.fromkeys(["TRUE", " tRuE\n", "1", "1.0", "-2", "\xa01e-3"], 1)
    expected |= dict.fromkeys(
        [None, "", "False", "0.0", "-0", "yes", "inf", "NaN", "truer"], 0
    )
    assert evaluate_expression(spark, expected, parse_flag("x")) == expected
    assert evaluate_expression(spark, [True, False], parse_flag("x"), "boolean") == {
        True: 1,
        False: 0,
    }


def test_finite_or_null_preserves_finite_doubles_exactly(spark):
    finite_values = [0.1, -7.25, 5e-324, 1.7976931348623157e308]
    result = evaluate_expression(
        spark,
        [*finite_values, math.inf, -math.inf, math.nan, None],
        finite_or_null(F.col("x")),
        "double",
    )
    assert {x: y for x, y in result.items() if y is not None} == {
        x: x for x in finite_values
    }


def test_age_groups_include_their_lower_bound(spark):
    expected = {
        -1.0: None,
        0.0: "<40",
        39.9: "<40",
        40.0: "40-54",
        55.0: "55-64",
        65.0: "65-79",
    }
    expected |= {80.0: "80+", 119.9: "80+", 120.0: None, None: None}
    age_group = labels.age_group_name(labels.age_group_order(F.col("x")))
    assert evaluate_expression(spark, expected, age_group, "double") == expected


def test_formats_display_labels(spark):
    x = F.col("x")
    amounts = {150.25: "$150.3B", 1234.0: "$1234.0B", None: None}
    assert (
        evaluate_expression(spark, amounts, labels.format_billions(x), "double")
        == amounts
    )
    bands = {0.6: "high", 0.5999: "medium", 0.35: "medium", 0.3499: "low"}
    assert (
        evaluate_expression(spark, bands, labels.probability_band(x), "double") == bands
    )
    names = {0: "Emerging Wealth", 5: "Centibillionaire", 6: "Wealth Segment 6"}
    assert evaluate_expression(spark, names, labels.segment_name(x), "int") == names
