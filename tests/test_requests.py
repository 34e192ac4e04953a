"""Tests for request validation. The bodies are synthetic and most are intentionally invalid."""

import json

from cohortlab.jobs import score
from cohortlab.operators import requests
from tests.support import physical_plan, collect_rows, table

VALID_REQUEST = {
    "finalWorth": 5.2,
    "age": 52,
    "category": "Astrology",
    "country": "Atlantis",
    "gender": "M",
}


def body(**overrides) -> str:
    return json.dumps(VALID_REQUEST | overrides)


def validate(spark, bodies):
    return requests.validate(table(spark, [(text,) for text in bodies], "body string"))


def reasons(spark, bodies) -> dict:
    return dict(collect_rows(validate(spark, bodies).select("body", "reasons")))


def test_body_must_be_single_well_formed_json_object(spark):
    valid = body()
    malformed = [
        None,
        "",
        " ",
        "null",
        "[]",
        f"[{valid}]",
        json.dumps(valid),
        valid[:-1],
        valid + "x",
    ]
    malformed += [
        valid + valid,
        f"{valid},{valid}",
        valid + "]",
        valid + ",1]",
        valid[:-1] + ",}",
    ]
    malformed += [
        valid.replace('"', "'"),
        valid.replace("52", "052"),
        body(extra=float("nan")),
    ]
    assert reasons(spark, malformed) == dict.fromkeys(malformed, "body")


def test_invalid_fields_are_reported_in_order(spark):
    expected = {
        "{}": "finalWorth,age,category,country,gender",
        body(gender="X", age=0): "age,gender",
    }
    expected |= {
        body(finalWorth=x): "finalWorth"
        for x in (0, -1, None, True, [3], "inf", "3,4", "")
    }
    expected |= {body(age=x): "age" for x in (130, 200, "old", {"years": 3})}
    expected |= {body(category=x): "category" for x in ("", " \xa0\n", 7, ["A"], None)}
    expected |= {body(gender=x): "gender" for x in ("m", " M", "female", 1)}
    expected[body().replace("5.2", "1e999")] = "finalWorth"
    expected[body().replace("country", "Country")] = "country"
    expected[body()[:-1] + ', "age": -1}'] = "age"
    assert reasons(spark, expected) == expected


def test_valid_request_fields_are_cast_and_trimmed(spark):
    bodies = [
        f" \n{body()}\r\n",
        body(finalWorth=" 52e-1", age="+52.", country="\xa0Atlantis\t"),
        body(comment={"age": 3, "text": "x" * 100_000}),
        '{"age": -1, "more": {"a": 1, "a": 2}, ' + body()[1:],
    ]
    values_df = requests.accepted(validate(spark, bodies)).select(
        *requests.VALUE_COLUMNS
    )
    assert collect_rows(values_df) == [(5.2, 52.0, "Astrology", "Atlantis", "M")] * len(
        bodies
    )


def test_rejected_request_retains_body_and_has_null_values(spark):
    validated_df = validate(spark, [body(age=0)])
    assert collect_rows(validated_df.select(*requests.VALUE_COLUMNS)) == [(None,) * 5]
    assert collect_rows(requests.rejected(validated_df)) == [(body(age=0), "age")]


def test_only_rejected_bodies_are_materialised_and_scoring_prunes_body_column(spark):
    validated_df = validate(spark, [body(), body(age=0), None])
    materialised_df = score._materialise_validated(validated_df)
    assert collect_rows(materialised_df.select("body").dropna()) == [(body(age=0),)]
    for filter_fn in (requests.accepted, requests.rejected):
        assert collect_rows(filter_fn(materialised_df)) == collect_rows(
            filter_fn(validated_df)
        )
    assert "body" not in physical_plan(requests.accepted(materialised_df))
