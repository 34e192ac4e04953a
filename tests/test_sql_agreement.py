"""Check that every query with reference SQL returns the same result as that SQL.

The people, requests and predictions added here are synthetic, and many are deliberately invalid.
"""

import math
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from cohortlab.plans import catalogue
from tests.support import (
    assert_matches_sql,
    copy_data_dir_with_overrides,
    make_person_record,
    physical_plan,
    read_table_rows,
)


def collect_declared_queries() -> dict[str, tuple]:
    queries = {}
    for name, query in catalogue.QUERIES.items():
        sql_module = f"{query.__module__}_sql"
        sql = find_spec(sql_module) and getattr(
            import_module(sql_module), name.upper(), None
        )
        if sql:
            queries[name] = query, sql
    return queries


DECLARED_QUERIES = collect_declared_queries()


def build_edge_case_tables(data_dir: str) -> dict[str, list[dict]]:
    people = read_table_rows(data_dir, "people")
    edge_cases = [
        {
            "final_worth": "-5000",
            "age": "0",
            "gender": "m",
            "category": "",
            "country": " ",
        },
        {"final_worth": "0", "age": "120", "category": "nan", "country": "Nowhere"},
        {"final_worth": "9e6", "age": None, "category": None, "person_name": None},
        {
            "final_worth": "9000000.0",
            "age": "-1",
            "self_made": None,
            "country_cpi": math.nan,
        },
        dict.fromkeys(set(people[0]) - {"record_id"}),
    ]
    people += [
        make_person_record(-1 - i, **overrides)
        for i, overrides in enumerate(edge_cases)
    ]
    people += [people[0] | {"record_id": 10**12 + i} for i in range(len(people) // 2)]

    requests = read_table_rows(data_dir, "score_requests")
    requests += [requests[0] | {"request_id": -1, "endpoint": "/Predict"}] + requests[
        1:2
    ] * 300

    predictions = read_table_rows(data_dir, "holdout_predictions")
    edge_cases = [
        {"candidate": "alone", "self_made": 1, "probability": 0.5},
        {"candidate": "useless", "probability": 1.5, "log_worth_predicted": math.inf},
        {"split_name": "Test", "self_made": 0, "probability": 0.0, "log_worth": 0.0},
    ]
    predictions += [
        predictions[0] | {"prediction_id": -1 - i} | overrides
        for i, overrides in enumerate(edge_cases)
    ]
    return {
        "people": people,
        "score_requests": requests,
        "holdout_predictions": predictions + predictions[:1] * 400,
    }


def compare_all(spark, data_dir: str, query_names: Iterable[str]) -> dict[str, Future]:
    """Compare queries with their SQL concurrently, since each mostly waits on short stages."""

    def compare(query, sql) -> str:
        result_df = query(spark, data_dir)
        assert_matches_sql(result_df, sql, data_dir)
        return physical_plan(result_df)

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, *DECLARED_QUERIES[name]) for name in query_names
        }


@pytest.fixture(scope="module")
def odd_data(small_data, tmp_path_factory) -> str:
    return copy_data_dir_with_overrides(
        small_data,
        tmp_path_factory.mktemp("data"),
        **build_edge_case_tables(small_data),
    )


@pytest.fixture(scope="module")
def comparisons(spark, odd_data) -> dict[str, Future]:
    return compare_all(spark, odd_data, DECLARED_QUERIES)


@pytest.mark.parametrize("name", DECLARED_QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    plan = comparisons[name].result()
    for unscalable_operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "BatchEvalPython",
        "percentile(",
    ):
        assert unscalable_operator not in plan
