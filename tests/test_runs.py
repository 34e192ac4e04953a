"""Tests for training run audits. The files are synthetic and some are intentionally corrupt."""

import json
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from cohortlab.operators import features, runs
from cohortlab.plans import history
from cohortlab.sources import schemas
from tests.support import assert_same_rows, records, collect_rows, read_table_rows

DEFAULT_FEATURE_LISTS = features.feature_lists()


def run_files(spark, file_name, texts):
    rows = [
        {"run_id": i, "file_name": file_name, "file_text": text}
        for i, text in enumerate(texts)
    ]
    return records(spark, rows, schemas.RUN_FILES)


def parse_run_files(data_dir, file_name) -> dict:
    def try_parse_json(text):
        try:
            return json.loads(text)
        except (TypeError, ValueError):
            return None

    rows = read_table_rows(data_dir, "run_files")
    return {
        row["run_id"]: try_parse_json(row["file_text"])
        for row in rows
        if row["file_name"] == file_name
    }


def test_check_manifests_reports_feature_list_status(spark):
    expected = {
        json.dumps(DEFAULT_FEATURE_LISTS): (
            ",".join(DEFAULT_FEATURE_LISTS["reg"]),
            "ok",
        ),
        '{"reg": ["age"], "reg": ["age", "log_worth"]}': ("age,log_worth", "leak"),
        '{"reg": ["self_made", "age"]}': ("self_made,age", "changed"),
        '{"reg": []}': ("", "changed"),
        '{"reg": ["age", 1]}': (None, "absent"),
        '{"reg": ["age", null]}': (None, "absent"),
        '{"reg": "age"}': (None, "absent"),
        '{"Reg": ["age"]}': (None, "absent"),
        '{"reg": ["age"': (None, "unreadable"),
        "[]": (None, "unreadable"),
        None: (None, "unreadable"),
    }
    checked_df = runs.check_manifests(run_files(spark, "feature_cols.json", expected))
    status_df = (
        checked_df.filter("model_name = 'reg'")
        .orderBy("run_id")
        .select("features", "status")
    )
    assert collect_rows(status_df) == list(expected.values())


def test_only_numbers_and_nan_are_parsed_as_metrics(spark):
    valid_json = r"""{
        "classifier": {"val": {"a": 1, "a": 2, "NaN \" NaN": NaN, "text": "0.5", "word": "NaN",
            "list": [NaN], "object": {"b": 1}, "flag": true, "none": null}, "note": 3},
        "regressor": {"test": {"old": 1}}, "regressor": {"test": {"r2": -1.5e-3}},
        "clusterer": {"silhouette": NaN, "nested": {"x": 1}}, "other": {"val": {"a": 1}}}"""
    malformed = [
        valid_json[:-1],
        '{"clusterer": {"a": Infinity}}',
        '{"clusterer": {NaN: 1}}',
        None,
    ]
    documents_df = runs.parse_metrics_documents(
        run_files(spark, "metrics.json", [valid_json, *malformed])
    )
    expected = [
        (0, "classifier", "val", "a", 2.0),
        (0, "classifier", "val", 'NaN " NaN', None),
        (0, "regressor", "test", "r2", -0.0015),
        (0, "clusterer", "full", "silhouette", None),
    ]
    assert_same_rows(collect_rows(runs.flatten_metrics(documents_df)), expected)
    assert {row.run_id for row in runs.unreadable_metrics(documents_df).collect()} == {
        1,
        2,
        3,
        4,
    }


def test_manifest_parsing_matches_stdlib_json(spark, medium_data):
    leakage_features = {
        "clf": {"self_made"},
        "reg": {"final_worth", "log_worth", "wealth_per_decade"},
    }
    expected = []
    for run_id, manifest in parse_run_files(medium_data, "feature_cols.json").items():
        for model, default_features in DEFAULT_FEATURE_LISTS.items():
            run_features = (manifest or {}).get(model)
            if not isinstance(run_features, list):
                expected.append(
                    (
                        run_id,
                        model,
                        None,
                        "unreadable" if manifest is None else "absent",
                    )
                )
            elif leakage_features.get(model, set()) & set(run_features):
                expected.append((run_id, model, ",".join(run_features), "leak"))
            else:
                expected.append(
                    (
                        run_id,
                        model,
                        ",".join(run_features),
                        "ok" if run_features == default_features else "changed",
                    )
                )
    assert_same_rows(collect_rows(history.manifest_check(spark, medium_data)), expected)


def test_metrics_parsing_matches_stdlib_json(spark, medium_data):
    long_rows, wide_rows = [], defaultdict(dict)
    for run_id, document in parse_run_files(medium_data, "metrics.json").items():
        for model in {"classifier", "regressor", "clusterer"} & set(document or {}):
            splits = (
                {"full": document[model]} if model == "clusterer" else document[model]
            )
            long_rows += [
                (
                    run_id,
                    model,
                    split,
                    name,
                    None if math.isnan(value) else float(value),
                )
                for split, metrics in splits.items()
                for name, value in metrics.items()
                if type(value) in (int, float)
            ]
    for *key, name, value in long_rows:
        rounded = value and float(
            Decimal(repr(value)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        )
        wide_rows[tuple(key)][name] = rounded
    assert_same_rows(
        collect_rows(history.stored_metrics(spark, medium_data)), long_rows
    )
    expected = [
        (*key, *map(metrics.get, runs.ALL_METRICS))
        for key, metrics in wide_rows.items()
    ]
    assert_same_rows(
        collect_rows(history.run_summary_table(spark, medium_data)), expected
    )
