"""Evaluate a saved model release with what-if scenarios, backtesting and feature attribution."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.jobs import score, train
from cohortlab.models import scenarios, shapley
from cohortlab.models.release import ModelRelease, build_request_features
from cohortlab.operators import requests as request_schema
from cohortlab.roles import PEOPLE
from cohortlab.sources import releases
from cohortlab.sources.geography import read_countries
from cohortlab.sources.tables import write_table
from cohortlab.workspace import materialise


def what_if(
    spark: SparkSession,
    release: str,
    requests: str,
    output: str,
    countries: str | None = None,
) -> DataFrame:
    """Write and return `scenario_grid`: predictions by net worth, age and gender for the most
    frequent category and country. Also write `age_sensitivity` over all valid requests.
    """
    model_release = releases.load(spark, release)
    countries_df = read_countries(spark, countries)
    valid_df = materialise(
        request_schema.accepted(score.read_validated_requests(spark, requests))
    )
    encoded_df = build_request_features(valid_df, countries_df, model_release.encoder)
    write_table(
        scenarios.age_sensitivity(encoded_df, model_release), output, "age_sensitivity"
    )
    return write_table(
        scenarios.scenario_grid(valid_df, model_release, countries_df),
        output,
        "scenario_grid",
    )


def backtest(
    spark: SparkSession,
    release: str,
    people: str,
    output: str,
    countries: str | None = None,
) -> DataFrame:
    """Evaluate both tree models on a dataset by continent, then write and return `backtest`."""
    model_release, encoded_df = _load_encoded_people(
        spark, release, people, output, countries
    )
    return write_table(
        model_release.backtest(encoded_df, ["continent"]), output, "backtest"
    )


def explain(
    spark: SparkSession,
    release: str,
    people: str,
    output: str,
    countries: str | None = None,
) -> DataFrame:
    """Write per-person Shapley values for both tree models to `contributions`, then write and
    return the feature `importance` table."""
    model_release, encoded_df = _load_encoded_people(
        spark, release, people, output, countries
    )
    contributions_df = write_table(
        model_release.contributions(encoded_df, PEOPLE.id), output, "contributions"
    )
    return write_table(shapley.importance(contributions_df), output, "importance")


def _load_encoded_people(
    spark: SparkSession, release: str, people: str, output: str, countries: str | None
) -> tuple[ModelRelease, DataFrame]:
    model_release = releases.load(spark, release, with_segments=False)
    features_df = train.feature_table(spark, people, countries, output)
    return model_release, model_release.encoder.transform(features_df, PEOPLE.id)
