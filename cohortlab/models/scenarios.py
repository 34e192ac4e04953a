"""What-if analysis: how a model release's predictions change as its inputs vary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.models.release import (
    ModelRelease,
    build_request_features,
    round_responses,
)
from cohortlab.operators.features import ENCODED_COLUMNS, with_derived_measures
from cohortlab.operators.requests import GENDERS
from cohortlab.workspace import materialise, spread

# Default grid: worth from 1 to 200 billion in steps of 0.5, and integer ages from 25 to 100.
WORTH_GRID = tuple(half_billions / 2 for half_billions in range(2, 401))
AGE_GRID = tuple(range(25, 101))


def scenario_grid(
    requests: DataFrame,
    release: ModelRelease,
    countries: DataFrame,
    worths: Sequence[float] = WORTH_GRID,
    ages: Sequence[int] = AGE_GRID,
) -> DataFrame:
    """Score every (worth, age, gender) combination for the most requested (category, country)."""
    most_frequent_df = (
        requests.groupBy("category", "country")
        .count()
        .orderBy(F.desc("count"), "category", "country")
        .limit(1)
    )
    worth_grid_df = materialise(
        most_frequent_df.withColumn("worth_billions", F.explode(F.lit(list(worths))))
    )
    grid_df = (
        spread(worth_grid_df, "worth_billions")
        .withColumn("age", F.explode(F.lit(list(ages))))
        .withColumn("gender", F.explode(F.lit(list(GENDERS))))
    )
    encoded_df = build_request_features(
        grid_df, countries, release.encoder, spread_by="worth_billions"
    )
    return round_responses(release.with_replies(encoded_df)).select(
        *["worth_billions", "age", "gender", "category", "country"],
        *["probability", "prediction", "worth_billion_usd", "segment"],
    )


def age_sensitivity(
    encoded_df: DataFrame, release: ModelRelease, ages: Sequence[int] = AGE_GRID
) -> DataFrame:
    """Rescore all requests at each age, returning mean predictions and the count of class changes.

    Requests that differ only by age are grouped and scored once per age. The regressor does not use
    worth as a feature, so rows are aggregated again before it runs.
    """
    grouped_df = materialise(
        release.with_origin(encoded_df)
        .groupBy("final_worth", *ENCODED_COLUMNS, F.col("prediction").alias("as_sent"))
        .agg(F.count("*").alias("n"))
    )
    age_grid_df = spread(grouped_df, "final_worth").withColumn(
        "age", F.explode(F.lit(list(ages)))
    )
    classified_df = (
        release.with_origin(with_derived_measures(age_grid_df))
        .groupBy(*sorted({"age", *release.regressor.features}))
        .agg(
            F.sum("n").alias("n"),
            F.expr("sum(n * probability) as probability"),
            F.expr("sum(n * prediction) as n_self_made"),
            F.expr("sum(if(prediction = as_sent, 0, n)) as n_changed"),
        )
    )
    return (
        release.with_worth(classified_df)
        .groupBy("age")
        .agg(
            F.sum("n").alias("n_requests"),
            F.expr("sum(probability) / sum(n) as mean_probability"),
            F.expr("sum(n * worth_billion_usd) / sum(n) as mean_worth_billions"),
            F.sum("n_self_made").alias("n_self_made"),
            F.sum("n_changed").alias("n_changed"),
        )
    )
