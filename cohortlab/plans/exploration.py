"""Exploratory queries that produce summary statistics and chart data from the cleaned dataset."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.jobs import dashboard, explore
from cohortlab.operators import charts, features, profiling, summaries
from cohortlab.operators.cleaning import Cleaning
from cohortlab.operators.distribution import Distribution
from cohortlab.plans.inputs import (
    clean,
    countries,
    job_paths,
    load_measures,
    read_raw_people,
)
from cohortlab.workspace import materialise


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full exploratory analysis and return its fifteen summary metrics."""
    return explore.run(spark, **job_paths(spark, data_dir, "exploration"))


def explorer_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all chart tables for the explorer dashboard and return its five KPIs."""
    return dashboard.run(spark, **job_paths(spark, data_dir, "dashboard"))


def explorer_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explorer dashboard's five KPIs, formatted for display."""
    df = clean(spark, data_dir, "final_worth", "self_made")
    worth_dist = Distribution.of(df, "final_worth", sums=["self_made"])
    return dashboard.format_kpi_tiles(dashboard.headline(worth_dist))


def describe_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact percentiles for worth, age and wealth per decade."""
    dist = Distribution.of_columns(
        load_measures(spark, data_dir), explore.SUMMARY_COLUMNS, "measure"
    )
    return profiling.describe(dist, explore.SUMMARY_COLUMNS)


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the `describe_extended` percentiles using sketches, within 0.01% rank error."""
    return profiling.describe_approx(
        load_measures(spark, data_dir), explore.SUMMARY_COLUMNS
    )


def top_categories_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 industries by number of people."""
    return summaries.top_groups_by_count(clean(spark, data_dir, "category"), "category")


def top_categories_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 industries by median worth."""
    df = clean(spark, data_dir, "final_worth", "category")
    return summaries.top_groups_by_median_worth(df, "category", "final_worth")


def gender_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, median worth and self-made percentage per gender."""
    df = clean(spark, data_dir, "final_worth", "gender", "self_made")
    return summaries.outcome_rates(df, "gender", "final_worth", "self_made")


def self_made_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median worth per origin (self-made or inherited)."""
    df = clean(spark, data_dir, "final_worth", "self_made")
    return summaries.worth_by_origin(Distribution.of(df, "final_worth", ["self_made"]))


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row count, total and median worth per country, including those not in the lookup."""
    df = clean(spark, data_dir, "final_worth", "country")
    return summaries.worth_totals(df, "country", "final_worth")


def country_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISO3 code, row count and total worth in billions per country in the lookup."""
    df = dashboard.convert_worth_to_billions(
        clean(spark, data_dir, "final_worth", "country")
    )
    return summaries.map_layer(df, countries(spark, data_dir), "country", "final_worth")


def gender_origin_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people per gender, and per origin within each gender."""
    df = clean(spark, data_dir, "gender", "self_made")
    return summaries.origin_hierarchy(df, "gender", "self_made")


def gender_origin_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gender-by-origin contingency table, with expected counts under independence."""
    df = clean(spark, data_dir, "gender", "self_made")
    return summaries.origin_crosstab(df, "gender", "self_made")


def top_ten_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 people by worth, formatted for display."""
    df = clean(spark, data_dir, "person_name", *features.FEATURE_INPUTS)
    return summaries.leaderboard(dashboard.convert_worth_to_billions(df))


def correlation_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric columns, including derived and encoded features."""
    raw_df = read_raw_people(spark, data_dir)
    df = materialise(Cleaning(raw_df).rows(explore.get_analysis_columns(raw_df)))
    return explore.correlation_triangle(
        features.derive_features(df, countries(spark, data_dir))
    )


def _worth_distributions(spark: SparkSession, data_dir: str) -> Distribution:
    return Distribution.of_columns(
        load_measures(spark, data_dir), explore.WORTH_SCALES, "measure"
    )


def _age_distribution_by_origin(spark: SparkSession, data_dir: str) -> Distribution:
    return Distribution.of(
        clean(spark, data_dir, "age", "self_made"), "age", ["self_made"]
    )


def worth_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of worth before and after the log transform."""
    return profiling.skewness(
        _worth_distributions(spark, data_dir), explore.WORTH_SCALES
    )


def worth_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 60-bin histograms of worth on the raw and log scales."""
    return charts.histogram(_worth_distributions(spark, data_dir), explore.WORTH_BINS)


def worth_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves to overlay on the worth histograms."""
    return charts.density(
        _worth_distributions(spark, data_dir), explore.WORTH_GRID_POINTS
    )


def log_worth_histogram_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of log worth (in billions) per origin, using 50 shared bins."""
    df = clean(spark, data_dir, "final_worth", "self_made")
    return dashboard.log_worth_histogram(dashboard.convert_worth_to_billions(df))


def age_density_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the age density per origin for a violin plot."""
    return charts.violin_outline(_age_distribution_by_origin(spark, data_dir))


def age_box_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of age per origin."""
    return charts.box_plot_stats(_age_distribution_by_origin(spark, data_dir))


def log_worth_box_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of log worth per age group."""
    return charts.box_plot_stats_by_age_group(
        load_measures(spark, data_dir), "log_worth", "age"
    )
