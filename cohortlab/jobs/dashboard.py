"""Refresh the dashboard's chart tables, with net worth in billions. No model is required."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.labels import format_billions, format_percent
from cohortlab.jobs import ingest
from cohortlab.operators import charts, features, inequality, summaries
from cohortlab.operators.cleaning import Cleaning
from cohortlab.operators.distribution import Distribution
from cohortlab.roles import PEOPLE
from cohortlab.sources.geography import read_countries
from cohortlab.sources.tables import write_table, write_tables
from cohortlab.workspace import run_concurrently

ORIGIN_BINS = 50


def convert_worth_to_billions(clean_df: DataFrame) -> DataFrame:
    """Convert net worth to billions. Apply this before deriving other columns from it."""
    return clean_df.withColumn(PEOPLE.worth, features.to_billions(PEOPLE.worth))


def log_worth_histogram(df: DataFrame) -> DataFrame:
    """Compute a log net worth histogram with shared bins for self-made and inherited wealth."""
    log_worth_dist = Distribution.of(df, F.log1p(PEOPLE.worth), sums=[PEOPLE.outcome])
    return charts.histogram(log_worth_dist, ORIGIN_BINS, overlay=PEOPLE.outcome)


def headline(worth_dist: Distribution) -> DataFrame:
    """Compute the five KPIs from net worth in millions. Only the median needs unit conversion."""
    kpis_df = inequality.headline_figures(worth_dist, PEOPLE.outcome)
    converted_df = kpis_df.withColumn(
        "median_worth", features.to_billions("median_worth")
    )
    return converted_df.withColumnRenamed("median_worth", "median_worth_billions")


def format_kpi_tiles(kpis_df: DataFrame) -> DataFrame:
    """Format the `headline` KPIs as display strings, one row per tile."""
    tile_exprs = {
        "n_people": F.format_number("n_people", 0),
        "median_worth_billions": format_billions(F.col("median_worth_billions")),
        "self_made_pct": format_percent(F.col("self_made_pct")),
        "gini": F.format_string("%.3f", "gini"),
        "top_one_pct_share": format_percent(F.col("top_one_pct_share")),
    }
    return kpis_df.withColumns(tile_exprs).unpivot([], list(tile_exprs), "tile", "text")


def run(
    spark: SparkSession, people: str, output: str, countries: str | None = None
) -> DataFrame:
    """Clean the dataset once, write all chart tables and return the headline KPIs."""
    raw_df = ingest.load_people(spark, people, output)
    countries_df = read_countries(spark, countries)
    dashboard_cols = [PEOPLE.name, *features.FEATURE_INPUTS]
    clean_df = ingest.materialise_and_audit(Cleaning(raw_df), dashboard_cols, output)
    df = convert_worth_to_billions(clean_df)
    worth_dist, age_dist = run_concurrently(
        spark,
        lambda: Distribution.of(clean_df, PEOPLE.worth, sums=[PEOPLE.outcome]),
        lambda: Distribution.of(df, PEOPLE.age, [PEOPLE.outcome]),
    )
    tables = write_tables(
        spark,
        output,
        headline=lambda: headline(worth_dist),
        log_worth_histogram_by_origin=lambda: log_worth_histogram(df),
        largest_categories=lambda: summaries.top_groups_by_count(df, PEOPLE.category),
        country_map_layer=lambda: summaries.map_layer(
            df, countries_df, PEOPLE.country, PEOPLE.worth
        ),
        age_density_by_origin=lambda: charts.violin_outline(age_dist),
        age_box_by_origin=lambda: charts.box_plot_stats(age_dist),
        lorenz_chart_points=lambda: inequality.lorenz_points(worth_dist),
        gender_origin_hierarchy=lambda: summaries.origin_hierarchy(
            df, PEOPLE.gender, PEOPLE.outcome
        ),
        top_ten=lambda: summaries.leaderboard(df),
    )
    write_table(format_kpi_tiles(tables["headline"]), output, "headline_tiles")
    return tables["headline"]
