"""Exploratory analysis: profiling, distributions, summaries, hypothesis tests and inequality.

Net worth is reported in millions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.jobs import ingest
from cohortlab.operators import (
    charts,
    features,
    hypothesis,
    inequality,
    profiling,
    summaries,
)
from cohortlab.operators.cleaning import Cleaning
from cohortlab.operators.combining import join_summaries
from cohortlab.operators.distribution import Distribution, melt
from cohortlab.operators.encoding import Encoder
from cohortlab.roles import PEOPLE
from cohortlab.sources import schemas
from cohortlab.sources.geography import read_countries
from cohortlab.sources.tables import write_table, write_tables
from cohortlab.workspace import run_concurrently

SUMMARY_COLUMNS = ("final_worth", "age", "wealth_per_decade")
WORTH_SCALES = ("final_worth", "log_worth")
WORTH_BINS = 60
WORTH_GRID_POINTS = 200

# Numeric columns that are either row identifiers or redundant with net worth or age.
CORRELATION_EXCLUDED_COLUMNS = ("record_id", "list_rank", "birth_year")


def get_analysis_columns(raw_df: DataFrame) -> list[str]:
    """Return the columns to retain after cleaning: feature inputs and other numeric measures."""
    input_cols = features.FEATURE_INPUTS
    return [
        *input_cols,
        *profiling.numeric_columns(
            raw_df, without=CORRELATION_EXCLUDED_COLUMNS + input_cols
        ),
    ]


def correlation_triangle(df: DataFrame) -> DataFrame:
    """Compute pairwise feature correlations, including encodings fitted on the full table."""
    encoded_df = Encoder.fit(df).transform(df, PEOPLE.id)
    return profiling.correlations(
        encoded_df,
        profiling.numeric_columns(encoded_df, without=CORRELATION_EXCLUDED_COLUMNS),
    )


def run(
    spark: SparkSession, people: str, output: str, countries: str | None = None
) -> DataFrame:
    """Clean the dataset once, write the report tables and return the headline statistics."""
    raw_df, countries_df = ingest.load_people(spark, people, output), read_countries(
        spark, countries
    )
    # CSV is untyped, so extra numeric columns must be inferred to include them in correlations.
    raw_df = profiling.cast_numeric_columns(
        raw_df, raw_df.drop(*schemas.PEOPLE.columns).columns
    )
    tables, _ = run_concurrently(
        spark,
        lambda: _write_analyses(raw_df, countries_df, output),
        lambda: write_table(profiling.missing_values(raw_df), output, "missing_values"),
    )
    audit_df = spark.read.parquet(f"{output}/clean_audit")
    return write_table(_build_headline_stats(audit_df, tables), output, "headline")


def _write_analyses(
    raw_df: DataFrame, countries_df: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Write the analysis tables. Most reuse the same net worth and age value counts by origin."""
    spark = raw_df.sparkSession
    worth_col = PEOPLE.worth
    outcome_col = PEOPLE.outcome
    df = features.derive_features(
        ingest.materialise_and_audit(
            Cleaning(raw_df), get_analysis_columns(raw_df), output
        ),
        countries_df,
    )
    value_counts = Distribution.of_columns(
        df, [*SUMMARY_COLUMNS, "log_worth"], "measure", [outcome_col]
    )
    measure = F.col("measure")
    (
        worth_dist,
        worth_by_origin_dist,
        worth_scales_dist,
        summary_dist,
        age_dist,
        crosstab_df,
    ) = run_concurrently(
        spark,
        lambda: value_counts.part(measure == worth_col),
        lambda: value_counts.part(measure == worth_col, [outcome_col]),
        lambda: value_counts.part(measure.isin(*WORTH_SCALES), ["measure"]),
        lambda: value_counts.part(measure.isin(*SUMMARY_COLUMNS), ["measure"]),
        lambda: value_counts.part(measure == PEOPLE.age, [outcome_col]),
        lambda: summaries.origin_crosstab(df, PEOPLE.gender, outcome_col),
    )
    sample_moments = hypothesis.two_sample_moments(worth_by_origin_dist)
    return write_tables(
        spark,
        output,
        correlation_triangle=lambda: correlation_triangle(df),
        descriptive_statistics=lambda: profiling.describe(
            summary_dist, SUMMARY_COLUMNS
        ),
        skewness=lambda: profiling.skewness(worth_scales_dist, WORTH_SCALES),
        worth_histograms=lambda: charts.histogram(worth_scales_dist, WORTH_BINS),
        worth_density=lambda: charts.density(worth_scales_dist, WORTH_GRID_POINTS),
        age_density_by_origin=lambda: charts.violin_outline(age_dist),
        age_box_by_origin=lambda: charts.box_plot_stats(age_dist),
        log_worth_box_by_age_group=lambda: charts.box_plot_stats_by_age_group(
            df, "log_worth", PEOPLE.age
        ),
        category_summary=lambda: summaries.top_groups_by_median_worth(
            df, PEOPLE.category, worth_col
        ),
        gender_summary=lambda: summaries.outcome_rates(
            df, PEOPLE.gender, worth_col, outcome_col
        ),
        origin_summary=lambda: summaries.worth_by_origin(worth_by_origin_dist),
        country_summary=lambda: summaries.worth_totals(df, PEOPLE.country, worth_col),
        levene_test=lambda: hypothesis.levene(sample_moments),
        t_test=lambda: hypothesis.t_test(sample_moments),
        anova=lambda: hypothesis.anova(df, worth_col, PEOPLE.category),
        gender_by_origin=lambda: crosstab_df,
        chi_squared=lambda: hypothesis.chi_squared(crosstab_df),
        gini=lambda: inequality.gini(worth_dist, signed=True),
        top_shares=lambda: inequality.top_shares_by_quantile(worth_dist),
        lorenz_curve=lambda: inequality.signed_lorenz_curve(worth_dist),
    )


def _build_headline_stats(
    audit_df: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    skewness_df = tables["skewness"]
    shares_df = tables["top_shares"]
    wide_df = join_summaries(
        audit_df.selectExpr("rows_loaded as raw_rows", "rows_kept as clean_rows"),
        skewness_df.filter("measure = 'final_worth'").selectExpr(
            "skewness as skew_raw"
        ),
        skewness_df.filter("measure = 'log_worth'").selectExpr("skewness as skew_log"),
        tables["levene_test"].selectExpr("p_value as levene_p"),
        tables["t_test"].selectExpr("statistic as t", "p_value as t_p"),
        tables["anova"].selectExpr("statistic as anova_f", "p_value as anova_p"),
        tables["chi_squared"].selectExpr(
            "statistic as chi2", "p_value as chi2_p", "dof as chi2_dof"
        ),
        tables["gini"].select("gini"),
        shares_df.filter("top_percent = 1").selectExpr(
            "share_pct as top_one_pct_share"
        ),
        shares_df.filter("top_percent = 10").selectExpr(
            "share_pct as top_ten_pct_share"
        ),
    )
    return melt(wide_df, wide_df.columns, "statistic").withColumnRenamed(
        "value", "figure"
    )
