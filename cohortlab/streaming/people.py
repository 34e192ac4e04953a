"""Streaming jobs that append cleaned person records and maintain per-country totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import features
from cohortlab.operators.cleaning import (
    AgeMedians,
    Cleaning,
    fingerprint,
    apply_cleaning_rules,
)
from cohortlab.roles import PEOPLE
from cohortlab.sources import files, schemas
from cohortlab.sources.geography import read_countries
from cohortlab.sources.tables import read_path, write_table
from cohortlab.streaming.plumbing import (
    BYTES_PER_BATCH,
    append_to,
    read_stream,
    upsert_into,
    deduplicate_stream,
)
from cohortlab.workspace import measure


def load_or_compute_medians(
    spark: SparkSession, people: str, output: str
) -> AgeMedians:
    """Load the saved median ages, or compute and save them from the input on the first run.

    The medians stay fixed; otherwise a late duplicate could be imputed with a different age and
    be treated as a new record.
    """
    overall_median_path = f"{output}/overall_median_age.json"
    if files.exists(spark, overall_median_path):
        by_category = measure(spark.read.parquet(f"{output}/median_ages"))
        return AgeMedians(by_category, files.read_json(spark, overall_median_path))
    medians = Cleaning(read_path(spark, people, schemas.PEOPLE)).medians
    by_category = write_table(medians.by_category.rows, output, "median_ages")
    files.write_json(spark, overall_median_path, medians.overall)
    return AgeMedians(medians.by_category.bounding(by_category), medians.overall)


def _read_deduplicated_stream(
    spark: SparkSession,
    people: str,
    output: str,
    bytes_per_batch: int,
    keep: Sequence[str],
) -> DataFrame:
    raw_df = read_stream(spark, people, schemas.PEOPLE, bytes_per_batch)
    cleaned_df = apply_cleaning_rules(
        raw_df, load_or_compute_medians(spark, people, output)
    ).drop(PEOPLE.id)
    keyed_df = cleaned_df.select(*fingerprint(cleaned_df.columns), *keep)
    dedup_keys = [name for name in keyed_df.columns if name not in cleaned_df.columns]
    return deduplicate_stream(keyed_df, dedup_keys).drop(*dedup_keys)


def clean(
    spark: SparkSession,
    people: str,
    output: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Append cleaned, deduplicated records to `clean_people` and return that table."""
    cleaned_df = _read_deduplicated_stream(
        spark, people, output, bytes_per_batch, keep=["*"]
    )
    return append_to(cleaned_df, output, "clean_people")


def country_totals(
    spark: SparkSession,
    people: str,
    output: str,
    countries: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Upsert per-country person counts and wealth into `country_totals` and return that table."""
    columns = [PEOPLE.country, PEOPLE.outcome, PEOPLE.worth]
    totals_df = (
        _read_deduplicated_stream(spark, people, output, bytes_per_batch, columns)
        .dropna(subset=PEOPLE.country)
        .groupBy(PEOPLE.country)
        .agg(
            F.count("*").alias("n_people"),
            F.sum(PEOPLE.outcome).alias("n_self_made"),
            features.to_billions(F.sum(PEOPLE.worth)).alias("total_worth_billions"),
        )
    )
    enriched_df = features.with_continent(totals_df, read_countries(spark, countries))
    result_df = enriched_df.select(
        PEOPLE.country, "continent", "iso3", *totals_df.columns[1:]
    )
    return upsert_into(result_df, output, "country_totals", key=[PEOPLE.country])
