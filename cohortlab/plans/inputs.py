"""Input loaders shared by the built-in queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import features, splitting
from cohortlab.operators.cleaning import Cleaning
from cohortlab.operators.distribution import Distribution
from cohortlab.operators.encoding import Encoder
from cohortlab.sources import schemas
from cohortlab.sources.tables import read_table
from cohortlab.workspace import new_folder, materialise_parquet


def read_raw_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw people table."""
    return read_table(spark, data_dir, schemas.PEOPLE)


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the country lookup table."""
    return read_table(spark, data_dir, schemas.COUNTRIES)


def clean(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Clean the people table and select the record ID and the given columns."""
    return Cleaning(read_raw_people(spark, data_dir)).rows(columns)


def load_worth_distribution(
    spark: SparkSession, data_dir: str, group_cols: Sequence[str] = ()
) -> Distribution:
    """Return the distribution of worth (in millions) in the cleaned dataset."""
    return Distribution.of(
        clean(spark, data_dir, "final_worth", *group_cols), "final_worth", group_cols
    )


def load_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned worth and age columns with their derived measures."""
    return features.with_derived_measures(clean(spark, data_dir, "final_worth", "age"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table by adding derived columns to the cleaned dataset."""
    clean_df = clean(spark, data_dir, *features.FEATURE_INPUTS)
    return features.derive_features(clean_df, countries(spark, data_dir))


def _materialise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for repeated scans.

    Only the cleaned inputs are materialised, as derived columns are cheaper to recompute than store.
    """
    clean_df = materialise_parquet(
        clean(spark, data_dir, *features.FEATURE_INPUTS), "clean"
    )
    return features.derive_features(clean_df, countries(spark, data_dir))


def encode_full_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the feature table with an encoder fitted on the full dataset."""
    features_df = _materialise_features(spark, data_dir)
    return Encoder.fit(features_df).transform(features_df, "record_id")


def split_and_encode(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Encoder]:
    """Return encoded features with a stratified split, and the encoder fitted on the train set."""
    features_df = _materialise_features(spark, data_dir)
    split_df = splitting.stratified_split(features_df, "record_id", "self_made")
    encoder = Encoder.fit(split_df.filter(F.col("split_name") == "train"))
    return encoder.transform(split_df, "record_id"), encoder


def job_paths(spark: SparkSession, data_dir: str, job_name: str) -> dict[str, str]:
    """Build a job's path arguments: the people and countries tables and a new output directory."""
    return {
        "people": schemas.PEOPLE.path(data_dir),
        "countries": schemas.COUNTRIES.path(data_dir),
        "output": new_folder(spark, job_name),
    }
