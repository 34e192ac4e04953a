"""Queries that prepare model inputs: feature engineering, encoding, scaling, splits and folds."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from cohortlab.models.scaling import Scaler
from cohortlab.operators import features, splitting
from cohortlab.operators.features import CATEGORICAL_FIELDS, ENCODED_COLUMNS, SEGMENTS
from cohortlab.plans.inputs import (
    clean,
    encode_full_dataset,
    split_and_encode,
    feature_table,
)
from cohortlab.sources import files, releases, schemas
from cohortlab.workspace import materialise, new_folder


def people_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned people records with log worth, age group, wealth per decade and continent."""
    return feature_table(spark, data_dir)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode using the full dataset. Fine for exploration, but leaks into evaluation."""
    return encode_full_dataset(spark, data_dir).select("record_id", *ENCODED_COLUMNS)


def train_only_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoder on the training split, save it and apply it to all splits."""
    df, encoder = split_and_encode(spark, data_dir)
    releases.save_encoder(encoder, new_folder(spark, "encoder"))
    return df.select("record_id", "split_name", *CATEGORICAL_FIELDS, *ENCODED_COLUMNS)


def model_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's feature vectors and targets, and save the feature order to a manifest."""
    manifest_path = f"{new_folder(spark, 'matrices')}/{schemas.MANIFEST_FILE}"
    files.write_json(spark, manifest_path, features.feature_lists())
    return features.model_matrices(encode_full_dataset(spark, data_dir), "record_id")


def standardise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the segment features to zero mean and unit variance, and save the scaler."""
    df = SEGMENTS.complete(encode_full_dataset(spark, data_dir))
    scaler = Scaler.fit(df, SEGMENTS.features)
    files.write_json(
        spark, f"{new_folder(spark, 'scaling')}/scaler.json", asdict(scaler)
    )
    return df.select("record_id", *scaler.scaled())


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 70/15/15 train/validation/test split, stratified by `self_made`."""
    df = materialise(clean(spark, data_dir, "self_made"))
    return splitting.stratified_split(df, "record_id", "self_made")


def plain_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 70/15/15 train/validation/test split without stratification."""
    return splitting.plain_split(materialise(clean(spark, data_dir)), "record_id")


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of each stratified split."""
    return splitting.class_balance(stratified_split(spark, data_dir), "self_made")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign records to five folds, stratified by `self_made`."""
    df = materialise(clean(spark, data_dir, "self_made"))
    return splitting.with_folds(df, "record_id", "self_made")


def plain_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign records to five equal-sized folds without stratification."""
    return splitting.with_folds(materialise(clean(spark, data_dir)), "record_id")
