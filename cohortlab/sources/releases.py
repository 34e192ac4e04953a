"""Save and load model releases.

A release is either the output folder of a training run or a folder of `saved_*` tables, used to
import externally trained models. Both formats load as a `ModelRelease`. In both, the stored
manifest, rather than the library, determines each model's feature order.
"""

from collections.abc import Container, Iterable
from dataclasses import asdict

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from cohortlab.errors import MissingInputError
from cohortlab.models.release import ModelRelease
from cohortlab.models.scaling import Projection, Scaler
from cohortlab.models.segments import Segmenter
from cohortlab.models.trees import TreeEnsemble
from cohortlab.operators.encoding import Encoder
from cohortlab.operators.features import (
    CLASSIFIER,
    CATEGORICAL_FIELDS,
    REGRESSOR,
    SEGMENTS,
)
from cohortlab.sources import files, schemas
from cohortlab.sources.tables import read_table, write_table
from cohortlab.workspace import run_concurrently, measure

# Models are serialised with every task, so cap their size at about a million tree nodes.
MAX_MODEL_BYTES = 8 * 1024 * 1024


def load(spark: SparkSession, folder: str, with_segments: bool = True) -> ModelRelease:
    """Load the release in `folder`, or raise an error listing all missing artifacts."""
    if files.exists(spark, f"{folder}/saved_*.parquet"):
        return load_tables(spark, folder, with_segments)
    return load_run(spark, folder)


def save_trees(spark: SparkSession, model: TreeEnsemble, path: str) -> None:
    """Write a tree ensemble as JSON."""
    trees = [tree.tolist() for tree in model.trees]
    payload = {
        "features": model.features,
        "base_score": model.base_score,
        "trees": trees,
    }
    files.write_json(spark, path, payload, indent=None)


def save_segmenter(spark: SparkSession, segmenter: Segmenter, folder: str) -> None:
    """Write the segmenter's centroids, scaler and projection as JSON."""
    files.write_json(spark, f"{folder}/{schemas.SEGMENTS_FILE}", asdict(segmenter))


def save_encoder(encoder: Encoder, folder: str) -> None:
    """Write the encoder's lookup table of category codes."""
    write_table(encoder.codes.rows, folder, schemas.ENCODER_FILE)


def save_run(
    spark: SparkSession, release: ModelRelease, metrics: dict, folder: str
) -> None:
    """Write a training run's artifacts. The metrics file, written last, marks the run loadable."""
    files.archive_existing(spark, f"{folder}/{schemas.METRICS_FILE}")
    save_trees(spark, release.classifier, f"{folder}/{schemas.CLASSIFIER_FILE}")
    save_trees(spark, release.regressor, f"{folder}/{schemas.REGRESSOR_FILE}")
    save_segmenter(spark, release.segmenter, folder)
    save_encoder(release.encoder, folder)
    manifest = {
        CLASSIFIER.name: release.classifier.features,
        REGRESSOR.name: release.regressor.features,
        SEGMENTS.name: release.segmenter.scaler.features,
    }
    files.write_json(spark, f"{folder}/{schemas.MANIFEST_FILE}", manifest)
    files.write_json(spark, f"{folder}/{schemas.METRICS_FILE}", metrics)


def load_run(spark: SparkSession, folder: str) -> ModelRelease:
    """Load a release from the artifacts written by `save_run`."""
    files.require_files(spark, folder, schemas.RUN_ARTIFACTS)

    def read_artifact(file_name: str):
        return files.read_json(spark, f"{folder}/{file_name}")

    manifest = read_artifact(schemas.MANIFEST_FILE)
    _require_names(
        schemas.MANIFEST_FILE,
        [CLASSIFIER.name, REGRESSOR.name, SEGMENTS.name],
        manifest,
    )

    def load_ensemble(model_name: str, file_name: str) -> TreeEnsemble:
        params = read_artifact(file_name)
        return TreeEnsemble.from_nodes(
            manifest[model_name], params["base_score"], params["trees"]
        )

    segmenter_params = read_artifact(schemas.SEGMENTS_FILE)
    scaler = Scaler(
        **segmenter_params["scaler"] | {"features": manifest[SEGMENTS.name]}
    )
    return ModelRelease(
        Encoder(measure(spark.read.parquet(f"{folder}/{schemas.ENCODER_FILE}"))),
        load_ensemble(CLASSIFIER.name, schemas.CLASSIFIER_FILE),
        load_ensemble(REGRESSOR.name, schemas.REGRESSOR_FILE),
        Segmenter(
            scaler,
            segmenter_params["centres"],
            Projection(**segmenter_params["projection"]),
        ),
        read_artifact(schemas.METRICS_FILE).get("clusterer", {}).get("silhouette"),
    )


def load_tables(
    spark: SparkSession, folder: str, with_segments: bool = True
) -> ModelRelease:
    """Load a release from `saved_*` tables."""
    required_tables = [
        schemas.SAVED_MANIFEST,
        schemas.SAVED_VOCABULARIES,
        schemas.SAVED_TREES,
    ]
    required_tables += [schemas.SAVED_SEGMENTS] if with_segments else []
    files.require_files(spark, folder, [table.file_name for table in required_tables])
    manifest_entries, trees, encoder, segmenter = run_concurrently(
        spark,
        lambda: _collect_model_rows(spark, folder, schemas.SAVED_MANIFEST),
        lambda: _collect_model_rows(spark, folder, schemas.SAVED_TREES),
        lambda: load_vocabularies(spark, folder),
        lambda: load_segments(spark, folder) if with_segments else None,
    )
    manifest = {entry.model_name: entry for entry in manifest_entries}
    ensemble_names = [CLASSIFIER.name, REGRESSOR.name]
    _require_names(
        schemas.SAVED_MANIFEST.name,
        ensemble_names + [SEGMENTS.name] * with_segments,
        manifest,
    )
    _require_names(
        schemas.SAVED_TREES.name, ensemble_names, {tree.model_name for tree in trees}
    )
    classifier, regressor = [
        TreeEnsemble.from_nodes(
            manifest[name].features,
            manifest[name].base_score,
            [tree.nodes for tree in trees if tree.model_name == name],
        )
        for name in ensemble_names
    ]
    if not with_segments:
        return ModelRelease(encoder, classifier, regressor)
    segmenter_entry = manifest[SEGMENTS.name]
    _require_names(
        schemas.SAVED_SEGMENTS.name, segmenter_entry.features, segmenter.scaler.features
    )
    return ModelRelease(
        encoder, classifier, regressor, segmenter, segmenter_entry.quality
    )


def load_vocabularies(spark: SparkSession, folder: str) -> Encoder:
    """Load the encoder from `saved_vocabularies`, using each value's array index as its code."""
    vocab_df = read_table(spark, folder, schemas.SAVED_VOCABULARIES)
    fields_df = (
        vocab_df.filter(F.col("field_name").isin(*CATEGORICAL_FIELDS))
        .select("field_name")
        .distinct()
    )
    _require_names(
        schemas.SAVED_VOCABULARIES.name,
        CATEGORICAL_FIELDS,
        [name for (name,) in fields_df.collect()],
    )
    codes_df = vocab_df.select(
        "field_name", F.posexplode("known_values").alias("code", "field_value")
    )
    return Encoder(measure(codes_df))


def load_segments(spark: SparkSession, folder: str) -> Segmenter:
    """Load the segmentation model from `saved_segments`."""
    feature_rows = _collect_model_rows(spark, folder, schemas.SAVED_SEGMENTS)
    if not feature_rows:
        raise MissingInputError(
            f"Part of {schemas.SAVED_SEGMENTS.name}", ["every feature"]
        )
    scaler = Scaler(
        [row.feature for row in feature_rows],
        [row.feature_mean for row in feature_rows],
        [row.feature_scale for row in feature_rows],
    )
    return Segmenter(
        scaler, list(zip(*[row.centres for row in feature_rows], strict=True))
    )


def _collect_model_rows(
    spark: SparkSession, folder: str, table: schemas.Table
) -> list[Row]:
    """Collect a model parameter table sorted by key, raising if it exceeds `MAX_MODEL_BYTES`."""
    sized_table = measure(read_table(spark, folder, table).select(*table.columns))
    if sized_table.n_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"{table.name} exceeds the {MAX_MODEL_BYTES} bytes allowed for a model"
        )
    return sorted(sized_table.rows.collect(), key=lambda row: row[0])


def _require_names(
    where: str, required: Iterable[str], available: Container[str]
) -> None:
    if missing := [name for name in required if name not in available]:
        raise MissingInputError(f"Part of {where}", missing)
