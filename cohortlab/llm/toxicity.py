"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise term interactions as well as per-term weights, so an insult combined with
a mention of a group can score as toxic even when neither does alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.batches import flat_bytes, from_flat_bytes
from cohortlab.llm.columns import named, text_or_empty
from cohortlab.llm.factorization import FactorizationMachine, TrainingConfig
from cohortlab.llm.terms import count_pairs, iter_hashed_terms
from cohortlab.sources import files
from cohortlab.workspace import materialise

THRESHOLD = 0.7
# Critical value at p = 0.001 for the G-test of independence between a term and the label.
_CHI_SQUARED_CRITICAL_VALUE = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """A hashed vocabulary and a factorization machine with two features per term: occurs, recurs."""

    terms: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_rows: int = 20_000,
        training: TrainingConfig = TrainingConfig(),
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> "ToxicityModel":
        """Train on the full text of at most `max_rows` labelled documents.

        Up to half of `max_rows` is sampled from each class by id hash. Training uses every term in
        the sample and needs four bytes per feature present in each document. Only terms with a
        nonzero weight or factor are kept in the model.

        Null ids and labels other than 0 and 1 are ignored. Rows are deduplicated by id and by
        text, and labelled toxic if any duplicate is. If either class has no examples, the model
        scores every text as 0.5.
        """
        sample_df = _sample_training_data(
            docs, labels, max_rows, id_col, text_col, label_col
        )
        class_counts = dict(sample_df.groupBy("label").count().collect())
        if len(class_counts) < 2:
            neutral_machine = FactorizationMachine(0, np.zeros(0), np.zeros((0, 0)))
            return cls(np.zeros(0, np.int64), neutral_machine)
        terms = _collect_vocabulary(sample_df)
        examples, targets = _examples(sample_df, terms)
        penalties = _surcharges(examples, targets, 2 * len(terms))
        machine = FactorizationMachine.fit(
            examples, targets, 2 * len(terms), training, penalties
        )
        used_mask = machine.used().reshape(2, len(terms)).any(axis=0)
        return cls(terms[used_mask], machine.only(np.tile(used_mask, 2)))

    def score(self, text: Column) -> Column:
        """Return a toxicity score from 0 to 1 for the full text, without truncation.

        Null and empty texts score the same as a text with no known terms.
        """

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = [
                self.machine.probabilities(*chunk)
                for chunk in _extract_features(texts, self.terms)
            ]
            return pa.array(np.concatenate([[], *scores]))

        return toxicity(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        fields = {"terms": self.terms, **vars(self.machine)}
        payload = {name: np.asarray(values).tolist() for name, values in fields.items()}
        files.write_json(spark, path, payload, indent=None)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by `save`."""
        payload = files.read_json(spark, path)
        factors = np.array(payload["factors"] or np.zeros((0, 0)), np.float32)
        machine = FactorizationMachine(
            payload["bias"], np.float32(payload["weights"]), factors
        )
        return cls(np.array(payload["terms"], np.int64), machine)


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the columns `score` and `predicted` (1 at or above `threshold`).

    Scores depend only on the text, so duplicates score the same. Empty input gives empty output.
    """
    scored_df = docs.withColumn("score", model.score(named(text_col)))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving the schema."""
    return docs.filter(model.score(named(text_col)) < threshold)


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    valid_labels_df = (
        labels.filter(
            named(id_col).isNotNull() & named(label_col).cast("double").isin(0, 1)
        )
        .groupBy(named(id_col).alias("id"))
        .agg(F.max(named(label_col).cast("int")).alias("label"))
    )
    non_toxic_df, toxic_df = (
        valid_labels_df.filter(F.col("label") == label)
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    texts_df = docs.select(
        named(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    return materialise(
        texts_df.join(F.broadcast(non_toxic_df.union(toxic_df)), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )


def _collect_vocabulary(sample_df: DataFrame) -> np.ndarray:
    def extract_distinct_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, hashes in iter_hashed_terms(batch["text"]):
                yield pa.record_batch({"term": pc.unique(hashes)})

    terms_df = sample_df.mapInArrow(extract_distinct_terms, "term long").distinct()
    return np.sort(terms_df.toArrow()["term"].to_numpy())


def _examples(
    sample_df: DataFrame, terms: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect each text's feature indices and label, in an order independent of partitioning."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining = batch.select(["key", "label"])
            for n_rows, rows, features in _extract_features(batch["text"], terms):
                features_by_row = features[np.argsort(rows, kind="stable")].astype(
                    np.int32
                )
                ends = features_by_row.itemsize * np.cumsum(
                    np.bincount(rows, minlength=n_rows)
                )
                packed_features = from_flat_bytes(features_by_row, np.append(0, ends))
                yield remaining[:n_rows].append_column("features", packed_features)
                remaining = remaining[n_rows:]

    keyed_df = sample_df.withColumn("key", F.sha2("text", 256))
    encoded = keyed_df.mapInArrow(
        encode, "key string, label int, features binary"
    ).toArrow()
    examples = []
    for data, offsets in map(flat_bytes, encoded["features"].chunks):
        examples += [data[start:end].view(np.int32) for start, end in pairwise(offsets)]
    order = pc.sort_indices(encoded["key"]).to_numpy()
    return [examples[row] for row in order], encoded["label"].to_numpy()[order]


def _surcharges(
    examples: list[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Compute per-feature penalties that limit overfitting when features far outnumber examples.

    A feature's sampling noise grows with the square root of its count. The penalty is that square
    root, scaled by how likely the G-test suggests the feature is independent of the label. No
    feature is excluded: it still gets a weight or interaction factors if they reduce the loss by
    more than the penalty.
    """
    counts = np.zeros((2, n_features))
    for features, label in zip(examples, labels, strict=True):
        counts[label, features] += 1

    def log_likelihood(class_counts: np.ndarray) -> np.ndarray:
        total = np.maximum(class_counts.sum(axis=0), 1)
        return sum(x * np.log(np.maximum(x, 1) / total) for x in class_counts)

    class_sizes = np.bincount(labels)[:, None]
    g_stat = 2 * (
        log_likelihood(counts)
        + log_likelihood(class_sizes - counts)
        - log_likelihood(class_sizes)
    )
    penalty_scale = (1 - np.tanh((g_stat - _CHI_SQUARED_CRITICAL_VALUE) / 4)) / 2
    return penalty_scale * np.sqrt(counts.sum(axis=0))


def _extract_features(
    texts: pa.Array, terms: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the row count and the distinct (row, feature) index pairs for each chunk of texts."""
    for n_rows, rows, hashes in iter_hashed_terms(texts):
        features = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
        rows, features, counts = count_pairs(
            rows[features >= 0], features[features >= 0]
        )
        repeat_features = features[counts > 1] + len(terms)
        yield n_rows, np.append(rows, rows[counts > 1]), np.append(
            features, repeat_features
        )
