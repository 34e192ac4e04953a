"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and processes the previous stage's full output. Results
are written as Parquet and read back, so executor loss only reruns tasks of the current stage. Every
stage except the last returns the columns of `documents` and drops any others. See each operator's
docstring for how it handles null, empty, long and duplicate rows. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import mixing, queries, secret_scan, simhash, toxicity
from cohortlab.llm.staging import stage
from cohortlab.sources.tables import read_table

_COLUMNS = list(queries.DOCUMENTS.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels in `data_dir` and drop documents scoring 0.7 or more."""
    model = queries.fit_toxicity_model(
        docs, read_table(spark, data_dir, queries.LABELS)
    )
    return toxicity.drop_toxic(docs.select(*_COLUMNS), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster, linked by a Hamming distance of up to 2."""
    return simhash.drop_near_duplicates(
        docs.select(*_COLUMNS), shingle_words=3, max_distance=2
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` where the text length changed."""
    redacted_df = secret_scan.redact_secrets(
        docs.select(*_COLUMNS, F.length("text").alias("before"))
    )
    n_chars = F.when(F.length("text") != F.col("before"), F.length("text"))
    return redacted_df.withColumn("n_chars", F.coalesce(n_chars, "n_chars")).select(
        *_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources in proportion to sqrt(size). Upsampled copies share the document's id."""
    return mixing.mix_sources(
        docs.select(*_COLUMNS), temperature=2.0, epochs=1.0
    ).select(*_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each chunk of each document copy a position in a 2,048-token sequence."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`."""
    docs = read_table(spark, sf_dir, queries.DOCUMENTS)
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), stage_name)
    return docs
