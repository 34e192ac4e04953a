"""Queries that run each operator with production settings on the full tables in a data directory.

Texts, spans and token ids are reported as digests, so that results are small and easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import licence_notices, secret_scan
from cohortlab.llm.columns import utf8_bytes
from cohortlab.llm.embedding_dedup import find_near_duplicate_vectors
from cohortlab.llm.licence_scan import find_licences
from cohortlab.llm.mixing import mix_sources
from cohortlab.llm.packing import pack_pieces
from cohortlab.llm.repeats import remove_duplicate_substrings
from cohortlab.llm.search import quantise, top_inner_products
from cohortlab.llm.sharding import ShardPlan
from cohortlab.llm.simhash import find_near_duplicates
from cohortlab.llm.tokens import tokenize_and_split
from cohortlab.llm.toxicity import ToxicityModel, with_toxicity
from cohortlab.sources.schemas import Table
from cohortlab.sources.tables import read_table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
)
LABELS = Table("labels", {"doc_id": "long"}, required=("doc_id", "toxic"))
EMBEDDINGS = Table("embeddings", {"vec_id": "long"}, required=("vec_id", "embedding"))

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, by length, language and source."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    plan = ShardPlan.fit(docs, [F.log1p("n_chars"), "lang", "source"], n_shards=16)
    return plan.assign(docs, F.crc32(utf8_bytes("text")).alias("text_crc32")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third of labels."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    scored = with_toxicity(
        docs, fit_toxicity_model(docs, read_table(spark, data_dir, LABELS))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings found in earlier documents."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, DOCUMENTS), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return build_packing_manifest(read_table(spark, data_dir, DOCUMENTS))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its byte count."""
    return mix_sources(
        read_table(spark, data_dir, DOCUMENTS), temperature=2.0, epochs=1.0
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster at cosine similarity >= 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, EMBEDDINGS), threshold=0.95
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 50th vector's top 5 neighbours by inner product, quantising in steps of 1/256."""
    vectors = read_table(spark, data_dir, EMBEDDINGS)
    quantised = vectors.select(
        "vec_id", quantise(F.col("embedding"), 256).alias("embedding")
    )
    return top_inner_products(
        quantised.filter(F.col("vec_id") % 50 == 0), quantised, k=5
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, plus counts and a digest for the generic kinds."""
    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return secret_scan.find_secrets(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence family name positions, matched labels and best match score."""
    name_matches = F.filter(
        "licences",
        lambda match: match["template"] < len(licence_notices.NAME_TEMPLATES),
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return find_licences(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["word"]).cast("long").alias("first_word"),
        F.array_max(name_matches["word"]).cast("long").alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max("licences.score"), F.lit(0.0)).alias("score"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its cluster at Hamming distance 2."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    clustered = find_near_duplicates(docs, shingle_words=3, max_distance=2)
    return clustered.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model on two thirds of the labels, holding out the rest for evaluation."""
    return ToxicityModel.fit(docs, labels.filter(~_is_held_out()))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with their checksum."""
    pieces = tokenize_and_split(
        docs, TOKENIZER, SEQUENCE_TOKENS, end_id=0, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
