"""Detect licence notices using a positional index of their rarest words."""

import math
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.columns import named, text_or_empty
from cohortlab.llm.licence_notices import TEMPLATES, WORD_PATTERN, LicenceTemplate
from cohortlab.llm.staging import stage
from cohortlab.sources.tables import create_small_table

_POSTINGS_SCHEMA = (
    "word string, template int, place int, offset int, is_key boolean, share double"
)


def find_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    max_shift: int = 2,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_words` and `licences` (all template matches) for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
    document is a candidate for a template if it contains the template's key-phrase word with the
    highest IDF in this corpus. The template's postings are then aligned with the document's words
    by relative position. All key phrases must match at their exact positions, so this filter has
    no false negatives. Other words may be missing or shifted by up to `max_shift` positions.

    Each match has `word` (the 0-based start of its first key phrase), `template` (its index in
    `templates`), `label` and `score` (the IDF-weighted fraction of the template that matched).
    Matches are sorted by those fields, and all matches at the same position are included.

    Null and empty texts have no words or matches, and long texts are not truncated. Rows with
    duplicate or null ids are scanned independently. Other columns are ignored. Empty input returns
    an empty result.
    """
    notices = [template.words() for template in templates]
    if not notices or not all(any(is_key for _, is_key in words) for words in notices):
        raise ValueError("Give at least one template, and a key phrase in each")
    spark = docs.sparkSession
    vocabulary = sorted({word for words in notices for word, _ in words})
    doc_words = stage(
        _extract_licence_words(docs, vocabulary, id_col, text_col), "licence-words"
    )
    idf = _compute_idf(doc_words, vocabulary)

    postings, summaries, rarest_words = [], [], []
    for template_id, words in enumerate(notices):
        keywords = [(pos, word) for pos, (word, is_key) in enumerate(words) if is_key]
        total_idf = sum(idf[word] for word, _ in words)
        postings += [
            (
                word,
                template_id,
                pos,
                pos + shift - keywords[0][0],
                is_key,
                idf[word] / total_idf,
            )
            for pos, (word, is_key) in enumerate(words)
            for shift in ([0] if is_key else range(-max_shift, max_shift + 1))
        ]
        summaries.append((template_id, templates[template_id].label, len(keywords)))
        rarest_words.append(max((word for _, word in keywords), key=idf.get))

    # Both tables are safe to broadcast: their size depends on the templates, not the corpus.
    alignments = _score_alignments(
        doc_words,
        rarest_words,
        F.broadcast(create_small_table(spark, postings, _POSTINGS_SCHEMA)),
    )
    template_lookup = F.broadcast(
        create_small_table(spark, summaries, "template int, label string, n_keys int")
    )
    matches = (
        alignments.join(template_lookup, ["template", "n_keys"])
        .groupBy("file")
        .agg(
            F.collect_list(F.struct("word", "template", "label", "score")).alias(
                "found"
            )
        )
    )
    return doc_words.join(matches, "file", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.sort_array("found"), F.array()).alias("licences"),
    )


def _extract_licence_words(
    docs: DataFrame, vocabulary: list[str], id_col: str, text_col: str
) -> DataFrame:
    """Tokenize each text and return its word count and the positions of vocabulary words."""
    lowered = F.translate(
        text_or_empty(text_col), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = docs.select(
        named(id_col).alias("doc_id"),
        F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    tokens = F.transform(
        "words", lambda word, i: F.struct(i.alias("position"), word.alias("word"))
    )
    return tokenized.select(
        F.monotonically_increasing_id().alias("file"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.filter(tokens, lambda token: token["word"].isin(vocabulary)).alias("hits"),
    )


def _compute_idf(doc_words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    terms = doc_words.select(
        F.explode_outer(F.array_distinct("hits.word")).alias("word")
    )
    doc_freq = dict(terms.groupBy("word").count().collect())
    n_docs = doc_words.count()
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freq.get(word, 0)))
        for word in vocabulary
    }


def _score_alignments(
    doc_words: DataFrame, rarest_words: list[str], postings: DataFrame
) -> DataFrame:
    """Count the aligned keywords and compute `score` per document, template and start `word`."""
    with_rare_words = doc_words.withColumn(
        "rare", F.array_intersect("hits.word", F.lit(rarest_words))
    )
    matched_postings = (
        with_rare_words.filter(F.size("rare") > 0)
        .select("file", "rare", F.inline("hits"))
        .join(postings, "word")
        .filter(F.array_contains("rare", F.lit(rarest_words)[F.col("template")]))
    )
    start = (F.col("position") - F.col("offset")).alias("word")
    return (
        matched_postings.select("file", "template", start, "place", "is_key", "share")
        .repartition("file", "template", "word")
        .distinct()
        .groupBy("file", "template", "word")
        .agg(
            F.count_if("is_key").alias("n_keys"),
            F.round(F.sum("share"), 6).alias("score"),
        )
    )
