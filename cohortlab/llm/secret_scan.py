"""Detect and redact credentials, using a trigram index to prefilter the texts each rule scans."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm import trigrams
from cohortlab.llm.columns import let, named, passthrough_struct, text_or_empty
from cohortlab.operators.combining import join_lookup
from cohortlab.workspace import measure

_SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags matches of `pattern` whose `group` has at least `min_length` characters.

    The pattern must behave the same in Java and Python, and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Provider-agnostic rules: credential assignments, access key ids and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Publicly documented token and key formats.
FORMAT_RULES = (
    SecretRule("github_token", "gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("google_key", "AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", "[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `secrets`: each rule's leftmost non-overlapping matches, sorted by start and then rule.

    Each span has `start` and `end` (code points, end exclusive), `kind` and `rule` (the index into
    `rules`). Spans from different rules may overlap. A rule scans the documents whose postings
    satisfy its trigram query, or all documents if it has no required trigram. In both cases it
    scans the full text.

    Null and empty texts have no secrets. Documents are indexed by a hash of id and text, so
    duplicate texts and duplicate or null ids cause no skew. Duplicate rows are verified
    individually. An existing `secrets` column is replaced, and all other columns are preserved.
    Empty input produces empty output.
    """
    df = docs.select(
        F.xxhash64(named(id_col), named(text_col)).alias("doc_id"),
        text_or_empty(text_col).alias("text"),
        passthrough_struct(docs, "secrets").alias("row"),
    )
    queries = [trigrams.build_trigram_query(rule.pattern) for rule in rules]
    prefilters = {
        rule_idx: query
        for rule_idx, query in enumerate(queries)
        if query != trigrams.MATCH_ALL
    }
    if prefilters:
        df = join_lookup(
            df,
            measure(_find_candidate_docs(df, prefilters)),
            ["doc_id"],
            spread_by="doc_id",
        )

    def apply_rule(rule_idx: int, rule: SecretRule) -> Column:
        text = F.col("row")[text_col]
        is_candidate = (
            F.array_contains("rules", rule_idx)
            if rule_idx in prefilters
            else F.lit(True)
        )
        spans = F.when(
            is_candidate & text.rlike(rule.pattern),
            _find_match_spans(text, rule, rule_idx),
        )
        return F.coalesce(spans, F.array().cast(_SPANS_TYPE))

    all_spans = F.concat(
        F.array().cast(_SPANS_TYPE), *[apply_rule(*entry) for entry in enumerate(rules)]
    )
    return df.withColumn("secrets", F.sort_array(all_spans)).select("row.*", "secrets")


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "<REDACTED>",
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace each contiguous range of text matched by `find_secrets` with `mask`.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    df = docs.select(
        named(id_col).alias("doc_id"),
        named(text_col).alias("text"),
        passthrough_struct(docs, text_col.lower()).alias("rest"),
    )
    masked_text = F.when(
        F.size("secrets") > 0, _mask_spans(F.col("text"), F.col("secrets"), mask)
    )
    redacted = find_secrets(df, rules).withColumn(
        "text", F.coalesce(masked_text, "text")
    )
    restored = redacted.select("rest.*", F.col("text").alias(text_col))
    return restored.select(*map(named, docs.columns))


def _find_candidate_docs(
    docs: DataFrame, queries: dict[int, trigrams.Query]
) -> DataFrame:
    """Intersect posting lists and return each `doc_id` with the `rules` whose query it satisfies."""
    vocabulary = set().union(*[query.trigrams() for query in queries.values()])
    candidate_rules = [
        F.when(query.holds(F.col("present")), rule_idx)
        for rule_idx, query in queries.items()
    ]
    return (
        trigrams.build_postings(docs, vocabulary)
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("present"))
        .select("doc_id", F.array_compact(F.array(*candidate_rules)).alias("rules"))
        .filter(F.size("rules") > 0)
    )


def _find_match_spans(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    """Return the spans of `text` that match `rule`.

    Spark does not expose match positions, so they are derived from cumulative gap and match lengths.
    """

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda s: F.length(s))

    def get_group_lengths(group: int) -> Column:
        return get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), group))

    def locate_matches(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            get_lengths(F.split(text, rule.pattern)), 1, F.size(match_lengths)
        )
        ends = _prefix_sums(
            F.zip_with(gap_lengths, match_lengths, lambda gap, length: gap + length)
        )
        group_lengths = get_group_lengths(rule.group) if rule.group else match_lengths
        return F.arrays_zip(
            ends.alias("end"),
            match_lengths.alias("width"),
            group_lengths.alias("judged"),
        )

    valid_matches = F.filter(
        let(get_group_lengths(0), locate_matches),
        lambda m: m["judged"] >= rule.min_length,
    )
    return F.transform(
        valid_matches,
        lambda m: F.struct(
            m["end"] - m["width"], F.lit(rule_idx), m["end"], F.lit(rule.kind)
        ),
    ).cast(_SPANS_TYPE)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a doubling scan in O(n log n); appending would take O(n^2)."""

    def scan(values: Column) -> Column:
        powers = F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1)))
        strides = F.transform(powers, lambda power: F.pow(2, power).cast("int"))
        return F.aggregate(strides, values, add_shifted)

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return let(numbers, scan)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace `spans` with `mask`, merging overlapping and adjacent spans.

    Starts and ends are sorted independently. Text is retained where an end precedes the next start.
    """
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(spans["end"]), 0).alias("start"),
        F.array_append(F.sort_array(spans["start"]), F.length(text)).alias("end"),
    )
    unmasked = F.filter(
        gaps, lambda gap, i: (gap["start"] < gap["end"]) | i.isin(0, F.size(spans))
    )

    # UTF-32 uses four bytes per code point, so slicing needs no scan from the start of the text.
    def extract_gap(utf32: Column, gap: Column) -> Column:
        gap_bytes = F.substring(
            utf32, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
        )
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")

    parts = let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(unmasked, lambda g: extract_gap(utf32, g)),
    )
    return F.array_join(parts, mask)
