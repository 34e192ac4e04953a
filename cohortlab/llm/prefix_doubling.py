"""Rank suffixes by prefix doubling with discarding (Manber and Myers 1993; Dementiev 2008).

Suffixes are taken from text segments. Suffixes that match over a full window share an anchor, so
the suffix array is partitioned into one section per anchor. The segments are shuffled once, and
all sorts run within those partitions.
"""

import math
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.staging import stage
from cohortlab.operators.combining import join_lookup
from cohortlab.workspace import measure, shuffle_partitions

INITIAL_PREFIX_BYTES = 16
SEGMENTS_PER_SECTION = 1024

_SEGMENTS_PER_PARTITION = 40_000
_SEGMENT_KEY = ("doc_id", "text_hash", "start")


def find_repeated_windows(
    segments: DataFrame, window: int, segments_per_section: int = SEGMENTS_PER_SECTION
) -> DataFrame:
    """Return the windows (`doc_id`, `text_hash`, `start`) that also occur under a smaller `doc_id`.

    `segments` is a materialised table with those three columns, `bytes` and `anchor`. Skewed
    anchors with more than `segments_per_section` segments are salted into several sections. A final
    step compares a window's earliest occurrences across those sections.
    """
    skewed_anchors = measure(
        segments.groupBy("anchor")
        .agg(F.ceil(F.count("*") / segments_per_section).alias("n_parts"))
        .filter("n_parts > 1")
    )
    salt = F.pmod(F.hash(*_SEGMENT_KEY), F.col("n_parts"))
    salted = join_lookup(
        segments, skewed_anchors, ["anchor"], spread_by="doc_id"
    ).select(
        F.xxhash64("anchor", salt).alias("section"),
        F.isnotnull("n_parts").alias("is_split"),
        *_SEGMENT_KEY,
        "bytes",
    )
    n_partitions = max(
        math.ceil(segments.count() / _SEGMENTS_PER_PARTITION),
        shuffle_partitions(segments.sparkSession),
    )
    ranked = stage(rank_sections(salted, window, n_partitions), "ranked-windows")
    rechecked = ranked.filter("NOT is_repeat").withColumn(
        "is_repeat", _occurs_in_earlier_doc("bytes")
    )
    return ranked.union(rechecked).filter("is_repeat").select(*_SEGMENT_KEY)


def rank_sections(segments: DataFrame, window: int, n_partitions: int) -> DataFrame:
    """Return the duplicate windows within each section, flagged with `is_repeat`.

    For split sections, the remaining windows are also returned, along with their `bytes`.

    A suffix's leading bytes are its initial rank. Each iteration pairs a position's rank with the
    rank one offset later, then sorts and reranks the pairs, roughly doubling the prefix length. A
    suffix is discarded once its rank is unique, and iteration stops at prefix length `window`.
    """
    prefix_lengths = [min(INITIAL_PREFIX_BYTES, window)]
    while len(prefix_lengths) < 2 or prefix_lengths[-1] < window:
        prefix_lengths.append(min(2 * prefix_lengths[-1], window))
    first_offset, *offsets = [curr - prev for prev, curr in pairwise(prefix_lengths)]

    def slice_bytes(offset: int, length: int) -> Column:
        return F.substring("bytes", F.col("position") + offset + 1, length)

    length = F.octet_length("bytes")
    section = Window.partitionBy("section")
    suffixes = (
        segments.repartition(n_partitions, "section")
        .withColumn(
            "has_rivals", F.min("doc_id").over(section) < F.max("doc_id").over(section)
        )
        .filter("is_split OR has_rivals")
        .withColumn("n_windows", length - window + 1)
        .withColumn(
            "position", F.explode(F.sequence(F.lit(0), length - prefix_lengths[1]))
        )
        .filter(_is_rank_needed(offsets))
        .withColumn("rank", slice_bytes(0, prefix_lengths[0]))
        .withColumn("next_rank", slice_bytes(first_offset, prefix_lengths[0]))
        .withColumn("bytes", F.when(F.col("is_split"), slice_bytes(0, window)))
    )
    for step, offset in enumerate(offsets, start=1):
        suffixes = _with_offset_rank(_rerank_suffixes(suffixes), offset).filter(
            _is_rank_needed(offsets[step:])
        )
    return (
        suffixes.withColumn(
            "is_repeat", _occurs_in_earlier_doc("section", "rank", "next_rank")
        )
        .filter("is_repeat OR bytes IS NOT NULL")
        .withColumn("start", F.col("start") + F.col("position"))
        .select(
            *_SEGMENT_KEY,
            "is_repeat",
            F.when(~F.col("is_repeat"), F.col("bytes")).alias("bytes"),
        )
    )


def _occurs_in_earlier_doc(*key_cols: str) -> Column:
    return F.min("doc_id").over(Window.partitionBy(*key_cols)) < F.col("doc_id")


def _is_rank_needed(offsets: list[int]) -> Column:
    """Check whether the remaining iterations need a position's rank to rank a full window."""
    shifts = reduce(
        lambda acc, offset: acc | {total + offset for total in acc}, offsets, {0}
    )
    last = F.col("n_windows") - 1
    return reduce(
        or_,
        [F.col("position").between(shift, last + shift) for shift in sorted(shifts)],
    )


def _rerank_suffixes(suffixes: DataFrame) -> DataFrame:
    """Rerank suffixes by (`rank`, `next_rank`) and discard those whose new rank is unique.

    Suffixes in split sections (non-null `bytes`) are all kept, as they may match across sections.
    """
    rank_window = Window.partitionBy("section").orderBy("rank", "next_rank")
    ranked = suffixes.select(
        "section",
        *_SEGMENT_KEY,
        "n_windows",
        "position",
        "bytes",
        F.rank().over(rank_window).alias("first_place"),
        F.count("*").over(rank_window).alias("last_place"),
    )
    candidates = ranked.filter("first_place < last_place OR bytes IS NOT NULL")
    return candidates.drop("last_place").withColumnRenamed("first_place", "rank")


def _with_offset_rank(suffixes: DataFrame, offset: int) -> DataFrame:
    """Add `next_rank`, the rank of the suffix `offset` positions later.

    If that suffix was discarded, this one is also unique and is dropped.
    """
    position = F.col("position")
    spec = Window.partitionBy("section", *_SEGMENT_KEY).orderBy(
        position % offset, position
    )
    with_next = suffixes.withColumns(
        {
            "next_rank": F.lead("rank").over(spec),
            "next_position": F.lead("position").over(spec),
        }
    )
    return with_next.filter(F.col("next_position") == position + offset).drop(
        "next_position"
    )
