"""Exact substring deduplication: remove passages that also occur in an earlier document.

Ranking every suffix of a corpus would shuffle roughly a hundred times its size. Three exact pruning
steps first exclude the suffixes that do not need ranking:

1. Deduplicate whole texts, keeping the first occurrence.
2. Skip windows whose anchor occurs in no other document, as they cannot be duplicates (`anchors`).
3. Deduplicate segments (the bytes covered by one run of windows), keeping the first occurrence.

The distinct segments that share an anchor are then ranked by `prefix_doubling`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm import anchors
from cohortlab.llm.batches import (
    flat_bytes,
    from_flat_bytes,
    merge_spans,
    rebatch_by_bytes,
    extract_substrings,
)
from cohortlab.llm.columns import named, utf8_bytes
from cohortlab.llm.prefix_doubling import SEGMENTS_PER_SECTION, find_repeated_windows
from cohortlab.llm.staging import stage
from cohortlab.operators.combining import join_lookup, union_by_name
from cohortlab.workspace import Sized, measure

_BATCH_BYTES = 1 << 20
_ROW_KEY = ["doc_id", "text_hash"]
_POSITION_SCHEMA = "doc_id long, text_hash long, start int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    section_segments: int = SEGMENTS_PER_SECTION,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove substrings of at least `min_bytes` that also occur in a document with a smaller id.

    Returns one row per input row with `doc_id`, `n_bytes`, `removed` (the maximal removed spans as
    `start` and `end` UTF-8 byte offsets, end exclusive) and `kept` (the remaining bytes). A span
    boundary may fall inside a multi-byte character. Substrings are matched against the original
    input and never cross document boundaries.

    `section_segments` limits how much of the suffix array one task sorts. It does not affect the
    result.

    Null texts are treated as empty, and texts shorter than `min_bytes` are unchanged. Duplicates
    within a document, or among rows with the same id, are not removed. Rows with a null id are
    excluded from matching. Other columns are ignored. Empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = docs.select(
        named(id_col).cast("long").alias("doc_id"), utf8_bytes(text_col).alias("text")
    ).withColumn("text_hash", F.xxhash64("text"))
    eligible = texts.filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= min_bytes)
    )
    duplicates, n_bytes = _find_exact_duplicate_spans(eligible)
    originals = join_lookup(
        eligible, duplicates, _ROW_KEY, spread_by="doc_id", how="left_anti"
    )
    passages = _find_shared_passages(eligible, originals, min_bytes, n_bytes)
    segments = _deduplicate_segments(passages, min_bytes)
    distinct_segments = segments.filter("NOT is_copy").select(
        "anchor", *_ROW_KEY, "start", "bytes"
    )
    repeated_windows = find_repeated_windows(
        distinct_segments, min_bytes, section_segments
    )
    removal_spans = union_by_name(
        duplicates.rows,
        segments.filter("is_copy").select(*_ROW_KEY, "start", "end"),
        repeated_windows.withColumn("end", F.col("start") + min_bytes),
    )
    return texts.join(
        _group_spans_by(removal_spans, _ROW_KEY), _ROW_KEY, "left"
    ).mapInArrow(
        _remove_spans, f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, kept binary"
    )


def _filter_later_occurrences(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` also occurs in a row with a smaller `doc_id`."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_keys = measure(id_ranges.filter("first < last").drop("last"))
    return join_lookup(
        df, duplicate_keys, [key], spread_by="doc_id", how="inner"
    ).filter("first < doc_id")


def _find_exact_duplicate_spans(df: DataFrame) -> tuple[Sized, int]:
    """Return a full-text span per duplicate of an earlier document, and the total input bytes."""
    digest = F.unhex(F.sha2("text", 256))
    end = F.octet_length("text")
    digests = stage(
        df.select(*_ROW_KEY, digest.alias("digest"), end.alias("end")), "text-digests"
    )
    duplicates = _filter_later_occurrences(digests, "digest").select(
        *_ROW_KEY, F.lit(0).alias("start"), "end"
    )
    return measure(duplicates.distinct()), digests.agg(F.sum("end")).first()[0] or 0


def _group_spans_by(spans: DataFrame, key_cols: list[str]) -> DataFrame:
    """Collect packed `spans` into one row per document. Document length bounds the span count.

    The result is staged so that Spark can split skewed partitions when joining against it.
    """
    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    return stage(
        spans.groupBy(*key_cols).agg(F.collect_set(packed).alias("spans")), "spans"
    )


def _find_shared_passages(
    df: DataFrame, originals: DataFrame, window: int, n_bytes: int
) -> DataFrame:
    """Return the passages (`start`, `bytes`) covered by windows with a shared anchor."""
    runs = anchors.find_shared_runs(originals, window, n_bytes)
    spans = runs.withColumn("end", F.col("start") + F.col("n_windows") + window - 1)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            data, offsets = flat_bytes(batch["text"])
            row_idx, start, end = _merge_packed_spans(batch["spans"], offsets)
            substrings = extract_substrings(data, offsets[row_idx] + start, end - start)
            yield _placed(batch, row_idx, start, bytes=substrings)

    with_spans = df.join(_group_spans_by(spans, ["doc_id"]), "doc_id")
    passages = with_spans.mapInArrow(
        extract_passages, f"{_POSITION_SCHEMA}, bytes binary"
    )
    return stage(passages.distinct(), "shared-passages")


def _deduplicate_segments(passages: DataFrame, window: int) -> DataFrame:
    """Split passages into segments, keeping `anchor` and `bytes` only for first occurrences.

    `is_copy` is true if an identical segment occurs in a document with a smaller id.
    """
    segments = passages.mapInArrow(
        partial(_split_into_segments, window=window),
        f"{_POSITION_SCHEMA}, end int, anchor long, bytes binary",
    )
    # In-batch duplicates have null bytes and need no co-location, so spread them to avoid skew.
    is_batch_duplicate = F.col("bytes").isNull()
    group_key = F.when(is_batch_duplicate, F.xxhash64(*_ROW_KEY, "start")).otherwise(
        F.xxhash64("bytes")
    )
    dedup_window = Window.partitionBy("group", "bytes").orderBy("doc_id")
    is_duplicate = is_batch_duplicate | (F.rank().over(dedup_window) > 1)
    flagged = segments.withColumn("group", group_key).withColumn(
        "is_copy", is_duplicate
    )
    payload_cols = [
        F.when(~F.col("is_copy"), F.col(name)).alias(name)
        for name in ("anchor", "bytes")
    ]
    return stage(
        flagged.select(*_ROW_KEY, "start", "end", "is_copy", *payload_cols), "segments"
    )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "bytes", _BATCH_BYTES // 2):
        data, offsets = flat_bytes(batch["bytes"])
        runs = anchors.compute_anchor_runs(batch["bytes"], window)
        lengths = runs.n_windows + window - 1
        segments = extract_substrings(data, offsets[runs.row] + runs.start, lengths)
        codes = pc.dictionary_encode(segments).indices.to_numpy()
        doc_ids = batch["doc_id"].to_numpy()[runs.row]
        min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, doc_ids)
        start = batch["start"].to_numpy()[runs.row] + runs.start
        yield _placed(
            batch,
            runs.row,
            start,
            end=(start + lengths).astype(np.int32),
            anchor=runs.anchor.view(np.int64),
            bytes=pc.if_else(doc_ids == min_doc_ids[codes], segments, None),
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        data, offsets = flat_bytes(batch["text"])
        row_idx, start, end = _merge_packed_spans(batch["spans"], offsets)
        boundaries = np.column_stack(
            [offsets[row_idx] + start, offsets[row_idx] + end]
        ).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(data))
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
        kept_offsets = offsets - np.append(0, np.cumsum(end - start))[span_offsets]
        spans = pa.StructArray.from_arrays(np.int32([start, end]), ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept": from_flat_bytes(kept_bytes, kept_offsets),
            }
        )


def _merge_packed_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack spans, clip them to their text and merge them into (row index, start, end) arrays."""
    row_idx = pc.list_parent_indices(spans).to_numpy()
    packed = pc.list_flatten(spans).to_numpy()
    start = packed >> 32
    end = np.minimum(packed & 0xFFFFFFFF, np.diff(offsets)[row_idx])
    # Leave a one-byte gap between texts so that spans never merge across them.
    text_starts = offsets + np.arange(len(offsets))
    is_valid = start < end
    start, end = merge_spans(
        (text_starts[row_idx] + start)[is_valid], (text_starts[row_idx] + end)[is_valid]
    )
    row_idx = np.searchsorted(text_starts, start, "right") - 1
    return row_idx, start - text_starts[row_idx], end - text_starts[row_idx]


def _placed(
    batch: pa.RecordBatch, row_idx: np.ndarray, start: np.ndarray, **extra_cols
) -> pa.RecordBatch:
    key_cols = {name: batch[name].take(row_idx) for name in _ROW_KEY}
    return pa.record_batch({**key_cols, "start": start.astype(np.int32), **extra_cols})
