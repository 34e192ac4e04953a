"""Anchor fingerprints: find candidate duplicate windows across documents, with no false negatives.

A window's anchor is the minimum hash of its shorter, fixed-length substrings (winnowing,
Schleimer et al. 2003). Equal windows have equal anchors, and adjacent windows usually share one.
A run of windows whose anchor occurs in no other document therefore has no cross-document duplicate.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.llm.batches import (
    flat_bytes,
    concat_ranges,
    rebatch_by_bytes,
    mix_hash64,
)
from cohortlab.workspace import shuffle_partitions

MAX_RUN_WINDOWS = 32
_HASH_BATCH_BYTES = 1 << 16
_POSTING_BATCH_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 4 << 20
_HOT_ANCHOR_THRESHOLD = 64
_POSTING_DTYPE = np.dtype(
    [
        ("check", "<u4"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("n_windows", "u1"),
        ("shared", "?"),
    ]
)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: row index, start byte and window count."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray


def compute_anchor_runs(texts: pa.Array, window: int) -> AnchorRuns:
    """Group all windows in `texts` into same-anchor runs of at most `MAX_RUN_WINDOWS` windows."""
    data, offsets = flat_bytes(texts)
    start_limits = offsets[1:] - window + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[np.maximum(start_limits, offsets[:-1])] = True
    batch_runs = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for batch_start in range(0, len(data) - window + 1, _HASH_BATCH_BYTES):
        anchors = _compute_window_anchors(
            data[batch_start : batch_start + _HASH_BATCH_BYTES + window], window
        )
        is_boundary[batch_start + 1 : batch_start + len(anchors)] |= (
            anchors[1:] != anchors[:-1]
        )
        boundaries = np.flatnonzero(
            is_boundary[
                batch_start : batch_start + min(len(anchors), _HASH_BATCH_BYTES)
            ]
        )
        batch_runs.append((batch_start + boundaries, anchors[boundaries]))
    starts, anchors = map(np.concatenate, zip(*batch_runs, strict=True))
    row_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    lengths = np.diff(starts, append=len(data) - window + 1) * (
        starts < start_limits[row_idx]
    )

    n_chunks = -(-lengths // MAX_RUN_WINDOWS)
    run_idx = np.repeat(np.arange(len(starts)), n_chunks)
    chunk_offsets = concat_ranges(0, n_chunks) * MAX_RUN_WINDOWS
    return AnchorRuns(
        row_idx[run_idx],
        (starts - offsets[row_idx])[run_idx] + chunk_offsets,
        np.minimum(lengths[run_idx] - chunk_offsets, MAX_RUN_WINDOWS),
        mix_hash64(anchors[run_idx]),
    )


def _compute_window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's anchor, computing substring hashes and sliding minima by doubling."""
    hashes, width = data.astype(np.uint64), 1
    while 3 * width <= window:
        mixed = hashes * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(32)
        hashes = mixed[:-width] * np.uint64(2 * width + 1) + hashes[width:]
        width *= 2
    n_covered, n_substrings = 1, window - width + 1
    while step := min(n_covered, n_substrings - n_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def find_shared_runs(docs_df: DataFrame, window: int, n_bytes: int) -> DataFrame:
    """Return the runs (`doc_id`, `start`, `n_windows`) whose anchor occurs in another document.

    `docs_df` has columns `doc_id` and `text`; `n_bytes` is its total text size. Runs are shuffled
    in packed blocks at about eight bytes per run. Hash collisions can cause false positives but
    never false negatives.
    """
    n_buckets = max(
        shuffle_partitions(docs_df.sparkSession),
        math.ceil(n_bytes / _TEXT_BYTES_PER_BUCKET),
    )
    emit_postings = partial(_emit_postings, window=window, n_buckets=n_buckets)
    return (
        docs_df.mapInArrow(emit_postings, "bucket int, block binary")
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_filter_shared_runs, "doc_id long, start int, n_windows int")
    )


def _emit_postings(
    batches: Iterator[pa.RecordBatch], window: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", _POSTING_BATCH_BYTES):
        runs = compute_anchor_runs(batch["text"], window)
        postings = np.zeros(len(runs.row), _POSTING_DTYPE)
        postings["check"], postings["start"] = runs.anchor, runs.start
        postings["doc_id"] = batch["doc_id"].to_numpy()[runs.row]
        postings["n_windows"] = runs.n_windows
        posting_idx, buckets = _route_postings(runs.anchor, postings, n_buckets)
        sort_keys = np.sort(buckets << 32 | posting_idx)
        postings, buckets = postings.take(sort_keys & 0xFFFFFFFF), sort_keys >> 32
        bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        # Transpose into byte planes so that rarely changing bytes are contiguous and compress well.
        byte_planes = postings.view(np.uint8).reshape(-1, _POSTING_DTYPE.itemsize).T
        blocks = [
            byte_planes[:, start:stop].tobytes()
            for start, stop in pairwise([*bucket_starts, len(postings)])
        ]
        yield pa.record_batch(
            {
                "bucket": buckets[bucket_starts].astype(np.int32),
                "block": pa.array(blocks, pa.binary()),
            }
        )


def _route_postings(
    anchors: np.ndarray, postings: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Flag postings shared within this batch in place; return posting indices and their buckets.

    Flagged postings are salted across all buckets, and only one per anchor is also sent to the
    anchor's unsalted bucket. This avoids skew even if a passage occurs in a third of the corpus.
    """
    shared_idx, representative_idx = _find_shared_postings(
        anchors, postings, _HOT_ANCHOR_THRESHOLD
    )
    postings["shared"][shared_idx] = True
    unsalted_idx = np.append(np.flatnonzero(~postings["shared"]), representative_idx)
    salted_hashes = mix_hash64(anchors[shared_idx] + shared_idx.astype(np.uint64))
    hashes = np.append(anchors[unsalted_idx], salted_hashes) >> np.uint64(32)
    buckets = hashes * np.uint64(n_buckets) >> np.uint64(32)
    return np.append(unsalted_idx, shared_idx), buckets.astype(np.int64)


def _find_shared_postings(
    keys: np.ndarray, postings: np.ndarray, hot_key_threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all postings with a shared key, and one representative index per key.

    A key counts as shared if it occurs in multiple documents, has a posting already flagged as
    shared, or has more than `hot_key_threshold` postings.
    """
    order = np.argsort(keys)
    matches_previous = np.zeros(len(keys) + 1, bool)
    matches_previous[1:-1] = np.diff(keys[order]) == 0
    is_candidate = (
        matches_previous[:-1] | matches_previous[1:] | postings["shared"][order]
    )
    order = order[is_candidate]
    starts = np.flatnonzero(~matches_previous[:-1][is_candidate])
    doc_ids = postings["doc_id"][order]
    sizes = np.diff(starts, append=len(order))
    is_shared = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
        doc_ids, starts
    )
    is_shared |= np.logical_or.reduceat(postings["shared"][order], starts) | (
        sizes > hot_key_threshold
    )
    return order[np.repeat(is_shared, sizes)], order[starts[is_shared]]


def _filter_shared_runs(bucket: pa.Table) -> pa.Table:
    blocks = [np.frombuffer(block, np.uint8) for block in bucket["block"].to_pylist()]
    byte_planes = np.hstack(
        [block.reshape(_POSTING_DTYPE.itemsize, -1) for block in blocks]
    )
    postings = np.frombuffer(byte_planes.T.tobytes(), _POSTING_DTYPE)
    shared = postings.take(
        np.sort(_find_shared_postings(postings["check"], postings, math.inf)[0])
    )
    window_counts = shared["n_windows"].astype(np.int32)
    return pa.table(
        {
            "doc_id": shared["doc_id"].copy(),
            "start": shared["start"].copy(),
            "n_windows": window_counts,
        }
    )
