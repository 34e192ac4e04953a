"""Brute-force reference implementations used to verify the operators."""

import re
import struct
from itertools import combinations, groupby
from operator import mul

import numpy as np
from xxhash import xxh64_intdigest

from cohortlab.llm.licence_notices import WORD_PATTERN, LicenceTemplate
from cohortlab.llm.secret_scan import SecretRule


def connected_components(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the minimum non-null id in each row's component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Return the unsigned 64-bit SimHash fingerprint of the text."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_words + 1, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    """Return the index pairs of fingerprints within Hamming distance `max_distance`."""
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def remove_duplicate_spans(docs: list[tuple], window: int) -> list[tuple]:
    """Return (doc_id, n_bytes, removed spans, retained bytes) for each (doc_id, text)."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for offset in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[offset : offset + window], doc_id)
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[offset : offset + window]] < doc_id:
                removal_mask[offset : offset + window] = b"\1" * window
        spans = [list(match.span()) for match in re.finditer(b"\1+", removal_mask)]
        retained = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        results.append((doc_id, len(data), spans, retained))
    return results


def secrets(text: str | None, rules: tuple[SecretRule, ...]) -> list[tuple]:
    """Return sorted (start, rule index, end, kind) tuples for all matches."""
    return sorted(
        (match.start(), rule_idx, match.end(), rule.kind)
        for rule_idx, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def redact_text(
    text: str | None, rules: tuple[SecretRule, ...], mask: str
) -> str | None:
    """Replace each contiguous run of matched characters with `mask`."""
    covered = {
        pos for start, _, end, _ in secrets(text, rules) for pos in range(start, end)
    }
    runs = groupby(
        enumerate(text or ""), lambda indexed_char: indexed_char[0] in covered
    )
    return text and "".join(
        mask if is_secret else "".join(c for _, c in run) for is_secret, run in runs
    )


def find_licence_matches(
    text: str | None, templates: tuple[LicenceTemplate, ...]
) -> tuple[int, list[list]]:
    """Return the word count and [word index, template index] wherever all keywords match."""
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    matches = []
    for template_idx, template in enumerate(templates):
        keywords = [
            (pos, word) for pos, (word, is_key) in enumerate(template.words()) if is_key
        ]
        for start in (
            start for start, word in enumerate(words) if word == keywords[0][1]
        ):
            shifted = [(start + pos - keywords[0][0], word) for pos, word in keywords]
            if all(words[pos : pos + 1] == [word] for pos, word in shifted):
                matches.append([start, template_idx])
    return len(words), sorted(matches)


def pieces(doc_id: int | None, token_ids: list[int], capacity: int) -> list[tuple]:
    """Split a document's tokens into (doc_id, piece, start, length, packed ids) chunks."""
    chunks = [
        (start, token_ids[start : start + capacity])
        for start in range(0, len(token_ids), capacity)
    ]
    return [
        (doc_id, chunk_idx, start, len(chunk), struct.pack(f"<{len(chunk)}I", *chunk))
        for chunk_idx, (start, chunk) in enumerate(chunks)
    ]


def best_fit_remaining_capacities(lengths: list[int], capacity: int) -> list[int]:
    """Run best-fit decreasing piece by piece and return each sequence's remaining capacity."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or capacity) - length)
    return sorted(remaining_capacities)


def min_sequence_count(
    lengths: list[int], capacity: int, remaining_capacities: tuple[int, ...] = ()
) -> int:
    """Return the minimum number of sequences needed, using exhaustive search."""
    if not lengths:
        return len(remaining_capacities)
    first, *rest = lengths
    candidates = {(*remaining_capacities, capacity - first)} | {
        tuple(
            sorted(
                (
                    *remaining_capacities[:i],
                    remaining - first,
                    *remaining_capacities[i + 1 :],
                )
            )
        )
        for i, remaining in enumerate(remaining_capacities)
        if remaining >= first
    }
    return min(
        min_sequence_count(rest, capacity, candidate) for candidate in candidates
    )


def top_k_dot_products(queries: dict, vectors: dict, k: int) -> list[tuple]:
    """Return the top k (query_id, rank, vec_id, score) per query from dicts of integer vectors."""
    hits = []
    for query_id, query in queries.items():
        scores = [
            (-sum(map(mul, query, x)), i) for i, x in vectors.items() if i != query_id
        ]
        hits += [
            (query_id, n + 1, i, -score)
            for n, (score, i) in enumerate(sorted(scores)[:k])
        ]
    return hits
