"""Extract hashed terms from texts: whole words, plus short byte prefixes used as stems."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlab.llm.batches import flat_bytes, mix_hash64, slices

_STEM_BYTES = (4, 5, 6, 7)
_BATCH_BYTES = 1 << 20
_IS_WORD_BYTE = np.array([code > 0x7F or chr(code).isalnum() for code in range(256)])
_NON_ASCII_PUNCTUATION = r"[^\p{L}\p{M}\p{N}\x00-\x7F]"
_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def iter_hashed_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield, per batch, the number of texts and each term's in-batch text index and 64-bit hash.

    A word is a lowercased run of letters and digits. Stems let inflected forms of a word share
    features. Terms are emitted once per occurrence, and null texts produce none.
    """
    texts = texts.fill_null("")
    for batch_slice in slices(pc.binary_length(texts).to_numpy(), _BATCH_BYTES):
        yield batch_slice.stop - batch_slice.start, *_hash_terms(texts[batch_slice])


def count_pairs(
    text_idx: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, value) pairs and their counts. Values must fit in uint32."""
    pairs, counts = np.unique(text_idx << 32 | values, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    empty = pa.scalar("", normalised.type)
    space = pa.scalar(" ", normalised.type)
    data, offsets = flat_bytes(pc.binary_join_element_wise(normalised, empty, space))
    starts, ends = (
        np.flatnonzero(np.diff(_IS_WORD_BYTE[data], prepend=False)).reshape(-1, 2).T
    )
    lengths = ends - starts
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )

    # A word's hash covers only its length, its first 16 bytes and its last 8 bytes.
    uint64_windows = np.ndarray(
        len(data) + 8, "<u8", np.pad(data, (0, 16)), strides=(1,)
    )
    head = uint64_windows[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    middle = uint64_windows[starts + 8] & _BYTE_MASKS[np.clip(lengths - 8, 0, 8)]
    tail = np.where(lengths > 16, uint64_windows[ends - 8], 0)
    word_hashes = mix_hash64(
        mix_hash64(mix_hash64(tail + lengths.astype(np.uint64)) + middle) + head
    )
    terms = [(text_idx, word_hashes)]
    for n_bytes in _STEM_BYTES:
        word_idx = np.flatnonzero(lengths >= n_bytes)
        terms.append(
            (text_idx[word_idx], mix_hash64(head[word_idx] & _BYTE_MASKS[n_bytes]))
        )
    text_idx, hashes = map(np.concatenate, zip(*terms, strict=True))
    return text_idx, hashes.view(np.int64)
