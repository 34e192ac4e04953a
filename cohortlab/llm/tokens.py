"""Tokenize documents and split the token ids into chunks that fit the sequence length."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlab.llm.batches import (
    flat_bytes,
    from_flat_bytes,
    concat_ranges,
    rebatch_by_bytes,
    slices,
)
from cohortlab.llm.columns import named, text_or_empty

ID_BYTES = 4
_SPLIT_BATCH_SIZE = 4 << 20
_ENCODE_BATCH_SIZE = 8 << 10
_MAX_CACHE_BYTES = 48 << 20


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    *,
    tokenizer_dir: str | None = None,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split it into chunks of `capacity` tokens.

    A document's last chunk may be shorter. Returns `doc_id`, `piece` (0-based chunk index), `start`
    (token offset in the document), `length` and `ids` (packed little-endian 32-bit integers). The
    tokenizer's JSON file is read once from `tokenizer_dir`, which defaults to $TOKENIZER_DIR, and
    broadcast to the executors.

    Use `by_word` only with tokenizers that drop whitespace and never merge across it. Each worker
    then caches the token ids of each word, which gives the same result many times faster.

    A null or empty text produces one chunk containing only `end_id`. Rows with duplicate or null
    ids are split independently. Other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("The capacity must be at least 1")
    path = Path(tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
    # Python workers reuse a broadcast value across tasks, so the encoder is cached inside it.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"json": path.read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _CachingEncoder(broadcast.value["json"])
        encoder = broadcast.value["encoder"]
        end_bytes = end_id.to_bytes(ID_BYTES, "little")
        for batch in rebatch_by_bytes(batches, "text", _SPLIT_BATCH_SIZE):
            ids = (encoder.by_word if by_word else encoder.whole)(batch["text"])
            data, offsets = flat_bytes(pc.binary_join_element_wise(ids, end_bytes, b""))
            lengths = np.diff(offsets) // ID_BYTES
            n_chunks = -(-lengths // capacity)
            row_idx = np.repeat(np.arange(len(lengths)), n_chunks)
            chunk_idx = concat_ranges(0, n_chunks)
            starts = chunk_idx * capacity
            chunk_offsets = np.append(offsets[row_idx] + starts * ID_BYTES, len(data))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": starts,
                    "length": np.diff(chunk_offsets) // ID_BYTES,
                    "ids": from_flat_bytes(data, chunk_offsets),
                }
            )

    text = F.make_valid_utf8(text_or_empty(text_col))
    texts = docs.select(named(id_col).cast("long").alias("doc_id"), text.alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class _CachingEncoder:
    """Encode texts as packed token ids, with a size-limited per-word cache."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def whole(self, texts: pa.Array) -> pa.Array:
        packed = [pa.array([], pa.binary())]
        for batch_slice in slices(
            pc.binary_length(texts).to_numpy(), _ENCODE_BATCH_SIZE
        ):
            batch = texts[batch_slice].tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            offsets = np.cumsum([0, *map(len, ids)]) * ID_BYTES
            packed.append(
                from_flat_bytes(np.fromiter(chain.from_iterable(ids), "<u4"), offsets)
            )
        return pa.concat_arrays(packed)

    def by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = pc.dictionary_encode(word_lists.flatten())
        ids = self._of_distinct_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _of_distinct_words(self, words: pa.Array) -> pa.Array:
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        uncached_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        ids = pa.concat_arrays([self._ids, self.whole(uncached_words)])
        # Common words tend to appear first, so a full cache skips new words instead of evicting.
        if self._words.nbytes + uncached_words.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_idx)
