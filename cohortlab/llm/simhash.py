"""Near-duplicate detection with SimHash, using Golay-code keys to generate candidate pairs."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortlab.llm import tiles
from cohortlab.llm.columns import named, passthrough_struct, utf8_bytes
from cohortlab.llm.components import reduce_to_spanning_edges, with_components
from cohortlab.llm.golay import GolayKeys
from cohortlab.operators.combining import join_lookup
from cohortlab.workspace import materialise, measure

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    Returns one row per input row with `doc_id`, `fingerprint` (64 bits, as a signed long),
    `component_id` (the component's smallest id), `root` (its smallest fingerprint) and `text_hash`.
    No pair within the Hamming distance threshold is missed.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle
    counts as one shingle. Null, empty and blank texts have fingerprint zero, so they are duplicates
    of each other. A bit set in exactly half of the shingles is zero. Long texts are not truncated.
    Rows with the same id are treated as separate documents. Rows with a null id join components but
    never supply the `component_id`, which is null if all of a component's ids are null. Other
    columns are ignored. Empty input produces empty output.
    """
    fingerprints = materialise(
        docs.select(
            named(id_col).alias("doc_id"),
            fingerprint(utf8_bytes(text_col), shingle_words).alias("node"),
            F.xxhash64(named(text_col)).alias("text_hash"),
        )
    )
    nodes = materialise(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    components = with_components(
        nodes, find_near_duplicate_edges(nodes.select("node"), max_distance)
    )
    return join_lookup(
        fingerprints, measure(components), ["node"], spread_by="doc_id"
    ).select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        "component_id",
        "root",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component from `find_near_duplicates`.

    The row with the smallest id is kept, with nulls ordered last. Identical rows are reduced to one.
    """
    components = find_near_duplicates(
        docs, shingle_words, max_distance, id_col=id_col, text_col=text_col
    )
    join_keys = ["lacks_id", "id", "text_hash"]

    def build_key_columns(doc_id: Column, text_hash: Column) -> list[Column]:
        columns = [doc_id.isNull(), F.zeroifnull(doc_id), text_hash]
        return [
            column.alias(name) for column, name in zip(columns, join_keys, strict=True)
        ]

    min_key = F.min(F.struct(*build_key_columns(F.col("doc_id"), F.col("text_hash"))))
    representatives = (
        components.groupBy("root").agg(min_key.alias("first")).select("first.*")
    )
    keyed_docs = docs.select(
        *build_key_columns(named(id_col), F.xxhash64(named(text_col))),
        passthrough_struct(docs).alias("row"),
    )
    return (
        keyed_docs.dropDuplicates(join_keys)
        .join(representatives, join_keys, "left_semi")
        .select("row.*")
    )


def fingerprint(utf8: Column, shingle_words: int) -> Column:
    """Compute the SimHash of UTF-8 text: the bitwise majority of its word shingles' XXH64 hashes."""

    def hash_text(text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *[words[offset:] for offset in range(min(shingle_words, len(words)))]
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while len(
            hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
        ):
            bit_counts += (
                np.unpackbits(hash_batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(0, dtype=np.uint16)
            )
            n_shingles += len(hash_batch)
        return int.from_bytes(
            np.packbits(2 * bit_counts > n_shingles), "little", signed=True
        )

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([hash_text(text.as_py()) for text in texts], pa.int64())

    return simhash(utf8)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, part_rows: int = tiles.PART_ROWS
) -> DataFrame:
    """Return spanning edges (`node`, `other`) between distinct fingerprints (`node`).

    The edges give the same connected components as all pairs within `max_distance` bits would.
    """
    keys = GolayKeys(max_distance)

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx, buckets = keys.of(_get_node_ids(batch))
            yield pa.record_batch(
                {"bucket": buckets, "node": _get_node_ids(batch)[row_idx]}
            )

    def is_within_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count((a[:, None] ^ b).view(np.uint64)) <= max_distance

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, i, j in tiles.find_similar_pairs(
            batches, _get_node_ids, is_within_distance
        ):
            src, dst = reduce_to_spanning_edges(
                _get_node_ids(batch)[i], _get_node_ids(batch)[j]
            )
            yield pa.record_batch({"node": src, "other": dst})

    postings = fingerprints.mapInArrow(build_postings, "bucket long, node long")
    tiled = tiles.assign_tiles(postings.withColumn("resident", F.lit(True)), part_rows)
    return tiles.sort_by_tile(tiled).mapInArrow(
        verify_candidates, "node long, other long"
    )


def _get_node_ids(rows: pa.RecordBatch) -> np.ndarray:
    return rows["node"].to_numpy()
