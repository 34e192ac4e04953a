"""Bin-pack document pieces into as few training sequences as possible."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.bin_plan import PackingPattern, plan_sequences
from cohortlab.llm.columns import passthrough_struct
from cohortlab.operators.ordering import range_partitioned_totals
from cohortlab.sources.tables import create_small_table
from cohortlab.workspace import measure

_SLOT_SCHEMA = "length long, first long, end long, each long, first_sequence long, first_offset long"


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces (`doc_id`, `piece`, `length`) without splitting any.

    A single packing plan is built from the corpus's length histogram, using Martello-Toth reduction
    followed by best fit. Spark numbers the pieces of each length, and that row number determines a
    piece's slot in the plan. Sequence ids start at 0, and pieces are contiguous from offset 0.

    Pieces of equal length are assigned slots in order of id and piece, nulls first. Duplicate rows
    each get a slot. Existing `sequence_id` and `offset` columns are replaced, and all others are
    preserved. Empty input returns an empty result. Raises ValueError if a length is null or outside
    1 to `capacity`; `tokenize_and_split` never produces such lengths.
    """
    materialised = measure(
        pieces.select(
            "doc_id",
            "piece",
            "length",
            F.lit(1).alias("one"),
            passthrough_struct(pieces, "sequence_id", "offset").alias("row"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialised.rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    # The plan is safe to broadcast: it has a few patterns per length, regardless of piece count.
    slots = create_small_table(
        pieces.sparkSession,
        _iter_slots(plan_sequences(histogram, capacity)),
        _SLOT_SCHEMA,
    )
    numbered = range_partitioned_totals(
        materialised, ["length"], ["doc_id", "piece"], ["one"]
    )
    return (
        numbered.join(F.broadcast(slots), "length")
        .filter("first <= one_before AND one_before < end")
        .selectExpr(
            "row.*",
            "first_sequence + (one_before - first) DIV each AS sequence_id",
            "first_offset + (one_before - first) % each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token `ids` of packed pieces into one row per sequence.

    Returns `sequence_id`, `ids`, and the pieces' `doc_ids` and `lengths` in order, which a trainer
    uses to mask attention across documents.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a row per pattern run, mapping a range of equal-length pieces to their slots."""
    n_assigned, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, n_per_sequence in pattern.runs:
            start = n_assigned[length]
            n_assigned[length] += n_per_sequence * pattern.n_sequences
            yield length, start, n_assigned[length], n_per_sequence, sequence_id, offset
            offset += n_per_sequence * length
        sequence_id += pattern.n_sequences
