"""Partition similar documents into size-balanced shards using a k-d tree over their metadata."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortlab.llm.columns import (
    is_finite,
    named,
    passthrough_struct,
    text_size_bytes,
    text_or_empty,
)
from cohortlab.operators.combining import join_lookup
from cohortlab.operators.ordering import range_partitioned_totals
from cohortlab.workspace import Sized, materialise, measure

_GRAINS_PER_SHARD = 100
_POINT_KEY = ["text_hash", "slice"]


@dataclass(frozen=True)
class ShardPlan:
    """A mapping from each text to a k-d tree leaf, built by `fit` and used by `assign` and `write`.

    A document's weight is its UTF-8 byte length plus one, and null texts are treated as empty.
    Identical texts form one point in the tree and so share a shard. The exception is a group that
    exceeds the grain size (the larger of the largest document and 1% of a shard), which is salted
    by id into slices so that it can span shards. Shard sizes then deviate from the mean by at most
    about the grain size. Some shards are empty if there are too few texts.

    Rows with the same id and text share a shard but get separate slots. Ties on a dimension are
    broken by text hash. Null and non-finite coordinates sort first and do not affect a dimension's
    range. Rows with null ids are assigned like any other. Empty input produces empty output.
    """

    n_shards: int
    slices: Sized
    leaves: Sized
    id_col: str
    text_col: str

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        dimensions: Sequence[Column | str],
        *,
        target_bytes: int | None = None,
        n_shards: int | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "ShardPlan":
        """Recursively bisect the corpus into `n_shards` leaves, or leaves of at most `target_bytes`.

        Numeric dimensions are used directly; other types are hashed to numeric coordinates.
        """
        if (target_bytes is None) == (n_shards is None) or (
            target_bytes or n_shards or 0
        ) < 1:
            raise ValueError(
                "Give a positive value for exactly one of target_bytes and n_shards"
            )
        coordinates = _coordinate_columns(docs, dimensions)
        axes = list(coordinates)
        metadata = materialise(
            docs.select(
                *_identity_columns(id_col, text_col),
                *[coordinate.alias(axis) for axis, coordinate in coordinates.items()],
            )
        )
        total_bytes, max_doc_bytes = metadata.agg(F.sum("size"), F.max("size")).first()
        total_bytes = total_bytes or 1
        n_shards = n_shards or 2 ** max(
            0, math.ceil(math.log2(total_bytes / target_bytes))
        )
        grain_bytes = max(
            max_doc_bytes or 1, total_bytes / n_shards / _GRAINS_PER_SHARD
        )

        min_coords = [F.min(axis).alias(axis) for axis in axes]
        groups = measure(
            metadata.groupBy("text_hash").agg(
                F.ceil(F.sum("size") / grain_bytes).alias("n_slices"), *min_coords
            )
        )
        points = measure(
            _assign_slices(metadata.drop(*axes), groups)
            .groupBy(*_POINT_KEY)
            .agg(F.sum("size").alias("weight"), *min_coords)
            .withColumns({"shard": F.lit(0), "n_leaves": F.lit(n_shards)})
        )
        global_ranges = (
            points.rows.agg(*[_axis_range(axis).alias(axis) for axis in axes])
            .first()
            .asDict()
        )
        for _ in range(math.ceil(math.log2(n_shards))):
            points = _split_nodes(points, global_ranges)
        return cls(
            n_shards,
            measure(groups.rows.filter("n_slices > 1").select("text_hash", "n_slices")),
            points.bounding(points.rows.select(*_POINT_KEY, "shard")),
            id_col,
            text_col,
        )

    def assign(self, docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Return `doc_id`, `size`, `shard`, `slot` and `extra_cols` per row of the fitted corpus.

        `slot` is the 0-based row number within a shard, ordered by id.
        """
        assigned = measure(
            self._placed(docs, F.struct(F.lit(0).alias("slot"), *extra_cols))
        )
        numbered = range_partitioned_totals(
            assigned.bounding(assigned.rows.withColumn("one", F.lit(1))),
            ["shard"],
            ["doc_id", "text_hash"],
            ["one"],
        )
        with_slot = F.col("row").withField("slot", F.col("one_before"))
        return numbered.withColumn("row", with_slot).select(
            "doc_id", "size", "shard", "row.*"
        )

    def write(self, docs: DataFrame, path: str) -> None:
        """Write the fitted corpus to a new directory, one Parquet file per `shard`, in slot order."""
        (
            self._placed(docs, passthrough_struct(docs, "shard"))
            .repartitionById(self.n_shards, "shard")
            .sortWithinPartitions("shard", "doc_id", "text_hash")
            .select("shard", "row.*")
            .write.partitionBy("shard")
            .parquet(path)
        )

    def _placed(self, docs: DataFrame, payload: Column) -> DataFrame:
        df = docs.select(
            *_identity_columns(self.id_col, self.text_col), payload.alias("row")
        )
        return join_lookup(
            _assign_slices(df, self.slices), self.leaves, _POINT_KEY, spread_by="doc_id"
        )


def _identity_columns(id_col: str, text_col: str) -> list[Column]:
    return [
        named(id_col).alias("doc_id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
        text_size_bytes(text_col).alias("size"),
    ]


def _coordinate_columns(
    docs: DataFrame, dimensions: Sequence[Column | str]
) -> dict[str, Column]:
    def to_coordinate(column: Column) -> Column:
        if isinstance(docs.select(column).schema[0].dataType, NumericType):
            return F.when(is_finite(column.cast("double")), column.cast("double"))
        return F.when(column.isNotNull(), F.hash(column).cast("double"))

    if not dimensions:
        raise ValueError("Give at least one dimension")
    columns = [named(dim) if isinstance(dim, str) else dim for dim in dimensions]
    return {f"axis_{i}": to_coordinate(column) for i, column in enumerate(columns)}


def _assign_slices(df: DataFrame, groups: Sized) -> DataFrame:
    joined = join_lookup(df, groups, ["text_hash"], spread_by="doc_id")
    return joined.withColumn(
        "slice", F.pmod(F.hash("doc_id"), F.coalesce("n_slices", F.lit(1)))
    )


def _axis_range(axis: str) -> Column:
    return F.coalesce(F.max(axis) - F.min(axis), F.lit(0.0))


def _split_nodes(points: Sized, global_ranges: dict[str, float]) -> Sized:
    """Split every node in one tree level at the exact weighted median of its widest dimension.

    A node is identified by its first shard. Ranges are normalised by the corpus-wide ranges. A node
    with an odd number of leaves is instead split in proportion to its children's leaf counts.
    """
    axes = list(global_ranges)
    ranges = F.array(
        *[
            _axis_range(axis) / (global_range or 1.0)
            for axis, global_range in global_ranges.items()
        ]
    )
    widest_axis = F.array_position(ranges, F.array_max(ranges)).cast("int")
    nodes = measure(points.rows.groupBy("shard").agg(widest_axis.alias("widest")))
    projected = join_lookup(
        points.rows, nodes, ["shard"], spread_by="text_hash"
    ).withColumn("value", F.element_at(F.array(*axes), F.col("widest")))
    totals = range_partitioned_totals(
        points.bounding(projected), ["shard"], ["value", *_POINT_KEY], ["weight"]
    )
    n_leaves = F.col("n_leaves")
    n_left = F.shiftright("n_leaves", 1)
    midpoint = F.col("weight_before") + F.col("weight") / 2
    is_left = midpoint < F.col("weight_total") * (n_left / n_leaves)
    child_cols = {
        "shard": F.col("shard") + F.when(is_left, 0).otherwise(n_left),
        "n_leaves": F.when(is_left, n_left).otherwise(n_leaves - n_left),
    }
    return points.bounding(
        materialise(totals.withColumns(child_cols).select(*points.rows.columns))
    )
