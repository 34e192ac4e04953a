"""Running totals and ranking without sorting a large group in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.combining import join_lookup
from cohortlab.workspace import Sized, materialise, measure

_MIN_ROWS_PER_RANGE = 250


def running_totals(
    table: Sized, by: Sequence[str], order_by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add `<col>_before` (sum of the group's preceding rows) and `<col>_total` for `sum_cols`.

    A window partitioned by group would send a skewed group to a single task. Instead, rows are
    range-partitioned evenly on (`by`, `order_by`). Running totals are computed per partition, then
    offset by the group's totals from earlier partitions. Small tables use a single partition.
    """
    if table.small:
        return _with_window_totals(table.rows.coalesce(1), by, order_by, sum_cols)
    return range_partitioned_totals(table, by, order_by, sum_cols)


def range_partitioned_totals(
    table: Sized, by: Sequence[str], order_by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Compute `running_totals` with one range partition per core, or more for larger tables."""
    n_cores = table.rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        n_cores, min(math.ceil(table.load), table.n_rows // _MIN_ROWS_PER_RANGE)
    )
    # Range boundaries are sampled, so materialise to give both passes the same partitions.
    partitioned_df = materialise(
        table.rows.repartitionByRange(n_partitions, *by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*by, "_range"]
    aliases = {name: f"_{name}" for name in sum_cols}
    subtotals_df = partitioned_df.groupBy(*range_keys).agg(
        *[F.sum(name).alias(aliases[name]) for name in sum_cols]
    )
    offsets = measure(
        _with_window_totals(subtotals_df, by, ["_range"], list(aliases.values()))
    )
    local_df = _with_window_totals(
        partitioned_df.repartitionById(n_partitions, "_range"),
        range_keys,
        order_by,
        sum_cols,
    )
    return join_lookup(
        local_df, offsets, range_keys, spread_by=F.struct(*order_by)
    ).select(
        *table.rows.columns,
        *[
            (F.col(f"{name}_before") + F.col(f"{aliases[name]}_before")).alias(
                f"{name}_before"
            )
            for name in sum_cols
        ],
        *[F.col(f"{aliases[name]}_total").alias(f"{name}_total") for name in sum_cols],
    )


def _with_window_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *[
            F.coalesce(F.sum(c).over(preceding_window), F.lit(0)).alias(f"{c}_before")
            for c in sum_cols
        ],
        *[F.sum(c).over(full_window).alias(f"{c}_total") for c in sum_cols],
    )


def with_position(
    table: Sized, by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group."""
    table_with_ones = table.bounding(table.rows.withColumn("row", F.lit(1)))
    numbered_df = running_totals(table_with_ones, by, order_by, ["row"])
    return numbered_df.select(
        *table.rows.columns, F.col("row_before").alias(output_col)
    )


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top `k` rows, ranked from 1 in `place`. Each task emits only its local top `k`."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )
