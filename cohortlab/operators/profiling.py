"""Column profiling: missing values, distinct counts, percentiles, skewness and correlation."""

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortlab.functions.text import named, nan_to_null, parse_number
from cohortlab.operators import distribution as stats
from cohortlab.operators.distribution import Distribution, melt
from cohortlab.sources.tables import create_small_table
from cohortlab.workspace import materialise

PERCENTILES = (5, 25, 50, 75, 90, 95, 99)

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_HLL_BITS = 14
_DIGEST_BYTES = 64
# Statistics per column pair: count, means, centred sums of squares and products, minima, maxima.
_MOMENTS = ("n", "x", "y", "xx", "yy", "xy", "low_x", "low_y", "high_x", "high_y")


def _normalise_column(name: str, kind: str) -> Column:
    # Adding zero normalises -0.0 to 0.0.
    return (
        nan_to_null(named(name)) + 0.0 if kind in ("double", "float") else named(name)
    )


def missing_values(rows: DataFrame) -> DataFrame:
    """Report null count, null percentage, type and exact distinct count for columns with nulls.

    Nulls are counted first so that only the affected columns are shuffled. Long strings are
    hashed with SHA-256 before the shuffle.
    """

    def to_string_key(name: str, kind: str) -> Column:
        value = (
            F.unix_micros(named(name))
            if kind == "timestamp"
            else _normalise_column(name, kind)
        )
        if kind != "string":
            return value.cast("string")
        return F.when(
            F.octet_length(value) >= _DIGEST_BYTES, F.sha2(value, 256)
        ).otherwise(value)

    def summarise_nulls(name: str, kind: str) -> Column:
        null_count = F.count_if(_normalise_column(name, kind).isNull())
        null_pct = F.round(F.try_divide(100 * null_count, F.count("*")), 2)
        return F.struct(F.lit(name), null_count, null_pct, F.lit(kind))

    null_stats = [
        tuple(x)
        for x in rows.agg(*[summarise_nulls(*column) for column in rows.dtypes]).first()
    ]
    sorted_stats = sorted((x for x in null_stats if x[2]), key=lambda x: (-x[2], x[0]))
    string_keys = F.array(
        *[to_string_key(name, kind) for name, _, _, kind in sorted_stats]
    )
    distinct_df = (
        rows.select(F.posexplode(string_keys.cast("array<string>"))).dropna().distinct()
    )
    distinct_counts = dict(distinct_df.groupBy("pos").count().collect())
    return create_small_table(
        rows.sparkSession,
        [
            (name, i + 1, *rest, distinct_counts.get(i, 0))
            for i, (name, *rest) in enumerate(sorted_stats)
        ],
        "column_name string, place int, null_count long, null_pct double, data_type string,"
        " n_distinct long",
    )


def approx_distinct_counts(rows: DataFrame) -> DataFrame:
    """Return each column's non-null count and HyperLogLog estimate of its distinct count."""
    profiles = []
    for name, kind in rows.dtypes:
        value = _normalise_column(name, kind)
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _HLL_BITS
        )
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(value).alias("n_present"),
                F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
            )
        )
    return rows.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def _summarise_columns(
    distribution: Distribution, columns: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return one summary row per column, including columns with no values."""
    (group_col,) = distribution.by
    summary_df = distribution.summarise(n_values=stats.count(), **aggs)
    all_columns_df = summary_df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias(group_col)
    )
    return all_columns_df.join(summary_df, group_col, "left").fillna({"n_values": 0})


def describe(distribution: Distribution, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact percentiles per column."""
    summary_df = _summarise_columns(
        distribution,
        columns,
        mean_value=stats.mean(),
        std_dev=stats.std_dev(),
        min_value=F.min("value"),
        **{f"p{percent:02d}": stats.quantile(percent) for percent in PERCENTILES},
        max_value=F.max("value"),
    )
    return summary_df.withColumnRenamed(*distribution.by, "column_name")


def describe_approx(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate the `describe` percentiles using mergeable sketches, in one pass with no sort."""
    fractions = [percent / 100 for percent in PERCENTILES]
    quantiles_df = (
        melt(rows, columns, "column_name")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_values"),
            stats.approx_quantiles("value", fractions).alias("estimate"),
        )
        .withColumn("pct", F.lit(list(PERCENTILES)))
    )
    long_df = quantiles_df.select(
        "column_name", "n_values", F.inline(F.arrays_zip("pct", "estimate"))
    )
    return long_df.select("column_name", "pct", "n_values", "estimate")


def skewness(distribution: Distribution, columns: Sequence[str]) -> DataFrame:
    """Compute each column's skewness, with its mean and median for reference."""
    return _summarise_columns(
        distribution,
        columns,
        mean_value=stats.mean(),
        median_value=stats.median(),
        skewness=stats.skewness(),
    )


def cast_numeric_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each string column in `columns` to double if all its non-null values are numeric."""
    string_cols = [
        name for name, kind in rows.dtypes if name in columns and kind == "string"
    ]
    if not string_cols:
        return rows
    parse_checks = [
        F.when(named(name).isNotNull(), parse_number(name).isNotNull())
        for name in string_cols
    ]
    numeric_cols = compress(
        string_cols, rows.agg(*map(F.bool_and, parse_checks)).first()
    )
    return rows.withColumns({name: parse_number(name) for name in numeric_cols})


def numeric_columns(rows: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """Return numeric column names in schema order, excluding those in `without`."""
    numeric_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in without]


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the lower triangle of the Pearson correlation matrix over pairwise-complete rows.

    Each Arrow batch is reduced to co-moments for every column pair. These are then merged around
    the global means, which avoids precision loss with large values.
    """
    pairs = [(a, b) for a in range(len(columns)) for b in range(a)]

    def compute_batch_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            moments = np.array([_co_moments(values[[a, b]]) for a, b in pairs])
            yield pa.record_batch(
                [np.arange(len(pairs)), *moments.T], ["pair", *_MOMENTS]
            )

    numeric_df = rows.select(
        *[named(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)]
    )
    schema = ", ".join(["pair long", *(f"{name} double" for name in _MOMENTS)])
    moments_df = materialise(
        numeric_df.mapInArrow(compute_batch_moments, schema).filter("n > 0")
    )
    means_df = moments_df.groupBy("pair").agg(
        *[F.expr(f"sum(n * {v}) / sum(n) AS mean_{v}") for v in "xy"]
    )

    def merge_moments(u: str, v: str) -> Column:
        return F.expr(f"sum({u}{v} + n * ({u} - mean_{u}) * ({v} - mean_{v}))")

    both_vary = F.expr("min(low_x) < max(high_x) AND min(low_y) < max(high_y)")
    pearson = F.try_divide(
        merge_moments("x", "y"),
        F.sqrt(merge_moments("x", "x")) * F.sqrt(merge_moments("y", "y")),
    )
    # The means have one row per column pair, so they are small enough to broadcast.
    correlations_df = (
        moments_df.join(F.broadcast(means_df), "pair")
        .groupBy("pair")
        .agg(
            F.sum("n").cast("long").alias("n_pairs"),
            F.when(both_vary, pearson).alias("r"),
        )
    )
    pair_names = [
        (pair_id, columns[a], columns[b]) for pair_id, (a, b) in enumerate(pairs)
    ]
    pairs_df = create_small_table(
        rows.sparkSession, pair_names, "pair long, column_a string, column_b string"
    )
    return pairs_df.join(correlations_df, "pair", "left").select(
        "column_a",
        "column_b",
        F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"),
        F.when(F.abs("r") > 1, F.signum("r"))
        .otherwise(F.col("r"))
        .alias("correlation"),
    )


def _co_moments(values: np.ndarray) -> np.ndarray:
    """Compute `_MOMENTS` for a (2, n) array, skipping observations where either value is NaN."""
    values = values.compress(~np.isnan(values).any(axis=0), axis=1)
    if not values.size:
        return np.zeros(len(_MOMENTS))
    means = values.mean(axis=1)
    x, y = values - means[:, None]
    return np.hstack(
        [len(x), means, x @ x, y @ y, x @ y, values.min(axis=1), values.max(axis=1)]
    )
