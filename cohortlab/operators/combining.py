"""Joins that keep partitions balanced when the join key is skewed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.workspace import Sized, shuffle_partitions

_STREAM_SALT_BUCKETS = 32


def join_lookup(
    df: DataFrame,
    lookup: Sized,
    join_keys: Sequence[str],
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join `df` to `lookup` using null-safe equality on `join_keys`.

    A lookup measured as small is broadcast. Otherwise the join is salted by `spread_by`, a column
    that varies within a key. Each lookup row is replicated only for the salts that occur with its
    key, so hot keys spread over all tasks while rare keys cost one row. Streaming keys are not
    known in advance, so for streams every lookup row is replicated across a fixed set of salts.

    If the join keys include `spread_by`, they are already well distributed and the join runs
    unsalted in one pass.
    """
    if lookup.small:
        return _null_safe_join(df, F.broadcast(lookup.rows), join_keys, how)
    if isinstance(spread_by, str) and spread_by in join_keys:
        return _null_safe_join(df, lookup.rows, join_keys, how)
    n_salts = (
        _STREAM_SALT_BUCKETS if df.isStreaming else shuffle_partitions(df.sparkSession)
    )
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts)))
    if df.isStreaming:
        salted_lookup_df = lookup.rows.withColumn(
            "_salt", F.explode(F.lit(list(range(n_salts))))
        )
    else:
        salted_lookup_df = _null_safe_join(
            salted_df.select(*join_keys, "_salt").distinct(),
            lookup.rows,
            join_keys,
            "inner",
        )
    return _null_safe_join(
        salted_df, salted_lookup_df, [*join_keys, "_salt"], how
    ).drop("_salt")


def _null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_summaries(*summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge one-row-per-group summaries into one wide row per group, or a single row without `by`."""
    union_df = union_by_name(*summaries)
    agg_exprs = [F.max(name).alias(name) for name in union_df.columns if name not in by]
    return union_df.groupBy(*by).agg(*agg_exprs)
