"""Deterministic splits and folds of exact sizes, without a full sort or shuffle.

Each row's ID is hashed with the seed. Within a class, the lowest hashes go to the first split, the
next lowest to the second, and so on. Only the hashes at the split boundaries are looked up; rows
are then assigned by comparing against those constants. The input is scanned three times, so pass
a materialised DataFrame.
"""

import math
from collections import Counter
from collections.abc import Callable
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.ordering import with_position
from cohortlab.operators.sampling import SEED, seeded_hash
from cohortlab.workspace import measure

FOLDS = 5
HOLDOUT_FRACTION = 0.15
SPLITS = ("train", "val", "test")

# Hashes are counted in 4,096 buckets per class to bound the data collected to the driver.
_BUCKET_BITS = 12

# Maps the sizes of classes 0 and 1 to the per-class row counts of each split.
Quotas = Callable[[int, int], list[tuple[int, int]]]


def _shares(val_fraction: float, test_fraction: float) -> tuple[Fraction, Fraction]:
    val = Fraction(str(val_fraction))
    test = Fraction(str(test_fraction))
    if min(val, test) <= 0 or val + test >= 1:
        raise ValueError(
            "The val and test shares must be above 0 and leave rows for training"
        )
    return val, test


def stratified_split(
    df: DataFrame,
    id_col: str,
    label_col: str,
    val_fraction: float = HOLDOUT_FRACTION,
    test_fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add `split_name`, stratified by a 0/1 label. Test rows are allocated before val rows."""
    val_ratio, test_ratio = _shares(val_fraction, test_fraction)

    def allocate_by_class(ratio: Fraction, n_neg: int, n_pos: int) -> tuple[int, int]:
        split_size = math.ceil(ratio * (n_neg + n_pos))
        n_split_pos = math.floor(
            Fraction(split_size * n_pos, max(n_neg + n_pos, 1)) + Fraction(1, 2)
        )
        return split_size - n_split_pos, n_split_pos

    def compute_quotas(n_neg: int, n_pos: int) -> list[tuple[int, int]]:
        test = allocate_by_class(test_ratio, n_neg, n_pos)
        val = allocate_by_class(
            val_ratio / (1 - test_ratio), n_neg - test[0], n_pos - test[1]
        )
        return [(n_neg - test[0] - val[0], n_pos - test[1] - val[1]), val, test]

    split_index = _assign_splits(
        df, id_col, F.col(label_col), compute_quotas, seed, "split"
    )
    return df.withColumn("split_name", F.lit(list(SPLITS))[split_index])


def plain_split(
    df: DataFrame,
    id_col: str,
    val_fraction: float = HOLDOUT_FRACTION,
    test_fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add `split_name` without stratification, dividing a single holdout set into test and val."""
    val_ratio, test_ratio = _shares(val_fraction, test_fraction)

    def compute_quotas(n_rows: int, _: int) -> list[tuple[int, int]]:
        n_holdout = math.ceil((val_ratio + test_ratio) * n_rows)
        n_test = math.ceil(n_holdout * test_ratio / (val_ratio + test_ratio))
        return [(n_rows - n_holdout, 0), (n_holdout - n_test, 0), (n_test, 0)]

    split_index = _assign_splits(df, id_col, F.lit(0), compute_quotas, seed, "split")
    return df.withColumn("split_name", F.lit(list(SPLITS))[split_index])


def with_folds(
    df: DataFrame,
    id_col: str,
    label_col: str | None = None,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add `fold`. Fold sizes differ by at most one, overall and per class of `label_col`."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")

    def compute_quotas(n_neg: int, n_pos: int) -> list[tuple[int, int]]:
        # Allocate round-robin: class 0 first, then class 1 continuing from the next fold.
        neg_counts = [len(range(fold, n_neg, folds)) for fold in range(folds)]
        fold_sizes = [len(range(fold, n_neg + n_pos, folds)) for fold in range(folds)]
        return [
            (neg, total - neg)
            for neg, total in zip(neg_counts, fold_sizes, strict=True)
        ]

    stratum = F.col(label_col) if label_col else F.lit(0)
    return df.withColumn(
        "fold", _assign_splits(df, id_col, stratum, compute_quotas, seed, "fold")
    )


def _assign_splits(
    df: DataFrame,
    id_col: str,
    label: Column,
    compute_quotas: Quotas,
    seed: int,
    salt: str,
) -> Column:
    """Return an expression for each row's zero-based split index."""
    stratum = label.eqNullSafe(1).cast("int")
    row_hash = seeded_hash(id_col, seed, salt)
    hashed_df = df.select(
        stratum.alias("stratum"),
        F.shiftright(row_hash, 64 - _BUCKET_BITS).alias("bucket"),
        row_hash.alias("draw"),
        F.col(id_col).alias("id"),
    )
    bucket_counts = sorted(hashed_df.groupBy("stratum", "bucket").count().collect())
    boundaries = _count_split_boundaries(bucket_counts, compute_quotas)
    if not boundaries:
        return F.lit(0)

    def matches_boundary(*columns: str) -> Column:
        boundary_keys = {boundary[: len(columns)] for boundary in boundaries}
        return F.array(*columns).isin(
            [F.lit(list(key)).cast("array<bigint>") for key in boundary_keys]
        )

    candidates = measure(hashed_df.filter(matches_boundary("stratum", "bucket")))
    numbered_df = with_position(
        candidates, ["stratum", "bucket"], ["draw", "id"], "position"
    )
    split_index = F.lit(0)
    for cutoff in numbered_df.filter(
        matches_boundary("stratum", "bucket", "position")
    ).collect():
        reaches_cutoff = (row_hash > cutoff.draw) | (
            (row_hash == cutoff.draw) & (F.col(id_col) >= cutoff.id)
        )
        n_boundaries = boundaries[cutoff.stratum, cutoff.bucket, cutoff.position]
        split_index += F.when(
            (stratum == cutoff.stratum) & reaches_cutoff, n_boundaries
        ).otherwise(0)
    return split_index


def _count_split_boundaries(
    bucket_counts: list[tuple[int, int, int]], compute_quotas: Quotas
) -> Counter:
    """Count the splits that end immediately before the row at each (stratum, bucket, position)."""
    class_sizes = [
        sum(n for s, _, n in bucket_counts if s == stratum) for stratum in (0, 1)
    ]
    split_ends = [
        list(accumulate(quotas))
        for quotas in zip(*compute_quotas(*class_sizes), strict=True)
    ]
    boundaries, offsets = Counter(), [0, 0]
    for stratum, bucket, n in bucket_counts:
        positions = [end - offsets[stratum] for end in split_ends[stratum]]
        boundaries.update(
            (stratum, bucket, position) for position in positions if 0 <= position < n
        )
        offsets[stratum] += n
    return boundaries


def class_balance(split_df: DataFrame, label_col: str) -> DataFrame:
    """Return the count and proportion of each class per split, including zero counts."""
    class_stats = []
    for split_name in SPLITS:
        in_split = F.col("split_name") == split_name
        for label_value in (0, 1):
            n_people = F.count_if(in_split & (F.col(label_col) == label_value))
            class_stats.append(
                F.struct(
                    F.lit(split_name).alias("split_name"),
                    F.lit(label_value).alias(label_col),
                    n_people.alias("n_people"),
                    F.try_divide(n_people, F.count_if(in_split)).alias("class_share"),
                )
            )
    return split_df.agg(F.array(*class_stats).alias("cells")).select(F.inline("cells"))
