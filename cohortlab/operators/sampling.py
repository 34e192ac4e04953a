"""Deterministic sampling by row ID hash, stable across task retries and repartitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42


def seeded_hash(id_col: str, seed: int, salt: str) -> Column:
    """Return a uniform 64-bit hash of the row ID. Different salts give independent hashes."""
    return F.xxhash64(F.lit(salt), F.lit(seed), id_col)


def weighted_sample(
    df: DataFrame, id_col: str, rate: Column, seed: int, salt: str
) -> DataFrame:
    """Sample each row with probability `rate` and add its inverse-probability `weight`."""
    uniform = seeded_hash(id_col, seed, salt) / 2.0**64 + 0.5
    return df.filter(uniform <= rate).withColumn(
        "weight", 1 / F.least(rate, F.lit(1.0))
    )


def sample_with_outliers(
    points_df: DataFrame, id_col: str, sample_size: int, seed: int, salt: str
) -> DataFrame:
    """Draw a weighted sample of about `sample_size` standardised points.

    All points are kept if there are at most `sample_size`. A few outliers can account for much of
    the variance, and a uniform sample would miss them, so the sampling rate grows with the squared
    norm, as in a lightweight coreset (Bachem et al., 2018). The mean squared norm equals the number
    of features, so this increases the expected sample size by at most 25%.
    """
    features = [F.col(name) for name in points_df.columns if name != id_col]
    outlier_score = sum(feature * feature for feature in features) / (4 * len(features))
    rate = (
        sample_size / max(points_df.count(), 1) * F.greatest(outlier_score, F.lit(1.0))
    )
    return weighted_sample(points_df, id_col, rate, seed, salt)
