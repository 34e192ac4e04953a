"""Feature standardisation and principal component analysis (PCA)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.errors import MissingValuesError
from cohortlab.functions.text import finite_or_null


@dataclass(frozen=True)
class Scaler:
    """Standardises each feature as (value - mean) / scale."""

    features: Sequence[str]
    means: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> "Scaler":
        """Compute means and population standard deviations. Constant features scale to 0.

        Raises `MissingValuesError` with the count of null or non-finite values, if there are any.
        """
        stats = rows.agg(
            *[
                F.struct(
                    F.count_if(finite_or_null(F.col(name)).isNull()).alias("missing"),
                    F.avg(name).alias("mean"),
                    F.stddev_pop(name).alias("deviation"),
                    F.min(name).alias("low"),
                    F.max(name).alias("high"),
                )
                for name in features
            ]
        ).first()
        if n_missing := sum(x.missing for x in stats):
            raise MissingValuesError(n_missing)
        params = [
            (x.mean, x.deviation) if x.low != x.high else (x.low or 0, 1) for x in stats
        ]
        return cls(
            list(features),
            [float(mean) for mean, _ in params],
            [float(scale) for _, scale in params],
        )

    def scaled(self) -> list[Column]:
        """Return the standardised feature columns, aliased as `z_<feature>`."""
        return [
            ((F.col(name) - mean) / scale).alias(f"z_{name}")
            for name, mean, scale in zip(
                self.features, self.means, self.scales, strict=True
            )
        ]


@dataclass(frozen=True)
class Projection:
    """The leading principal components of scaled features and their explained variance ratios."""

    loadings: Sequence[Sequence[float]] = ()
    explained_ratios: Sequence[float] = ()

    @classmethod
    def fit(
        cls, rows: DataFrame, scaler: Scaler, n_components: int = 2
    ) -> "Projection":
        """Fit PCA from a covariance matrix computed in a single aggregation.

        Returns an empty projection if the total variance is zero. Each component's sign is chosen
        so that its largest-magnitude loading is positive.
        """
        scaled_df = rows.select(*scaler.scaled())
        names = scaled_df.columns
        lower_triangle = np.tril_indices(len(names))
        covariance = np.zeros((len(names), len(names)))
        index_pairs = zip(*lower_triangle, strict=True)
        covariance_exprs = [
            f"coalesce(avg({names[i]} * {names[j]}), 0)" for i, j in index_pairs
        ]
        covariance[lower_triangle] = scaled_df.selectExpr(*covariance_exprs).first()
        if not covariance.trace():
            return cls()
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        components = eigenvectors.T[::-1][:n_components]
        loadings = [
            vector * np.sign(vector[np.abs(vector).round(12).argmax()])
            for vector in components
        ]
        ratios = eigenvalues[::-1][:n_components].clip(0) / covariance.trace()
        return cls([vector.tolist() for vector in loadings], ratios.tolist())

    def coordinate(self, component: int, scaler: Scaler) -> Column:
        """Project each row onto a component (1-based), or return 0 if it does not exist."""
        weights = (
            self.loadings[component - 1] if component <= len(self.loadings) else []
        )
        terms = [
            z * weight for z, weight in zip(scaler.scaled(), weights, strict=False)
        ]
        return sum(terms, F.lit(0.0)).alias(f"pc{component}")
