"""Wealth segmentation: k-means on standardised features, selection of k and segment profiling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.models import kmeans
from cohortlab.models.scaling import Projection, Scaler
from cohortlab.operators import cluster_quality
from cohortlab.operators import distribution as stats
from cohortlab.operators.distribution import Distribution, melt
from cohortlab.operators.ordering import top_k
from cohortlab.operators.sampling import SEED, sample_with_outliers
from cohortlab.sources.tables import create_small_table
from cohortlab.workspace import materialise, materialise_parquet

DEFAULT_SEGMENT_COUNT = 4
SEGMENT_COUNTS = range(2, 11)
DISPLAY_COLUMNS = ("age", "log_worth", "self_made")


def _argmin(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


@dataclass(frozen=True)
class Segmenter:
    """Cluster centres in scaled feature space, with their fitted scaler and PCA projection."""

    scaler: Scaler
    centres: Sequence[Sequence[float]]
    projection: Projection = Projection()

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add `segment` (the nearest centre, lowest index on ties) and `squared_distance`."""
        scaled_columns = [f"_z{i}" for i in range(len(self.scaler.features))]
        distance_exprs = [
            " + ".join(
                f"pow({z} - {coord!r}D, 2)"
                for z, coord in zip(scaled_columns, centre, strict=True)
            )
            for centre in self.centres
        ]
        return (
            rows.withColumns(
                dict(zip(scaled_columns, self.scaler.scaled(), strict=True))
            )
            .withColumn(
                "_squares", F.array(*map(F.expr, distance_exprs)).cast("array<double>")
            )
            .withColumn("segment", _argmin(F.col("_squares")))
            .withColumn("squared_distance", F.array_min("_squares"))
            .drop("_squares", *scaled_columns)
        )

    def _members(self, rows: DataFrame) -> DataFrame:
        return self.assign(rows.dropna(subset=list(self.scaler.features)))

    def quality(self, rows: DataFrame, id_column: str, seed: int = SEED) -> DataFrame:
        """Compute the exact Davies-Bouldin index and a sampled silhouette score.

        Rows with missing features are excluded.
        """
        labelled_df = self._members(rows).select(
            F.col(id_column).alias("id"),
            F.col("segment").alias("label"),
            *self.scaler.scaled(),
        )
        point = F.array(*labelled_df.drop("id", "label").columns).alias("point")
        points_df = materialise_parquet(labelled_df, "members").select(
            "id", point, "label"
        )
        return cluster_quality.sampled_quality(points_df, seed)

    def profiles(self, rows: DataFrame) -> DataFrame:
        """Compute each unscaled feature's mean and median per segment, to three decimal places."""
        long_df = melt(
            self._members(rows), self.scaler.features, "feature", ["segment"]
        )
        return Distribution.of(long_df, "value", ["segment", "feature"]).summarise(
            n_people=stats.count(),
            mean_value=F.round(stats.mean(), 3),
            median_value=F.round(stats.median(), 3),
        )

    def scatter(
        self,
        rows: DataFrame,
        id_column: str,
        display_columns: Sequence[str] = DISPLAY_COLUMNS,
    ) -> DataFrame:
        """Project rows onto the first two principal components and add their segment.

        Rows with missing features are excluded.
        """
        pca_columns = [
            self.projection.coordinate(component, self.scaler) for component in (1, 2)
        ]
        return self._members(rows).select(
            id_column, *pca_columns, *display_columns, "segment"
        )


def fit(
    rows: DataFrame,
    features: Sequence[str],
    id_column: str,
    k: int = DEFAULT_SEGMENT_COUNT,
    seed: int = SEED,
) -> Segmenter:
    """Fit `k` segments to a materialised DataFrame, capped at the number of distinct points."""
    if k < 1:
        raise ValueError("There must be at least one segment")
    scaler = Scaler.fit(rows, features)
    with kmeans.Points(
        rows.select(id_column, *scaler.scaled()), id_column, seed
    ) as points:
        initial_centres = points.seeds(k)
        k = len(initial_centres[0])
        centres = points.best(initial_centres)[k].centres if k else []
    return Segmenter(scaler, centres, Projection.fit(rows, scaler))


def search_best_k(
    rows: DataFrame,
    features: Sequence[str],
    id_column: str,
    counts: Sequence[int] = SEGMENT_COUNTS,
    seed: int = SEED,
) -> tuple[Segmenter, DataFrame]:
    """Select the number of segments for a materialised DataFrame by silhouette score.

    Fits every k in `counts` that is below the number of distinct points. Returns the best
    segmenter (smallest k on ties) and a DataFrame with one row per k.
    """
    scaler = Scaler.fit(rows, features)
    scaled_df = rows.select(id_column, *scaler.scaled())
    with kmeans.Points(scaled_df, id_column, seed) as points:
        initial_centres = points.seeds(max(counts) + 1)
        best_by_k = points.best(
            [
                centres[:k]
                for centres in initial_centres
                for k in counts
                if k < len(centres)
            ]
        )
    candidates_df = create_small_table(
        rows.sparkSession,
        [
            (k, clustering.centres, clustering.inertia)
            for k, clustering in best_by_k.items()
        ],
        "k int, centres array<array<double>>, inertia double",
    )
    scores_df = _compute_silhouettes(scaled_df, id_column, candidates_df, seed)
    ranked_df = top_k(
        candidates_df.join(scores_df, "k", "left"),
        len(counts),
        F.desc_nulls_last("silhouette"),
        "k",
    )
    results_df = materialise(
        ranked_df.withColumn("chosen", F.col("place") == 1).drop("place")
    )
    best_row = results_df.filter("chosen").first()
    if best_row is None:
        return fit(rows, features, id_column, min(counts), seed), results_df
    return Segmenter(scaler, best_row.centres, Projection.fit(rows, scaler)), results_df


def _compute_silhouettes(
    scaled_df: DataFrame, id_column: str, candidates_df: DataFrame, seed: int
) -> DataFrame:
    """Compute the silhouette score for each `k` from its `centres`, using one shared sample."""
    sample_size = cluster_quality.SILHOUETTE_SAMPLE
    sample_df = sample_with_outliers(
        scaled_df, id_column, sample_size, seed, "silhouette"
    ).select(
        F.col(id_column).alias("id"),
        F.array(*scaled_df.drop(id_column).columns).alias("point"),
        "weight",
        candidates_df.agg(F.collect_list(F.struct("k", "centres")))
        .scalar()
        .alias("every_k"),
    )
    sq_distances = F.transform(
        "centres", lambda x: cluster_quality.squared_distance(F.col("point"), x)
    )
    per_k_df = sample_df.select("id", "point", "weight", F.inline("every_k"))
    labelled_df = per_k_df.withColumn("label", _argmin(sq_distances))
    return cluster_quality.silhouette(labelled_df, by=["k"]).select("k", "silhouette")
