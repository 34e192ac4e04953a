"""Brute-force reference implementations used to verify the library's results."""

import itertools
import math

import numpy as np


def roc_auc(labels, scores) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def r2(actual, predicted) -> float:
    """Compute the coefficient of determination as 1 - MSE / variance."""
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    """Compute the mean silhouette coefficient by iterating over all points."""
    cluster_masks = {label: labels == label for label in set(labels)}
    scores = []
    for point, label in zip(points, labels, strict=True):
        distances, size = (
            np.linalg.norm(points - point, axis=1),
            cluster_masks[label].sum(),
        )
        intra_dist = distances[cluster_masks[label]].sum() / max(size - 1, 1)
        inter_dist = min(
            distances[mask].mean()
            for other, mask in cluster_masks.items()
            if other != label
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist) if size > 1 else 0
        )
    return np.mean(scores)


def davies_bouldin(points: np.ndarray, labels: np.ndarray) -> float:
    """Compute the mean of each cluster's maximum scatter-to-separation ratio."""
    clusters = [points[labels == label] for label in set(labels)]
    cluster_stats = [
        (x.mean(axis=0), np.linalg.norm(x - x.mean(axis=0), axis=1).mean())
        for x in clusters
    ]
    return np.mean(
        [
            max(
                (s_i + s_j) / np.linalg.norm(c_i - c_j)
                for c_j, s_j in cluster_stats
                if c_j is not c_i
            )
            for c_i, s_i in cluster_stats
        ]
    )


def squared_distances(points: np.ndarray, centroids) -> np.ndarray:
    """Return the squared Euclidean distance from each point to each centroid."""
    return ((points[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)


def kmeans_inertia(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest inertia from Lloyd's algorithm over `n_init` k-means++ initialisations."""
    rng, inertias = np.random.default_rng(k), []
    for _ in range(n_init):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids.append(rng.choice(points, p=weights / weights.sum()))
        labels = None
        while not np.array_equal(
            labels, labels := squared_distances(points, centroids).argmin(axis=1)
        ):
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        inertias.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(inertias)


def expected_tree_value(nodes: list, row, known_features, node_index: int = 0) -> float:
    """Return a tree's expected value given `known_features`, weighting other splits by cover."""
    feature, threshold, left, right, value, _ = nodes[node_index]
    if feature < 0:
        return value
    if feature in known_features:
        return expected_tree_value(
            nodes, row, known_features, left if row[feature] < threshold else right
        )
    covers = nodes[left][-1], nodes[right][-1]
    child_values = expected_tree_value(
        nodes, row, known_features, left
    ), expected_tree_value(nodes, row, known_features, right)
    return (covers[0] * child_values[0] + covers[1] * child_values[1]) / sum(covers)


def margin(model, row, known_features=None) -> float:
    """Return an ensemble's raw margin for one row, given `known_features` (all by default)."""
    known_features = range(len(row)) if known_features is None else known_features
    return model.base_score + sum(
        expected_tree_value(tree.tolist(), row, known_features) for tree in model.trees
    )


def shapley_values(model, row) -> list[float]:
    """Return each feature's weighted mean marginal contribution over all subsets of the others."""
    n = len(row)
    subsets = [
        frozenset(x)
        for size in range(n + 1)
        for x in itertools.combinations(range(n), size)
    ]
    margins = {subset: margin(model, row, subset) for subset in subsets}
    return [
        sum(
            (margins[x | {i}] - margins[x]) / (n * math.comb(n - 1, len(x)))
            for x in subsets
            if i not in x
        )
        for i in range(n)
    ]
