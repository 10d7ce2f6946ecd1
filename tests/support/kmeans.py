"""Reference k-means implementation used as a test baseline."""

import numpy as np


def _squared_distances(points, centroids):
    return ((points[:, None].astype(float) - np.asarray(centroids)) ** 2).sum(axis=2)


def squared_error(points, centroids, weights):
    return _squared_distances(points, centroids).min(axis=1) @ weights


def min_squared_error(points, k, weights, runs=10):
    """Return the lowest weighted squared error across converged k-means++ runs. Points must be distinct."""
    if len(points) <= k:
        return 0.0
    rng, errors = np.random.default_rng(7), []
    for _ in range(runs):
        centroids, sampling_weights = [], weights
        for _ in range(k):
            centroids.append(
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ].astype(float)
            )
            sampling_weights = (
                _squared_distances(points, centroids).min(axis=1) * weights
            )
        labels = None
        while not np.array_equal(
            labels, labels := _squared_distances(points, centroids).argmin(axis=1)
        ):
            for index in np.unique(labels):
                centroids[index] = np.average(
                    points[labels == index], axis=0, weights=weights[labels == index]
                )
        errors.append(squared_error(points, centroids, weights))
    return min(errors)
