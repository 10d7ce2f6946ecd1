"""K-means clustering of a collection's colours, images and users."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    expr,
)

from picturemill.functions.colors import CHANNELS, rgb_to_hex
from picturemill.functions.geometry import ORIENTATIONS
from picturemill.imaging.kmeans import nearest, weighted_kmeans
from picturemill.operators.colors import NamedColor, color_counts, with_color_names
from picturemill.operators.grouping import count_by, first_rows
from picturemill.operators.similarity import build_palette_vectors
from picturemill.scratch import materialize

FINE_CLUSTERS_PER_CLUSTER = 16
MERGING_STARTS = 16
# Convergence threshold: stop once an iteration reduces the squared error by less than this fraction.
TOLERANCE = 1e-3


class Clusters(NamedTuple):
    """A fitted k-means model. Vectors are assigned to the nearest of ``centres``; ``means`` holds each cluster's mean."""

    centres: np.ndarray
    means: np.ndarray

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of each ``vector`` and its squared ``distance`` from the cluster's mean."""
        centres, means = self

        @arrow_udf("cluster_id int, distance double")
        def assign_batch(vectors: pa.Array) -> pa.Array:
            points = _to_matrix(vectors, centres.shape[1])
            labels = nearest(points, centres)
            columns = [
                labels.astype(np.int32),
                ((points - means[labels]) ** 2).sum(axis=1),
            ]
            return pa.StructArray.from_arrays(columns, ["cluster_id", "distance"])

        return df.withColumn("membership", assign_batch("vector")).select(
            *df.columns, "membership.*"
        )


def _to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, n_dims)


def _cluster_means(
    points: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the weighted mean and total weight of the points nearest to each centre in a single pass."""
    k, n_dims = centres.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_dims + 1, k))
        for batch in batches:
            vectors, weights = (
                _to_matrix(batch["vector"], n_dims),
                batch["weight"].to_numpy(),
            )
            labels = nearest(vectors, centres)
            sums += [
                np.bincount(labels, column, k)
                for column in (*(vectors.T * weights), weights)
            ]
        yield pa.record_batch({"cell": np.arange(sums.size), "amount": sums.ravel()})

    cell_sums = (
        points.mapInArrow(compute_partial_sums, "cell bigint, amount double")
        .groupBy("cell")
        .sum("amount")
        .collect()
    )
    sums = np.array([total for _, total in sorted(cell_sums)]).reshape(n_dims + 1, k)
    weights = sums[-1]
    return (
        np.divide(sums[:-1], weights, out=centres.T.copy(), where=weights > 0).T,
        weights,
    )


def fit_clusters(points: DataFrame, k: int, seed: int = 0) -> Clusters:
    """Fit ``k`` non-empty clusters to distinct ``vector, weight`` rows, or one per row if there are at most ``k``.

    MLlib first produces many fine-grained clusters. Merging these is cheap enough to run with multiple restarts,
    which avoids the poor local optima of a single run. Lloyd iterations over all points then refine the best
    result until it converges.
    """
    points = materialize(points.selectExpr("vector", "double(weight) AS weight"))
    sum_squares = F.sum(
        expr("weight * aggregate(vector, 0D, (total, value) -> total + value * value)")
    )
    n_points, sum_squares = points.agg(count("*"), sum_squares).first()
    if n_points <= k:
        vectors = np.array(sorted(row.vector for row in points.collect()) or [[0.0]])
        return Clusters(vectors, vectors)

    fine_kmeans = KMeans(
        k=FINE_CLUSTERS_PER_CLUSTER * k,
        weightCol="weight",
        maxIter=2,
        solver="row",
        seed=seed,
    )
    model = fine_kmeans.fit(
        points.select(array_to_vector(col("vector")).alias("features"), "weight")
    )
    means, weights = _cluster_means(points, np.array(model.clusterCenters()))
    means, _ = weighted_kmeans(
        means[weights > 0], weights[weights > 0], k, MERGING_STARTS
    )
    means = np.resize(means, (k, means.shape[1]))
    while True:
        centres = means
        means, weights = _cluster_means(points, centres)
        improvement = weights @ ((means - centres) ** 2).sum(axis=1)
        error = sum_squares - weights @ (means**2).sum(axis=1)
        if not weights.all():
            # Reseed an empty cluster with the point farthest from its nearest centre.
            farthest_point = (
                Clusters(means, means)
                .assign(points)
                .orderBy(desc("distance"), "vector")
                .first()
            )
            means[weights.argmin()] = farthest_point.vector
        elif improvement <= TOLERANCE * error + np.spacing(sum_squares):
            return Clusters(centres, means)


def _cluster_rows(df: DataFrame, k: int) -> DataFrame:
    df = materialize(df)
    return fit_clusters(count_by(df, ["vector"], "weight"), k).assign(df).drop("vector")


def collection_palette(records: DataFrame, k: int = 16) -> DataFrame:
    """Cluster all dominant colours into a palette of ``k`` colours, most frequent first."""
    colors = materialize(
        color_counts(records).selectExpr(
            "array(double(r), g, b) AS vector", "n AS weight"
        )
    )
    means = (
        expr(f"sum(vector[{index}] * weight) / sum(weight) AS {channel}")
        for index, channel in enumerate(CHANNELS)
    )
    palette = (
        fit_clusters(colors, k)
        .assign(colors)
        .groupBy("cluster_id")
        .agg(*means, F.sum("weight").alias("n_colors"))
        .withColumns(
            {"hex": rgb_to_hex(*map(col, CHANNELS)), "order": -col("n_colors")}
        )
    )
    return first_rows(palette, ["order", "hex"], k).selectExpr(
        "position - 1 AS slot", *CHANNELS, "hex", "n_colors"
    )


def cluster_images(records: DataFrame, k: int = 8) -> DataFrame:
    """Group the images that have a full palette into ``k`` clusters by palette similarity."""
    vector_expr = "transform(sequence(1, length(group)), place -> double(conv(hex(substring(group, place, 1)), 16, 10)))"
    return _cluster_rows(
        build_palette_vectors(records).selectExpr(
            "image_id", f"{vector_expr} AS vector"
        ),
        k,
    )


def cluster_users(
    favorites: DataFrame,
    records: DataFrame,
    named_colors: Sequence[NamedColor],
    k: int = 8,
) -> DataFrame:
    """Group users into ``k`` clusters by the fraction of their favourites with each colour name and orientation."""
    image_features = with_color_names(records, named_colors).select(
        "image_id", "color_names", "orientation"
    )
    indicators = [array_contains("color_names", color.name) for color in named_colors]
    indicators += [
        expr(f"orientation = '{orientation}'") for orientation in ORIENTATIONS
    ]
    user_vectors = (
        favorites.join(image_features, "image_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_favorites"),
            array(*map(count_if, indicators)).alias("counts"),
        )
        .selectExpr(
            "user_id",
            "n_favorites",
            "transform(counts, n -> n / n_favorites) AS vector",
        )
    )
    return _cluster_rows(user_vectors, k)
