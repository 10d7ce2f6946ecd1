"""Nearest-neighbour search for images by tags or palette.

Images with identical tags or palettes are deduplicated into a ``group``, which is searched once regardless of size.
Both searches use a cheap first pass to find initial neighbours for every group, then a second pass that uses a bound
to prune candidates that cannot improve on them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    sqrt,
    when,
    xxhash64,
)

from picturemill.functions.colors import palette_vector
from picturemill.operators.grouping import (
    attach,
    count_by,
    repartition_for_compute,
    top_per_group,
    with_position,
)
from picturemill.operators.images import PALETTE_SIZE
from picturemill.operators.jaccard import find_nearest_sets
from picturemill.scratch import materialize

NEIGHBORS = 5

_DIMENSIONS = 3 * PALETTE_SIZE
_MAX_PIVOTS = 32
_PAIRS_SCHEMA = pa.schema(
    {"group": pa.binary(), "other": pa.binary(), "distance": pa.int64()}
)


def expand_group_neighbors(
    members: DataFrame, pairs: DataFrame, closest_first: Column, k: int
) -> DataFrame:
    """Expand ``group, other`` pairs, including self-pairs, into ``k`` neighbours for each image in ``members``.

    Ties are broken by the smallest id, so only the first ``k + 1`` images of each group are candidates.
    """
    order_by = [closest_first, "neighbor_id"]
    top_members = top_per_group(members, ["group"], ["image_id"], k + 1)
    group_candidates = attach(
        pairs,
        top_members.selectExpr("group AS other", "image_id AS neighbor_id"),
        ["other"],
    )
    group_neighbors = top_per_group(group_candidates, ["group"], order_by, k + 1).drop(
        "rank", "other"
    )
    candidates = attach(
        members.select("image_id", "group"), group_neighbors, ["group"]
    ).filter("image_id != neighbor_id")
    return top_per_group(candidates.drop("group"), ["image_id"], order_by, k)


def similar_by_tags(
    records: DataFrame, k: int = NEIGHBORS, quality: float = 0.95
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each tagged image by the Jaccard ``similarity`` of their tags.

    Similarities are exact, and each is at least ``quality`` times that of the true neighbour at the same rank.
    With a quality of 1 the search is exact, with ties broken by the smaller id.
    """
    tag_sets = records.selectExpr("image_id", "sort_array(map_keys(tags)) AS tags")
    members = materialize(
        tag_sets.selectExpr("*", "unhex(md5(to_json(tags))) AS digest")
    ).filter("size(tags) > 0")
    groups = with_position(
        members.groupBy("digest", "tags").agg(F.min("image_id").alias("first")),
        ["first"],
        "group",
    )

    nearest_sets = find_nearest_sets(
        groups.selectExpr("group AS key", "tags AS elements"), k, quality
    )
    pairs = groups.selectExpr("group", "group AS other", "1D AS similarity").union(
        nearest_sets
    )
    members = members.join(groups.select("digest", "group"), "digest").select(
        "image_id", "group"
    )
    neighbors = expand_group_neighbors(members, pairs, desc("similarity"), k)
    return neighbors.select("image_id", "neighbor_id", "similarity", "rank")


def build_palette_vectors(records: DataFrame) -> DataFrame:
    """Return ``image_id, group`` for records with a full palette, using ``palette_vector`` as the group key."""
    full_palettes = records.filter(f"size(palette) = {PALETTE_SIZE}")
    return full_palettes.select("image_id", palette_vector("palette").alias("group"))


def similar_by_palette(
    records: DataFrame, k: int = NEIGHBORS, max_leaf: int = 2048
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each image with a full palette by squared Euclidean ``distance``.

    Palettes are recursively partitioned around random pivots until no cell exceeds ``max_leaf``. Each palette first
    searches its own cell, then every other cell that intersects the search radius set by its current neighbours.
    """
    members = materialize(build_palette_vectors(records))
    vectors = materialize(
        members.select("group").distinct().withColumn("cell", lit(0).cast("bigint"))
    )
    levels, leaves = _split_cells(vectors, max_leaf, k + 1)

    same_cell_pairs = materialize(_search_cells(leaves, leaves, k + 1, max_leaf))
    local_radii = same_cell_pairs.groupBy("group").agg(
        when(count("*") > k, sqrt(F.max("distance"))).alias("found")
    )
    radii = leaves.join(local_radii, "group").selectExpr(
        "group", "cell AS home", "least(radius, found) AS radius"
    )
    probes = vectors.join(radii, "group")
    for pivots in levels:
        child_probes = _assign_to_child_cells(probes, pivots, col("radius")).drop(
            "pivots"
        )
        probes = materialize(
            child_probes.unionByName(probes.join(pivots, "cell", "left_anti"))
        )
    cross_cell_pairs = _search_cells(
        probes.filter("cell != home"), leaves, k + 1, max_leaf
    )
    neighbors = expand_group_neighbors(
        members, same_cell_pairs.union(cross_cell_pairs), asc("distance"), k
    )
    return neighbors.select("image_id", "neighbor_id", "distance", "rank")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode binary vectors into a float32 matrix. Arithmetic stays exact because no sum of products reaches 2**24."""
    return (
        np.frombuffer(b"".join(vectors.to_pylist()), np.uint8)
        .reshape(-1, _DIMENSIONS)
        .astype(np.float32)
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def _compute_pivot_distances(
    vectors: pa.Array, pivots: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's pivots and squared distances to them. Padding (copies of the first pivot) gets infinity."""
    pivots = _to_matrix(pivots).reshape(-1, _MAX_PIVOTS, _DIMENSIONS).astype(np.float64)
    distances = ((pivots - _to_matrix(vectors)[:, None]) ** 2).sum(axis=2)
    distances[:, 1:][(pivots[:, 1:] == pivots[:, :1]).all(axis=2)] = np.inf
    return pivots, distances


def _select_branches(vectors: pa.Array, pivots: pa.Array, radii: pa.Array) -> pa.Array:
    """Return the indices of each vector's nearest pivot and of pivots whose bisector with it is within the radius."""
    pivots, distances = _compute_pivot_distances(vectors, pivots)
    rows = np.arange(len(pivots))
    nearest = distances.argmin(axis=1)
    pivot_gaps = np.linalg.norm(pivots - pivots[rows, nearest, None], axis=2)
    deltas = distances - distances[rows, nearest, None]
    bisector_distances = np.divide(
        deltas,
        2 * pivot_gaps,
        out=np.full_like(pivot_gaps, np.inf),
        where=pivot_gaps > 0,
    )
    is_selected = bisector_distances < radii.to_numpy()[:, None]
    is_selected[rows, nearest] = True
    offsets = np.cumulative_sum(
        is_selected.sum(axis=1), dtype=np.int32, include_initial=True
    )
    return pa.ListArray.from_arrays(offsets, np.nonzero(is_selected)[1])


def _assign_to_child_cells(
    df: DataFrame, pivots: DataFrame, radius: Column
) -> DataFrame:
    """Assign each row whose ``cell`` has ``pivots`` to every child cell within ``radius``."""
    branches = arrow_udf(_select_branches, "array<bigint>").asNondeterministic()(
        "group", "pivots", radius
    )
    assigned = (
        repartition_for_compute(df, "group")
        .join(pivots, "cell")
        .withColumn("branches", branches)
    )
    assigned = assigned.withColumn("branch", explode("branches")).withColumn(
        "cell", xxhash64("cell", "branch")
    )
    return assigned.drop("branches", "branch")


def _split_cells(
    cells: DataFrame, max_leaf: int, n_neighbors: int
) -> tuple[list[DataFrame], DataFrame]:
    """Split oversized cells, returning the pivots for each tree level and each vector's leaf ``cell``.

    Each vector also tracks a ``radius`` containing ``n_neighbors`` pivots, as a fallback if its leaf has fewer vectors.
    """

    @arrow_udf("double")
    def compute_radius(vectors: pa.Array, pivots: pa.Array) -> pa.Array:
        tail_distances = np.sort(_compute_pivot_distances(vectors, pivots)[1])[
            :, n_neighbors - 1 :
        ]
        return pa.array(np.sqrt(tail_distances.min(axis=1, initial=np.inf) + 1))

    cells = cells.withColumn("radius", lit(math.inf))
    levels, leaves = [], cells.limit(0)
    packed_pivots = "unhex(array_join(sort_array(collect_list(hex(group))), ''))"
    while True:
        sampled = top_per_group(
            cells, ["cell"], [xxhash64("cell", "group"), "group"], _MAX_PIVOTS
        )
        pivots = materialize(
            sampled.join(count_by(cells, ["cell"]).filter(f"n > {max_leaf}"), "cell")
            .filter(f"rank <= {max(n_neighbors, 5)} * n / {max_leaf}")
            .groupBy("cell")
            .agg(
                expr(
                    f"rpad({packed_pivots}, {_MAX_PIVOTS * _DIMENSIONS}, min(group)) AS pivots"
                )
            )
        )
        if pivots.isEmpty():
            return levels, materialize(leaves.unionByName(cells))
        levels.append(pivots)
        leaves = leaves.unionByName(cells.join(pivots, "cell", "left_anti"))
        assigned = _assign_to_child_cells(cells, pivots, lit(0.0))
        cells = materialize(
            assigned.withColumn(
                "radius", least("radius", compute_radius("group", "pivots"))
            ).drop("pivots")
        )


def _search_cells(
    probes: DataFrame, leaves: DataFrame, n_neighbors: int, batch_size: int
) -> DataFrame:
    """Return ``group, other, distance`` for each probe's ``n_neighbors`` nearest vectors in its cell and ``radius``."""

    def search_cell(queries: pa.Table, cell: pa.Table) -> pa.Table:
        candidates = cell["group"].combine_chunks().sort()
        candidate_matrix = _to_matrix(candidates)
        k = min(n_neighbors, len(candidates))
        results = []
        for batch in queries.to_batches(batch_size):
            distances = _squared_distances(_to_matrix(batch["group"]), candidate_matrix)
            rows = np.repeat(np.arange(len(batch)), k)
            columns = np.argpartition(distances, k - 1, axis=1)[:, :k].ravel()
            nearest = distances[rows, columns].astype(np.int64)
            pairs = pa.record_batch(
                [batch["group"].take(rows), candidates.take(columns), nearest],
                schema=_PAIRS_SCHEMA,
            )
            results.append(
                pairs.filter(np.sqrt(nearest) < batch["radius"].to_numpy()[rows])
            )
        return pa.Table.from_batches(results, _PAIRS_SCHEMA)

    grouped_probes = repartition_for_compute(
        probes.select("cell", "group", "radius"), "cell"
    ).groupBy("cell")
    cells = repartition_for_compute(leaves.toDF(*leaves.columns), "cell").groupBy(
        "cell"
    )
    return grouped_probes.cogroup(cells).applyInArrow(
        search_cell, "group binary, other binary, distance bigint"
    )
