"""Product quantisation in integer arithmetic, using the norm-of-sum bounds of Newling and Fleuret (2016).

Each vector is split into subvectors, and each subvector is encoded as the index of the nearest centroid in a
k-means codebook for its subspace. Between iterations, a subvector stores an upper bound on the distance to its
assigned centroid, a lower bound on the distance to each group of other centroids, and the iteration in which each
bound was computed. The codebooks of all iterations are retained, so a bound is relaxed by the centroids' net
displacement since that iteration, which never exceeds the sum of their per-iteration displacements.
Distances are recomputed only for groups that the bounds cannot prune.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    asc_nulls_last,
    col,
    concat,
    count,
    expr,
    floor,
    forall,
    lit,
    posexplode,
    size,
    struct,
    transform,
)

from picturemill.llm.arrays import (
    batch_udf,
    binary_array,
    unpack_binary_array,
    list_array,
    struct_array,
)
from picturemill.scratch import IterationCheckpointer
from picturemill.sources.filesystem import escape_glob

# Number of times a codebook is bisected into groups of centroids that share a lower bound.
GROUP_SPLITS = 3
_BATCH_ELEMENTS = 1 << 21
_MAX_DISTANCE = np.iinfo(np.int64).max
_ASSIGNMENT_TYPE = "struct<codes:array<int>,error:bigint,bounds:binary>"
_CODEBOOKS_SCHEMA = "part int, scale bigint, width int, entries array<array<bigint>>"


def init_bounds(shape: int | tuple[int, ...], n_groups: int) -> np.recarray:
    """Create zeroed distance bounds for an array of subvectors. The initial bounds prune nothing.

    Each record holds the assigned centroid's ``code``, an ``upper`` bound on the distance to it, a ``lower`` bound
    on the distance to the other centroids in each group, and the iteration in which each bound was computed.
    """
    assignment_fields = [("code", "<i4"), ("upper", "<u4"), ("upper_round", "<u2")]
    return np.zeros(
        shape,
        [
            *assignment_fields,
            ("lower", "<u4", (n_groups,)),
            ("lower_round", "<u2", (n_groups,)),
        ],
    ).view(np.recarray)


@dataclass(frozen=True)
class Compression:
    """The encoded ``rows`` and their ``codebooks``, indexed by subspace, centroid and dimension."""

    codebooks: np.ndarray
    scale: int
    rows: DataFrame

    def decode(self, codes: Column | str = "codes") -> Column:
        """Reconstruct approximate vectors from ``codes``."""
        centroids = self.codebooks / self.scale

        def decode_batch(code_lists: pa.ListArray) -> pa.ListArray:
            return _to_list_array(
                centroids[np.arange(len(centroids)), _to_matrix(code_lists)]
            )

        return batch_udf(decode_batch, "array<double>")(codes)

    def encode(self, vectors: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Encode new vectors in the format of ``rows`` using the existing codebooks, without shuffling the vectors.

        Invalid and short vectors are handled as in ``compress_vectors``. Raises ``ValueError`` if a vector has more
        dimensions than the codebooks cover.
        """
        (parts, n_centroids, subvector_dim), checkpointer = (
            self.codebooks.shape,
            IterationCheckpointer(),
        )
        codebook_stats = subvector_dim, int(abs(self.codebooks).max(initial=0))
        state, n_rows, required_dim, _ = _to_integer_vectors(
            vectors, passthrough_cols, self.scale, parts, checkpointer, *codebook_stats
        )
        if n_rows and (required_dim > subvector_dim or not n_centroids):
            raise ValueError(
                f"{n_centroids} entries of {parts * subvector_dim} components in all cannot encode these vectors"
            )
        return _encode_vectors(state, self.codebooks[None], checkpointer)

    def write(self, path: str) -> None:
        """Write ``rows`` and ``codebooks`` as new Parquet tables that ``read_compression`` can load."""
        self.rows.write.parquet(f"{path}/rows")
        metadata = self.scale, self.codebooks.shape[-1]
        codebook_rows = [
            (subspace, *metadata, centroids)
            for subspace, centroids in enumerate(self.codebooks.tolist())
        ]
        self.rows.sparkSession.createDataFrame(
            codebook_rows, _CODEBOOKS_SCHEMA
        ).coalesce(1).write.parquet(f"{path}/codebooks")


def read_compression(spark: SparkSession, path: str) -> Compression:
    """Load the output of ``Compression.write`` to decode its rows or encode new vectors."""
    rows, codebooks = (
        spark.read.parquet(escape_glob(f"{path}/{table}"))
        for table in ("rows", "codebooks")
    )
    codebook_rows = sorted(codebooks.collect())
    centroids = np.array([row.entries for row in codebook_rows], np.int64).reshape(
        len(codebook_rows), -1, codebook_rows[0].width
    )
    return Compression(centroids, codebook_rows[0].scale, rows)


def compress_vectors(
    vectors: DataFrame,
    *passthrough_cols: str,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> Compression:
    """Train codebooks on all rows and encode each row as ``vec_id``, ``passthrough_cols``, ``codes`` and ``error``.

    Each component ``x`` of ``embedding`` is quantised to ``floor(scale * x)``, and ``error`` is the squared
    reconstruction error in those units. Codebooks are initialised from the vectors with the smallest ids, with ties
    broken by vector and null ids last. Distance ties go to the first centroid, and unused centroids are not updated.

    Rows whose vector is null or has a null or non-finite component are dropped. The rest are zero-padded to a common
    length divisible by ``parts``. Duplicate rows are counted separately, and other columns are ignored. With fewer
    rows than ``entries`` the codebooks are smaller, and empty input produces empty codebooks. Raises ``ValueError``
    if components are large enough that the error could overflow a bigint.
    """
    checkpointer = IterationCheckpointer()
    state, n_rows, subvector_dim, max_abs = _to_integer_vectors(
        vectors, passthrough_cols, scale, parts, checkpointer
    )
    seeds = (
        state.orderBy(asc_nulls_last("row.vec_id"), "vector")
        .select("vector")
        .take(entries)
    )
    history = (
        np.array(seeds, np.int64).reshape(1, -1, parts, subvector_dim).swapaxes(1, 2)
    )
    sum_type = "bigint" if n_rows * max_abs < _MAX_DISTANCE // 2 else "decimal(20,0)"
    for _ in range(rounds if seeds else 0):
        state = checkpointer.advance(_assign_codes(state, history).drop("error"))
        history = np.concatenate(
            [history, [_compute_centroids(state, history[-1], sum_type)]]
        )
    return Compression(
        history[-1], scale, _encode_vectors(state, history, checkpointer)
    )


def _to_integer_vectors(
    vectors: DataFrame,
    passthrough_cols: Sequence[str],
    scale: int,
    parts: int,
    checkpointer: IterationCheckpointer,
    subvector_dim: int = 1,
    max_abs: int = 0,
) -> tuple[DataFrame, int, int, int]:
    """Convert each valid row to a ``row`` struct and a zero-padded integer ``vector``.

    Returns the DataFrame, its row count, and ``subvector_dim`` and ``max_abs``, both increased as needed to cover
    these vectors.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda value: F.abs(value) < math.inf)
    int_vector = transform(components, lambda value: floor(value * scale)).alias(
        "vector"
    )
    state = checkpointer.advance(
        vectors.filter(is_finite).select(
            struct("vec_id", *passthrough_cols).alias("row"), int_vector
        )
    )

    agg_exprs = (
        count("*"),
        F.max(size("vector")),
        F.min(array_min("vector")),
        F.max(array_max("vector")),
    )
    n_rows, max_length, min_value, max_value = (
        value or 0 for value in state.agg(*agg_exprs).first()
    )
    subvector_dim = max(subvector_dim, math.ceil(max_length / parts))
    max_abs = max(max_abs, -min_value, max_value)
    if parts * subvector_dim * (2 * max_abs) ** 2 >= _MAX_DISTANCE:
        raise ValueError(
            f"components from {min_value} to {max_value} overflow the distances; choose a smaller scale"
        )
    padding = array_repeat(
        lit(0).cast("bigint"), parts * subvector_dim - size("vector")
    )
    return (
        state.withColumn("vector", concat("vector", padding)),
        n_rows,
        subvector_dim,
        max_abs,
    )


def _encode_vectors(
    state: DataFrame, history: np.ndarray, checkpointer: IterationCheckpointer
) -> DataFrame:
    encoded = checkpointer.advance(
        _assign_codes(state, history).select("row", "codes", "error")
    )
    return encoded.select("row.*", "codes", "error")


def _assign_codes(state: DataFrame, history: np.ndarray) -> DataFrame:
    """Return ``row`` and ``vector`` with ``codes``, ``error`` and ``bounds`` for the latest codebooks in ``history``."""
    groups = [group_entries(codebook) for codebook in history[0]]

    def assign_batch(
        vectors: pa.ListArray, prev_bounds: pa.BinaryArray | None = None
    ) -> pa.StructArray:
        subvectors = _to_matrix(vectors).reshape(len(vectors), len(groups), -1)
        bounds = init_bounds(subvectors.shape[:2], len(groups[0]))
        if prev_bounds is not None:
            bounds[:] = np.frombuffer(
                unpack_binary_array(prev_bounds)[0], bounds.dtype
            ).reshape(bounds.shape)
        for subspace, subspace_groups in enumerate(groups):
            reassign(
                subvectors[:, subspace],
                bounds[:, subspace],
                history[:, subspace],
                subspace_groups,
            )
        errors = _squared_norms(
            subvectors - history[-1][np.arange(len(groups)), bounds.code]
        ).sum(axis=1)
        packed_bounds = binary_array(
            np.arange(len(bounds) + 1) * bounds[0].nbytes, bounds.tobytes()
        )
        return struct_array(
            codes=_to_list_array(bounds.code), error=errors, bounds=packed_bounds
        )

    input_cols = (name for name in ("vector", "bounds") if name in state.columns)
    assignment = batch_udf(assign_batch, _ASSIGNMENT_TYPE, _BATCH_ELEMENTS)(
        *input_cols
    ).alias("assignment")
    return state.select("row", "vector", assignment).select(
        "row", "vector", "assignment.*"
    )


def _compute_centroids(
    state: DataFrame, codebooks: np.ndarray, sum_type: str
) -> np.ndarray:
    """Recompute centroids as floored subvector means. Each task emits at most one partial sum per codebook element."""
    subvector_dim = codebooks.shape[-1]
    sums = (
        state.select("codes", posexplode("vector").alias("place", "value"))
        .groupBy("place", expr(f"codes[int(place div {subvector_dim})] AS entry"))
        .agg(F.sum(col("value").cast(sum_type)).alias("total"), count("*").alias("n"))
    )
    means = sums.selectExpr(
        "place", "entry", "(total - pmod(total, n)) div n"
    ).toArrow()
    dim_idx, centroid_idx, mean = (column.to_numpy() for column in means.columns)
    new_codebooks = codebooks.copy()
    new_codebooks[dim_idx // subvector_dim, centroid_idx, dim_idx % subvector_dim] = (
        mean
    )
    return new_codebooks


def group_entries(codebook: np.ndarray) -> list[np.ndarray]:
    """Group nearby centroids by repeated bisection on the highest-variance dimension; return sorted indexes per group."""
    groups = [np.arange(len(codebook))]
    for _ in range(min(GROUP_SPLITS, len(codebook).bit_length() - 1)):
        sorted_groups = (
            group[codebook[group, codebook[group].var(axis=0).argmax()].argsort()]
            for group in groups
        )
        groups = [
            np.sort(half)
            for group in sorted_groups
            for half in np.array_split(group, 2)
        ]
    return groups


def reassign(
    parts: np.ndarray,
    bounds: np.recarray,
    history: np.ndarray,
    groups: Sequence[np.ndarray],
) -> int:
    """Update ``bounds`` in place for the latest codebook in ``history`` and return the number of distances computed."""
    iteration = len(history) - 1
    codebook = history[-1]
    drift = _ceil_sqrt(_squared_norms(history - codebook))
    group_drift = np.stack([drift[:, group].max(axis=1) for group in groups], axis=1)
    lower_bounds = (
        bounds.lower - group_drift[bounds.lower_round, np.arange(len(groups))]
    )
    candidates = np.flatnonzero(
        lower_bounds.min(axis=1)
        <= bounds.upper + drift[bounds.upper_round, bounds.code]
    )

    parts = parts[candidates]
    old_code = bounds.code[candidates]
    rows = np.arange(len(candidates))
    old_dist = _squared_norms(parts - codebook[old_code])
    needs_scan = lower_bounds[candidates] <= _ceil_sqrt(old_dist)[:, None]
    code_to_group = np.repeat(np.arange(len(groups)), list(map(len, groups)))[
        np.concatenate(groups).argsort()
    ]
    nearest_code, nearest_dist, second_dist = np.full(
        (3, *needs_scan.shape), _MAX_DISTANCE
    )
    (
        nearest_code[rows, code_to_group[old_code]],
        nearest_dist[rows, code_to_group[old_code]],
    ) = (old_code, old_dist)
    for group_idx, group in enumerate(groups):
        scan_rows = np.flatnonzero(needs_scan[:, group_idx])
        distances = _squared_distances(parts[scan_rows], codebook[group])
        best_idx = np.arange(len(scan_rows)), distances.argmin(axis=1)
        nearest_code[scan_rows, group_idx], nearest_dist[scan_rows, group_idx] = (
            group[best_idx[1]],
            distances[best_idx],
        )
        distances[best_idx] = _MAX_DISTANCE
        second_dist[scan_rows, group_idx] = distances.min(axis=1)

    new_dist = nearest_dist.min(axis=1)
    new_code = np.where(
        nearest_dist == new_dist[:, None], nearest_code, _MAX_DISTANCE
    ).min(axis=1)
    (
        bounds.code[candidates],
        bounds.upper[candidates],
        bounds.upper_round[candidates],
    ) = (new_code, _ceil_sqrt(new_dist), iteration)
    # After a reassignment, the previous centroid is the nearest in its group even if that group was not scanned.
    needs_update = needs_scan | (
        (nearest_code == old_code[:, None]) & (new_code != old_code)[:, None]
    )
    row, group = np.nonzero(needs_update)
    bounds.lower[candidates[row], group] = _floor_sqrt(
        np.where(nearest_code == new_code[:, None], second_dist, nearest_dist)[
            needs_update
        ]
    )
    bounds.lower_round[candidates[row], group] = iteration
    return len(candidates) + int(needs_scan.sum(axis=0) @ list(map(len, groups)))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.vecdot(vectors, vectors)


def _squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Compute exact pairwise squared distances, using the much faster float64 matmul when it loses no precision."""
    subvector_norms = _squared_norms(parts)
    centroid_norms = _squared_norms(entries)
    matmul = functools.partial(
        np.matmul,
        dtype=(
            float
            if max(subvector_norms.max(initial=0), centroid_norms.max()) < 2**53
            else None
        ),
    )
    return (
        subvector_norms[:, None]
        + centroid_norms
        - 2 * matmul(parts, entries.T).astype(np.int64)
    )


def _floor_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = np.sqrt(squares).astype(np.int64)
    return roots - (roots * roots > squares)


def _ceil_sqrt(squares: np.ndarray) -> np.ndarray:
    roots = _floor_sqrt(squares)
    return roots + (roots * roots < squares)


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return list_array(np.arange(len(rows) + 1) * rows[0].size, rows.ravel())
