"""Exact maximum inner product search with pruning by norm and direction (Teflioudi et al. 2015).

Items are sorted by descending norm and split into buckets of geometrically increasing size. Within a bucket, items
with similar directions form a block, bounded by a cone. A query searches a block only if the upper bound given by
the block's largest norm and its cone is at least the query's current ``k``-th best score.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    posexplode,
    size,
    struct,
)

from picturemill.operators.grouping import (
    attach,
    empty_dataframe,
    top_per_group,
    with_position,
)
from picturemill.operators.tiles import match_in_tiles
from picturemill.scratch import IterationCheckpointer, materialize

NUMBERS_PER_BLOCK = 1 << 21
SHELL_GROWTH = 4
_TILE_QUERIES, _TILE_ITEMS = 512, 1024
# Scores that are equal when rounded to this many decimals are treated as ties.
_DECIMALS = 12
# Cones are widened by this angle to absorb floating-point error.
_MARGIN = 1e-6
_NO_ITEM = np.iinfo(np.int64).max

_MATCHES_SCHEMA = "query bigint, item bigint, score double"


def top_inner_products(
    queries: DataFrame, items: DataFrame, k: int, excluded: DataFrame | None = None
) -> DataFrame:
    """Return ``query, item, score`` for each query's top ``k`` items by inner product of their ``vector`` columns.

    ``query`` and ``item`` are bigints, and ties are broken by the smaller item id. Pairs in ``excluded`` are skipped.
    Products are computed within tasks, which emit only the top matches of each block.
    """
    queries = materialize(_with_norm(queries, "query"))
    items = _with_norm(items, "item")
    items = with_position(items, [desc("length"), "item"])
    n_items, n_dims = items.agg(count("*"), F.max(size("vector"))).first()
    block_size = max(1, NUMBERS_PER_BLOCK // (n_dims or 1))
    ordered_items = (
        _partition_by_direction(items, block_size) if n_items > block_size else items
    )
    blocks = ordered_items.selectExpr(
        f"(position - 1) div {block_size} AS block", "item", "vector", "length"
    )
    excluded = (
        queries.selectExpr("query", "query AS item").limit(0)
        if excluded is None
        else excluded
    )
    excluded = excluded.join(blocks.select("item", "block"), "item")

    top_k = empty_dataframe(queries.sparkSession, f"{_MATCHES_SCHEMA}, rank int")
    result_checkpointer = IterationCheckpointer()
    probe_checkpointer = IterationCheckpointer()
    bucket_starts = itertools.chain(
        [0], (SHELL_GROWTH**exponent for exponent in itertools.count())
    )
    for start, end in itertools.takewhile(
        lambda bounds: bounds[0] * block_size < n_items,
        itertools.pairwise(bucket_starts),
    ):
        bucket = blocks.filter(col("block").between(start, end - 1))
        thresholds = top_k.filter(col("rank") == k).selectExpr(
            "query", "score AS floor"
        )
        bounded_queries = queries.join(thresholds, "query", "left").fillna(
            {"floor": -np.inf}
        )
        probes = (
            _find_candidate_blocks(bounded_queries, bucket)
            if start
            else bounded_queries.selectExpr("*", "0L AS block")
        )
        exclusions = excluded.join(probes, ["query", "block"], "left_semi")
        probes = probe_checkpointer.advance(
            probes.unionByName(exclusions, allowMissingColumns=True)
        )
        matches = match_in_tiles(
            probes,
            bucket,
            functools.partial(_search_block, k=k),
            _MATCHES_SCHEMA,
            block_size,
        )
        top_k = result_checkpointer.advance(
            top_per_group(
                top_k.drop("rank").union(matches), ["query"], [desc("score"), "item"], k
            )
        )
    return top_k.drop("rank")


def _dot_product_sql(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, term) -> total + term)"


def _with_norm(df: DataFrame, key: str) -> DataFrame:
    vectors = df.selectExpr(key, "CAST(vector AS array<double>) AS vector")
    return vectors.selectExpr(
        "*", f"sqrt({_dot_product_sql('vector', 'vector')}) AS length"
    )


def _angle_sql(axis: str) -> str:
    """Build SQL for the angle between a row's vector and ``axis``, or pi/2 if either is the zero vector."""
    cosine = f"try_divide({_dot_product_sql('vector', axis)}, length * sqrt({_dot_product_sql(axis, axis)}))"
    return f"acos(greatest(-1, least(1, coalesce({cosine}, 0))))"


def _partition_by_direction(items: DataFrame, block_size: int) -> DataFrame:
    """Sort items within each norm bucket by their signed component indices, taken in order of decreasing magnitude."""
    bucket = expr(
        f"length(ltrim('0', conv((position - 1) div {block_size}, 10, {SHELL_GROWTH})))"
    )
    direction = expr(
        "sort_array(transform(vector, (x, place) -> (-abs(x) AS size, (place + 1) * sign(x) AS way))).way"
    )
    return with_position(items, [bucket, direction, "item"])


def _find_candidate_blocks(queries: DataFrame, bucket: DataFrame) -> DataFrame:
    """Return a row per query and ``block`` in the bucket whose score upper bound is at least the query's ``floor``."""
    sums = (
        bucket.select("block", posexplode("vector"))
        .groupBy("block", "pos")
        .agg(F.sum("col").alias("total"))
    )
    axes = sums.groupBy("block").agg(
        expr("sort_array(collect_list((pos, total))).total AS axis")
    )
    cone_aggs = expr(f"max({_angle_sql('axis')}) + {_MARGIN} AS opening"), F.max(
        "length"
    ).alias("longest")
    cones = attach(bucket, axes, ["block"]).groupBy("block", "axis").agg(*cone_aggs)
    # One cone summarizes a block of over 100,000 vectors, so a bucket's cones can be sent to all tasks as one scalar.
    cones = cones.select(collect_list(struct("*"))).scalar()
    upper_bound = f"length * cone.longest * greatest(0, cos(greatest(0, {_angle_sql('cone.axis')} - cone.opening)))"
    candidate_blocks = f"filter(cones, cone -> {upper_bound} * (1 + {_MARGIN}) + 1e-{_DECIMALS - 1} >= floor).block"
    return queries.withColumn("cones", cones).selectExpr(
        *queries.columns, f"explode({candidate_blocks}) AS block"
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _search_block(visits: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` items in the block that score at least its ``floor``.

    Rows of ``visits`` with a null ``item`` are queries; the rest are query-item pairs to exclude.
    """
    block, queries = block.sort_by([("length", "descending")]), visits.filter(
        visits["item"].is_null()
    )
    candidates = (
        _to_matrix(block["vector"]),
        block["item"].to_numpy(),
        block["length"].to_numpy(),
    )
    indices = [
        pc.index_in(visits[key], table[key])
        for key, table in (("query", queries), ("item", block))
    ]
    exclusions = np.array(
        pa.table(indices, ["row", "column"]).drop_null().sort_by("row").columns,
        np.int64,
    )

    scores = np.repeat(queries["floor"].to_numpy()[:, None], k, axis=1)
    items = np.full((len(queries), k), _NO_ITEM)
    for start in range(0, len(queries), _TILE_QUERIES):
        batch = slice(start, start + _TILE_QUERIES)
        rows, columns = exclusions[
            :, slice(*np.searchsorted(exclusions[0], [batch.start, batch.stop]))
        ]
        _update_top_k(
            scores[batch],
            items[batch],
            _to_matrix(queries["vector"][batch]),
            (rows - start, columns),
            *candidates,
        )
    row, rank = np.nonzero((items != _NO_ITEM) & (scores > -np.inf))
    return pa.table(
        {
            "query": queries["query"].take(row),
            "item": items[row, rank],
            "score": scores[row, rank],
        }
    )


def _update_top_k(
    scores: np.ndarray,
    items: np.ndarray,
    query_vectors: np.ndarray,
    exclusions: tuple[np.ndarray, np.ndarray],
    item_vectors: np.ndarray,
    ids: np.ndarray,
    item_norms: np.ndarray,
) -> None:
    """Update each query's top ``scores`` and ``items`` in place, stopping once item norms are too small to qualify."""
    excluded_rows, (excluded_tiles, excluded_columns) = exclusions[0], np.divmod(
        exclusions[1], _TILE_ITEMS
    )
    query_norms = np.linalg.norm(query_vectors, axis=1)
    k = scores.shape[1]
    for tile, start in enumerate(range(0, len(ids), _TILE_ITEMS)):
        is_active = (
            query_norms * item_norms[start] + 10.0 ** (1 - _DECIMALS) >= scores[:, -1]
        )
        rows = np.flatnonzero(is_active)
        if not len(rows):
            break
        products = query_vectors[rows] @ item_vectors[start : start + _TILE_ITEMS].T
        exclusion_mask = (excluded_tiles == tile) & is_active[excluded_rows]
        products[
            np.searchsorted(rows, excluded_rows[exclusion_mask]),
            excluded_columns[exclusion_mask],
        ] = -np.inf
        can_improve = products.max(axis=1).round(_DECIMALS) >= scores[rows, -1]
        rows = rows[can_improve]
        products = np.hstack([scores[rows], products[can_improve].round(_DECIMALS)])

        # Sort all entries at or above each row's k-th best score, including ties, and keep the first k per row.
        row, column = np.nonzero(
            products >= np.partition(products, -k, axis=1)[:, [-k]]
        )
        item = np.where(
            column < k,
            items[rows[row], np.minimum(column, k - 1)],
            ids[start + np.maximum(column - k, 0)],
        )
        order = np.lexsort((item, -products[row, column], row))
        top_indices = order[
            np.searchsorted(row, np.arange(len(rows)))[:, None] + np.arange(k)
        ]
        scores[rows], items[rows] = (
            products[row, column][top_indices],
            item[top_indices],
        )
