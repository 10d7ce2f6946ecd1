"""Connected components of a similarity graph whose edges are found by pairwise comparison in groups of any size."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, struct, xxhash64

from picturemill.llm.arrays import find_run_offsets
from picturemill.llm.corpus import materialize_and_cleanup
from picturemill.operators.graph import connected_components
from picturemill.operators.grouping import attach, repartition_for_compute

# Takes a tile of members and returns a function that finds which candidate rows match a given row.
Matcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]
# Takes members and returns ``group, subgroup, node`` such that every matching pair in a group shares a subgroup.
Subdivision = Callable[[DataFrame], DataFrame]
# Replicating a member to one more group costs about as much as this many comparisons.
_TESTS_PER_COPY = 8


def link_within_groups(
    members: DataFrame,
    matcher: Matcher,
    block_weight: int,
    subdivide: Subdivision | None = None,
) -> DataFrame:
    """Return ``node, component`` for the graph of matches that ``matcher`` finds within each group.

    ``members`` has the bigint columns ``group``, ``node``, ``weight`` and ``centrality``, plus any the matcher reads.
    A component's id is its smallest node, which has no output row. The result is exact, but each task holds only
    about two blocks of ``block_weight`` and emits a spanning forest rather than all matching pairs.

    A group over ``block_weight`` is hashed into blocks twice, with its most central member replicated to every block.
    This connects nearly all of a group of duplicates in linear time, whether they match each other or only the
    original. Only members outside the group's heaviest component are then compared with the other blocks. If those
    members exceed one block, the group is replaced by its subgroups, provided that this at least halves the work.
    """
    members = materialize_and_cleanup(members)
    n_blocks = ceil(F.sum("weight") / block_weight).alias("blocks")
    large_groups = materialize_and_cleanup(
        members.groupBy("group")
        .agg(n_blocks, expr("max_by(node, centrality) AS hub"))
        .filter("blocks > 1")
    )
    tiles_expr = """CASE WHEN blocks IS NULL THEN array(0L) WHEN node = hub THEN sequence(0, 2 * blocks - 1)
               ELSE transform(array(0, 1), deal -> deal * blocks + pmod(xxhash64(deal, group, node), blocks)) END"""
    tiled = members.join(large_groups, "group", "left").selectExpr(
        *members.columns,
        f"explode({tiles_expr}) AS tile",
        "node AS component",
        "0 AS side",
    )
    components = connected_components(_link_tiles(tiled, matcher))
    if large_groups.isEmpty():
        return components

    labelled = members.join(large_groups, "group", "left_semi").join(
        components, "node", "left"
    )
    labelled = materialize_and_cleanup(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    if (
        subdivide
        and not (
            costly_groups := materialize_and_cleanup(
                _estimate_group_costs(labelled).filter(
                    col("stray_weight") > block_weight
                )
            )
        ).isEmpty()
    ):
        split_groups, subgroup_members = _split_costly_groups(
            labelled, costly_groups, subdivide
        )
        components = components.union(
            link_within_groups(
                subgroup_members.drop("component"), matcher, block_weight, subdivide
            )
        )
        labelled = labelled.join(split_groups, "group", "left_anti")
    return connected_components(
        components.union(
            _link_tiles(_build_remaining_tiles(labelled, block_weight), matcher)
        )
    )


def _estimate_group_costs(members: DataFrame, *keys: str) -> DataFrame:
    """Estimate the remaining work for each group with more than one component.

    ``size`` is the member count, ``stray_weight`` the weight outside the heaviest component, and ``tests`` the number
    of cross-component pairs to compare.
    """
    component_stats = members.groupBy("group", *keys, "component").agg(
        F.sum("weight").alias("weight"), count("*").alias("n")
    )
    group_costs = component_stats.groupBy("group", *keys).agg(
        expr("sum(n) AS size"),
        expr("sum(weight) - max(weight) AS stray_weight"),
        expr("(pow(sum(n), 2) - sum(pow(n, 2))) / 2 AS tests"),
    )
    return group_costs.filter("stray_weight > 0")


def _split_costly_groups(
    members: DataFrame, group_costs: DataFrame, subdivide: Subdivision
) -> tuple[DataFrame, DataFrame]:
    """Return the groups worth splitting, and their members regrouped into subgroups that may yield new edges."""
    members = members.join(group_costs, "group", "left_semi")
    labels = members.select("group", "node", "weight", "component")
    assignments = materialize_and_cleanup(
        subdivide(members).join(labels, ["group", "node"])
    )
    unresolved_subgroups = materialize_and_cleanup(
        _estimate_group_costs(assignments, "subgroup")
    )
    split_costs = unresolved_subgroups.groupBy("group").agg(
        expr(f"sum(tests + {_TESTS_PER_COPY} * size) AS cost")
    )
    split_groups = materialize_and_cleanup(
        group_costs.join(split_costs, "group", "left")
        .filter("coalesce(cost, 0) <= tests / 2")
        .select("group")
    )
    selected_assignments = assignments.join(
        unresolved_subgroups.join(split_groups, "group"),
        ["group", "subgroup"],
        "left_semi",
    )
    subgroup_members = members.join(
        selected_assignments.select("group", "node", "subgroup"), ["group", "node"]
    )
    return split_groups, subgroup_members.withColumn(
        "group", xxhash64("group", "subgroup")
    ).drop("subgroup")


def _build_remaining_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles that cover every pair in a group except those within its heaviest component."""
    component_weights = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    block_plans = component_weights.groupBy("group").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("stray_blocks"),
        ceil(F.max("weight") / block_weight).alias("main_blocks"),
    )
    block_expr = "if(component = main, stray_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), stray_blocks))"
    partners_expr = (
        "sequence(0, stray_blocks + if(component = main, 0, main_blocks) - 1)"
    )
    paired = attach(members, block_plans.filter("stray_blocks > 0"), ["group"])
    paired = paired.selectExpr(
        *members.columns,
        f"{block_expr} AS block",
        f"explode({partners_expr}) AS partner",
    )
    tile_expr = "shiftleft(least(block, partner), 32) + greatest(block, partner)"
    return paired.selectExpr(
        *members.columns, f"{tile_expr} AS tile", "int(block > partner) AS side"
    )


def _link_tiles(tiled: DataFrame, matcher: Matcher) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forests = (
            _build_spanning_forest(tile, matcher)
            for tile in _iter_complete_tiles(batches)
            if len(tile) > 1
        )
        for chunk in iter(lambda: list(itertools.islice(forests, 1024)), []):
            yield pa.record_batch(
                list(np.concatenate(chunk, axis=1)), names=["node", "component"]
            )

    ordered = repartition_for_compute(tiled, "group", "tile").sortWithinPartitions(
        "group", "tile", "side"
    )
    return ordered.mapInArrow(
        link_partition, "node bigint, component bigint"
    ).distinct()


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per tile. Most tiles have two or three rows, too few to justify a grouped UDF call each."""

    def iter_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            groups = batch["group"].to_numpy()
            tiles = batch["tile"].to_numpy()
            for start, end in itertools.pairwise(
                find_run_offsets(groups, tiles).tolist()
            ):
                yield (groups[start], tiles[start]), batch[start:end]

    for _, tile_slices in itertools.groupby(iter_slices(), key=lambda item: item[0]):
        yield pa.concat_batches([rows for _, rows in tile_slices])


def _build_spanning_forest(tile: pa.RecordBatch, matcher: Matcher) -> np.ndarray:
    """Link each component to the smallest id reachable in this tile. Already connected rows are not compared."""
    components, labels = np.unique(tile["component"].to_numpy(), return_inverse=True)
    initial_labels = labels.copy()
    n_left_rows = np.searchsorted(tile["side"].to_numpy(), 1)
    find_matches = matcher(tile)
    for row in range(n_left_rows):
        start = row + 1 if n_left_rows == len(tile) else n_left_rows
        candidates = start + np.flatnonzero(labels[start:] != labels[row])
        if len(candidates) and len(matches := find_matches(row, candidates)):
            merge_mask = np.zeros(len(components), bool)
            merge_mask[labels[matches]] = merge_mask[labels[row]] = True
            labels[merge_mask[labels]] = merge_mask.argmax()
    roots = np.empty_like(components)
    roots[initial_labels] = components[labels]
    return np.stack([components, roots])[:, components != roots]
