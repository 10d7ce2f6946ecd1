"""Exact set similarity join that avoids the quadratic blowup caused by frequent elements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode_outer,
    expr,
    isnull,
    monotonically_increasing_id,
    struct,
)

from picturemill.operators.grouping import (
    attach,
    count_by,
    repartition_for_compute,
    top_per_group,
)
from picturemill.scratch import materialize

MAX_DEFERRED_ELEMENTS = 32
BLOCK_SIZE = 512


def find_overlapping_pairs(
    memberships: DataFrame, min_common: int, min_jaccard: float = 0.0
) -> DataFrame:
    """Return ``id_a, id_b, n_common, n_a, n_b, jaccard`` for set pairs meeting both thresholds, with ``id_a < id_b``.

    ``memberships`` must contain distinct (set id, element) rows and is scanned several times.

    Uses prefix filtering (Bayardo et al. 2007). A set that requires an overlap of ``t`` can defer its ``t - 1``
    most frequent elements and still find every match through the remaining ones, its prefix. Frequent elements,
    which would generate a quadratic number of pairs, are only looked up to verify those candidates.

    With a Jaccard threshold, each set is indexed twice, as the smaller and as the larger side of a pair. The smaller
    side needs a higher overlap fraction, so it defers more elements (Xiao et al. 2008). Two sets are never joined
    on an element that appears only in their larger-side prefixes.

    Without a Jaccard threshold, a single prefix match would make nearly every pair a candidate. Only elements in more
    than ``BLOCK_SIZE`` sets are therefore deferred, and pairs without them are resolved during counting.
    """
    if min_common < 2:
        raise ValueError(
            "with fewer than two common elements, every pair within a popular element qualifies"
        )
    members = memberships.toDF("id", "element")
    set_sizes = count_by(members, ["id"]).filter(f"n >= {min_common}")
    frequent_elements = count_by(members, ["element"], "popularity").filter(
        f"popularity > {1 if min_jaccard else BLOCK_SIZE}"
    )
    frequent_members = attach(members, frequent_elements, ["element"])

    max_deferred = max(MAX_DEFERRED_ELEMENTS if min_jaccard else 0, min_common - 1)
    most_frequent = top_per_group(
        frequent_members, ["id"], [desc("popularity"), desc("element")], max_deferred
    )
    # Keys are ordered by the least frequent deferred element, so the prefix of a pair's first set ends no later.
    sets = materialize(
        most_frequent.join(set_sizes, "id", "inner" if min_jaccard else "right")
        .withColumn(
            "is_smaller",
            expr("explode(array(true, false))" if min_jaccard else "boolean(NULL)"),
        )
        .filter(
            f"rank IS NULL OR rank < {min_common} OR rank / if(is_smaller, 2 * n - rank, n) < {min_jaccard}D"
        )
        .groupBy("id", "n", "is_smaller")
        .agg(
            collect_list("element").alias("held_back"),
            F.min(struct("popularity", "element")).alias("boundary"),
        )
        .orderBy(isnull("boundary.popularity"), "boundary", "id")
        .select(
            monotonically_increasing_id().alias("key"),
            "id",
            "n",
            "held_back",
            "is_smaller",
        )
    )
    postings = members.join(sets, "id")
    prefix_postings = postings.filter("NOT array_contains(held_back, element)").drop(
        "held_back"
    )
    sets = sets.drop("is_smaller")

    # Common elements before the first set's boundary are in both prefixes, so they are already counted.
    candidates = _filter_candidate_pairs(
        _count_meetings(prefix_postings, min_jaccard), sets, min_common
    )
    candidates = candidates.join(sets.toDF("key", "id_a", "n_a", "held_back"), "key")
    candidates = candidates.join(
        sets.selectExpr("key AS other", "id AS id_b", "n AS n_b"), "other"
    )
    verified = (
        candidates.filter(
            _threshold_predicate("n_open + size(held_back)", min_common, min_jaccard)
        )
        .select(
            "key",
            "other",
            "id_a",
            "id_b",
            "n_a",
            "n_b",
            "n_open",
            explode_outer("held_back").alias("element"),
        )
        .join(
            members.selectExpr("id AS id_b", "element", "1 AS found"),
            ["id_b", "element"],
            "left",
        )
    )
    if max_deferred > 1:
        verified = verified.groupBy(
            "key", "other", "id_a", "id_b", "n_a", "n_b", "n_open"
        ).agg(F.sum("found").alias("found"))
    return (
        verified.selectExpr("*", "n_open + coalesce(found, 0) AS n_common")
        .filter(_threshold_predicate("n_common", min_common, min_jaccard))
        .selectExpr(
            "least(id_a, id_b) AS id_a",
            "greatest(id_a, id_b) AS id_b",
            "n_common",
            "if(id_a < id_b, n_a, n_b) AS n_a",
            "if(id_a < id_b, n_b, n_a) AS n_b",
            "n_common / (n_a + n_b - n_common) AS jaccard",
        )
    )


def _filter_candidate_pairs(
    pair_counts: DataFrame, sets: DataFrame, min_common: int
) -> DataFrame:
    """Keep pairs whose prefix overlap is at least ``min_common`` or whose first set has deferred elements."""
    max_deferred_key = sets.filter("size(held_back) > 0").select(F.max("key")).scalar()
    return pair_counts.filter(
        (col("n_open") >= min_common) | (col("key") <= max_deferred_key)
    )


def _threshold_predicate(common: str, min_common: int, min_jaccard: float) -> str:
    return f"{common} >= {min_common} AND ({common}) / (n_a + n_b - ({common})) >= {min_jaccard}D"


def _count_meetings(postings: DataFrame, min_jaccard: float) -> DataFrame:
    """Count shared prefix elements for pairs of sets with compatible sizes, returning ``key, other, n_open``.

    Long posting lists are split into blocks, and each pair of blocks gets its own join key.
    """
    is_row = "is_smaller IS NOT FALSE"
    is_column = "is_smaller IS NOT TRUE"
    block_counts = postings.groupBy("element").agg(
        expr(f"ceil(count_if({is_row}) / {BLOCK_SIZE}) AS row_blocks"),
        expr(f"ceil(count_if({is_column}) / {BLOCK_SIZE}) AS column_blocks"),
        expr(f"count_if({is_column}) AS n_sets"),
    )
    blocked = materialize(
        attach(
            postings, block_counts.filter("row_blocks > 0 AND n_sets > 1"), ["element"]
        )
    )
    hash_block = "pmod(xxhash64(key), {0}s) AS {0}".format
    all_blocks = "explode(sequence(0, {0}s - 1)) AS {0}".format
    rows = blocked.filter(is_row).selectExpr(
        "element", hash_block("row_block"), all_blocks("column_block"), "key", "id", "n"
    )
    columns = blocked.filter(is_column).selectExpr(
        "element",
        all_blocks("row_block"),
        hash_block("column_block"),
        "key AS other",
        "id AS other_id",
        "n AS other_n",
    )
    join_keys = ["element", "row_block", "column_block"]
    is_ordered = "(n < other_n OR n = other_n AND id < other_id)"
    is_compatible = (
        f"{is_ordered} AND n / other_n >= {min_jaccard}D"
        if min_jaccard
        else "key < other"
    )
    matches = (
        repartition_for_compute(rows, *join_keys)
        .join(columns, join_keys)
        .filter(is_compatible)
    )
    if min_jaccard:
        pair_keys = [
            expr("least(key, other) AS key"),
            expr("greatest(key, other) AS other"),
        ]
        return count_by(matches, pair_keys, "n_open")

    # Only two large sets can share many elements, so only their matches are pre-aggregated before the shuffle.
    # The rest are partitioned by their first set so that they compress well.
    both_large = expr(f"n > {BLOCK_SIZE} AND other_n > {BLOCK_SIZE}")
    small_matches = matches.filter(~both_large).selectExpr(
        "key", "other", f"other % ceil(n / {BLOCK_SIZE}) AS lane"
    )
    small_counts = count_by(
        repartition_for_compute(small_matches, "key", "lane"),
        ["key", "other", "lane"],
        "n_open",
    ).drop("lane")
    return small_counts.union(
        count_by(matches.filter(both_large), ["key", "other"], "n_open")
    )


def symmetrize_pairs(pairs: DataFrame, *shared_cols: str) -> DataFrame:
    """Emit each ``find_overlapping_pairs`` row in both directions as ``id, other, n, other_n`` plus ``shared_cols``."""
    directions = (
        f"(id_{left} AS id, id_{right} AS other, n_{left} AS n, n_{right} AS other_n)"
        for left, right in (("a", "b"), ("b", "a"))
    )
    return pairs.selectExpr(f"inline(array({', '.join(directions)}))", *shared_cols)
