"""Top-k set similarity search that avoids materializing every pair of sets with a common element.

Each set is indexed under each of its elements, along with its more frequent elements. These are the only ones it can
share with another set when the indexed element is their rarest common one (Xiao et al. 2008). An element's index
entries go into one bucket (the ``shelf`` column), where they are compared within tasks and each emits only its top
matches. Rare elements share a bucket.

A pair that also occurs in another bucket has its similarity underestimated there. This is safe: in the bucket of its
rarest common element, it is either found with its exact similarity or outranked by enough other matches.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, size

from picturemill.operators.grouping import (
    count_by,
    repartition_for_compute,
    top_per_group,
    with_position,
)
from picturemill.operators.matching import SCORE_UNITS, Ranking, match_block
from picturemill.operators.tiles import match_in_tiles
from picturemill.scratch import materialize

SETS_PER_BUCKET = 512
# Larger buckets are split into blocks of about this many elements, and their queries are replicated to every block.
BLOCK_ELEMENTS = 1 << 20
# Index size is quadratic in set size, so sets with more shared elements than this are matched with a join instead.
MAX_INDEXED_ELEMENTS = 1024

_MATCHES_SCHEMA = "query bigint, item bigint, overlap bigint, score bigint"


def find_nearest_sets(sets: DataFrame, k: int, quality: float = 1.0) -> DataFrame:
    """Return ``key, other, similarity`` for up to ``k`` neighbours per set, with exact, positive Jaccard similarity.

    ``sets`` has a bigint ``key`` and an array of distinct ``elements``, and is read several times. At each rank, the
    similarity is at least ``quality`` times the optimum. A quality of 1 gives the exact top ``k``, with ties broken
    by the smaller key.
    """
    encoded = materialize(_encode_shared_elements(sets))
    indexable = size("features") <= MAX_INDEXED_ELEMENTS
    entries = _build_index_entries(encoded.filter(indexable))
    index = _BucketIndex(entries, k)
    candidates = materialize(
        _top_matches(
            index.search(entries.filter("is_whole").selectExpr("*", "0L AS floor")), k
        )
    )

    thresholds = candidates.filter(col("rank") == k).selectExpr(
        "query AS key", "score AS floor"
    )
    prefixes = _build_index_entries(
        encoded.filter(indexable).join(thresholds, "key", "left").fillna({"floor": 0})
    ).filter("NOT is_whole")
    # The bound is lowered by at most one element, so a pair from a pruned bucket cannot qualify on a partial overlap.
    score_bound = f"greatest({min(quality, 1)}D * size(features), size(features) - 1) / size * {SCORE_UNITS} + 1"
    matches = candidates.drop("rank").union(
        index.search(prefixes.filter(f"{score_bound} >= floor"))
    )
    if not encoded.filter(~indexable).isEmpty():
        matches = matches.union(
            _match_large_sets(encoded.filter(~indexable), encoded, index.ranking)
        )

    sizes = encoded.select("key", "size")
    with_sizes = (
        _top_matches(matches, k)
        .join(sizes.toDF("query", "n"), "query")
        .join(sizes.toDF("item", "m"), "item")
    )
    return with_sizes.selectExpr(
        "query AS key", "item AS other", "overlap / (n + m - overlap) AS similarity"
    )


def _encode_shared_elements(sets: DataFrame) -> DataFrame:
    """Encode elements found in multiple sets as ``features``, most frequent first, with bucket IDs in ``shelves``."""
    members = sets.selectExpr(
        "key", "size(elements) AS size", "explode(elements) AS element"
    )
    vocab = with_position(
        count_by(members, ["element"]).filter("n > 1"),
        [desc("n"), "element"],
        "feature",
    )
    bucket_width = f"greatest({SETS_PER_BUCKET} div n, 1)"
    vocab = vocab.selectExpr(
        "element",
        "feature",
        f"feature div {bucket_width} * {SETS_PER_BUCKET} + {bucket_width} AS shelf",
    )
    features = expr("sort_array(collect_list((feature, shelf))) AS listed")
    grouped = (
        repartition_for_compute(members.join(vocab, "element").drop("element"), "key")
        .groupBy("key", "size")
        .agg(features)
    )
    return grouped.selectExpr(
        "key", "size", "listed.feature AS features", "listed.shelf AS shelves"
    )


def _build_index_entries(encoded: DataFrame) -> DataFrame:
    """Return one entry per set and bucket, with the prefix of ``features`` ending at its last one in that bucket."""
    return (
        encoded.selectExpr("*", "posexplode(shelves) AS (place, shelf)")
        .filter("NOT shelf <=> get(shelves, place + 1)")
        .withColumn("is_whole", expr("place + 1 = size(shelves)"))
        .withColumn("features", expr("slice(features, 1, place + 1)"))
        .drop("shelves", "place")
    )


class _BucketIndex:
    """Materialized index. Keeps the first ``k + 1`` equivalent entries per bucket, as no others can be top matches."""

    def __init__(self, entries: DataFrame, k: int):
        self.ranking = Ranking(k + 1, "jaccard")
        top_entries = top_per_group(
            entries.drop("is_whole"), ["shelf", "size", "features"], ["key"], k + 1
        )
        top_entries = materialize(top_entries.drop("rank"))
        n_blocks = top_entries.groupBy("shelf").agg(
            expr(f"ceil(sum(size(features)) / {BLOCK_ELEMENTS}) AS n_parts")
        )
        self._long_shelves = materialize(n_blocks.filter("n_parts > 1"))
        self._blocks = self._with_parts(top_entries).selectExpr(
            "shiftleft(shelf, 20) + pmod(key, n_parts) AS block",
            "key AS item",
            "size AS item_size",
            "features",
        )

    def search(self, entries: DataFrame) -> DataFrame:
        """Return each entry's top matches in its bucket that score at least its ``floor``, excluding self-matches."""
        replicated = self._with_parts(entries).withColumn(
            "part", expr("explode(sequence(0, n_parts - 1))")
        )
        queries = replicated.selectExpr(
            "shiftleft(shelf, 20) + part AS block",
            "key AS query",
            "size",
            "floor",
            "features",
            "array_repeat(1, size(features)) AS weights",
            "bigint(NULL) AS item",
        )
        matcher = functools.partial(match_block, ranking=self.ranking)
        matches = match_in_tiles(
            queries,
            self._blocks,
            matcher,
            _MATCHES_SCHEMA,
            BLOCK_ELEMENTS,
            load="size(features)",
        )
        return matches.filter("query != item")

    def _with_parts(self, entries: DataFrame) -> DataFrame:
        return entries.join(self._long_shelves, "shelf", "left").fillna({"n_parts": 1})


def _match_large_sets(
    large_sets: DataFrame, all_sets: DataFrame, ranking: Ranking
) -> DataFrame:
    """Join the few ``large_sets`` to all other sets on shared features and return the matches in both directions."""
    query_features = large_sets.selectExpr(
        "key AS query", "size", "explode(features) AS feature"
    )
    item_features = all_sets.selectExpr(
        "key AS item", "size AS item_size", "explode(features) AS feature"
    )
    shared_features = query_features.join(item_features, "feature").filter(
        "query != item"
    )
    return count_by(
        shared_features, ["query", "size", "item", "item_size"], "overlap"
    ).selectExpr(
        "stack(2, query, item, item, query) AS (query, item)",
        "overlap",
        f"{ranking.score_sql('item_size')} AS score",
    )


def _top_matches(matches: DataFrame, k: int) -> DataFrame:
    max_aggs = (F.max(name).alias(name) for name in ("overlap", "score"))
    pairs = (
        repartition_for_compute(matches, "query")
        .groupBy("query", "item")
        .agg(*max_aggs)
    )
    return top_per_group(pairs, ["query"], [desc("score"), "item"], k)
