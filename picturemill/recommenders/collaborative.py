"""Collaborative filtering: user similarity, image similarity and recommendations based on shared favourites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    count,
    expr,
    lit,
    map_contains_key,
    xxhash64,
)

from picturemill.operators.grouping import attach, count_by, top_per_group
from picturemill.operators.overlap import symmetrize_pairs, find_overlapping_pairs
from picturemill.operators.postings import PostingIndex, Ranking
from picturemill.recommenders import LIST_LENGTH, SCORE_DECIMALS
from picturemill.scratch import materialize

# Users with more favourites than this are treated as heavy users.
HEAVY_USER_FAVORITES = 1000
WALK_STEPS_PER_CHECKPOINT = 5


def find_similar_users(
    favorites: DataFrame, min_overlap: int = 3, min_jaccard: float = 0.1
) -> DataFrame:
    """Find all user pairs whose favourites meet both the overlap and Jaccard similarity thresholds."""
    pairs = find_overlapping_pairs(
        favorites.select("user_id", "image_id"), min_overlap, min_jaccard
    )
    return pairs.selectExpr("id_a AS user_a", "id_b AS user_b", "n_common", "jaccard")


def find_co_favorite_neighbors(
    favorites: DataFrame, k: int = LIST_LENGTH, min_overlap: int = 2
) -> DataFrame:
    """Find each image's top ``k`` neighbours by cosine similarity of their user sets. No users are excluded.

    Co-occurring pairs are counted directly unless there are at least ``min_overlap`` heavy users. Those users could
    meet the overlap threshold on their own and cause a pair explosion, so an inverted index is searched instead.
    """
    interactions = favorites.select("image_id", "user_id")
    heavy_users = (
        count_by(interactions, ["user_id"])
        .filter(f"n > {HEAVY_USER_FAVORITES}")
        .take(min_overlap)
    )
    if len(heavy_users) < min_overlap:
        pairs = symmetrize_pairs(
            find_overlapping_pairs(interactions, min_overlap), "n_common"
        )
    else:
        pairs = _find_top_pairs(interactions, k, min_overlap)
    scored = pairs.selectExpr(
        "id AS image_id",
        "other AS neighbor_id",
        "n_common",
        "n_common / sqrt(double(n) * other_n) AS cosine",
    )
    return top_per_group(
        scored,
        ["image_id"],
        [F.round("cosine", SCORE_DECIMALS).desc(), "neighbor_id"],
        k,
    ).select("image_id", "rank", "neighbor_id", "n_common", "cosine")


def _find_top_pairs(interactions: DataFrame, k: int, min_overlap: int) -> DataFrame:
    """Return ``id, other, n, other_n, n_common`` for at least the top ``k`` neighbours of each image.

    Images with identical user sets are grouped by a 128-bit fingerprint (``circle``), so each group needs only one
    search. Only the first ``k + 1`` images in a group can appear in any image's top ``k``.
    """
    hashes = (bit_xor(xxhash64(lit(seed), "user_id")) for seed in range(2))
    images = interactions.groupBy("image_id").agg(
        count("*").alias("n"), array(*hashes).alias("circle")
    )
    images = materialize(images.filter(f"n >= {min_overlap}"))
    candidates = materialize(top_per_group(images, ["circle"], ["image_id"], k + 1))
    postings = materialize(
        interactions.join(candidates, "image_id").selectExpr(
            "image_id AS item", "user_id AS feature", "rank"
        )
    )
    queries = postings.filter("rank = 1").selectExpr(
        "item AS query", "feature", "1L AS weight"
    )
    matches = PostingIndex(postings.drop("rank")).search(
        queries, Ranking(k + 1, "cosine", least_overlap=min_overlap)
    )
    matches = matches.join(
        candidates.selectExpr("image_id AS query", "circle"), "query"
    )
    matches = matches.join(
        candidates.selectExpr("image_id AS item", "n AS other_n"), "item"
    )
    pairs = attach(images, matches, ["circle"]).filter("image_id != item")
    return pairs.selectExpr(
        "image_id AS id", "item AS other", "n", "other_n", "overlap AS n_common"
    )


def generate_candidates(favorites: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return ``user_id, image_id, cosine, rank`` per favourite and neighbour, excluding the user's own favourites."""
    return (
        attach(favorites.select("user_id", "image_id"), neighbors, ["image_id"])
        .selectExpr("user_id", "neighbor_id AS image_id", "cosine", "rank")
        .join(favorites, ["user_id", "image_id"], "left_anti")
    )


def recommend_by_neighbors(
    favorites: DataFrame, neighbors: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``k`` candidate images by summed cosine similarity."""
    scores = (
        generate_candidates(favorites, neighbors)
        .groupBy("user_id", "image_id")
        .agg(F.sum("cosine").alias("score"), count("*").alias("n_sources"))
    )
    return top_per_group(
        scores, ["user_id"], [F.round("score", SCORE_DECIMALS).desc(), "image_id"], k
    ).select("user_id", "rank", "image_id", "score", "n_sources")


def rank_by_personalized_pagerank(
    favorites: DataFrame,
    records: DataFrame,
    tag: str,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Compute personalised PageRank over favourited images, using those tagged with ``tag`` as restart seeds.

    Each iteration distributes an image's score evenly among the users who favourited it, then distributes each
    user's total evenly among their favourites.
    """
    seeds = records.filter(map_contains_key("tags", tag)).selectExpr(
        "image_id", "true AS is_start"
    )
    edges = materialize(
        favorites.select("user_id", "image_id")
        .join(seeds, "image_id", "left")
        .fillna(False)
    )
    n_seeds = edges.filter("is_start").select("image_id").distinct().count()
    if not n_seeds:
        return edges.selectExpr("image_id", "0D AS score", "is_start").limit(0)

    seed_weight = f"int(is_start) / {n_seeds}"
    images = edges.groupBy("image_id", "is_start").agg(
        expr(f"{seed_weight} AS score"), count("*").alias("n_fans")
    )
    for iteration in range(iterations):
        if iteration and iteration % WALK_STEPS_PER_CHECKPOINT == 0:
            images = materialize(images)
        image_contribs = attach(
            edges,
            images.selectExpr("image_id", "score / n_fans AS portion"),
            ["image_id"],
        )
        users = image_contribs.groupBy("user_id").agg(avg("portion").alias("portion"))
        score = expr(
            f"{damping}D * sum(portion) + (1 - {damping}D) * {seed_weight} AS score"
        )
        user_contribs = attach(edges, users, ["user_id"])
        images = user_contribs.groupBy("image_id", "is_start").agg(
            score, count("*").alias("n_fans")
        )
    return images.select("image_id", "score", "is_start")
