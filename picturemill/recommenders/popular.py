"""Recommend the most popular images that a user has not favourited yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from picturemill.operators.grouping import (
    attach,
    count_by,
    top_per_group,
    with_position,
)
from picturemill.recommenders import LIST_LENGTH


def rank_by_popularity(favorites: DataFrame) -> DataFrame:
    """Rank favourited images by favourite count, returning ``image_id, n_fans, position``."""
    return with_position(
        count_by(favorites, ["image_id"], "n_fans"), [desc("n_fans"), "image_id"]
    )


def recommend_popular(
    favorites: DataFrame, users: DataFrame, ranking: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` images from ``rank_by_popularity`` for each user, excluding their favourites.

    Every such image is either in the overall top ``k`` or at most ``k`` positions below one of the user's
    favourites. Limiting candidates to those positions is exact and scales linearly with the number of favourites.
    """
    favorited = favorites.join(ranking, "image_id").select("user_id", "position")
    excluded = (
        attach(favorited, count_by(favorites, ["user_id"]), ["user_id"])
        .filter(f"position <= n + {k}")
        .drop("n")
    )
    candidates = (
        users.selectExpr("user_id", "0L AS position")
        .unionByName(excluded)
        .selectExpr(
            "user_id",
            f"posexplode(sequence(position, position + {k})) AS (behind, position)",
        )
        .groupBy("user_id", "position")
        .agg(F.min("behind").alias("behind"))
        .filter("behind > 0")
    )
    top_k = top_per_group(candidates, ["user_id"], ["position"], k)
    return top_k.join(ranking, "position").select(
        "user_id", "rank", "image_id", "n_fans"
    )
