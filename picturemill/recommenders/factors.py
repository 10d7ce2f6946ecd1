"""Matrix factorisation of favourites using implicit-feedback ALS (Hu, Koren and Volinsky 2008)."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from picturemill.operators.grouping import top_per_group, with_position
from picturemill.operators.products import top_inner_products
from picturemill.recommenders import LIST_LENGTH


def learn_factors(
    favorites: DataFrame,
    popularity_ranking: DataFrame,
    rank: int = 16,
    alpha: float = 20.0,
    regularization: float = 2.0,
    iterations: int = 8,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the ``user_id, factors`` and ``image_id, factors`` DataFrames.

    Positions in ``popularity_ranking`` (from ``rank_by_popularity``) serve as the integer item IDs that ALS requires.
    """
    user_index = with_position(
        favorites.select("user_id").distinct(), ["user_id"], "user"
    )
    image_index = popularity_ranking.selectExpr("image_id", "position AS item")
    if image_index.isEmpty():
        null_factors = "CAST(NULL AS array<float>) AS factors"
        return user_index.selectExpr("user_id", null_factors), image_index.selectExpr(
            "image_id", null_factors
        )

    n_blocks = favorites.sparkSession.sparkContext.defaultParallelism
    model = ALS(
        rank=rank,
        alpha=alpha,
        regParam=regularization,
        maxIter=iterations,
        implicitPrefs=True,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        seed=seed,
    ).fit(
        favorites.join(user_index, "user_id")
        .join(image_index, "image_id")
        .selectExpr("user", "item", "float(1) AS rating")
    )
    return (
        user_index.join(model.userFactors.toDF("user", "factors"), "user").drop("user"),
        image_index.join(model.itemFactors.toDF("item", "factors"), "item").drop(
            "item"
        ),
    )


def recommend_by_factors(
    favorites: DataFrame,
    popularity_ranking: DataFrame,
    user_factors: DataFrame,
    image_factors: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return each user's exact top ``k`` non-favourite images by factor dot product, breaking ties by popularity."""
    image_index = popularity_ranking.selectExpr("image_id", "position AS item")
    top_items = top_inner_products(
        user_factors.selectExpr("user_id AS query", "factors AS vector"),
        image_factors.join(image_index, "image_id").selectExpr(
            "item", "factors AS vector"
        ),
        k,
        excluded=favorites.join(image_index, "image_id").selectExpr(
            "user_id AS query", "item"
        ),
    )
    scored = top_items.join(image_index, "item").withColumnRenamed("query", "user_id")
    ranked = top_per_group(scored, ["user_id"], [desc("score"), "item"], k)
    return ranked.select("user_id", "rank", "image_id", "score")
