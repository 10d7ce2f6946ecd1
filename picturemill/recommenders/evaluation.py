"""Holdout evaluation and hyperparameter tuning for recommenders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, explode, expr, lit

from picturemill.operators.grouping import attach, total, union_all
from picturemill.recommenders import LIST_LENGTH
from picturemill.recommenders.collaborative import recommend_by_neighbors
from picturemill.recommenders.hybrid import HybridModel
from picturemill.scratch import materialize


def mark_held_out(favorites: DataFrame) -> DataFrame:
    """Flag each user's latest favourite as ``held_out`` if they have at least two; ``n_kept`` counts the rest."""
    user_stats = favorites.groupBy("user_id").agg(
        count("*").alias("n"),
        expr("max(struct(picked_at, event_id)).event_id AS latest"),
    )
    return attach(favorites, user_stats, ["user_id"]).selectExpr(
        *favorites.columns,
        "n > 1 AND event_id = latest AS held_out",
        "greatest(n - 1, 1) AS n_kept",
    )


def split(favorites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split favourites into training and held-out sets using leave-last-out."""
    flagged = materialize(mark_held_out(favorites))
    return flagged.filter("NOT held_out").select(favorites.columns), flagged.filter(
        "held_out"
    ).select(favorites.columns)


def compute_metrics(
    recs_by_method: Mapping[str, DataFrame],
    train: DataFrame,
    held_out: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Compute hit rate, precision@k, MRR and coverage per method, over users with a held-out favourite."""
    targets = held_out.selectExpr("user_id", "image_id AS target")
    recommendations = union_all(
        df.select(lit(method).alias("method"), "user_id", "rank", "image_id")
        for method, df in recs_by_method.items()
    )
    # Add a placeholder row per method so that methods with no recommendations still appear in the result.
    methods = train.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(recs_by_method))).alias("method")
    )
    return (
        recommendations.join(targets, "user_id")
        .unionByName(methods, allowMissingColumns=True)
        .groupBy("method")
        .agg(
            expr("count_if(image_id = target) AS n_hits"),
            expr("sum(if(image_id = target, 1 / rank, 0)) AS reciprocal_ranks"),
            count_distinct("image_id").alias("n_shown"),
        )
        .withColumns(
            {
                "n_users": total(held_out),
                "n_images": total(train.select("image_id").distinct()),
            }
        )
        .selectExpr(
            "method",
            "n_users",
            "n_hits",
            "try_divide(n_hits, n_users) AS hit_rate",
            f"try_divide(n_hits, {k} * n_users) AS precision_at_{k}",
            "try_divide(reciprocal_ranks, n_users) AS mrr",
            "if(n_users > 0, try_divide(n_shown, n_images), NULL) AS coverage",
        )
    )


def compare_recommenders(
    favorites: DataFrame, features: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Evaluate the popularity, collaborative and hybrid recommenders, reusing shared intermediate results."""
    train, held_out = split(favorites)
    model = HybridModel(train, held_out, features, k=k)
    recs_by_method = {
        "popular": model.popular,
        "co_favorites": recommend_by_neighbors(train, model.neighbors, k),
        "hybrid": model.recommend(),
    }
    return compute_metrics(recs_by_method, train, held_out, k)


def grid_search_hybrid(
    favorites: DataFrame,
    features: DataFrame,
    neighbor_counts: Sequence[int],
    collaborative_weights: Sequence[float],
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Compute the hybrid recommender's hit rate and mean reciprocal rank for each hyperparameter combination.

    Neighbours and content scores are computed once and reused across combinations. Ranking is limited to users
    whose held-out image is among their candidates.
    """
    train, held_out = split(favorites)
    model = HybridModel(
        train, held_out, features, max(neighbor_counts), k, targets=held_out
    )
    exploded_counts = explode(lit(list(neighbor_counts)))
    exploded_weights = explode(lit([float(weight) for weight in collaborative_weights]))
    param_cols = ["n_neighbors", "collaborative_weight"]
    candidates = (
        model.offers()
        .withColumn(param_cols[0], exploded_counts)
        .filter("rank <= n_neighbors")
    )
    hits = model.blend(candidates, collaborative_weights, param_cols[:1]).join(
        held_out, ["user_id", "image_id"]
    )
    hit_stats = hits.groupBy(*param_cols).agg(
        count("*").alias("n_hits"), expr("sum(1 / rank) AS reciprocal_ranks")
    )
    grid = train.sparkSession.range(1, numPartitions=1).select(
        exploded_counts.alias(param_cols[0])
    )
    return (
        grid.withColumn(param_cols[1], exploded_weights)
        .withColumn("n_users", total(held_out))
        .join(hit_stats, param_cols, "left")
        .fillna(0)
        .selectExpr(
            *param_cols,
            "n_users",
            "n_hits",
            "try_divide(n_hits, n_users) AS hit_rate",
            "try_divide(reciprocal_ranks, n_users) AS mrr",
        )
    )
