"""Hybrid recommender that blends collaborative and content-based scores, with a popularity fallback."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from picturemill.operators.grouping import attach, top_per_group
from picturemill.recommenders import LIST_LENGTH, SCORE_DECIMALS
from picturemill.recommenders.collaborative import find_co_favorite_neighbors
from picturemill.recommenders.content import ContentModel
from picturemill.recommenders.popular import rank_by_popularity, recommend_popular
from picturemill.scratch import run_concurrently, materialize

_PAIR_KEYS = ("user_id", "image_id")
_SIGNALS = ("collaborative", "content")


class HybridModel:
    """Combines popularity, collaborative and content-based models to recommend images to ``users``.

    If ``targets`` (one image per user) is given, only users whose target is among their candidates are scored.
    No other user can produce a hit, so hit counts are unaffected.
    """

    def __init__(
        self,
        favorites: DataFrame,
        users: DataFrame,
        features: DataFrame,
        n_neighbors: int = LIST_LENGTH,
        k: int = LIST_LENGTH,
        targets: DataFrame | None = None,
    ):
        def build_popularity_baseline() -> tuple[DataFrame, DataFrame]:
            popularity_ranking = rank_by_popularity(favorites)
            return popularity_ranking, materialize(
                recommend_popular(favorites, users, popularity_ranking, k)
            )

        self._favorites = favorites.select(*_PAIR_KEYS)
        self._k = k
        (self._chart, self.popular), self.neighbors, self.content = run_concurrently(
            favorites.sparkSession,
            build_popularity_baseline,
            lambda: materialize(find_co_favorite_neighbors(favorites, n_neighbors)),
            lambda: ContentModel(favorites, features) if targets is None else None,
        )
        if targets is not None:
            eligible_users = materialize(self._reached(targets))
            self._favorites = materialize(
                self._favorites.join(eligible_users, "user_id", "left_semi")
            )
            self.popular = self.popular.join(eligible_users, "user_id", "left_semi")
            self.content = ContentModel(self._favorites, features)

    def _reached(self, targets: DataFrame) -> DataFrame:
        target_pairs = self._favorites.join(
            targets.selectExpr("user_id", "image_id AS neighbor_id"), "user_id"
        )
        matched_users = target_pairs.join(
            self.neighbors, ["image_id", "neighbor_id"], "left_semi"
        ).select("user_id")
        return matched_users.union(
            self.popular.join(targets, list(_PAIR_KEYS), "left_semi").select("user_id")
        ).distinct()

    def offers(self) -> DataFrame:
        """Return each user's candidate images with their ``content`` score and popularity ``position``.

        Candidates are the neighbours of the user's favourites. The user's popularity recommendations and existing
        favourites (the latter flagged ``is_own``) are also included, with a cosine and rank of 0.
        Image-level attributes are joined first so that the candidates are shuffled only once.
        """

        def add_image_attributes(df: DataFrame) -> DataFrame:
            return self.content.describe(
                df.join(self._chart.select("image_id", "position"), "image_id")
            )

        edges = add_image_attributes(
            self.neighbors.selectExpr(
                "image_id AS source", "neighbor_id AS image_id", "cosine", "rank"
            )
        )
        neighbor_candidates = self._favorites.toDF("user_id", "source").join(
            edges, "source"
        )
        default_exprs = (*_PAIR_KEYS, "0D AS cosine", "0 AS rank")
        candidates = neighbor_candidates.unionByName(
            add_image_attributes(self.popular.selectExpr(*default_exprs)),
            allowMissingColumns=True,
        )
        existing_favorites = self._favorites.selectExpr(
            *default_exprs, "true AS is_own"
        )
        return self.content.score(
            candidates.unionByName(existing_favorites, allowMissingColumns=True)
        )

    def recommend(self, collaborative_weight: float = 0.5) -> DataFrame:
        """Return each user's top ``k`` recommendations. Users with no favourites fall back to popular images."""
        return self.blend(self.offers(), [collaborative_weight]).drop(
            "collaborative_weight"
        )

    def blend(
        self,
        candidates: DataFrame,
        weights: Sequence[float],
        variant_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Rank candidates by the weighted mean of ``collaborative`` and ``content``, each max-normalised per user.

        Produces a separate ranking per user, ``collaborative_weight`` and combination of ``variant_cols`` values.
        """
        keys = ["user_id", *variant_cols]
        passthrough_aggs = (
            F.max(name).alias(name) for name in ("content", "position", "is_own")
        )
        aggregated = candidates.groupBy(*keys, "image_id").agg(
            F.sum("cosine").alias("collaborative"), *passthrough_aggs
        )
        scored = materialize(aggregated.filter("is_own IS NULL").drop("is_own"))

        max_scores = scored.groupBy(*keys).agg(
            *(F.max(name).alias(f"best_{name}") for name in _SIGNALS)
        )
        collaborative, content = (
            f"coalesce(try_divide({name}, best_{name}), 0)" for name in _SIGNALS
        )
        score = expr(
            f"{collaborative} * collaborative_weight + {content} * (1 - collaborative_weight)"
        )
        exploded_weights = explode(lit([float(weight) for weight in weights]))
        blended = (
            attach(scored, max_scores, keys)
            .withColumn("collaborative_weight", exploded_weights)
            .withColumn("score", score)
        )
        ranking_keys = [*keys, "collaborative_weight"]
        ranked = top_per_group(
            blended,
            ranking_keys,
            [F.round("score", SCORE_DECIMALS).desc(), "position"],
            self._k,
        )
        return ranked.select(*ranking_keys, "rank", "image_id", *_SIGNALS, "score")
