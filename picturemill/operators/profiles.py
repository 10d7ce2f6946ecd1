"""Build and compare user preference profiles, with one row per user."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from picturemill.operators.colors import NamedColor
from picturemill.operators.facets import TASTE_FACETS, count_facets, facet_lists
from picturemill.operators.favorites import TOP_PREFERENCES
from picturemill.operators.grouping import top_per_group

# Maps each profile column to the (facet, rank) of its value.
PREFERENCES = {
    "orientation": ("orientation", 1),
    "size_class": ("size", 1),
    **{
        f"{facet}_{rank}": (facet, rank)
        for facet in ("color", "tag")
        for rank in range(1, TOP_PREFERENCES + 1)
    },
}
PROFILE_SCHEMA = "user_id bigint, n_favorites bigint, " + ", ".join(
    f"{name} string" for name in PREFERENCES
)


def build_profile_facets(
    records: DataFrame, named_colors: Sequence[NamedColor]
) -> DataFrame:
    return facet_lists(records, named_colors, ("image", *TASTE_FACETS))


def user_profiles(favorites: DataFrame, facets: DataFrame) -> DataFrame:
    """Return the most frequent orientation, size, colours and tags among each user's favourites.

    ``facets`` is the output of ``build_profile_facets``.
    """
    counts = count_facets(favorites.join(facets, "image_id"), "user_id").filter(
        "facet_value IS NOT NULL"
    )
    ranked = top_per_group(
        counts, ["user_id", "facet"], [desc("n"), "facet_value"], TOP_PREFERENCES
    )
    return ranked.groupBy("user_id").agg(
        expr("max(n) FILTER (WHERE facet = 'image') AS n_favorites"),
        *(
            expr(
                f"max(facet_value) FILTER (WHERE facet = '{facet}' AND rank = {rank}) AS {name}"
            )
            for name, (facet, rank) in PREFERENCES.items()
        ),
    )


def compare_profiles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two snapshots, returning each user's ``change`` type and new profile values (all null if deleted)."""
    profile_struct = f"struct(n_favorites, {', '.join(PREFERENCES)})"
    change_type = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                     WHEN old <=> new THEN 'unchanged' ELSE 'updated' END"""
    return (
        before.selectExpr("user_id", f"{profile_struct} AS old")
        .join(
            after.selectExpr("user_id", f"{profile_struct} AS new"), "user_id", "full"
        )
        .selectExpr("user_id", f"{change_type} AS change", "new.*")
    )
