"""Derive favourites from the checkbox event log and aggregate each user's preferences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr

from picturemill.functions.names import stem
from picturemill.functions.text import capitalize, format_percent
from picturemill.operators.colors import NamedColor
from picturemill.operators.facets import BROWSING_FACETS, count_facets, facet_lists
from picturemill.operators.grouping import (
    attach,
    count_by,
    with_range_chunks,
    top_per_group,
)
from picturemill.operators.records import summarize
from picturemill.operators.statistics import facet_shares
from picturemill.scratch import materialize

TOP_PREFERENCES = 3
STATE_SCHEMA = "user_id bigint, image_id string, is_favorite boolean, submitted_at timestamp_ntz, event_id bigint"


def get_checkbox_events(selections: DataFrame) -> DataFrame:
    """Convert known users' selections to events with an ``image_id``. A null ``selected`` counts as unchecked."""
    return selections.filter("user_id IS NOT NULL").select(
        "user_id",
        stem("image_path").alias("image_id"),
        expr("selected <=> true AS is_favorite"),
        "submitted_at",
        "event_id",
    )


def get_latest_states(events: DataFrame) -> DataFrame:
    """Return the latest ``get_checkbox_events`` row per user and image. Also supports streaming DataFrames."""
    return (
        events.groupBy("user_id", "image_id")
        .agg(expr("max(struct(submitted_at, event_id, is_favorite)) AS last"))
        .select(
            "user_id",
            "image_id",
            "last.is_favorite",
            "last.submitted_at",
            "last.event_id",
        )
    )


def get_checkbox_states(selections: DataFrame) -> DataFrame:
    return get_latest_states(get_checkbox_events(selections))


def filter_favorites(states: DataFrame) -> DataFrame:
    return states.filter("is_favorite").selectExpr(
        "user_id", "image_id", "submitted_at AS picked_at", "event_id"
    )


def select_favorites(selections: DataFrame) -> DataFrame:
    """Return the user-image pairs whose latest checkbox state is checked."""
    return filter_favorites(get_checkbox_states(selections))


def get_distinct_users(selections: DataFrame) -> DataFrame:
    return selections.select("user_id").dropna().distinct()


def build_favorite_history(selections: DataFrame) -> DataFrame:
    """Build the intervals during which an image was a user's favourite; ``valid_to`` is null for open intervals.

    The log is range-partitioned into chunks of similar size that are processed independently. Per-chunk summaries
    then provide the offsets for numbering the intervals. This spreads a hot user-image key across tasks in proportion
    to its share of the log, even when its events have the same timestamp.
    """
    keys = ["user_id", "image_id", "chunk"]
    within_chunk = (
        "OVER (PARTITION BY user_id, image_id, chunk ORDER BY submitted_at, event_id)"
    )
    across_chunks = "OVER (PARTITION BY user_id, image_id ORDER BY chunk)"
    # A run is consecutive checked events plus the unchecked ones after them. Run 0 of a chunk is all unchecked.
    runs = materialize(
        with_range_chunks(
            get_checkbox_events(selections),
            ["user_id", "image_id", "submitted_at", "event_id"],
        )
        .distinct()
        .selectExpr(
            "*",
            f"is_favorite AND NOT lag(is_favorite, 1, false) {within_chunk} AS opens",
        )
        .selectExpr("*", f"count_if(opens) {within_chunk} AS run")
        .groupBy(*keys, "run")
        .agg(
            expr("min(if(is_favorite, submitted_at, NULL)) AS valid_from"),
            expr("min(if(is_favorite, NULL, submitted_at)) AS valid_to"),
            expr("count_if(is_favorite) AS n_ticks"),
        )
    )
    offsets = (
        runs.groupBy(*keys)
        .agg(
            expr("max(run) AS n_runs"),
            expr("min(run) = 1 AS starts_ticked"),
            expr("any(valid_to IS NULL) AS ends_ticked"),
        )
        .selectExpr(
            "*",
            f"int(starts_ticked AND lag(ends_ticked, 1, false) {across_chunks}) AS continued",
        )
        .selectExpr(
            *keys, "n_runs", f"sum(n_runs - continued) {across_chunks} AS last_spell"
        )
        .filter("last_spell > 0")
    )
    return (
        runs.join(offsets, keys)
        .groupBy("user_id", "image_id", expr("int(last_spell - n_runs + run) AS spell"))
        .agg(
            *(F.min(name).alias(name) for name in ("valid_from", "valid_to")),
            F.sum("n_ticks").alias("n_ticks"),
        )
        .filter("spell > 0")
    )


def join_records(favorites: DataFrame, records: DataFrame) -> DataFrame:
    """Left-join favourites to the attributes of their image records."""
    return favorites.join(summarize(records), "image_id", "left").selectExpr(
        "user_id",
        "image_id",
        "n_tags IS NOT NULL AS has_record",
        "orientation",
        "origin_country",
        "colors",
        "n_tags",
    )


def select_visual_attributes(records: DataFrame) -> DataFrame:
    """Select the attributes used by the favourite reports: ``orientation``, ``palette`` and the list of ``tags``."""
    return records.selectExpr(
        "image_id", "orientation", "palette", "map_keys(tags) AS tags"
    )


def orientation_counts(enriched_favorites: DataFrame) -> DataFrame:
    """Count favourites per user and orientation.

    Here and in ``count_colors`` and ``count_tags``, the input is favourites joined to ``select_visual_attributes``.
    """
    return count_by(enriched_favorites, ["user_id", "orientation"])


def count_colors(enriched_favorites: DataFrame) -> DataFrame:
    """Count occurrences of each exact colour per user, including duplicates within a palette."""
    return count_by(
        enriched_favorites.selectExpr("user_id", "explode(palette) AS hex"),
        ["user_id", "hex"],
    )


def count_tags(enriched_favorites: DataFrame) -> DataFrame:
    """Count favourites per user and tag, ignoring vote counts."""
    return count_by(
        enriched_favorites.selectExpr("user_id", "explode(tags) AS tag"),
        ["user_id", "tag"],
    )


def get_top_items(
    counts: DataFrame, item_col: str, k: int = TOP_PREFERENCES
) -> DataFrame:
    return top_per_group(counts, ["user_id"], [desc("n"), item_col], k)


def compute_orientation_shares(enriched_favorites: DataFrame) -> DataFrame:
    """Compute each orientation's percentage and rank among a user's favourites."""
    return orientation_counts(enriched_favorites).selectExpr(
        "*",
        "100D * n / sum(n) OVER (PARTITION BY user_id) AS pct",
        "row_number() OVER (PARTITION BY user_id ORDER BY n DESC, orientation NULLS LAST) AS rank",
    )


def compute_labelled_orientation_shares(enriched_favorites: DataFrame) -> DataFrame:
    """Compute each user's orientation percentages with pie chart labels."""
    counts = orientation_counts(enriched_favorites).selectExpr(
        "*", "sum(n) OVER (PARTITION BY user_id) AS total"
    )
    return counts.withColumns(
        {
            "pct": expr("100D * n / total"),
            "label": capitalize(col("orientation")),
            "pct_label": format_percent(col("n"), col("total")),
        }
    ).drop("total")


def count_favorites_by_facet(
    favorites: DataFrame, records: DataFrame, named_colors: Sequence[NamedColor]
) -> DataFrame:
    """Count favourites per user and facet value. A ``lift`` above 1 means more frequent than in the full collection."""
    facets = materialize(facet_lists(records, named_colors, BROWSING_FACETS))
    counts = count_facets(favorites.join(facets, "image_id"), "user_id")
    totals = counts.groupBy("user_id").agg(
        expr("sum(if(facet = 'orientation', n, 0)) AS total")
    )
    baseline_shares = facet_shares(facets).selectExpr(
        "facet", "facet_value", "share AS offered"
    )
    return attach(
        attach(counts, totals, ["user_id"]), baseline_shares, ["facet", "facet_value"]
    ).selectExpr(
        "user_id",
        "facet",
        "facet_value",
        "n",
        "n / total AS share",
        "share / offered AS lift",
    )


def rank_popular_images(
    selections: DataFrame, records: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most favourited images per origin country, with the share of viewers who favourited each."""
    image_stats = (
        get_checkbox_states(selections)
        .groupBy("image_id")
        .agg(count_if("is_favorite").alias("n_fans"), count("*").alias("n_viewers"))
        .filter("n_fans > 0")
        .join(records.select("image_id", "origin_country"), "image_id")
    )
    return top_per_group(
        image_stats, ["origin_country"], [desc("n_fans"), "image_id"], k
    ).selectExpr(
        "origin_country",
        "rank",
        "image_id",
        "n_fans",
        "n_viewers",
        "n_fans / n_viewers AS pick_rate",
    )
