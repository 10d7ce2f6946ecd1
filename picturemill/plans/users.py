"""Queries over user favourites and the preferences derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from picturemill.jobs import profiles, reports
from picturemill.operators import clustering, favorites, prediction
from picturemill.operators.colors import user_color_preferences, with_color_channels
from picturemill.plans.inputs import Inputs
from picturemill.scratch import materialize


def select_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current favourite images."""
    data = Inputs(spark, data_dir)
    return reports.select_favorites(spark, data.path("selections"), data.new_folder())


def favorite_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each user's current and past favourites."""
    return favorites.build_favorite_history(Inputs(spark, data_dir).table("selections"))


def join_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join favourites to their stored image attributes, flagging those with no matching record."""
    data = Inputs(spark, data_dir)
    return favorites.join_records(data.favorites(), data.records())


def favorites_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report of each user's orientation shares, top three colours and top three tags."""
    data = Inputs(spark, data_dir)
    return reports.favorites_report(
        spark, *data.paths("selections", "sidecar_files"), data.new_folder()
    )


def favorite_color_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the brightness, saturation, contrast and warmth of each user's favourites with the whole collection."""
    data = Inputs(spark, data_dir)
    return user_color_preferences(data.favorites(), data.records())


def _get_favorites_with_attributes(data: Inputs) -> DataFrame:
    return data.favorites().join(
        favorites.select_visual_attributes(data.records()), "image_id"
    )


def favorite_orientation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each user's favourites by orientation, with display labels."""
    return favorites.compute_labelled_orientation_shares(
        _get_favorites_with_attributes(Inputs(spark, data_dir))
    )


def favorite_color_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dominant colour occurrences across each user's favourites."""
    return favorites.count_colors(
        _get_favorites_with_attributes(Inputs(spark, data_dir))
    )


def favorite_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's favourites by tag."""
    return favorites.count_tags(_get_favorites_with_attributes(Inputs(spark, data_dir)))


def top_favorite_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's three most frequent colours, with RGB channels normalised to [0, 1]."""
    return with_color_channels(
        favorites.get_top_items(favorite_color_counts(spark, data_dir), "hex")
    ).drop("r", "g", "b")


def top_favorite_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent tags across each user's favourites."""
    return favorites.get_top_items(favorite_tag_counts(spark, data_dir), "tag")


def favorite_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's favourites by six facets and compare them with collection-wide shares."""
    data = Inputs(spark, data_dir)
    return favorites.count_favorites_by_facet(
        data.favorites(), data.records(), data.color_names()
    )


def popular_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten images by favourite count for each origin country."""
    data = Inputs(spark, data_dir)
    return favorites.rank_popular_images(data.table("selections"), data.records())


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile of each user's preferred orientation, size, colours and tags."""
    data = Inputs(spark, data_dir)
    return profiles.build_profiles(
        spark,
        *data.paths("selections", "sidecar_files", "color_names"),
        data.new_folder(),
    )


def refresh_user_profiles(
    spark: SparkSession, data_dir: str, batch_start: str = "2024-03-01"
) -> DataFrame:
    """Store profiles as of ``batch_start``, apply the remaining selections incrementally and return the changes."""
    data = Inputs(spark, data_dir)
    selections = data.table("selections")
    facets = materialize(
        profiles.read_profile_facets(spark, *data.paths("sidecar_files", "color_names"))
    )
    is_before_batch = col("submitted_at") < lit(batch_start).cast("timestamp_ntz")
    profile_store = profiles.ProfileStore(spark, data.new_folder())
    profile_store.apply(selections.filter(is_before_batch), facets)
    return profile_store.apply(selections.filter(~is_before_batch), facets)


def cluster_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into eight clusters by the colours and orientations of their favourites."""
    data = Inputs(spark, data_dir)
    return clustering.cluster_users(
        data.favorites(), data.records(), data.color_names()
    )


def predict_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a user favourites an image for held-out user-image pairs."""
    data = Inputs(spark, data_dir)
    return prediction.predict_favorites(
        favorites.get_checkbox_states(data.table("selections")), data.records()
    )
