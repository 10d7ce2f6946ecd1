"""Queries that run the streaming jobs from empty state until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from picturemill.plans.inputs import Inputs
from picturemill.streaming import collection, favorites, tags


def _run_available_now(
    job: Callable[..., DataFrame], data: Inputs, *table_names: str
) -> DataFrame:
    return job(data.spark, *map(data.archive, table_names), data.new_folder())


def stream_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count votes per image and tag."""
    return _run_available_now(
        tags.stream_tag_counts, Inputs(spark, data_dir), "tag_entries"
    )


def stream_trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten most frequently entered tags per seven-day window, sliding by one day."""
    return _run_available_now(
        tags.stream_trending_tags, Inputs(spark, data_dir), "tag_entries"
    )


def stream_tagging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream of tag entries by user."""
    return _run_available_now(
        tags.stream_tagging_sessions, Inputs(spark, data_dir), "tag_entries"
    )


def stream_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest checkbox state per user and image."""
    return _run_available_now(
        favorites.stream_favorites, Inputs(spark, data_dir), "selections"
    )


def stream_favorite_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user's tag counts as they add and remove favourites."""
    return _run_available_now(
        favorites.stream_favorite_tags,
        Inputs(spark, data_dir),
        "selections",
        "sidecar_files",
    )


def stream_tagged_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each favourite event to tag entries for the same user and image within 30 minutes."""
    return _run_available_now(
        favorites.stream_tagged_picks,
        Inputs(spark, data_dir),
        "selections",
        "tag_entries",
    )


def stream_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each image URL once, when it first appears in a catalog response."""
    data = Inputs(spark, data_dir)
    return collection.stream_downloads(
        spark, data.path("catalog_responses"), data.new_folder(), data.web()
    )


def stream_new_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate incoming files, keeping the latest readable file for each image."""
    return _run_available_now(
        collection.stream_new_images, Inputs(spark, data_dir), "image_files"
    )


def stream_collection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update file, orientation and camera counts as sidecars arrive."""
    return _run_available_now(
        collection.stream_collection_counts, Inputs(spark, data_dir), "sidecar_files"
    )
