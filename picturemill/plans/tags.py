"""Queries over user-entered tags and tags stored in sidecars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from picturemill.jobs import tagging
from picturemill.operators import (
    associations,
    colors,
    prediction,
    similarity,
    sketches,
    votes,
)
from picturemill.plans.inputs import Inputs


def apply_tag_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge user-entered tags into the sidecars and return the resulting vote counts for every image."""
    data = Inputs(spark, data_dir)
    input_paths = data.paths("tag_entries", "sidecar_files")
    return tagging.apply_tag_entries(
        spark, *input_paths, data.new_folder(), target=data.new_folder("sidecars")
    )


def image_tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored vote count per image and tag."""
    return votes.stored_votes(Inputs(spark, data_dir).records())


def color_name_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate tags from the names of each image's dominant colours."""
    data = Inputs(spark, data_dir)
    return colors.color_name_tags(data.records(), data.color_names())


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a normalised vocabulary of user-entered tags, with usage statistics."""
    return votes.tag_vocabulary(Inputs(spark, data_dir).table("tag_entries"))


def tag_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag entered by the most users for each image."""
    return votes.tag_consensus(Inputs(spark, data_dir).table("tag_entries"))


def approx_tag_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and image counts per tag from stored daily sketches."""
    data = Inputs(spark, data_dir)
    return tagging.sketch_tag_audience(
        spark, data.path("tag_entries"), data.new_folder()
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tags with approximate vote counts."""
    return sketches.estimate_frequent_tags(Inputs(spark, data_dir).table("tag_entries"))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored tags that co-occur on the same images."""
    return associations.tag_cooccurrence(Inputs(spark, data_dir).records())


def suggest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three new tags per image based on co-occurrence with its existing tags."""
    return associations.suggest_tags(Inputs(spark, data_dir).records())


def tag_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tags into topics by finding connected components of strongly co-occurring tags."""
    return associations.tag_groups(Inputs(spark, data_dir).records())


def tagging_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules that predict tags from colour names, orientation and country."""
    data = Inputs(spark, data_dir)
    return associations.mine_tagging_rules(data.records(), data.color_names())


def similar_images_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each tagged image's five approximate nearest neighbours by tag similarity."""
    return similarity.similar_by_tags(Inputs(spark, data_dir).records())


def predict_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict three tags for each untagged or held-out image from its colours and metadata."""
    return prediction.predict_tags(Inputs(spark, data_dir).records())
