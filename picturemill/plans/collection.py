"""Queries for importing, exporting, auditing and analysing the collection's image metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from picturemill.functions.sql import register_sql_functions
from picturemill.jobs import reports, sidecars
from picturemill.operators import (
    catalog,
    clustering,
    colors,
    records,
    similarity,
    sketches,
    statistics,
)
from picturemill.plans.inputs import Inputs

GRAPH_IMAGE_LOOKUP = """
    WITH named AS (
        SELECT url, url_file_name(url) AS file_name FROM (SELECT DISTINCT obj AS url FROM {image_facts})
    ), keyed AS (
        SELECT *, if(is_safe_name(file_name), file_stem(file_name), NULL) AS image_id FROM named
    ), swatches AS (
        SELECT image_id, image_orientation(width, height) AS exif_orientation, hex_to_rgb(color) AS rgb
        FROM (SELECT image_id, width, height, explode_outer(dominant_colors) AS color FROM {records})
    ), looks AS (
        SELECT image_id, exif_orientation, avg(rgb.r) AS r, avg(rgb.g) AS g, avg(rgb.b) AS b
        FROM swatches GROUP BY image_id, exif_orientation
    )
    SELECT keyed.*, looks.image_id IS NOT NULL AS has_record, exif_orientation, rgb_to_hex(r, g, b) AS mean_hex
    FROM keyed LEFT JOIN looks ON keyed.image_id = looks.image_id
"""


def scan_sidecars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the sidecars into a typed table and return one flattened row per record."""
    data = Inputs(spark, data_dir)
    return records.summarize(
        sidecars.import_sidecars(spark, data.path("sidecar_files"), data.new_folder())
    )


def write_sidecars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all records in the current sidecar format and return one row per written entry."""
    data = Inputs(spark, data_dir)
    exported = sidecars.export_sidecars(
        spark, data.path("sidecar_files"), data.new_folder("sidecars")
    )
    return records.explode_record_entries(exported)


def audit_sidecars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the image and sidecar folders, reporting missing, corrupt and legacy sidecars."""
    data = Inputs(spark, data_dir)
    return records.audit(data.images(), data.sidecars())


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find image files with missing or stale annotations."""
    data = Inputs(spark, data_dir)
    return records.find_annotation_backlog(data.images(), data.records())


def image_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's EXIF strings into typed capture time, size class and camera setting columns."""
    return records.with_attributes(Inputs(spark, data_dir).records()).select(
        "image_id",
        "taken_at",
        "camera_model",
        "width",
        "height",
        "size_class",
        *statistics.SHOOTING_SETTINGS,
    )


def sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the graph's image URLs to the collection using the library's registered SQL functions."""
    data = Inputs(spark, data_dir)
    register_sql_functions(spark)
    image_triples = catalog.filter_triples(data.table("graph_triples"), catalog.IMAGE)
    return spark.sql(
        GRAPH_IMAGE_LOOKUP,
        image_facts=image_triples,
        records=records.with_attributes(data.records()),
    )


def collection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report of tag votes per image, orientations, camera models and the colour histogram."""
    data = Inputs(spark, data_dir)
    return reports.collection_report(
        spark, data.path("sidecar_files"), data.new_folder()
    )


def orientation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images by stored orientation."""
    return statistics.orientation_counts(Inputs(spark, data_dir).records())


def camera_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images by camera model."""
    return statistics.camera_counts(Inputs(spark, data_dir).records())


def images_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images and camera models by capture year, with a running total."""
    return statistics.images_per_year(Inputs(spark, data_dir).records())


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count images by facet: orientation, size, camera, country, year and colour name."""
    data = Inputs(spark, data_dir)
    return statistics.facet_counts(data.records(), data.color_names())


def camera_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the image count, capture date range and median settings for each camera model."""
    return statistics.camera_settings(Inputs(spark, data_dir).records())


def approx_setting_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of image width and shooting settings by year."""
    return sketches.estimate_setting_quantiles(Inputs(spark, data_dir).records())


def exif_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fill rate and values of each stored EXIF key."""
    return statistics.exif_key_coverage(Inputs(spark, data_dir).records())


def country_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise images by origin country, including their typical visual attributes, top tag and audience."""
    data = Inputs(spark, data_dir)
    return statistics.country_profiles(
        data.records(), data.favorites(), data.color_names()
    )


def all_dominant_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored dominant colours as RGB values, both raw and normalised to [0, 1]."""
    return colors.all_dominant_colors(Inputs(spark, data_dir).records())


def color_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of dominant colour channel values with 100 equal-width bins and one series per colour."""
    return colors.color_histogram(Inputs(spark, data_dir).records())


def color_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the brightness, saturation, contrast and warmth of each palette."""
    return colors.color_characteristics(Inputs(spark, data_dir).records())


def search_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 images closest to each named colour."""
    data = Inputs(spark, data_dir)
    return colors.search_by_color(data.records(), data.color_names())


def similar_images_by_palette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each image's five approximate nearest neighbours by palette distance."""
    return similarity.similar_by_palette(Inputs(spark, data_dir).records())


def collection_palette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a representative 16-colour palette for the whole collection."""
    return clustering.collection_palette(Inputs(spark, data_dir).records())


def cluster_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group images into eight clusters by palette."""
    return clustering.cluster_images(Inputs(spark, data_dir).records())
