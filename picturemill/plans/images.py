"""Queries for reading image files and annotating their sidecars."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from picturemill.jobs import annotate, previews, sidecars
from picturemill.operators import exif_tags, images
from picturemill.operators.downloads import parse_responses, get_response_errors
from picturemill.operators.grouping import union_all
from picturemill.operators.records import get_corrupt_sidecar_errors, parse_sidecars
from picturemill.plans.inputs import Inputs
from picturemill.sources.folders import read_folder, read_images


def scan_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inventory of the image folder: keys, extensions, sizes, checksums and file stem collisions."""
    return images.build_inventory(Inputs(spark, data_dir).images())


def write_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the images to a folder as individual files and return its inventory."""
    data = Inputs(spark, data_dir)
    output_dir = data.new_folder("images")
    sidecars.unpack_images(
        spark, data.path("image_files"), output_dir, data.new_folder()
    )
    return images.build_inventory(read_folder(spark, output_dir))


def quarantine_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unreadable images, sidecars and catalog responses that jobs would quarantine, with their errors."""
    data = Inputs(spark, data_dir)
    return union_all(
        [
            images.get_decode_errors(images.decode(data.images())),
            get_corrupt_sidecar_errors(parse_sidecars(data.sidecars()), "import"),
            get_response_errors(
                parse_responses(data.table("catalog_responses")), "download"
            ),
        ]
    )


def sample_for_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five PNG or JPEG files for tagging."""
    return images.sample_for_tagging(Inputs(spark, data_dir).images())


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, orientation and mean colour of each successfully decoded image."""
    data = Inputs(spark, data_dir)
    return annotate.decode_images(
        spark, data.path("image_files"), data.new_folder()
    ).drop("error")


def size_and_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each image's size class and format, flagging mismatched file extensions."""
    return images.detect_size_and_format(Inputs(spark, data_dir).images())


def extract_exif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the camera, date, exposure and dimension EXIF tags from each file."""
    return images.extract_core_exif(Inputs(spark, data_dir).images())


def _read_images_with_originals(data: Inputs) -> DataFrame:
    return exif_tags.merge_originals(
        data.images(), read_images(data.spark, data.path("camera_files"))
    )


def extract_full_exif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw and human-readable tag values from all EXIF directories of the images and camera originals."""
    data = Inputs(spark, data_dir)
    images_with_exif = exif_tags.with_exif_entries(_read_images_with_originals(data))
    return exif_tags.resolve_tag_names(
        images_with_exif, data.table("exif_tag_names"), data.table("exif_value_labels")
    )


def photo_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract decimal coordinates and altitude, where valid, from GPS-tagged images and camera originals."""
    return exif_tags.extract_photo_locations(
        _read_images_with_originals(Inputs(spark, data_dir))
    )


def gallery_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 100x100 PNG gallery preview per image and return each preview's mean colour per quadrant."""
    data = Inputs(spark, data_dir)
    return previews.compute_quadrant_colors(
        previews.gallery_previews(spark, data.path("image_files"), data.new_folder())
    )


def dominant_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four dominant colours of each image, with their pixel counts."""
    return images.explode_palettes(
        images.extract_palettes(Inputs(spark, data_dir).images())
    )


def _run_annotation_job(
    job: Callable[..., DataFrame], data: Inputs, *columns: str
) -> DataFrame:
    input_paths = data.paths("image_files", "sidecar_files")
    outcomes = job(
        data.spark, *input_paths, data.new_folder(), target=data.new_folder("sidecars")
    )
    return outcomes.select("file_name", "image_id", "outcome", *columns)


def annotate_exif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge EXIF tags and orientation into the sidecars and return the outcome for each file."""
    columns = ("orientation", "origin_country", "camera_model", "n_exif", "n_tags")
    return _run_annotation_job(
        annotate.annotate_exif, Inputs(spark, data_dir), *columns
    )


def annotate_full_exif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all EXIF tags from images and camera originals to sidecars and return the updated sidecars' entries."""
    data = Inputs(spark, data_dir)
    input_paths = data.paths(
        "image_files", "sidecar_files", "exif_tag_names", "exif_value_labels"
    )
    options = {
        "originals": data.path("camera_files"),
        "target": data.new_folder("sidecars"),
    }
    return annotate.annotate_full_exif(
        spark, *input_paths, data.new_folder(), **options
    )


def annotate_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dominant colours to the sidecars and return the outcome for each file."""
    columns = ("colors", "origin_country", "orientation", "n_exif", "n_tags")
    return _run_annotation_job(
        annotate.annotate_colors, Inputs(spark, data_dir), *columns
    )


def annotate_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate only images with missing or stale EXIF tags or colours and return the outcome for each file."""
    columns = ("orientation", "camera_model", "n_exif", "colors")
    return _run_annotation_job(
        annotate.annotate_backlog, Inputs(spark, data_dir), *columns
    )
