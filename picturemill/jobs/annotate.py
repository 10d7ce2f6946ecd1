"""Extract metadata from image files and merge it into their sidecars.

``images`` and ``sidecars`` are folders or their Parquet archives. Sidecars are rewritten in place, or into
the folder ``target`` if one is given. Rejected files are listed in ``output/errors``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from picturemill.functions.names import sidecar_name, stem
from picturemill.operators import annotation
from picturemill.operators.exif_tags import merge_originals
from picturemill.operators.grouping import attach
from picturemill.operators.images import decode, build_inventory, get_decode_errors
from picturemill.operators.records import find_annotation_backlog, to_records
from picturemill.scratch import run_concurrently, materialize
from picturemill.sources.folders import read_images, read_sidecars, write_folder
from picturemill.sources.stored import store
from picturemill.sources.tables import read_table


def inventory_images(spark: SparkSession, images: str, output: str) -> DataFrame:
    """Write each file's key, size, checksum and the number of files sharing its stem to ``output/inventory``."""
    return store(build_inventory(read_images(spark, images)), f"{output}/inventory")


def decode_images(spark: SparkSession, images: str, output: str) -> DataFrame:
    """Write each file's size, orientation and mean colour to ``output/images``."""
    decoded = store(decode(read_images(spark, images)), f"{output}/images")
    store(get_decode_errors(decoded), f"{output}/errors")
    return decoded


def annotate_exif(
    spark: SparkSession,
    images: str,
    sidecars: str,
    output: str,
    target: str | None = None,
) -> DataFrame:
    """Merge each image's EXIF and orientation into its sidecar."""
    metadata = annotation.exif_readings(read_images(spark, images))
    return annotation.outcomes(_annotate(metadata, "exif", sidecars, output, target))


def annotate_full_exif(
    spark: SparkSession,
    images: str,
    sidecars: str,
    tag_names: str,
    value_labels: str,
    output: str,
    originals: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Merge all EXIF tags and the orientation of each image into its sidecar, and return the resulting entries.

    ``tag_names`` and ``value_labels`` are lookup tables for tags and their coded values. ``originals`` is an optional
    folder or archive of unmodified camera files, which override images with the same name.
    """
    files = read_images(spark, images)
    if originals:
        files = merge_originals(files, read_images(spark, originals))
    lookups = read_table(spark, tag_names, "exif_tag_names"), read_table(
        spark, value_labels, "exif_value_labels"
    )
    metadata = annotation.all_exif_readings(files, *lookups)
    return annotation.rewritten_entries(
        _annotate(metadata, "full_exif", sidecars, output, target)
    )


def annotate_colors(
    spark: SparkSession,
    images: str,
    sidecars: str,
    output: str,
    target: str | None = None,
) -> DataFrame:
    """Store each image's dominant colours in its sidecar."""
    metadata = annotation.color_readings(read_images(spark, images))
    return annotation.outcomes(_annotate(metadata, "colors", sidecars, output, target))


def annotate_backlog(
    spark: SparkSession,
    images: str,
    sidecars: str,
    output: str,
    target: str | None = None,
) -> DataFrame:
    """Update EXIF and colours in a single write, reading only images whose annotations are missing or stale."""
    files = read_images(spark, images)
    records = to_records(read_sidecars(spark, sidecars, target))
    pending = find_annotation_backlog(files, records).filter(
        "(needs_exif OR needs_colors) AND NOT needs_record"
    )
    # Read all files that share a stem, so the same file is selected for each image as in a full run.
    file_names = files.select("file_name", stem("file_name").alias("image_id"))
    file_names = materialize(
        attach(
            file_names, pending.select("image_id").distinct(), ["image_id"], "left_semi"
        )
    )
    metadata = annotation.full_readings(read_images(spark, images, only=file_names))
    # Rewrite unchanged sidecars too: the new modification time is what removes them from the backlog.
    return annotation.outcomes(
        _annotate(metadata, "backlog", sidecars, output, target, write_unchanged=True)
    )


def _annotate(
    metadata: DataFrame,
    stage: str,
    sidecars: str,
    output: str,
    target: str | None,
    write_unchanged: bool = False,
) -> DataFrame:
    spark = metadata.sparkSession
    metadata = materialize(metadata)
    sidecar_names = metadata.select(stem("file_name").alias("image_id")).select(
        sidecar_name("image_id").alias("file_name")
    )
    records = to_records(
        read_sidecars(spark, sidecars, target, only=sidecar_names.distinct())
    )
    # Materialize all new content before overwriting any file, so a retried task reads the same input as before.
    merged = materialize(annotation.merge_readings(metadata, records))
    updated_sidecars = annotation.rewritten_sidecars(
        merged if write_unchanged else merged.filter("is_changed")
    )
    run_concurrently(
        spark,
        lambda: write_folder(updated_sidecars, target or sidecars, "json_text"),
        lambda: store(annotation.set_aside(merged, stage), f"{output}/errors"),
    )
    return merged
