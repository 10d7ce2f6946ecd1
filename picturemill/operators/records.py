"""Typed image records parsed from JSON sidecar files.

``sidecars`` has one row per file, with ``file_name``, ``modified_at`` and ``json_text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    nullif,
    struct,
)

from picturemill.functions.colors import valid_palette
from picturemill.functions.documents import create_document, parse_documents
from picturemill.functions.exif import (
    CAMERA_MODEL_KEY,
    parse_exif_integer,
    parse_exif_ratio,
    parse_exif_timestamp,
)
from picturemill.functions.geometry import size_class
from picturemill.functions.names import SIDECAR_SUFFIX, is_safe_name, sidecar_name, stem
from picturemill.operators.errors import as_errors
from picturemill.operators.grouping import count_by
from picturemill.schemas import SIDECAR_FIELDS


def parse_sidecars(sidecars: DataFrame) -> DataFrame:
    """Parse each ``.json`` file into typed columns. ``is_complete`` is false for corrupt files.

    Null entries are dropped, missing collections default to empty, and tag lists become maps with zero votes.
    ``dominant_colors`` holds the raw list and ``palette`` holds only its valid colours.
    """
    json_files = sidecars.filter(col("file_name").endswith(SIDECAR_SUFFIX))
    return (
        parse_documents(json_files, "json_text", SIDECAR_FIELDS)
        .selectExpr(
            *sidecars.columns,
            f"left(file_name, length(file_name) - {len(SIDECAR_SUFFIX)}) AS image_id",
            "is_complete",
            "coalesce(map_filter(exif, (key, value) -> value IS NOT NULL), map()) AS exif",
            f"exif['{CAMERA_MODEL_KEY}'] AS camera_model",
            "origin_country",
            "orientation",
            "coalesce(dominant_colors, array()) AS dominant_colors",
            """coalesce(
                map_filter(tag_votes, (tag, votes) -> votes IS NOT NULL),
                map_from_entries(transform(array_distinct(array_compact(tag_list)), tag -> (tag, 0L))),
                map()) AS tags""",
            """CASE WHEN tag_votes IS NOT NULL THEN 'map' WHEN tag_list IS NOT NULL THEN 'list' ELSE 'none'
               END AS tags_form""",
        )
        .withColumn("palette", valid_palette("dominant_colors"))
    )


def to_records(sidecars: DataFrame) -> DataFrame:
    """Return one typed row for each sidecar that contains a complete JSON object."""
    return parse_sidecars(sidecars).filter("is_complete").drop("is_complete")


def with_corrupt_text(parsed: DataFrame, *columns: str) -> DataFrame:
    """Select only ``columns`` and the fields ``get_corrupt_sidecar_errors`` needs, before storing parsed sidecars."""
    return parsed.selectExpr(
        "file_name",
        "is_complete",
        "if(is_complete, NULL, json_text) AS json_text",
        *columns,
    )


def get_corrupt_sidecar_errors(parsed: DataFrame, stage: str) -> DataFrame:
    """Return an error row for each corrupt sidecar, including its text."""
    corrupt = parsed.filter("NOT is_complete")
    return as_errors(
        corrupt,
        stage,
        "file_name",
        lit("corrupt_sidecar"),
        make_valid_utf8("json_text"),
    )


def summarize(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one flat summary row per record, with ``extra_cols`` first."""
    return records.selectExpr(
        *extra_cols,
        "image_id",
        "origin_country",
        "orientation",
        "camera_model",
        "size(exif) AS n_exif",
        "array_join(palette, ',') AS colors",
        "size(tags) AS n_tags",
        "aggregate(map_values(tags), 0L, (total, votes) -> total + votes) AS n_votes",
    )


def with_attributes(records: DataFrame) -> DataFrame:
    """Add capture time, size and camera settings as typed columns. An empty camera model becomes null."""
    exif = col("exif")
    typed = records.withColumns(
        {
            "taken_at": coalesce(
                *(
                    parse_exif_timestamp(exif[key])
                    for key in ("EXIF DateTimeOriginal", "Image DateTime")
                )
            ),
            "camera_model": nullif("camera_model", lit("")),
            "width": parse_exif_integer(exif["EXIF ExifImageWidth"]),
            "height": parse_exif_integer(exif["EXIF ExifImageLength"]),
            "iso": parse_exif_integer(exif["EXIF ISOSpeedRatings"]),
            "exposure_s": parse_exif_ratio(exif["EXIF ExposureTime"]),
            "f_number": parse_exif_ratio(exif["EXIF FNumber"]),
            "focal_mm": parse_exif_ratio(exif["EXIF FocalLength"]),
        }
    )
    return typed.withColumn("size_class", size_class(col("width"), col("height")))


def audit(files: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Report the file count, sidecar state (ok, missing or corrupt) and tag format per image id in either folder."""
    file_counts = count_by(files, [stem("file_name").alias("image_id")], "n_files")
    return (
        parse_sidecars(sidecars)
        .selectExpr(
            "image_id",
            "if(is_complete, 'ok', 'corrupt') AS state",
            "tags_form",
            "size(tags) AS n_tags",
        )
        .join(file_counts, "image_id", "full")
        .select("image_id", "state", "n_files", "tags_form", "n_tags")
        .fillna({"state": "missing", "n_files": 0, "tags_form": "none", "n_tags": 0})
    )


def find_annotation_backlog(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the image files whose record is missing, incomplete or older than the file."""
    annotation_status = records.selectExpr(
        "image_id",
        "modified_at AS annotated_at",
        "orientation IS NULL AS no_exif",
        "size(palette) = 0 AS no_colors",
        "size(tags) = 0 AS no_tags",
    )
    return (
        files.select("file_name", stem("file_name").alias("image_id"), "modified_at")
        .join(annotation_status, "image_id", "left")
        .selectExpr(
            "file_name",
            "image_id",
            "no_tags IS NULL AS needs_record",
            "coalesce(no_exif OR modified_at > annotated_at, true) AS needs_exif",
            "coalesce(no_colors OR modified_at > annotated_at, true) AS needs_colors",
            "coalesce(no_tags, true) AS needs_tags",
        )
        .filter("needs_exif OR needs_colors OR needs_tags")
    )


def to_sidecars(records: DataFrame) -> DataFrame:
    """Serialize records to the current sidecar format, skipping those with unsafe file names."""
    metadata = struct(
        col("origin_country").alias("originCountry"),
        "orientation",
        expr("nullif(array_compact(dominant_colors), array()) AS dominant_colors"),
    )
    valid_records = records.withColumn("file_name", sidecar_name("image_id")).filter(
        is_safe_name("file_name")
    )
    document = create_document(struct("exif", metadata.alias("metadata"), "tags"))
    return valid_records.select("file_name", document.alias("json_text"))


def explode_record_entries(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode records into one non-null string value per ``section`` and ``entry_key``, keeping ``extra_cols``."""
    sections = """map(
        'file', map('name', file_name),
        'exif', exif,
        'metadata', map('originCountry', origin_country, 'orientation', orientation),
        'colors', map_from_entries(transform(dominant_colors, (color, position) -> (string(position), color))),
        'tags', CAST(tags AS map<string,string>))"""
    return (
        records.selectExpr(
            "image_id", *extra_cols, f"explode({sections}) AS (section, entries)"
        )
        .selectExpr(
            "image_id",
            *extra_cols,
            "section",
            "explode(entries) AS (entry_key, entry_value)",
        )
        .filter("entry_value IS NOT NULL")
    )
