"""Extract all EXIF tags from image files, resolve them against lookup tables and parse GPS coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    min_by,
    regexp_extract,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from picturemill.functions.names import stem
from picturemill.operators.images import read_exif_entries

_LATITUDE_SIDE, _LATITUDE, _LONGITUDE_SIDE, _LONGITUDE, _BELOW_SEA_LEVEL, _ALTITUDE = (
    range(1, 7)
)


def merge_originals(files: DataFrame, originals: DataFrame) -> DataFrame:
    """Union ``files`` with the camera ``originals``, preferring the original when file names match."""
    unmatched_files = files.join(
        originals.select("file_name"), "file_name", "left_anti"
    )
    return originals.unionByName(unmatched_files, allowMissingColumns=True)


def with_exif_entries(files: DataFrame) -> DataFrame:
    """Add an ``entries`` column with the tags from all EXIF directories."""
    return files.withColumn("entries", read_exif_entries("file_bytes"))


def resolve_tag_names(
    file_entries: DataFrame, tag_names: DataFrame, value_labels: DataFrame
) -> DataFrame:
    """Explode each file's ``entries`` into rows of ``file_name, raw_key, raw_value, exif_key, exif_value``.

    Tags and values missing from the lookup tables fall back to the raw key and raw value.
    """
    raw_tags = file_entries.select("file_name", inline("entries")).selectExpr(
        "file_name",
        "format_string('%s Tag 0x%04X', directory, tag) AS raw_key",
        "value AS raw_value",
    )
    enriched = raw_tags.join(tag_names, "raw_key", "left").join(
        value_labels, ["raw_key", "raw_value"], "left"
    )
    return enriched.selectExpr(
        *raw_tags.columns,
        "coalesce(exif_key, raw_key) AS exif_key",
        "coalesce(value_label, raw_value) AS exif_value",
    )


def build_exif_maps(resolved_tags: DataFrame) -> DataFrame:
    """Build an ``exif`` map per file from ``resolve_tag_names`` output. Duplicate names use the smallest raw key."""
    tags = resolved_tags.groupBy("file_name", "exif_key").agg(
        min_by("exif_value", "raw_key").alias("exif_value")
    )
    entries = sort_array(collect_list(struct("exif_key", "exif_value")))
    return tags.groupBy("file_name").agg(map_from_entries(entries).alias("exif"))


def extract_photo_locations(files: DataFrame) -> DataFrame:
    """Return a ``located`` flag for each file with GPS tags, plus decimal coordinates and altitude when located."""
    gps_entries = F.filter("entries", lambda entry: entry["directory"] == "GPS")
    gps_map = map_from_entries(
        transform(gps_entries, lambda entry: struct(entry["tag"], entry["value"]))
    )
    geotagged = (
        with_exif_entries(files)
        .select("file_name", gps_map.alias("gps"))
        .filter("size(gps) > 0")
    )

    gps = col("gps")
    altitude = _parse_rational(gps[_ALTITUDE])
    location_columns = {
        "latitude": _parse_coordinate(
            gps[_LATITUDE], gps[_LATITUDE_SIDE], "N", "S", 90
        ),
        "longitude": _parse_coordinate(
            gps[_LONGITUDE], gps[_LONGITUDE_SIDE], "E", "W", 180
        ),
        "altitude_m": when(gps[_BELOW_SEA_LEVEL] == "1", 0 - altitude).otherwise(
            altitude
        ),
    }
    has_coordinates = isnotnull("latitude") & isnotnull("longitude")
    return geotagged.withColumns(location_columns).select(
        "file_name",
        stem("file_name").alias("image_id"),
        has_coordinates.alias("located"),
        *(when(has_coordinates, col(name)).alias(name) for name in location_columns),
    )


def _parse_rational(text: Column) -> Column:
    """Parse an integer or fraction. Return null for any other input or a zero denominator."""
    parts = split(text, "/").cast("array<double>")
    return when(
        text.rlike(r"\A-?\d+(/\d+)?\z"),
        try_divide(parts[0], coalesce(get(parts, 1), lit(1.0))),
    )


def _parse_coordinate(
    value: Column, side: Column, positive_ref: str, negative_ref: str, max_degrees: int
) -> Column:
    """Convert degrees, minutes and seconds to signed degrees. Return null if incomplete, negative or out of range."""
    dms_pattern = r"\A\[([\d/]+), ([\d/]+), ([\d/]+)\]\z"
    degrees, minutes, seconds = (
        _parse_rational(regexp_extract(value, dms_pattern, group))
        for group in (1, 2, 3)
    )
    angle = degrees + minutes / 60 + seconds / 3600
    return when(
        angle <= max_degrees,
        when(side == positive_ref, angle).when(side == negative_ref, 0 - angle),
    )
