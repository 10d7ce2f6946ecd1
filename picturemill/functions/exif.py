"""Parse EXIF strings into typed values. Input is not trimmed, and malformed values return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index, try_divide, when

CAMERA_MODEL_KEY = "Image Model"

_POSITIVE_INT_PATTERN = r"(?=0*[1-9])[0-9]{1,9}"
_DATETIME_PATTERN = (
    r"^(?!0000)[0-9]{4}:[0-9]{2}:[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def parse_exif_integer(text: Column) -> Column:
    """Parse a positive integer of at most nine digits."""
    return when(text.rlike(rf"^{_POSITIVE_INT_PATTERN}\z"), text.try_cast("int"))


def parse_exif_ratio(text: Column) -> Column:
    """Parse a positive integer, or a ratio ``n/d`` of positive integers, as a double."""
    numerator = substring_index(text, "/", 1).try_cast("double")
    denominator = when(
        text.contains("/"), substring_index(text, "/", -1).try_cast("double")
    ).otherwise(1.0)
    return when(
        text.rlike(rf"^{_POSITIVE_INT_PATTERN}(/{_POSITIVE_INT_PATTERN})?\z"),
        try_divide(numerator, denominator),
    )


def parse_exif_timestamp(text: Column) -> Column:
    """Parse a valid ``YYYY:MM:DD HH:MM:SS`` value as ``timestamp_ntz``, since cameras record no time zone."""
    iso_text = regexp_replace(text, r"^(....):(..):", "$1-$2-")
    return when(text.rlike(_DATETIME_PATTERN), iso_text.try_cast("timestamp_ntz"))
