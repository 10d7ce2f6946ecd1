"""Classify images by orientation and size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, when

ORIENTATIONS = ("landscape", "portrait", "square")
THUMBNAIL_MAX_SIDE = 320
MEDIUM_MAX_SIDE = 1920


def orientation(width: Column, height: Column) -> Column:
    """Return ``landscape``, ``portrait`` or ``square``; null unless both dimensions are positive."""
    label = (
        when(width > height, "landscape")
        .when(width < height, "portrait")
        .otherwise("square")
    )
    return when((width > 0) & (height > 0), label)


def size_class(width: Column, height: Column) -> Column:
    """Return ``thumbnail``, ``medium`` or ``large`` by the longer side; null unless both dimensions are positive."""
    max_side = greatest(width, height)
    label = (
        when(max_side <= THUMBNAIL_MAX_SIDE, "thumbnail")
        .when(max_side <= MEDIUM_MAX_SIDE, "medium")
        .otherwise("large")
    )
    return when((width > 0) & (height > 0), label)
