"""Conversions between ``#rrggbb`` and channel values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    conv,
    format_string,
    lower,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

CHANNELS = ("r", "g", "b")
HEX_COLOR = r"^#[0-9A-Fa-f]{6}\z"
HEX_FORMAT = "#%02x%02x%02x"


def is_hex_color(text: Column) -> Column:
    return text.rlike(HEX_COLOR)


def valid_palette(colors: Column | str) -> Column:
    """Filter an array to valid hex colours and lowercase them, preserving order and duplicates."""
    return transform(F.filter(colors, is_hex_color), lambda color: lower(color))


def extract_channels(color: Column | str) -> list[Column]:
    """Extract the ``r``, ``g`` and ``b`` columns from a valid hex colour."""
    return [
        conv(substring(color, start, 2), 16, 10).cast("int").alias(name)
        for name, start in zip(CHANNELS, (2, 4, 6))
    ]


def hex_to_rgb(color: Column) -> Column:
    """Convert a hex colour to an RGB struct, or null if it is malformed."""
    return when(is_hex_color(color), struct(*extract_channels(color)))


def rgb_to_hex(r: Column, g: Column, b: Column) -> Column:
    """Format RGB channels as lowercase ``#rrggbb``. Fractions are truncated, not rounded."""
    return when(
        (r + g + b).isNotNull(),
        format_string(HEX_FORMAT, r.cast("int"), g.cast("int"), b.cast("int")),
    )


def normalize_channel(channel: Column) -> Column:
    """Scale a channel to the [0, 1] range that plotting libraries expect."""
    return channel / 255.0


def palette_vector(palette: Column | str) -> Column:
    """Encode a palette as one byte per channel, sorted darkest first so the result is independent of input order."""

    def to_sort_key(color: Column) -> Column:
        r, g, b = extract_channels(color)
        return struct(
            (r + g + b).alias("lightness"), substring(color, 2, 6).alias("digits")
        )

    return unhex(array_join(sort_array(transform(palette, to_sort_key))["digits"], ""))
