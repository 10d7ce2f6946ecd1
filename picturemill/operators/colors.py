"""Colour palette analysis for image records."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    asc_nulls_last,
    avg,
    col,
    count,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
)

from picturemill.functions.colors import (
    CHANNELS,
    extract_channels,
    is_hex_color,
    normalize_channel,
)
from picturemill.operators.grouping import count_by, top_per_group
from picturemill.scratch import materialize

HISTOGRAM_BINS = 100
# A code packs two values into one integer: squared distance * _CODE_BASE + colour name index.
_CODE_BASE = 2**32


class NamedColor(NamedTuple):
    name: str
    r: int
    g: int
    b: int


def load_color_names(color_names: DataFrame) -> list[NamedColor]:
    """Collect the named colours to the driver, sorted by name.

    This is a fixed vocabulary that does not grow with the collection. There is no row limit, but Spark's limit
    on result size in bytes still applies.
    """
    return sorted(
        NamedColor(*row)
        for row in color_names.select("color_name", *CHANNELS).collect()
    )


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array of any length as a single literal, which Spark sends to each executor once per stage."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _target_colors(named_colors: Sequence[NamedColor]) -> Column:
    entries = [
        {"target": index, "r": r, "g": g, "b": b}
        for index, (_, r, g, b) in enumerate(named_colors)
    ]
    return _array_literal(entries, "struct<target:int,r:int,g:int,b:int>")


def _with_rgb(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "rgb", transform("palette", lambda color: struct(*extract_channels(color)))
    )


def _with_name_codes(
    records: DataFrame, named_colors: Sequence[NamedColor]
) -> DataFrame:
    """Add ``codes``, packing the squared distance and index of the nearest named colour for each palette colour."""

    def find_nearest_code(color: Column) -> Column:
        def encode_match(named_color: Column) -> Column:
            dr, dg, db = (color[channel] - named_color[channel] for channel in CHANNELS)
            return (dr * dr + dg * dg + db * db) * _CODE_BASE + named_color["target"]

        return array_min(transform(_target_colors(named_colors), encode_match))

    return (
        _with_rgb(records)
        .withColumn("codes", array_compact(transform("rgb", find_nearest_code)))
        .drop("rgb")
    )


def _decode_color_name(named_colors: Sequence[NamedColor], code: Column) -> Column:
    return get(
        _array_literal([color.name for color in named_colors], "string"),
        (code % _CODE_BASE).cast("int"),
    )


def with_color_names(
    records: DataFrame, named_colors: Sequence[NamedColor]
) -> DataFrame:
    """Add ``color_names``: the nearest name for each palette colour, deduplicated. Ties go to the first name."""
    color_names = array_distinct(
        transform("codes", lambda code: _decode_color_name(named_colors, code))
    )
    return (
        _with_name_codes(records, named_colors)
        .withColumn("color_names", color_names)
        .drop("codes")
    )


def color_name_tags(
    records: DataFrame, named_colors: Sequence[NamedColor]
) -> DataFrame:
    """Return the number of matching palette colours and their minimum squared distance per image and colour name."""
    index_expr = f"code % {_CODE_BASE}"
    distinct_indexes = f"array_distinct(transform(codes, code -> {index_expr}))"
    codes_by_name = f"transform({distinct_indexes}, one -> filter(codes, code -> {index_expr} = one))"
    code_groups = (
        _with_name_codes(records, named_colors)
        .selectExpr("image_id", f"explode_outer({codes_by_name}) AS codes")
        .dropna()
    )
    return code_groups.select(
        "image_id",
        _decode_color_name(named_colors, col("codes")[0]).alias("color_name"),
        size("codes").alias("n_colors"),
        F.expr(f"array_min(codes) DIV {_CODE_BASE} AS min_distance"),
    )


def search_by_color(
    records: DataFrame, named_colors: Sequence[NamedColor], k: int = 20
) -> DataFrame:
    """Return the ``k`` images with the closest palette colour to each named colour."""
    distance_expr = " + ".join(
        f"(color.{channel} - {channel}) * (color.{channel} - {channel})"
        for channel in CHANNELS
    )
    matches = (
        _with_rgb(records.selectExpr("image_id", "sort_array(palette) AS palette"))
        .select("*", inline(_target_colors(named_colors)))
        .selectExpr(
            "image_id",
            "palette",
            "target",
            f"transform(rgb, color -> {distance_expr}) AS distances",
        )
        .selectExpr(
            "target",
            "image_id",
            "bigint(array_min(distances)) AS distance",
            "element_at(palette, int(array_position(distances, array_min(distances)))) AS hex",
        )
    )
    top_matches = top_per_group(
        matches, ["target"], [asc_nulls_last("distance"), "image_id"], k
    )
    return top_matches.filter("distance IS NOT NULL").select(
        _decode_color_name(named_colors, col("target")).alias("color_name"),
        "rank",
        "image_id",
        "hex",
        "distance",
    )


def with_color_channels(colors: DataFrame) -> DataFrame:
    """Add the RGB channels of ``hex``, both raw (0 to 255) and normalized (0 to 1)."""
    normalized_cols = {
        f"{channel}_unit": normalize_channel(col(channel)) for channel in CHANNELS
    }
    return colors.select("*", *extract_channels("hex")).withColumns(normalized_cols)


def all_dominant_colors(records: DataFrame) -> DataFrame:
    """Return one row per valid dominant colour, with its array position and its raw and normalized channels."""
    colors = records.select(
        "image_id", posexplode("dominant_colors").alias("position", "hex")
    )
    return with_color_channels(
        colors.filter(is_hex_color(col("hex"))).withColumn("hex", lower("hex"))
    )


def color_counts(records: DataFrame) -> DataFrame:
    """Count each distinct colour across all palettes, returning ``hex, n, r, g, b``."""
    return count_by(records.select(explode("palette").alias("hex")), ["hex"]).select(
        "*", *extract_channels("hex")
    )


def color_histogram(records: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute a histogram of channel values per colour, using equal-width bins over the global value range."""
    colors = materialize(color_counts(records))
    low, high = (
        bound or 0
        for bound in colors.agg(
            F.min(least(*CHANNELS)), F.max(greatest(*CHANNELS))
        ).first()
    )
    if low == high:
        low, high = low - 0.5, high + 0.5
    # Doubling turns half-integer bounds into integers, so binning uses exact integer arithmetic.
    bin_expr = f"int(least({bins} * (2 * value - {int(2 * low)}) DIV {int(2 * (high - low))}, {bins - 1}))"
    edge_template = f"{low}D + (%s) * {high - low}D / {bins}"
    return (
        colors.selectExpr("hex", "n", "explode(array(r, g, b)) AS value")
        .groupBy("hex", F.expr(f"{bin_expr} AS bin"))
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            "hex",
            "bin",
            f"{edge_template % 'bin'} AS bin_start",
            f"{edge_template % 'bin + 1'} AS bin_end",
            "n",
        )
    )


def color_characteristics(records: DataFrame) -> DataFrame:
    """Compute each palette's mean brightness and saturation, contrast (brightness range) and share of warm colours."""
    max_channel = "greatest(c.r, c.g, c.b)"
    min_channel = "least(c.r, c.g, c.b)"

    def build_mean_expr(expr: str) -> str:
        return f"aggregate(rgb, 0D, (total, c) -> total + {expr}) / size(rgb)"

    return _with_rgb(records.filter("size(palette) > 0")).selectExpr(
        "image_id",
        "size(rgb) AS n_colors",
        f"{build_mean_expr(max_channel)} / 255 AS brightness",
        build_mean_expr(f"({max_channel} - {min_channel}) / greatest({max_channel}, 1)")
        + " AS saturation",
        f"(array_max(transform(rgb, c -> {max_channel})) - array_min(transform(rgb, c -> {max_channel}))) / 255 AS contrast",
        f"{build_mean_expr('int(c.r > c.b)')} AS warm_share",
    )


def user_color_preferences(favorites: DataFrame, records: DataFrame) -> DataFrame:
    """Average ``color_characteristics`` over each user's favourites and add the lift (ratio to the global mean)."""
    metrics = ("brightness", "saturation", "contrast", "warm_share")
    image_metrics = materialize(color_characteristics(records))
    global_means = image_metrics.agg(*map(avg, metrics)).first()
    lift_cols = (
        try_divide(avg(name), lit(mean).cast("double")).alias(
            f"{name.removesuffix('_share')}_lift"
        )
        for name, mean in zip(metrics, global_means)
    )
    per_user = favorites.join(image_metrics, "image_id").groupBy("user_id")
    return per_user.agg(
        count("*").alias("n_images"),
        *(avg(name).alias(name) for name in metrics),
        *lift_cols,
    )
