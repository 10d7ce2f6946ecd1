"""Extract metadata from image file names, EXIF tags and pixels.

``files`` has one row per file, with ``file_name`` and ``file_bytes``.
"""

from __future__ import annotations

import functools
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    isnull,
    lit,
    map_from_entries,
    md5,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
)

from picturemill.functions.colors import rgb_to_hex
from picturemill.functions.geometry import orientation, size_class
from picturemill.functions.names import extension, is_taggable, stem
from picturemill.imaging import palette
from picturemill.imaging.exif import exif_entries
from picturemill.operators.errors import as_errors
from picturemill.operators.grouping import attach, count_by, first_rows
from picturemill.sources.pixels import summarize_pixels

PALETTE_SIZE = 4
PALETTE_STARTS = 2

# EXIF tags written to sidecars: camera, dates, exposure and dimensions.
CORE_TAGS = {
    ("Image", 271): "Make",
    ("Image", 272): "Model",
    ("Image", 306): "DateTime",
    ("EXIF", 33434): "ExposureTime",
    ("EXIF", 33437): "FNumber",
    ("EXIF", 34855): "ISOSpeedRatings",
    ("EXIF", 36867): "DateTimeOriginal",
    ("EXIF", 37386): "FocalLength",
    ("EXIF", 40962): "ExifImageWidth",
    ("EXIF", 40963): "ExifImageLength",
}


def build_inventory(files: DataFrame) -> DataFrame:
    """Return each file's image ID, extension, size and checksum, and the number of files sharing that ID."""
    inventory = files.select(
        "file_name",
        stem("file_name").alias("image_id"),
        extension("file_name").alias("extension"),
        is_taggable("file_name").alias("taggable"),
        octet_length("file_bytes").cast("bigint").alias("n_bytes"),
        sha2("file_bytes", 256).alias("sha256"),
    )
    return attach(
        inventory, count_by(inventory, ["image_id"], "n_same_id"), ["image_id"]
    )


def sample_for_tagging(files: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """Take a fixed-size sample of ``n`` PNG or JPEG files, using a seeded hash of the file name for reproducibility."""
    eligible = files.filter(is_taggable("file_name"))
    hashed = eligible.select(
        "file_name", md5(concat(lit(f"{seed}:"), "file_name")).alias("lot")
    )
    return first_rows(hashed, ["lot", "file_name"], n).select(
        "position", "file_name", stem("file_name").alias("image_id")
    )


def read_exif_entries(
    file_bytes: Column | str, tags: Collection[tuple[str, int]] | None = None
) -> Column:
    """Parse file bytes with ``exif_entries`` into an array of ``directory, tag, value`` structs."""
    entry_type = pa.struct(
        {"directory": pa.string(), "tag": pa.int32(), "value": pa.string()}
    )

    @arrow_udf("array<struct<directory:string,tag:int,value:string>>")
    def parse_entries(batch: pa.Array) -> pa.Array:
        return pa.array(
            [list(exif_entries(content.as_py(), tags)) for content in batch],
            pa.list_(entry_type),
        )

    return parse_entries.asNondeterministic()(file_bytes)


def _core_exif_map(entries: Column | str) -> Column:
    pairs = ", ".join(
        f"'{directory} {tag}', '{directory} {name}'"
        for (directory, tag), name in CORE_TAGS.items()
    )
    tag_names = expr(f"map({pairs})")
    return map_from_entries(
        transform(
            entries,
            lambda x: struct(
                tag_names[concat_ws(" ", x["directory"], x["tag"])], x["value"]
            ),
        )
    )


def describe(files: DataFrame, with_colors: bool = False) -> DataFrame:
    """Replace file bytes with format, size, orientation, core ``exif`` and optional ``extract_palettes`` colours.

    ``error`` holds the reason a file failed to decode. Each file is read only once.
    """
    n_bytes = octet_length("file_bytes").cast("bigint")
    with_exif = files.withColumns(
        {"n_bytes": n_bytes, "entries": read_exif_entries("file_bytes", CORE_TAGS)}
    )
    decoded = (
        extract_palettes(with_exif) if with_colors else summarize_pixels(with_exif)
    )
    orient = orientation(col("width"), col("height"))
    return decoded.withColumns(
        {"orientation": orient, "exif": _core_exif_map("entries")}
    ).drop("entries", "summary")


def detect_size_and_format(files: DataFrame) -> DataFrame:
    """Detect the size class and actual format of each readable file, and flag mismatched extensions."""
    readable = (
        describe(files)
        .filter("error IS NULL")
        .withColumn("extension", extension("file_name"))
    )
    return readable.select(
        "file_name",
        "width",
        "height",
        "n_bytes",
        size_class(col("width"), col("height")).alias("size_class"),
        "image_format",
        expr(
            "CASE extension WHEN 'jpg' THEN 'jpeg' WHEN 'tif' THEN 'tiff' ELSE extension END AS named_format"
        ),
    ).withColumn("misnamed", expr("NOT named_format <=> image_format"))


def extract_core_exif(files: DataFrame) -> DataFrame:
    """Return one row per file and core EXIF tag."""
    with_exif = files.select(
        "file_name", read_exif_entries("file_bytes", CORE_TAGS).alias("entries")
    )
    return with_exif.select(
        "file_name", explode(_core_exif_map("entries")).alias("exif_key", "exif_value")
    )


def decode(files: DataFrame) -> DataFrame:
    """Return each file's dimensions, orientation and mean colour, or an ``error`` if decoding fails."""
    return summarize_pixels(files, palette.mean_color, "array<double>").select(
        "file_name",
        isnull("error").alias("decoded"),
        "width",
        "height",
        orientation(col("width"), col("height")).alias("orientation"),
        *(
            col("summary")[index].alias(f"mean_{channel}")
            for index, channel in enumerate("rgb")
        ),
        "error",
    )


def get_decode_errors(decoded: DataFrame) -> DataFrame:
    """Convert failed rows from ``decode`` or ``describe`` to error records."""
    return as_errors(
        decoded.filter("error IS NOT NULL"), "decode", "file_name", "error"
    )


def extract_palettes(
    files: DataFrame, k: int = PALETTE_SIZE, starts: int = PALETTE_STARTS
) -> DataFrame:
    """Return each file's dominant ``colors``, largest cluster first, or an ``error`` if decoding fails."""
    cluster_pixels = functools.partial(palette.dominant_colors, k=k, starts=starts)
    clustered = summarize_pixels(
        files,
        cluster_pixels,
        "array<struct<r:double,g:double,b:double,pixel_count:bigint>>",
    )

    def add_sort_key(cluster: Column) -> Column:
        hex_color = rgb_to_hex(cluster["r"], cluster["g"], cluster["b"])
        return struct(
            (-cluster["pixel_count"]).alias("order"),
            hex_color.alias("hex"),
            cluster.alias("group"),
        )

    return clustered.withColumn(
        "colors", sort_array(transform("summary", add_sort_key))
    ).drop("summary")


def explode_palettes(file_palettes: DataFrame) -> DataFrame:
    """Return one row per file and dominant colour."""
    exploded = file_palettes.select(
        "file_name", posexplode("colors").alias("slot", "color")
    )
    return exploded.select(
        "file_name",
        "slot",
        "color.group.r",
        "color.group.g",
        "color.group.b",
        "color.hex",
        "color.group.pixel_count",
    )
