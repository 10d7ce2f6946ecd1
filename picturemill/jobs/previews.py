"""Generate small image previews so that a gallery does not have to load the originals."""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit, posexplode

from picturemill.functions.names import stem
from picturemill.imaging.preview import preview_png, quarter_means, read_preview
from picturemill.operators.images import get_decode_errors
from picturemill.scratch import materialize
from picturemill.sources.folders import read_images
from picturemill.sources.pixels import summarize_pixels
from picturemill.sources.stored import store_all

PREVIEW_SIDE = 100
QUADRANTS = ("top_left", "top_right", "bottom_left", "bottom_right")

_QUADRANT_MEANS_TYPE = "array<array<double>>"


def gallery_previews(
    spark: SparkSession, images: str, output: str, side: int = PREVIEW_SIDE
) -> DataFrame:
    """Write each decodable image's ``file_name`` and a square PNG preview (``file_bytes``) to ``output/previews``.

    Images are resized, never cropped or rotated. The table is sorted by file name, so looking up a gallery page
    reads few row groups. Files that fail to decode are listed in ``output/errors``.
    """
    render_preview = functools.partial(preview_png, side=side)
    rendered = summarize_pixels(
        read_images(spark, images), render_preview, "binary", as_picture=True
    )
    previews = rendered.filter("error IS NULL").selectExpr(
        "file_name", "modified_at", "summary AS file_bytes"
    )
    return store_all(
        {
            "previews": previews.orderBy("file_name"),
            "errors": get_decode_errors(rendered),
        },
        output,
    )["previews"]


def compute_quadrant_colors(files: DataFrame) -> DataFrame:
    """Compute the mean colour of each image quadrant, for validating a preview against its original.

    Previews are decoded directly in the task that reads them. Only other files need staging for the image data source.
    """

    @arrow_udf(_QUADRANT_MEANS_TYPE)
    def compute_preview_means(contents: pa.Array) -> pa.Array:
        images = (read_preview(content.as_py() or b"") for content in contents)
        means = [None if image is None else quarter_means(image) for image in images]
        return pa.array(means, pa.list_(pa.list_(pa.float64())))

    first_pass = files.withColumn(
        "summary", compute_preview_means.asNondeterministic()("file_bytes")
    )
    first_pass = materialize(
        first_pass.withColumn(
            "file_bytes", expr("if(summary IS NULL, file_bytes, NULL)")
        )
    )
    decoded = first_pass.filter("summary IS NOT NULL").select("file_name", "summary")
    non_previews = first_pass.filter("summary IS NULL")
    if not non_previews.isEmpty():
        non_previews = summarize_pixels(
            non_previews.drop("summary"),
            quarter_means,
            _QUADRANT_MEANS_TYPE,
            as_picture=True,
        )
        decoded = decoded.union(non_previews.select(decoded.columns))
    return decoded.select(
        "file_name", posexplode("summary").alias("place", "mean")
    ).select(
        "file_name",
        lit(list(QUADRANTS))[col("place")].alias("quarter"),
        stem("file_name").alias("image_id"),
        *(
            col("mean")[index].alias(f"mean_{channel}")
            for index, channel in enumerate("rgb")
        ),
    )
