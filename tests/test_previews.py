import struct
import zlib

import numpy as np
import pytest
from picturemill.jobs.previews import (
    QUADRANTS,
    gallery_previews,
    compute_quadrant_colors,
)
from picturemill.plans import images as plans
from picturemill.plans.inputs import Inputs
from picturemill.sources.stored import read_stored
from tests.support.pictures import convert, noise, encode_png
from tests.support.tables import (
    make_timestamp,
    write_files,
    read_files,
    collect_rows,
    write_tables,
)


def decode_preview_pixels(preview):
    assert struct.unpack_from(">IIBB", preview, 16) == (100, 100, 8, 2)
    scanlines = np.frombuffer(zlib.decompress(preview[41:]), np.uint8).reshape(100, 301)
    return scanlines[:, 1:].cumsum(axis=0, dtype=np.uint8).reshape(100, 100, 3)


def compute_reference_preview(image):
    """Resize to 100x100 by area averaging, upscaling 100x first so the image divides evenly into preview pixels."""
    height, width, _ = image.shape
    row_sums = image.repeat(100, axis=0).reshape(100, height, width, 3).sum(axis=1)
    return np.floor(
        row_sums.repeat(100, axis=1).reshape(100, 100, width, 3).sum(axis=2)
        / (height * width)
        + 0.5
    )


def test_stored_previews_match_area_average_reference(spark, tmp_path):
    sizes = [(1, 1), (3, 7), (100, 100), (257, 130), (2, 333)]
    images = {f"{width}x{height}.png": noise(width, height) for width, height in sizes}
    files = {name: encode_png(image) for name, image in images.items()}
    palette = noise(256, 1)[0]
    grayscale = noise(9, 4, 1)
    files["_grey.png"], images["_grey.png"] = encode_png(grayscale), grayscale.repeat(
        3, axis=2
    )
    for height in range(1, 6):
        indexes = noise(4, height, 1)
        files[f"{height}.gif"] = convert(spark, encode_png(indexes, palette), "gif")
        images[f"{height}.gif"] = palette[indexes[..., 0]]
    # The invalid files are synthetic test data.
    folder = write_files(
        tmp_path / "images", files := files | {"junk.png": b"<html>", "empty.png": b""}
    )

    gallery_previews(spark, folder, output := str(tmp_path / "output"))
    previews = dict(
        collect_rows(
            read_stored(spark, f"{output}/previews").select("file_name", "file_bytes")
        )
    )
    assert previews.keys() == images.keys()
    assert [
        name
        for name in images
        if (
            decode_preview_pixels(previews[name])
            != compute_reference_preview(images[name])
        ).any()
    ] == []
    errors_df = read_stored(spark, f"{output}/errors").select("subject", "reason")
    assert dict(collect_rows(errors_df)) == {
        "junk.png": "unknown_format",
        "empty.png": "empty_file",
    }
    assert read_files(folder) == files


def test_quadrants_are_labeled_in_row_major_order(spark, tmp_path):
    image = np.arange(12, dtype=np.uint8).reshape(2, 2, 3)
    data_dir = write_tables(
        tmp_path,
        image_files=[
            ("a.b.png", make_timestamp(), encode_png(image)),
            ("null.png", make_timestamp(), None),
        ],
    )
    expected = [
        ("a.b.png", quadrant, "a.b", 3 * n, 3 * n + 1, 3 * n + 2)
        for n, quadrant in enumerate(QUADRANTS)
    ]
    assert sorted(collect_rows(plans.gallery_previews(spark, data_dir))) == sorted(
        expected
    )


def test_sample_previews_preserve_quadrant_colors(spark, sample_dir):
    originals = {
        row[:3]: row[3:]
        for row in compute_quadrant_colors(Inputs(spark, sample_dir).images()).collect()
    }
    previews = {
        row[:3]: row[3:] for row in plans.gallery_previews(spark, sample_dir).collect()
    }
    assert len(previews) > 800 and previews == {
        key: pytest.approx(mean, abs=0.5) for key, mean in originals.items()
    }
