"""Decode image bytes with Spark's image source. This is the single source of truth for whether a file is decodable.

The image source reads from files, skips some names, and fails the whole task on an oversized image, so headers are
validated first. Files in a folder are then decoded in place. Only archive rows, and files whose name or content the
source cannot handle, are staged on shared storage, one batch at a time. Pixels are reduced to a summary in the
task that decodes them; neither bytes nor pixels are ever shuffled.
"""

from __future__ import annotations

import bisect
import hashlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from picturemill.imaging.decodable import for_decoder, objection, swaps_rows
from picturemill.imaging.headers import read_header
from picturemill.operators.grouping import union_all
from picturemill.scratch import materialize, scratch_folder
from picturemill.session import clone_session
from picturemill.sources.filesystem import working_folder, write_file
from picturemill.sources.folders import ORIGIN_COLUMNS
from picturemill.sources.image_scans import ORDINARY_NAME, ImageScans, Shelving, filled

FILES_PER_SCAN = 500_000
BYTES_PER_BATCH = 1 << 40

_DECODING_SETTINGS = {
    # The image source reruns codegen for every file, which takes longer than decoding a small image.
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    # Pack up to 2,048 small images into each task to amortize task startup and output overhead.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "16k",
    # A scan's file index has one entry per file and is much smaller without block locations.
    "spark.sql.sources.ignoreDataLocality": "true",
}
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SIZE_CLASS_PIXELS = (2**16, 2**20)
_SCREENING_SCHEMA = "image_format string, size_class int, file_size bigint, staged_in string, handle string, error string"
# Suffix for staged files whose second and third pixel rows are swapped during decoding.
_SWAPPED_SUFFIX = "-swapped"


def summarize_pixels(
    files: DataFrame,
    summarize: Callable[[np.ndarray], object] | None = None,
    summary_type: str = "boolean",
    files_per_scan: int = FILES_PER_SCAN,
    wave_bytes: int = BYTES_PER_BATCH,
    as_picture: bool = False,
) -> DataFrame:
    """Replace ``file_bytes`` with ``image_format, width, height, summary, error``; ``error`` is null on success.

    ``summarize`` receives an array of RGB triples, shaped ``(height, width, 3)`` if ``as_picture`` is set. Greyscale
    is expanded to three channels and alpha is dropped. Without ``summarize``, no pixel data leaves the JVM.
    """
    spark = files.sparkSession
    session = clone_session(
        spark,
        {
            **_DECODING_SETTINGS,
            _LISTING_TASKS: str(spark.sparkContext.defaultParallelism),
        },
    )
    planner = ImageScans(session, files_per_scan, wave_bytes)
    columns = [
        "handle",
        "image.width",
        "image.height",
        _summary_column(summarize, summary_type, as_picture),
    ]
    result_type = to_arrow_type(DataType.fromDDL(_SCREENING_SCHEMA))

    def decode_batch(df: DataFrame) -> DataFrame:
        with working_folder(scratch_folder(spark, "images")) as staging:
            schema = f"{df.drop('file_bytes').schema.toDDL()}, {_SCREENING_SCHEMA}"
            screened = materialize(
                df.mapInArrow(
                    lambda batches: _screen_files(batches, staging, result_type), schema
                )
            )
            scans = planner.of_staged(screened.where("staged_in IS NOT NULL"))
            if "folder" in df.columns:
                originals = screened.withColumn(
                    "in_place", expr("error IS NULL AND staged_in IS NULL")
                )
                scans = itertools.chain(scans, planner.of_originals(originals))
            decoded = [materialize(scan.select(*columns), spark) for scan in scans]
        template = screened.selectExpr(
            "handle",
            "0 AS width",
            "0 AS height",
            f"CAST(NULL AS {summary_type}) AS summary",
        )
        decoded = union_all(decoded or [template.limit(0)])
        decode_results = screened.where("error IS NULL").join(
            decoded.where("width > 0"), "handle", "left"
        )
        decode_results = decode_results.withColumn(
            "error", expr("if(width IS NULL, 'damaged_pixels', NULL)")
        )
        all_results = decode_results.unionByName(
            screened.where("error IS NOT NULL"), allowMissingColumns=True
        )
        passthrough_columns = df.drop("file_bytes", *ORIGIN_COLUMNS).columns
        return all_results.select(
            *passthrough_columns, "image_format", "width", "height", "summary", "error"
        )

    return union_all(
        map(decode_batch, _split_into_batches(files, wave_bytes) or [files])
    )


def _split_into_batches(files: DataFrame, wave_bytes: int) -> list[DataFrame]:
    """Split an archive into batches of Parquet part files. Spark prunes the files outside each batch."""
    if "archive_part" not in files.columns:
        return [files]
    part_sizes = dict(
        files.select("archive_part", "archive_part_bytes").distinct().collect()
    )
    null_part_batches = (
        [files.where("archive_part IS NULL")] if None in part_sizes else []
    )
    parts = sorted(item for item in part_sizes.items() if item[0])
    return [
        files.where(col("archive_part").isin(paths))
        for paths in filled(parts, wave_bytes)
    ] + null_part_batches


def _screen_files(
    batches: Iterator[pa.RecordBatch], staging: str, result_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    """Validate each file's header, stage it if needed, and report its decode location or rejection reason."""
    staging_layout = Shelving(staging)
    # Identical files share a sequential ID, which is far shorter in the file index than their checksum.
    ids_by_checksum: dict[bytes, int] = {}

    def screen_file(name: str, data: bytes | None, folder: str | None) -> tuple:
        header = read_header(data)
        if error := objection(header):
            return header.image_format, None, None, None, None, error
        size_class = bisect.bisect(_SIZE_CLASS_PIXELS, header.width * header.height)
        prepared_data = for_decoder(data, header)
        if (
            folder
            and prepared_data == data
            and folder.isascii()
            and ORDINARY_NAME.fullmatch(name)
        ):
            return (
                header.image_format,
                size_class,
                len(data),
                None,
                f"{folder}/{name}",
                None,
            )
        content_id = ids_by_checksum.setdefault(
            hashlib.sha256(prepared_data).digest(), len(ids_by_checksum)
        )
        name = f"{content_id:x}" + _SWAPPED_SUFFIX * swaps_rows(data, header)
        folder, path = staging_layout.place(name, size_class)
        if path:
            write_file(staging_layout.storage, path, prepared_data)
        return (
            header.image_format,
            size_class,
            len(data),
            folder,
            f"{folder.rpartition('/')[2]}/{name}",
            None,
        )

    for batch in batches:
        folders = (
            batch["folder"].to_pylist()
            if "folder" in batch.column_names
            else itertools.repeat(None)
        )
        contents = (value.as_py() for value in batch["file_bytes"])
        results = pa.array(
            list(map(screen_file, batch["file_name"].to_pylist(), contents, folders)),
            result_type,
        ).flatten()
        passthrough = batch.drop_columns("file_bytes")
        yield pa.record_batch(
            passthrough.columns + results, passthrough.column_names + result_type.names
        )


def _summary_column(
    summarize: Callable[[np.ndarray], object] | None,
    summary_type: str,
    as_picture: bool,
) -> Column:
    if summarize is None:
        return lit(None).cast(summary_type).alias("summary")
    arrow_type = to_arrow_type(DataType.fromDDL(summary_type))

    def summarize_image(
        data: pa.BinaryScalar, n_channels: int, height: int, is_swapped: bool
    ) -> object:
        if n_channels <= 0:
            return None
        pixels = _as_rgb(data.as_buffer(), n_channels)
        if not as_picture:
            return summarize(pixels)
        image = pixels.reshape(height, -1, 3)
        return summarize(image[[0, 2, 1, 3][:height]] if is_swapped else image)

    @arrow_udf(summary_type)
    def compute_summary(data: pa.Array, *layout: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(summarize_image, data, *(column.to_pylist() for column in layout))
            ),
            arrow_type,
        )

    is_swapped = col("handle").rlike(rf"^\w+/\w+{_SWAPPED_SUFFIX}$")
    return compute_summary(
        "image.data", "image.nChannels", "image.height", is_swapped
    ).alias("summary")


def _as_rgb(data: pa.Buffer, n_channels: int) -> np.ndarray:
    """Convert Spark's greyscale, BGR or BGRA pixel data to RGB."""
    pixels = np.frombuffer(data, np.uint8).reshape(-1, n_channels)
    return (
        np.broadcast_to(pixels, (len(pixels), 3))
        if n_channels == 1
        else pixels[:, 2::-1]
    )
