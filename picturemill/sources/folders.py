"""Read and write folders of files on executors, preserving file names.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and its writers generate
their own file names. Neither behaviour suits image folders, where cameras produce names like ``_DSC0001.jpg``.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, when

from picturemill.functions.names import is_writable_name
from picturemill.operators.grouping import repartition_for_compute
from picturemill.sources.filesystem import (
    copy_file,
    exists,
    file_size,
    qualify,
    read_file,
    resolve,
    working_folder,
    write_file,
)
from picturemill.sources.listing import list_folder
from picturemill.sources.tables import read_table

BYTES_PER_TASK = 128 * 1024 * 1024
OPEN_COST_BYTES = 16 * 1024
# Without repartitioning, an archive below this size would be parsed by only one or two tasks.
FEW_ROW_GROUPS_BYTES = 8 * 1024 * 1024
# Source location columns, used to decode images in place or in batches of archive part files.
ORIGIN_COLUMNS = ("folder", "folder_files", "archive_part", "archive_part_bytes")


def is_archive(location: str) -> bool:
    """Return whether ``location`` names an archive (a Parquet table with one row per file) rather than a folder."""
    return os.fspath(location).rstrip("/").endswith(".parquet")


def _filter_by_file_name(files: DataFrame, only: DataFrame | None) -> DataFrame:
    return files if only is None else files.join(only, "file_name", "left_semi")


def read_images(
    spark: SparkSession, location: str, only: DataFrame | None = None
) -> DataFrame:
    """Read ``file_name, modified_at, file_bytes`` from an image folder or archive, optionally filtered by ``only``.

    Any applicable ``ORIGIN_COLUMNS`` are appended.
    """
    if is_archive(location):
        files = read_table(spark, location, "image_files")
        origin = (
            "_metadata.file_path AS archive_part",
            "_metadata.file_size AS archive_part_bytes",
        )
        return _filter_by_file_name(
            files.selectExpr("*", *origin) if len(files.inputFiles()) > 1 else files,
            only,
        )
    return read_folder(spark, location, only)


def read_sidecars(
    spark: SparkSession,
    location: str,
    overlay: str | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Read ``file_name, modified_at, json_text`` from a sidecar folder or archive, optionally filtered by ``only``.

    If the ``overlay`` folder exists, its files override those with the same name.
    """
    if is_archive(location):
        files = _filter_by_file_name(read_table(spark, location, "sidecar_files"), only)
        size = file_size(qualify(spark, location))
        if size and size < FEW_ROW_GROUPS_BYTES:
            files = repartition_for_compute(files, "file_name")
    else:
        files = read_folder(spark, location, only)
        files = files.selectExpr(
            "file_name", "modified_at", "string(file_bytes) AS json_text"
        )
    if overlay is None or not exists(qualify(spark, overlay)):
        return files
    overlay_files = read_sidecars(spark, overlay, only=only)
    return files.join(
        overlay_files.select("file_name"), "file_name", "left_anti"
    ).unionByName(overlay_files)


def read_folder(
    spark: SparkSession, folder: str, only: DataFrame | None = None
) -> DataFrame:
    """Read the top-level files in ``folder``, optionally filtered to the names in ``only``."""
    return read_files(list_folder(spark, folder), folder, only)


def read_files(
    listing: DataFrame, folder: str, only: DataFrame | None = None
) -> DataFrame:
    """Read the files in a complete folder ``listing``, optionally filtered to the names in ``only``.

    Files are opened only if ``file_bytes`` is used. The partition count scales with their total size.
    """
    spark = listing.sparkSession
    folder = qualify(spark, folder)

    @arrow_udf("binary")
    def read_contents(names: pa.Array) -> pa.Array:
        storage, path = resolve(folder)
        return pa.array(
            [read_file(storage, f"{path}/{name}") for name in names.to_pylist()],
            pa.binary(),
        )

    selected_files = _filter_by_file_name(listing, only)
    cost_bytes, n_files = selected_files.selectExpr(
        f"sum(size + {OPEN_COST_BYTES})", "count(*)"
    ).first()
    n_partitions = max(
        spark.sparkContext.defaultParallelism, (cost_bytes or 0) // BYTES_PER_TASK + 1
    )
    return selected_files.repartition(n_partitions, "file_name").select(
        "file_name",
        "modified_at",
        read_contents.asNondeterministic()("file_name").alias("file_bytes"),
        lit(folder).alias("folder"),
        lit(n_files if only is None else listing.count())
        .cast("bigint")
        .alias("folder_files"),
    )


def write_folder(
    files: DataFrame,
    folder: str,
    content: str = "file_bytes",
    source: Column | None = None,
) -> int:
    """Write each row's ``content`` to ``folder/<file_name>`` and return the number of files written.

    Each file is staged in a hidden subfolder and then renamed, so task retries never leave partial files.
    Null content produces an empty file. A name that would escape the folder raises an error.
    If ``source`` is not null for a row, the file at that location is copied instead.
    """
    if is_archive(folder):
        raise ValueError(f"{folder} is an archive; name a folder to write to")
    folder = qualify(files.sparkSession, folder)
    invalid_name_error = expr(
        "raise_error(concat_ws(' ', 'not a plain file name:', file_name))"
    )
    validated_name = when(is_writable_name("file_name"), col("file_name")).otherwise(
        invalid_name_error
    )
    source = (lit(None) if source is None else source).cast("string").alias("source")
    output_df = files.select(
        validated_name.alias("file_name"),
        col(content).cast("binary").alias("content"),
        source,
    )
    with working_folder(f"{folder}/.drafts") as staging:
        counts_df = output_df.mapInArrow(
            lambda batches: _write_files(batches, folder, staging), "n bigint"
        )
        return counts_df.agg(F.sum("n")).first()[0] or 0


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, staging: str
) -> Iterator[pa.RecordBatch]:
    storage, path = resolve(folder)
    # Creating a file locks its parent folder, so each task uses its own staging folder to avoid contention.
    task_staging = f"{path}/{staging.rpartition('/')[2]}/{uuid.uuid4().hex}"
    storage.create_dir(task_staging, recursive=False)
    temp_path = f"{task_staging}/draft"
    cached_resolve = functools.cache(resolve)
    for batch in batches:
        for name, data, source in zip(
            batch["file_name"].to_pylist(),
            batch["content"],
            batch["source"].to_pylist(),
        ):
            if source:
                source_folder, _, source_name = source.rpartition("/")
                source_storage, source_path = cached_resolve(source_folder)
                copy_file(
                    source_storage, f"{source_path}/{source_name}", storage, temp_path
                )
            else:
                write_file(storage, temp_path, data.as_py() or b"")
            storage.move(temp_path, f"{path}/{name}")
        yield pa.record_batch({"n": [batch.num_rows]})
