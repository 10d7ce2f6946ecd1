"""File utilities for any storage backend supported by both Spark and Arrow."""

from __future__ import annotations

import contextlib
import functools
import os
import re
import shutil
import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import SparkSession

_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:/")


@functools.lru_cache(maxsize=4)
def _default_filesystem(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first()["value"]


def qualify(spark: SparkSession, path: str | os.PathLike) -> str:
    """Add Spark's default scheme to ``path`` if it has none, so Python tasks resolve the same location."""
    path = os.fspath(path)
    if _SCHEME.match(path):
        return path.rstrip("/")
    default_fs = _default_filesystem(spark)
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"{path!r} must be an absolute path on {default_fs}")
    return default_fs.rstrip("/") + path.rstrip("/")


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a qualified location."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))


def exists(location: str) -> bool:
    filesystem, path = resolve(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def file_size(location: str) -> int | None:
    """Return the size in bytes, or None if ``location`` is not a regular file."""
    filesystem, path = resolve(location)
    return filesystem.get_file_info(path).size


def list_children(location: str) -> list[str]:
    """Return a folder's entry names, or an empty list if it does not exist. Not intended for large folders."""
    filesystem, path = resolve(location)
    return [
        info.base_name
        for info in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
    ]


def folder_size(location: str) -> int:
    """Return the total size in bytes of a folder's top-level files. Not intended for large folders."""
    filesystem, path = resolve(location)
    return sum(
        info.size
        for info in filesystem.get_file_info(fs.FileSelector(path))
        if info.is_file
    )


def read_file(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_file(path) as file:
        return file.read()


def write_file(filesystem: fs.FileSystem, path: str, content: bytes) -> None:
    with filesystem.open_output_stream(path, compression=None) as file:
        file.write(content)


def copy_file(
    source: fs.FileSystem, source_path: str, target: fs.FileSystem, target_path: str
) -> None:
    """Copy a file without loading it into memory. Copies within one object store are server-side."""
    if source.type_name != "hdfs" and source.equals(target):
        source.copy_file(source_path, target_path)
        return
    with source.open_input_file(source_path) as src, target.open_output_stream(
        target_path, compression=None
    ) as dst:
        shutil.copyfileobj(src, dst)


def link_file(
    source: fs.FileSystem, source_path: str, target: fs.FileSystem, target_path: str
) -> None:
    """Symlink a file if both filesystems are local; otherwise copy it."""
    if source.type_name == target.type_name == "local":
        os.symlink(source_path, target_path)
    else:
        copy_file(source, source_path, target, target_path)


def write_marker(location: str, content: bytes = b"") -> None:
    """Write a small marker file for a table or job, creating its parent folder if needed."""
    filesystem, path = resolve(location)
    filesystem.create_dir(path.rpartition("/")[0])
    write_file(filesystem, path, content)


@contextlib.contextmanager
def working_folder(prefix: str) -> Iterator[str]:
    """Create a unique temporary folder starting with ``prefix`` and delete it when the block exits.

    Tasks must not create the folder themselves, or a task that outlives its job could recreate it after cleanup.
    """
    location = f"{prefix}-{uuid.uuid4().hex}"
    filesystem, path = resolve(location)
    filesystem.create_dir(path)
    try:
        yield location
    finally:
        with contextlib.suppress(OSError):
            filesystem.delete_dir(path)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so Spark readers treat ``location`` as a literal path."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", location)
