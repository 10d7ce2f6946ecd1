"""List a folder of any size into a table, holding at most one batch of names in memory per task.

Object stores return sorted, paginated listings from any start key, so large folders are split adaptively into key
ranges that are listed in parallel. A directory on a mounted disk can only be scanned sequentially, which is fast;
the slow part, fetching each file's size and modification time, is distributed across tasks.
HDFS is also paginated sequentially, since a single NameNode serves the whole folder and uses its own sort order.
"""

from __future__ import annotations

import functools
import importlib.util
import itertools
import os
import re
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, isnull

from picturemill.operators.grouping import (
    empty_dataframe,
    repartition_for_compute,
    union_all,
)
from picturemill.scratch import materialize
from picturemill.session import configure
from picturemill.sources.filesystem import exists, qualify, resolve

LISTING_SCHEMA = "file_name string, modified_at timestamp_ntz, size bigint"
# Number of files a single task lists before the remaining work is distributed.
NAMES_PER_TURN = 100_000
NAMES_PER_BATCH = 10_000
# Config key for the NameNode's WebHDFS URL, which may end in ``?user.name=...``.
WEBHDFS_SETTING = "spark.picturemill.webhdfs.url"
_CUT_DEPTH, _CUTS_PER_PLACE = 4, 32
_PAGE_TIMEOUT = 120

# (file name, modification time in microseconds, size in bytes)
Entry = tuple[str, int | None, int | None]
# Yields a folder's files in name order, starting after the given name and fetching pages lazily.
Pager = Callable[[str], Iterator[Entry]]

_ENTRY_SCHEMA = pa.schema(
    {"file_name": pa.string(), "modified_at": pa.timestamp("us"), "size": pa.int64()}
)
_ENTRY_OR_RANGE_SCHEMA = pa.schema(
    [*_ENTRY_SCHEMA, ("after", pa.string()), ("until", pa.string())]
)


def s3_pager(folder: str) -> Pager:
    """Create a pager for an S3 folder. Requires the optional ``boto3`` package."""
    import boto3

    bucket, prefix = _bucket_and_prefix(folder)
    paginator = boto3.client("s3").get_paginator("list_objects_v2")

    def list_files_after(name: str) -> Iterator[Entry]:
        for page in paginator.paginate(
            Bucket=bucket, Prefix=prefix, Delimiter="/", StartAfter=prefix + name
        ):
            for file in page.get("Contents", ()):
                yield file["Key"].removeprefix(prefix), round(
                    file["LastModified"].timestamp() * 1e6
                ), file["Size"]

    return list_files_after


def gcs_pager(folder: str) -> Pager:
    """Create a pager for a Google Cloud Storage folder. Requires the optional ``google-cloud-storage`` package."""
    from google.cloud import storage

    (bucket, prefix), client = _bucket_and_prefix(folder), storage.Client()

    def list_files_after(name: str) -> Iterator[Entry]:
        for blob in client.list_blobs(
            bucket, prefix=prefix, delimiter="/", start_offset=prefix + name
        ):
            # start_offset is inclusive, so skip that object. On the first call it is the folder placeholder.
            if blob.name != prefix + name:
                yield blob.name.removeprefix(prefix), round(
                    blob.updated.timestamp() * 1e6
                ), blob.size

    return list_files_after


def hdfs_entries(name_node: str, folder: str) -> Iterator[Entry]:
    """Yield the files in an HDFS folder using WebHDFS pagination. Requires the optional ``requests`` package."""
    import requests

    base_url, _, auth_query = name_node.partition("?")
    url = f"{base_url.rstrip('/')}/webhdfs/v1{quote(re.sub('^hdfs:(//[^/]*)?', '', folder) or '/')}?{auth_query}"
    with requests.Session() as session:
        params, has_more = {"op": "LISTSTATUS_BATCH"}, True
        while has_more:
            response = session.get(url, params=params, timeout=_PAGE_TIMEOUT)
            response.raise_for_status()
            page = response.json()["DirectoryListing"]
            for status in page["partialListing"]["FileStatuses"]["FileStatus"]:
                params["startAfter"] = status["pathSuffix"]
                if status["type"] == "FILE":
                    yield status["pathSuffix"], 1000 * status[
                        "modificationTime"
                    ], status["length"]
            has_more = page["remainingEntries"] > 0


def _bucket_and_prefix(folder: str) -> tuple[str, str]:
    bucket, _, prefix = f"{folder}/".partition("://")[2].partition("/")
    return bucket, prefix


def _is_installed(package: str) -> bool:
    return all(
        map(
            importlib.util.find_spec,
            itertools.accumulate(package.split("."), "{}.{}".format),
        )
    )


# URI scheme -> pager factory. Register other stores here; without a pager, Arrow lists the whole folder at once.
PAGERS: dict[str, Callable[[str], Pager]] = {}
if _is_installed("boto3"):
    PAGERS |= dict.fromkeys(("s3", "s3a", "s3n"), s3_pager)
if _is_installed("google.cloud.storage"):
    PAGERS["gs"] = gcs_pager


def list_folder(
    spark: SparkSession, folder: str, missing_ok: bool = False
) -> DataFrame:
    """Return a snapshot of ``file_name, modified_at, size`` for the top-level files in ``folder``."""
    folder = qualify(configure(spark), folder)
    if not exists(folder):
        if missing_ok:
            return empty_dataframe(spark, LISTING_SCHEMA)
        raise FileNotFoundError(folder)
    if open_pager := PAGERS.get(folder.partition(":")[0]):
        return list_by_ranges(spark, functools.partial(open_pager, folder))
    if folder.startswith("hdfs:") and (
        name_node := spark.conf.get(WEBHDFS_SETTING, None)
    ):
        return _list_sequentially(
            spark, folder, functools.partial(hdfs_entries, name_node)
        )
    return _list_sequentially(spark, folder, _iter_entries)


def list_by_ranges(spark: SparkSession, open_pager: Callable[[], Pager]) -> DataFrame:
    """List key ranges in parallel. Each pass lists up to ``NAMES_PER_TURN`` files per range and splits the rest."""

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pager = open_pager()
        for batch in batches:
            for after, until in zip(
                batch["after"].to_pylist(), batch["until"].to_pylist()
            ):
                yield from list_range(pager, after, until)

    ranges = spark.range(1, numPartitions=1).selectExpr(
        "'' AS after", "string(NULL) AS until"
    )
    n_ranges = 1
    listings = []
    while n_ranges:
        listing, n_ranges = _materialize_and_count_pending(
            ranges.mapInArrow(
                scan_ranges, f"{LISTING_SCHEMA}, after string, until string"
            )
        )
        listings.append(listing.filter("size IS NOT NULL").select(_ENTRY_SCHEMA.names))
        ranges = repartition_for_compute(
            listing.filter("size IS NULL").select("after", "until"), "after"
        )
    return union_all(listings)


def list_range(pager: Pager, after: str, until: str | None) -> Iterator[pa.RecordBatch]:
    """Yield up to ``NAMES_PER_TURN`` files in ``(after, until]``, then subranges covering any remaining files."""
    entries = itertools.takewhile(
        lambda entry: until is None or entry[0] <= until, pager(after)
    )
    first, characters = None, set()
    for batch in _to_record_batches(
        itertools.islice(entries, NAMES_PER_TURN), _ENTRY_OR_RANGE_SCHEMA
    ):
        names = batch["file_name"].to_pylist()
        first, last = first or names[0], names[-1]
        characters.update(*names)
        yield batch
    if next(entries, None):
        split_points = [
            key
            for key in _estimate_split_points(first, last, characters)
            if until is None or key < until
        ]
        ranges = itertools.pairwise([last, *split_points, until])
        yield from _to_record_batches(
            ((None, None, None, *bounds) for bounds in ranges), _ENTRY_OR_RANGE_SCHEMA
        )


def _estimate_split_points(first: str, last: str, characters: set[str]) -> list[str]:
    """Estimate split points after ``last``, assuming the remaining names are distributed like those since ``first``.

    The first position where the two names differ shows how far one pass advanced. Incrementing the character there,
    or just before it, skips a few passes ahead, or tens to thousands of them, for both sequential and hashed names.
    """
    prefix_length = len(os.path.commonprefix([first, last]))
    alphabet = sorted(characters)[:: len(characters) // _CUTS_PER_PLACE + 1]
    candidates = {
        last[:index] + char
        for index in range(prefix_length + 1)[-_CUT_DEPTH:]
        for char in alphabet
    }
    return sorted(key for key in candidates if key > last)


def _list_sequentially(
    spark: SparkSession, folder: str, entries: Callable[[str], Iterator[Entry]]
) -> DataFrame:
    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = resolve(folder)
        for batch in batches:
            paths = [f"{path}/{name}" for name in batch["file_name"].to_pylist()]
            yield from _to_record_batches(
                _as_entries(storage.get_file_info(paths)), _ENTRY_SCHEMA
            )

    seed_df = spark.range(1, numPartitions=1)
    listing, n_pending = _materialize_and_count_pending(
        seed_df.mapInArrow(
            lambda _: _to_record_batches(entries(folder), _ENTRY_SCHEMA), LISTING_SCHEMA
        )
    )
    if not n_pending:
        return listing
    stats = repartition_for_compute(
        listing.filter("size IS NULL"), "file_name"
    ).mapInArrow(stat_files, LISTING_SCHEMA)
    return listing.filter("size IS NOT NULL").union(materialize(stats))


def _iter_entries(folder: str) -> Iterator[Entry]:
    """Yield the files in a folder. On a local filesystem, only the first ``NAMES_PER_TURN`` include mtime and size."""
    storage, path = resolve(folder)
    if not isinstance(storage, fs.LocalFileSystem):
        yield from _as_entries(storage.get_file_info(fs.FileSelector(path)))
        return
    with os.scandir(path) as entries:
        files = (entry for entry in entries if entry.is_file())
        for file in itertools.islice(files, NAMES_PER_TURN):
            yield file.name, file.stat().st_mtime_ns // 1000, file.stat().st_size
        yield from ((file.name, None, None) for file in files)


def _as_entries(infos: Iterable[fs.FileInfo]) -> Iterator[Entry]:
    return (
        (info.base_name, info.mtime_ns // 1000, info.size)
        for info in infos
        if info.is_file
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow record batches, padding missing trailing columns with nulls."""
    while chunk := list(itertools.islice(rows, NAMES_PER_BATCH)):
        columns = list(map(list, zip(*chunk)))
        yield pa.record_batch(
            columns + [[None] * len(chunk)] * (len(schema) - len(columns)),
            schema=schema,
        )


def _materialize_and_count_pending(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows with a null ``size``, which represent pending work."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count_if(isnull("size")).alias("n"))
    )
    return materialized_df, observation.get["n"]
