import bisect
import datetime
import hashlib
import io
import json
import os
import sys
import tracemalloc
from types import SimpleNamespace
from urllib.parse import parse_qsl, urlsplit

import pytest
import requests
import urllib3
from pyspark import TaskContext

from picturemill.sources import listing
from tests.support.settings import configured
from tests.support.tables import write_files, collect_rows

NAME_NODE = "http://names.example:9870/?user.name=baker"
NAME_GENERATORS = {
    "counters": lambda n: f"IMG_{n:08}.jpg",
    "unpadded": str,
    "hashes": lambda n: hashlib.md5(b"%d" % n).hexdigest(),
    "lopsided": lambda n: (
        f"scan {n}" if n % 50 else f"{chr(0x4E00 + n // 50)}\U0001f950"
    ),
}


def make_fake_paginator(names):
    """Return a fake object store paginator that reports the caller's task attempt ID as the file size."""

    def list_files_after(name):
        task_context = TaskContext.get()
        indices = range(bisect.bisect(names, name), len(names))
        return (
            (names[index], 0, task_context.taskAttemptId() if task_context else 0)
            for index in indices
        )

    return list_files_after


@pytest.mark.parametrize("naming", NAME_GENERATORS.values(), ids=NAME_GENERATORS)
def test_range_listing_returns_each_name_once_in_logarithmic_passes(
    monkeypatch, naming
):
    monkeypatch.setattr(listing, "NAMES_PER_TURN", 100)
    names = sorted(map(naming, range(30_000)))
    listed_names, ranges, n_passes = [], [("", None)], 0
    while ranges:
        batches = [
            batch
            for bounds in ranges
            for batch in listing.list_range(make_fake_paginator(names), *bounds)
        ]
        rows = [row for batch in batches for row in batch.to_pylist()]
        listed_names += [row["file_name"] for row in rows if row["file_name"]]
        ranges, n_passes = [
            (row["after"], row["until"]) for row in rows if row["after"]
        ], n_passes + 1
    assert sorted(listed_names) == names
    assert 2**n_passes < len(names) / listing.NAMES_PER_TURN


def test_task_memory_is_bounded_regardless_of_directory_size(monkeypatch):
    monkeypatch.setattr(listing, "NAMES_PER_BATCH", 500)
    monkeypatch.setattr(listing, "NAMES_PER_TURN", 50_000)

    def measure_peak_memory(n_files):
        tracemalloc.start()
        n_rows = sum(
            map(
                len,
                listing.list_range(
                    lambda _: ((f"{n:012}", n, n) for n in range(n_files)), "", None
                ),
            )
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert 0 <= n_rows - min(n_files, 50_000) < 100
        return peak_bytes

    measure_peak_memory(1)
    assert measure_peak_memory(10**12) < 1.5 * measure_peak_memory(2000)


def test_paginated_listing_is_distributed_across_tasks(spark, monkeypatch):
    names = sorted(map(NAME_GENERATORS["hashes"], range(6000)))
    monkeypatch.setattr(listing, "NAMES_PER_TURN", 300)
    monkeypatch.setattr(listing, "exists", lambda folder: True)
    monkeypatch.setitem(
        listing.PAGERS, "paged", lambda folder, pager=make_fake_paginator(names): pager
    )
    listing_df = listing.list_folder(spark, "paged://bucket/images")
    assert sorted(row.file_name for row in listing_df.collect()) == names
    assert (
        max(n for _, n in listing_df.groupBy("size").count().collect()) < len(names) / 2
    )


def test_s3_pager_fetches_pages_lazily_after_start_key(monkeypatch):
    page_requests = []
    noon = datetime.datetime(1970, 1, 1, 12, tzinfo=datetime.UTC)

    def paginate(**request):
        for page in (
            {},
            {
                "Contents": [
                    {"Key": "all/images/b.png", "LastModified": noon, "Size": 7}
                ]
            },
            {},
        ):
            page_requests.append(request)
            yield page

    client = SimpleNamespace(
        get_paginator=lambda operation: SimpleNamespace(paginate=paginate)
    )
    monkeypatch.setitem(
        sys.modules, "boto3", SimpleNamespace(client=lambda service: client)
    )
    assert next(listing.s3_pager("s3a://pictures/all/images")("a.png")) == (
        "b.png",
        43_200_000_000,
        7,
    )
    assert (
        page_requests
        == [
            dict(
                Bucket="pictures",
                Prefix="all/images/",
                Delimiter="/",
                StartAfter="all/images/a.png",
            )
        ]
        * 2
    )


def test_gcs_ranges_list_each_file_once_despite_inclusive_offsets(monkeypatch):
    names = sorted(map(str, range(3000)))
    noon = datetime.datetime(1970, 1, 1, 12, tzinfo=datetime.UTC)

    def list_blobs(bucket, prefix, delimiter, start_offset):
        assert (bucket, prefix, delimiter) == ("pictures", "all/images/", "/")
        keys = (prefix + name for name in ["", *names])
        return (
            SimpleNamespace(name=key, updated=noon, size=7)
            for key in keys
            if key >= start_offset
        )

    storage = SimpleNamespace(Client=lambda: SimpleNamespace(list_blobs=list_blobs))
    monkeypatch.setitem(sys.modules, "google.cloud", SimpleNamespace(storage=storage))
    monkeypatch.setattr(listing, "NAMES_PER_TURN", 100)
    pager, listed_names, ranges = (
        listing.gcs_pager("gs://pictures/all/images"),
        [],
        [("", None)],
    )
    while ranges:
        rows = [
            row
            for batch in listing.list_range(pager, *ranges.pop())
            for row in batch.to_pylist()
        ]
        listed_names += [row["file_name"] for row in rows if row["size"]]
        ranges += [(row["after"], row["until"]) for row in rows if row["after"]]
    assert sorted(listed_names) == names and next(pager("")) == ("0", 43_200_000_000, 7)


@pytest.fixture
def name_node(monkeypatch):
    """Mock a WebHDFS NameNode and return a dict that records its most recent request.

    A directory's name sets its number of entries. Every tenth entry is a subdirectory.
    """
    last_request = {}

    def make_file_status(index):
        file_type = "FILE" if index % 10 < 9 else "DIRECTORY"
        return {
            "pathSuffix": f"é +&{index}",
            "type": file_type,
            "modificationTime": 5,
            "length": index,
        }

    def send(adapter, request, **_):
        url = urlsplit(request.url)
        query = dict(parse_qsl(url.query))
        n_entries = int(url.path.rpartition("/")[2])
        last_request.update(path=url.path, query=query)
        start = int(query.get("startAfter", "-1").removeprefix("é +&")) + 1
        entries = [
            make_file_status(index)
            for index in range(start, min(start + 100, n_entries))
        ]
        page = {"partialListing": {"FileStatuses": {"FileStatus": entries}}}
        page["remainingEntries"] = n_entries - start - len(entries)
        body = io.BytesIO(json.dumps({"DirectoryListing": page}).encode())
        status = 200 if "user.name" in query else 403
        return adapter.build_response(
            request, urllib3.HTTPResponse(body, status=status, preload_content=False)
        )

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", send)
    return last_request


def test_hdfs_pagination_resumes_after_last_entry_even_if_it_is_a_directory(name_node):
    entries = list(
        listing.hdfs_entries(NAME_NODE, "hdfs://cluster:8020/my #1 images/250")
    )
    assert entries == [
        (f"é +&{index}", 5000, index) for index in range(250) if index % 10 < 9
    ]
    assert name_node["path"] == "/webhdfs/v1/my%20%231%20images/250"
    assert name_node["query"] == {
        "user.name": "baker",
        "op": "LISTSTATUS_BATCH",
        "startAfter": "é +&199",
    }
    assert list(listing.hdfs_entries(NAME_NODE, "hdfs:/0")) == []
    with pytest.raises(requests.HTTPError):
        list(listing.hdfs_entries("http://names.example:9870", "hdfs:///5"))


def test_hdfs_pages_are_fetched_lazily(name_node):
    entries = listing.hdfs_entries(NAME_NODE, f"hdfs:///{10**12}")
    assert [next(entries) for _ in range(180)][-1][0] == "é +&198"
    assert name_node["query"]["startAfter"] == "é +&99"


def test_listing_task_uses_name_node_from_session_config(spark, monkeypatch):
    monkeypatch.setattr(listing, "exists", lambda folder: True)
    monkeypatch.setattr(
        listing,
        "hdfs_entries",
        lambda *args: iter([(" ".join(args), 0, TaskContext.get().cpus())]),
    )
    with configured(spark, {listing.WEBHDFS_SETTING: NAME_NODE}):
        listing_df = listing.list_folder(spark, "hdfs://cluster/images/")
    assert collect_rows(listing_df.select("file_name", "size")) == [
        (f"{NAME_NODE} hdfs://cluster/images", 1)
    ]


def test_large_directory_file_metadata_is_read_in_parallel(
    spark, tmp_path, monkeypatch
):
    folder = write_files(tmp_path, {f"{n}.png": bytes(n) for n in range(50)})
    os.mkdir(tmp_path / "subfolder")
    baseline = sorted(collect_rows(listing.list_folder(spark, folder)))
    monkeypatch.setattr(listing, "NAMES_PER_TURN", 7)
    assert sorted(collect_rows(listing.list_folder(spark, folder))) == baseline
    assert {name: size for name, _, size in baseline} == {
        f"{n}.png": n for n in range(50)
    }
