import email.utils
import gzip
import hashlib
import io
import itertools
import threading
import time
import tracemalloc

import pytest
import requests
import urllib3
from pyspark import TaskContext
from picturemill.operators.downloads import with_checksums
from picturemill.sources.web import HttpResponse, LiveWeb, RecordedWeb, http_transport
from tests.support.awkward import HOST
from tests.support.tables import make_timestamp, collect_rows, write_table


def test_retries_only_transient_failures(spark):
    def connect(*_):
        statuses_by_url = {
            "flaky": [None, 503, 200],
            "down": [429, 429, 429, 200],
            "gone": [404, 200],
        }
        return lambda url: HttpResponse(statuses_by_url[url].pop(0))

    urls_df = spark.createDataFrame([("flaky",), ("down",), ("gone",)], "url string")
    fetched_df = LiveWeb(retries=2, backoff=0, tasks=1, connect=connect)(urls_df)
    assert dict(collect_rows(fetched_df.select("url", "status_code"))) == {
        "flaky": 200,
        "down": 429,
        "gone": 404,
    }


@pytest.mark.parametrize("limit", [0, 1, 5])
def test_recorded_fetcher_enforces_redirect_limit(spark, limit):
    redirect_chain = [(str(n), 302 if n else 200, str(n - 1), b"") for n in range(8)]
    responses_df = spark.createDataFrame(
        redirect_chain,
        "url string, status_code int, redirect_to string, payload binary",
    )
    fetched_df = RecordedWeb(responses_df, limit)(responses_df.select("url")).select(
        "url", "n_redirects", "outcome"
    )
    assert sorted(collect_rows(fetched_df)) == [
        (str(n), min(n, limit), "ok" if n <= limit else "too_many_redirects")
        for n in range(8)
    ]


class InfiniteStream(io.RawIOBase):
    def readable(self):
        return True

    def readinto(self, buffer):
        return len(buffer)


@pytest.fixture
def sent(monkeypatch):
    """Stub HTTP responses by the URL's last path segment and record each request's user agent and timeout."""
    request_log = []
    responses = {
        "old.jpg": (302, {"Location": "../new.jpg"}, None),
        "packed": (200, {"Content-Encoding": "gzip"}, gzip.compress(b"body" * 50_000)),
        "cut": (200, {"Content-Length": "9"}, b"half"),
        "endless": (200, {}, None),
        "seconds": (429, {"Retry-After": "7"}, b""),
        "date": (
            503,
            {"Retry-After": email.utils.formatdate(time.time() + 1000, usegmt=True)},
            b"",
        ),
        "nonsense": (429, {"Retry-After": "soon"}, b""),
    }

    def send(adapter, request, timeout, **_):
        request_log.append((request.headers["User-Agent"], timeout))
        if "slow" in request.url:
            raise requests.Timeout
        status, headers, body = responses[request.url.rpartition("/")[2]]
        stream = (
            io.BufferedReader(InfiniteStream()) if body is None else io.BytesIO(body)
        )
        return adapter.build_response(
            request,
            urllib3.HTTPResponse(stream, headers, status, preload_content=False),
        )

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", send)
    return request_log


def fetch_responses(fetcher, *urls):
    return {row["url"]: row for row in fetcher.fetch([list(urls)])}


def test_transport_sets_user_agent_and_timeout_and_handles_request_errors(sent):
    get = http_transport("tester", 3)
    assert get("http://pictures.example/a/old.jpg") == HttpResponse(
        302, "http://pictures.example/new.jpg"
    )
    assert get("http://pictures.example/slow") == get("not a url") == HttpResponse()
    assert sent == [("tester", 3)] * 2


def test_parses_retry_after_as_seconds_or_http_date(sent):
    delays = [
        http_transport("tester", 3)(HOST + name).retry_after
        for name in ("seconds", "date", "nonsense")
    ]
    assert delays == [7, pytest.approx(1000, abs=30), None]


def test_decompresses_gzip_and_rejects_truncated_or_oversized_bodies(sent):
    fetcher = LiveWeb(backoff=0, max_bytes=10**6)
    gzipped, truncated, oversized = fetch_responses(
        fetcher, *(HOST + name for name in ("packed", "cut", "endless"))
    ).values()
    assert (gzipped["payload"], truncated["status_code"], oversized["problem"]) == (
        b"body" * 50_000,
        None,
        "too_large",
    )
    assert len(sent) == 1 + 3 + 1


def test_spooling_bounds_memory_and_cleans_up_aborted_downloads(tmp_path):
    def get(url):
        return HttpResponse(200, None, (bytes(1 << 16) for _ in range(int(url))))

    fetcher = LiveWeb(
        max_bytes=1 << 25, spool=f"file:{tmp_path}", connect=lambda *_: get
    )
    tracemalloc.start()
    rows = fetch_responses(fetcher, "512", "513")
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (rows["512"]["spooled"]["n_bytes"], rows["513"]["problem"]) == (
        1 << 25,
        "too_large",
    )
    assert peak_bytes < 1 << 22 and len(list(tmp_path.iterdir())) == 1


def make_timed_client(request_log, get_response, **settings):
    """Return a fetcher that appends each request's URL and timestamp to `request_log`."""

    def get(url):
        request_log.append((url, time.monotonic()))
        return get_response(url)

    return LiveWeb(tasks=1, backoff=0, connect=lambda *_: get, **settings)


def test_honors_retry_after_without_blocking_other_hosts():
    request_log = []
    throttled_responses = [HttpResponse(429, retry_after=1.0)]
    fetcher = make_timed_client(
        request_log,
        lambda url: (
            throttled_responses.pop()
            if "busy" in url and throttled_responses
            else HttpResponse(200)
        ),
    )
    rows = fetch_responses(
        fetcher,
        "http://busy.example/1",
        "http://busy.example/2",
        "http://idle.example/1",
    )
    assert [row["status_code"] for row in rows.values()] == [200] * 3 and next(
        iter(rows)
    ) == "http://idle.example/1"
    throttled_at, *later_timestamps = (
        timestamp for url, timestamp in request_log if "busy" in url
    )
    assert len(later_timestamps) == 2 and min(later_timestamps) >= throttled_at + 1


def test_long_retry_after_postpones_remaining_requests_to_host():
    request_log = []
    first, second = fetch_responses(
        make_timed_client(request_log, lambda url: HttpResponse(429, retry_after=9000)),
        HOST,
        HOST + "2",
    ).values()
    assert (first["status_code"], second["problem"], len(request_log)) == (
        429,
        "postponed",
        1,
    )


def test_per_host_burst_and_rate_limits_apply_to_redirects():
    request_log, started_at = [], time.monotonic()
    fetcher = make_timed_client(
        request_log,
        lambda url: HttpResponse(200) if url == HOST else HttpResponse(302, HOST),
        requests_per_second=20,
    )
    fetch_responses(fetcher, *(f"http://mirror{i}.example/" for i in range(14)))
    elapsed_times = [
        timestamp - started_at for url, timestamp in request_log if url == HOST
    ]
    assert len(elapsed_times) == 14
    assert all(
        elapsed >= (i - fetcher.burst) / 20
        for i, elapsed in enumerate(elapsed_times, 1)
    )


def test_limits_tasks_per_host(spark):
    def connect(*_):
        return lambda url: HttpResponse(
            200, None, b"%d" % TaskContext.get().partitionId()
        )

    urls_df = spark.range(200).selectExpr(
        "concat('http://', if(id < 150, 'busy', hex(id)), '.example/', id) AS url"
    )
    rows = LiveWeb(tasks=6, per_host=2, connect=connect)(urls_df).collect()
    assert len({bytes(row.payload) for row in rows if "busy" in row.url}) == 2
    assert len({bytes(row.payload) for row in rows}) == 6


def test_stalled_headers_time_out_without_retry_and_next_request_reconnects():
    release_event, connections = threading.Event(), []

    def connect(user_agent, timeout):
        requested_urls = []
        connections.append(requested_urls)

        def get(url):
            requested_urls.append(url)
            if url.endswith("stuck"):
                release_event.wait()
            return HttpResponse(200, None, b"body")

        return get

    urls = ["http://host/stuck", "http://host/fine"]
    try:
        stalled, successful = LiveWeb(deadline=1, connections=1, connect=connect).fetch(
            [urls]
        )
    finally:
        release_event.set()
    assert (stalled["problem"], successful["payload"]) == ("too_slow", b"body")
    assert connections == [[url] for url in urls]


def test_unexpected_transport_error_propagates_instead_of_timing_out():
    with pytest.raises(ZeroDivisionError):
        list(
            LiveWeb(connect=lambda *settings: lambda url: 1 / 0).fetch(
                [["http://host/a"]]
            )
        )
