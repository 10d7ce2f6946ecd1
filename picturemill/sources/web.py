"""Fetch a table of URLs from live hosts or from recorded responses.

A fetcher maps a DataFrame of distinct ``url`` values to one row per URL with ``final_url``,
``n_redirects``, ``status_code``, ``outcome`` and, if the outcome is ``ok``, the body as ``payload``.
"""

from __future__ import annotations

import contextlib
import dataclasses
import email.utils
import functools
import hashlib
import itertools
import threading
import time
import uuid
from collections.abc import Callable, Generator, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, pmod, regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from picturemill import __version__
from picturemill.operators.grouping import repartition_for_compute
from picturemill.scratch import materialize
from picturemill.sources.filesystem import read_file, resolve
from picturemill.sources.hosts import (
    HOST_PATTERN,
    TokenBucket,
    by_turns,
    host_of,
    within,
)

Fetcher = Callable[[DataFrame], DataFrame]

MAX_REDIRECTS = 30
REDIRECT_STATUSES = (301, 302, 303, 307, 308)
TRANSIENT_STATUSES = (None, 429, 500, 502, 503, 504)
CHUNK_BYTES = 1 << 16

_RESPONSES_SCHEMA = (
    "url string, final_url string, n_redirects int, status_code int, redirect_to string, payload binary, "
    "spooled struct<location:string,n_bytes:bigint,sha256:string>, problem string"
)
_REDIRECT_PREDICATE = f"status_code IN {REDIRECT_STATUSES} AND redirect_to IS NOT NULL"


def _with_outcome(
    responses_df: DataFrame, problem: str = "NULL", *extra_columns: str
) -> DataFrame:
    return responses_df.selectExpr(
        "url",
        "final_url",
        "n_redirects",
        "status_code",
        f"""CASE WHEN {problem} IS NOT NULL THEN {problem}
                 WHEN status_code = 200 THEN 'ok'
                 WHEN status_code IS NULL THEN 'no_answer'
                 WHEN {_REDIRECT_PREDICATE} THEN 'too_many_redirects'
                 ELSE 'http_error' END AS outcome""",
        f"if(status_code = 200 AND {problem} IS NULL, coalesce(payload, X''), NULL) AS payload",
        *extra_columns,
    )


@dataclass(frozen=True)
class RecordedWeb:
    """Replay responses from a table with one row per ``url``: ``status_code``, ``redirect_to`` and ``payload``.

    Redirects are resolved by pointer jumping. A URL has at most one redirect target, so self-joining the redirect
    table doubles the hops covered without adding rows. A few doublings reach the redirect limit, even with
    redirect loops, without shuffling any response bodies.
    """

    responses: DataFrame
    max_redirects: int = MAX_REDIRECTS

    def __call__(self, urls_df: DataFrame) -> DataFrame:
        # Materialize so the optimizer knows when the URL list is small and can filter responses before the shuffle.
        resolved_df = materialize(
            urls_df.selectExpr("url", "url AS final_url", "0 AS n_redirects")
        )
        redirects_df = self.responses.where(_REDIRECT_PREDICATE).selectExpr(
            "url", "redirect_to AS final_url", "1 AS n_redirects"
        )
        if redirects_df.join(resolved_df, "url", "left_semi").count():
            resolved_df = materialize(self._redirected(resolved_df, redirects_df))
        responses_df = self.responses.withColumnRenamed("url", "final_url").join(
            resolved_df, "final_url", "left_semi"
        )
        return _with_outcome(resolved_df.join(responses_df, "final_url", "left"))

    def _redirected(self, resolved_df: DataFrame, redirects_df: DataFrame) -> DataFrame:
        for bit in range(self.max_redirects.bit_length()):
            if bit:
                redirects_df = _follow(redirects_df, redirects_df)
            if bit % 3 == 2:
                redirects_df = materialize(redirects_df)
            if self.max_redirects >> bit & 1:
                resolved_df = _follow(resolved_df, redirects_df)
        return resolved_df


def _follow(resolved_df: DataFrame, redirects_df: DataFrame) -> DataFrame:
    return resolved_df.join(
        redirects_df.toDF("final_url", "target", "length"), "final_url", "left"
    ).selectExpr(
        "url",
        "coalesce(target, final_url) AS final_url",
        "n_redirects + coalesce(length, 0) AS n_redirects",
    )


class HttpResponse(NamedTuple):
    """The result of one HTTP request. ``status_code`` is None if no response was received.

    The body is either bytes or a generator of chunks that raises ``OSError`` if the connection breaks.
    """

    status_code: int | None = None
    redirect_to: str | None = None
    payload: bytes | Generator[bytes] | None = None
    retry_after: float | None = None


Transport = Callable[[str], HttpResponse]


def http_transport(user_agent: str, timeout: float) -> Transport:
    """Create a transport for single GET requests over one connection pool. Needs the optional ``requests`` package.

    Only the body of an HTTP 200 response is read, lazily as the caller consumes it.
    """
    import requests
    import urllib3

    session = requests.Session()
    session.headers["User-Agent"] = user_agent
    # Even with allow_redirects=False, the session would otherwise read the whole body of a redirect.
    session.resolve_redirects = lambda *args, **kwargs: iter(())

    def iter_chunks(response: requests.Response) -> Generator[bytes]:
        with response:
            try:
                # Unlike read(), read1() returns as soon as data arrives, so a slow response cannot bypass the deadline.
                while chunk := response.raw.read1(CHUNK_BYTES, decode_content=True):
                    yield chunk
            except urllib3.exceptions.HTTPError as error:
                raise ConnectionError(response.url) from error

    def get(url: str) -> HttpResponse:
        try:
            response = session.get(
                url, timeout=timeout, allow_redirects=False, stream=True
            )
            if response.status_code == 200:
                return HttpResponse(200, None, iter_chunks(response))
            response.close()
            location = session.get_redirect_target(response)
            retry_after = response.headers.get("Retry-After", "")
            return HttpResponse(
                response.status_code,
                location and urljoin(url, location) or None,
                None,
                _parse_retry_after(retry_after),
            )
        except (requests.RequestException, ValueError):
            return HttpResponse()

    return get


def _parse_retry_after(retry_after: str) -> float | None:
    """Parse a Retry-After header (seconds or an HTTP date) into a delay in seconds, or None if invalid."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    try:
        return max(
            0.0,
            email.utils.parsedate_to_datetime(retry_after).timestamp() - time.time(),
        )
    except (ValueError, OverflowError):
        return None


@dataclass(frozen=True)
class LiveWeb:
    """Fetch URLs over HTTP. Write the result immediately: re-evaluating it repeats the requests.

    Each of the ``tasks`` contacts up to ``connections`` hosts concurrently. A host's URLs are spread over at most
    ``per_host`` tasks, which each send it one request at a time and share its ``requests_per_second`` limit.
    Retry-After is honored; if it exceeds ``max_wait`` seconds, the task's other URLs on that host are ``postponed``.

    ``timeout`` is the connect and read timeout. A response whose headers or body are incomplete after ``deadline``
    seconds is ``too_slow``, and a body over ``max_bytes`` is ``too_large``. If ``spool`` is set to a folder, bodies
    over ``inline_bytes`` are streamed to files there; their ``payload`` is empty, and the added ``spooled`` struct has
    ``location, n_bytes, sha256``.
    """

    user_agent: str = f"picturemill/{__version__}"
    timeout: float = 30.0
    retries: int = 2
    backoff: float = 1.0
    tasks: int = 64
    per_host: int = 16
    connections: int = 8
    requests_per_second: float = 100.0
    burst: int = 4
    max_wait: float = 300.0
    deadline: float = 600.0
    max_bytes: int = 1 << 28
    inline_bytes: int = 1 << 20
    spool: str | None = None
    max_redirects: int = MAX_REDIRECTS
    connect: Callable[[str, float], Transport] = http_transport

    def __call__(self, urls_df: DataFrame) -> DataFrame:
        host = lower(regexp_extract("url", HOST_PATTERN, 1))
        salt = pmod(F.hash("url"), lit(self.per_host))
        partitioned_df = urls_df.select("url").repartitionById(
            self.tasks, pmod(F.hash(host), lit(self.tasks)) + salt
        )
        schema = to_arrow_schema(StructType.fromDDL(_RESPONSES_SCHEMA))

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in self.fetch(batch["url"].to_pylist() for batch in batches):
                yield pa.RecordBatch.from_pylist([row], schema)

        return _with_outcome(
            partitioned_df.mapInArrow(fetch_partition, _RESPONSES_SCHEMA),
            "problem",
            *(["spooled"] if self.spool else []),
        )

    def fetch(self, batches: Iterable[list[str]]) -> Iterator[dict]:
        """Fetch one task's URLs, yielding the final response for each in completion order."""
        client = _RateLimitedClient(self)
        with ThreadPoolExecutor(self.connections) as pool:
            for urls in batches:
                yield from by_turns(client.fetch, urls, pool, self.connections)


def with_spooling(fetcher: Fetcher, folder: str) -> Fetcher:
    """Create ``folder`` and return a live fetcher that spools large bodies there. Other fetchers are returned as is."""
    if not isinstance(fetcher, LiveWeb):
        return fetcher
    fs, path = resolve(folder)
    fs.create_dir(path)
    return dataclasses.replace(fetcher, spool=folder)


def spooled_location(fetched_df: DataFrame) -> Column | None:
    """Return the column of spool file locations, or None if there is no ``spooled`` column."""
    return col("spooled.location") if "spooled" in fetched_df.columns else None


def read_bodies(fetched_df: DataFrame) -> DataFrame:
    """Return ``url, payload`` for every successful fetch, inline or spooled. Spool files are read one at a time."""

    def load_spooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_resolve = functools.cache(resolve)
        for batch in batches:
            for url, location in zip(
                batch["url"].to_pylist(), batch["location"].to_pylist()
            ):
                folder, _, name = location.rpartition("/")
                fs, path = cached_resolve(folder)
                yield pa.record_batch(
                    {"url": [url], "payload": [read_file(fs, f"{path}/{name}")]}
                )

    successful_df = fetched_df.where("outcome = 'ok'")
    location = spooled_location(fetched_df)
    if location is None:
        return successful_df.select("url", "payload")
    spooled_df = repartition_for_compute(
        successful_df.where(location.isNotNull()).select("url", location), "url"
    )
    inline_df = successful_df.where(location.isNull()).select("url", "payload")
    return inline_df.union(
        spooled_df.mapInArrow(load_spooled, "url string, payload binary")
    )


class _DownloadAborted(Exception):
    """Raised when a response body is not fully read. The message is the outcome."""


class _RateLimitedClient:
    """HTTP client shared by one task's threads, with a token bucket per host and a transport per thread."""

    def __init__(self, fetcher: LiveWeb):
        self._web = fetcher
        self._thread = threading.local()
        self._rate = fetcher.requests_per_second / min(fetcher.per_host, fetcher.tasks)
        self._buckets: dict[str, TokenBucket] = {}
        self._spool = fetcher.spool and resolve(fetcher.spool)

    def fetch(self, url: str) -> dict:
        current_url = url
        for n_redirects in itertools.count():
            row = self._request(current_url)
            is_redirect = (
                row.get("status_code") in REDIRECT_STATUSES and row["redirect_to"]
            )
            if not is_redirect or n_redirects == self._web.max_redirects:
                return row | {
                    "url": url,
                    "final_url": current_url,
                    "n_redirects": n_redirects,
                }
            current_url = row["redirect_to"]

    def _request(self, address: str) -> dict:
        fetcher, row = self._web, {"problem": "postponed"}
        if not hasattr(self._thread, "transport"):
            self._thread.transport = fetcher.connect(
                fetcher.user_agent, fetcher.timeout
            )
        bucket = self._buckets.setdefault(
            host_of(address), TokenBucket(self._rate, fetcher.burst)
        )
        with bucket.in_use:
            for attempt in range(fetcher.retries + 1):
                if not bucket.take(fetcher.max_wait):
                    break
                deadline = time.monotonic() + fetcher.deadline
                response = within(fetcher.deadline, self._thread.transport, address)
                if response is None:
                    # Discard the transport because the timed-out request is still using it.
                    del self._thread.transport
                    return {"problem": "too_slow"}
                row = self._receive(response, deadline)
                if row["status_code"] not in TRANSIENT_STATUSES:
                    break
                backoff = (
                    min(fetcher.backoff * 2**attempt, fetcher.max_wait)
                    if attempt < fetcher.retries
                    else 0
                )
                bucket.pause(max(backoff, response.retry_after or 0))
        return row

    def _receive(self, response: HttpResponse, deadline: float) -> dict:
        row = {"status_code": response.status_code, "redirect_to": response.redirect_to}
        if response.status_code != 200:
            return row
        chunks = self._limited(response.payload or b"", deadline)
        buffer = bytearray()
        try:
            for chunk in chunks:
                buffer += chunk
                if self._spool and len(buffer) > self._web.inline_bytes:
                    return row | {
                        "spooled": self._spooled(itertools.chain([buffer], chunks))
                    }
        except _DownloadAborted as error:
            return (
                {"status_code": None}
                if str(error) == "no_answer"
                else row | {"problem": str(error)}
            )
        return row | {"payload": buffer}

    def _limited(
        self, body: bytes | Generator[bytes], deadline: float
    ) -> Iterator[bytes]:
        chunks = (chunk for chunk in [body]) if isinstance(body, bytes) else body
        n_bytes = 0
        with contextlib.closing(chunks):
            try:
                for chunk in chunks:
                    n_bytes += len(chunk)
                    if n_bytes > self._web.max_bytes:
                        raise _DownloadAborted("too_large")
                    if time.monotonic() > deadline:
                        raise _DownloadAborted("too_slow")
                    yield chunk
            except OSError as error:
                raise _DownloadAborted("no_answer") from error

    def _spooled(self, chunks: Iterator[bytes]) -> dict:
        (fs, folder), name, digest = self._spool, uuid.uuid4().hex, hashlib.sha256()
        try:
            with fs.open_output_stream(f"{folder}/{name}", compression=None) as file:
                for chunk in chunks:
                    file.write(chunk)
                    digest.update(chunk)
                return {
                    "location": f"{self._web.spool}/{name}",
                    "n_bytes": file.tell(),
                    "sha256": digest.hexdigest(),
                }
        except _DownloadAborted:
            fs.delete_file(f"{folder}/{name}")
            raise
