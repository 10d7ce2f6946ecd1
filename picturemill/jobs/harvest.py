"""Fetch the catalog from a live SPARQL endpoint with pagination, and download the images it references."""

from __future__ import annotations

import collections
import datetime
import functools
import itertools
import re
from urllib.parse import urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from picturemill.jobs.download import download_answers
from picturemill.operators.catalog import (
    IMAGE,
    INSTANCE_OF,
    LANGUAGE,
    ORIGIN_COUNTRY,
    ROOT_CLASS,
    SUBCLASS_OF,
)
from picturemill.operators.downloads import parse_responses
from picturemill.schemas import CATALOG_VARIABLES, TABLE_SCHEMAS
from picturemill.scratch import materialize
from picturemill.sources.stored import BatchLog
from picturemill.sources.tables import read_table
from picturemill.sources.web import Fetcher


def page_url(
    endpoint: str,
    page: int,
    page_size: int,
    root: str = ROOT_CLASS,
    language: str = LANGUAGE,
) -> str:
    """Build the URL for one page of the catalog query. Results are ordered so that pages do not overlap."""
    if not (re.fullmatch(r"\w+", root) and re.fullmatch(r"[\w-]+", language)):
        raise ValueError(
            f"not an entity id and a language code: {root!r}, {language!r}"
        )
    item, url, country = (
        f"?{CATALOG_VARIABLES[column]}" for column in ("item", "url", "country")
    )
    clauses = [
        "SELECT DISTINCT "
        + " ".join(f"?{variable}" for variable in CATALOG_VARIABLES.values())
        + " WHERE {",
        f"{item} wdt:{INSTANCE_OF}*/wdt:{SUBCLASS_OF}* wd:{root} .",
        f"{item} wdt:{IMAGE} {url} .",
        f"{item} wdt:{ORIGIN_COUNTRY} {country} .",
        f'SERVICE wikibase:label {{ bd:serviceParam wikibase:language "{language}" }}',
        f"}} ORDER BY {item} {url} {country} LIMIT {page_size} OFFSET {page * page_size}",
    ]
    return f"{endpoint}?{urlencode({'format': 'json', 'query': ' '.join(clauses)})}"


def harvest_catalog(
    spark: SparkSession,
    endpoint: str,
    images: str,
    sidecars: str,
    output: str,
    web: Fetcher,
    responses: str | None = None,
    root: str = ROOT_CLASS,
    language: str = LANGUAGE,
    page_size: int = 1000,
    pages_at_once: int = 4,
    attempts: int = 3,
) -> DataFrame:
    """Save the endpoint's responses to ``output/responses``, then download the images in them and in ``responses``.

    Pagination stops at the first complete response with fewer than ``page_size`` rows. The job fails if an earlier
    page has no valid response after ``attempts`` tries, on top of the fetcher's own retries. Rerun with the same
    ``output`` to request only the missing pages, or with a new one to start over.

    Each batch has ``pages_at_once`` pages, or half the number already fetched if that is larger. A large catalog
    therefore needs few batches, and only the last reads past the end. Rate limiting is left to the ``web`` fetcher.
    """
    response_log = BatchLog(
        spark,
        f"{output}/responses",
        f"{TABLE_SCHEMAS['catalog_responses']}, page int, url string, n_rows int",
    )
    saved_responses = (
        read_table(spark, responses, "catalog_responses")
        if responses
        else response_log.read().limit(0)
    )
    first_id = (saved_responses.agg(F.max("response_id")).first()[0] or 0) + 1
    build_url = functools.partial(
        page_url, endpoint, page_size=page_size, root=root, language=language
    )

    def read_fetched_pages() -> DataFrame:
        """Read the stored pages, ignoring those from a different query or page size."""
        return response_log.read().filter(
            col("url").startswith(build_url(0).removesuffix("0"))
        )

    def fetch_pages(page_numbers: list[int]) -> DataFrame:
        pages = spark.createDataFrame(
            [(page, build_url(page)) for page in page_numbers], "page int, url string"
        )
        now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
        responses_df = pages.join(
            materialize(web(pages.select("url"))), "url"
        ).selectExpr(
            f"{first_id}L + page AS response_id",
            f"TIMESTAMP_NTZ '{now}' AS received_at",
            "make_valid_utf8(string(payload)) AS json_text",
            "page",
            "url",
        )
        valid_df = parse_responses(responses_df).filter("bindings IS NOT NULL")
        return response_log.write(
            valid_df.select(*responses_df.columns, size("bindings").alias("n_rows")),
            response_log.last_batch() + 1,
        )

    row_counts = dict(read_fetched_pages().select("page", "n_rows").collect())
    attempt_counts = collections.Counter()
    while missing_pages := _find_missing_pages(row_counts, page_size, pages_at_once):
        if attempt_counts[missing_pages[0]] >= attempts:
            raise ConnectionError(
                f"page {missing_pages[0]} of the catalog gave no usable answer in {attempts} attempts"
            )
        attempt_counts.update(missing_pages)
        row_counts |= dict(
            fetch_pages(missing_pages).select("page", "n_rows").collect()
        )
    columns = ["response_id", "received_at", "json_text"]
    responses_df = (
        read_fetched_pages()
        .withColumn("response_id", first_id + col("page").cast("bigint"))
        .select(columns)
    )
    return download_answers(
        responses_df.union(saved_responses.select(columns)),
        images,
        sidecars,
        output,
        web,
    )


def _find_missing_pages(
    row_counts: dict[int, int], page_size: int, initial_batch_size: int
) -> list[int]:
    """Return the next batch of unfetched page numbers, stopping at the first page with fewer than ``page_size`` rows.

    The batch size starts at ``initial_batch_size`` and grows with the number of fetched pages.
    """
    last_page = min(
        (page for page, row_count in row_counts.items() if row_count < page_size),
        default=None,
    )
    pages = itertools.count() if last_page is None else range(last_page)
    return list(
        itertools.islice(
            (page for page in pages if page not in row_counts),
            max(initial_batch_size, len(row_counts) // 2),
        )
    )
