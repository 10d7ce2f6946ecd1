import hashlib
import json
from urllib.parse import parse_qs, urlsplit

import pytest
from picturemill.jobs.harvest import harvest_catalog, page_url
from picturemill.jobs.refresh import refresh_downloads
from picturemill.sources.stored import read_stored
from picturemill.sources.web import HttpResponse, LiveWeb
from tests.support.awkward import HOST, make_catalog_response
from tests.support.pictures import plain, encode_png
from tests.support.tables import (
    make_timestamp,
    write_files,
    read_files,
    collect_rows,
    write_table,
)


def get_job_paths(base_dir):
    return [str(base_dir / name) for name in ("images", "datas", "output")]


def make_recording_client(requested, bodies):
    """Return a fake HTTP client that records each call's URLs and serves ``bodies``, or a 503 for unknown URLs."""

    def fetch(urls_df):
        requested.append({row.url for row in urls_df.collect()})
        responses = {url: HttpResponse(200, None, body) for url, body in bodies.items()}
        return LiveWeb(
            tasks=1,
            backoff=0,
            connect=lambda *_: lambda url: responses.get(url, HttpResponse(503)),
        )(urls_df)

    return fetch


def test_refresh_repairs_and_replaces_files_only_with_valid_downloads(spark, tmp_path):
    old, new, newest = (encode_png(plain(2, 1, (shade,))) for shade in range(3))
    # The invalid content is synthetic test data.
    files = {
        "alone": b"",
        "down": old,
        "junk": old,
        "same": old,
        "empty": b"",
        "changed": old,
        "hopeless": b"x",
    }
    bodies = {
        "junk": b"<html>",
        "same": old,
        "empty": new,
        "changed": new,
        "v2/changed": newest,
        "v3/changed": b"",
    }
    catalog_json = make_catalog_response(
        *({"url": HOST + name} for name in [*bodies, "down", "hopeless", "absent"])
    )
    responses_path = write_table(
        tmp_path / "responses.parquet",
        "catalog_responses",
        [(1, make_timestamp(), catalog_json)] * 2,
    )
    images_dir = write_files(tmp_path / "images", files)
    output_dir = str(tmp_path / "output")
    requested = []
    client = make_recording_client(
        requested, {HOST + name: body for name, body in bodies.items()}
    )

    result = refresh_downloads(
        spark, responses_path, images_dir, output_dir, client
    ).collect()
    assert {
        row.file_name: (
            row.outcome,
            row.url and row.url.removeprefix(HOST),
            row.decoded,
        )
        for row in result
    } == {
        "alone": ("no_source", None, False),
        "down": ("failed", None, True),
        "junk": ("failed", None, True),
        "hopeless": ("failed", None, False),
        "same": ("unchanged", "same", True),
        "empty": ("repaired", "empty", True),
        "changed": ("replaced", "v2/changed", True),
    }
    expected_files = files | {"empty": new, "changed": newest}
    assert (
        read_files(images_dir) == expected_files and f"{HOST}absent" not in requested[0]
    )
    assert all(
        row.sha256 == hashlib.sha256(expected_files[row.file_name]).hexdigest()
        for row in result
    )
    assert sorted(
        collect_rows(read_stored(spark, f"{output_dir}/errors").drop("stage"))
    ) == [
        ("alone", "unreadable", "empty_file"),
        ("down", "failed", "http_error 503"),
        ("hopeless", "failed", "http_error 503"),
        ("hopeless", "unreadable", "unknown_format"),
        ("junk", "failed", "unknown_format"),
    ]
    rerun_df = refresh_downloads(spark, responses_path, images_dir, output_dir, client)
    assert {row.outcome for row in rerun_df.collect()} == {
        "no_source",
        "failed",
        "unchanged",
    }


def test_harvest_aborts_on_failed_page_and_restart_fetches_only_missing_pages(
    spark, tmp_path
):
    endpoint = "http://graph.example/sparql"
    requested = []
    urls = [page_url(endpoint, page, 2) for page in range(3)]
    bindings = [{"url": f"{HOST}{number}.jpg"} for number in range(5)]
    bodies = {
        url: make_catalog_response(*bindings[2 * page : 2 * page + 2]).encode()
        for page, url in enumerate(urls)
    }

    def run_harvest(bodies):
        client = make_recording_client(requested, bodies)
        return harvest_catalog(
            spark,
            endpoint,
            *get_job_paths(tmp_path),
            client,
            page_size=2,
            pages_at_once=3,
            attempts=2,
        )

    with pytest.raises(ConnectionError, match="page 1 "):
        run_harvest({url: body for url, body in bodies.items() if url != urls[1]})
    assert run_harvest(bodies).count() == len(bindings)
    assert requested[:-1] == [set(urls), {urls[1]}, {urls[1]}]


def test_harvest_paginates_until_partial_page(spark, tmp_path):
    endpoint = "http://graph.example/sparql"
    bindings = [
        {"url": f"{HOST}{number}.jpg", "country_label": "live"} for number in range(5)
    ]
    pages = {
        page_url(endpoint, page, 2): make_catalog_response(
            *bindings[2 * page : 2 * page + 2]
        ).encode()
        for page in range(9)
    }
    client = LiveWeb(
        tasks=2,
        connect=lambda *_: lambda url: HttpResponse(
            200, None, pages.get(url, b"picture")
        ),
    )
    saved_response = make_catalog_response(
        *(
            {"url": f"{HOST}{name}.jpg", "country_label": "saved"}
            for name in ("0", "older")
        )
    )
    saved_path = write_table(
        tmp_path / "saved.parquet",
        "catalog_responses",
        [(41, make_timestamp(), saved_response)],
    )
    result_df = harvest_catalog(
        spark,
        endpoint,
        *get_job_paths(tmp_path),
        client,
        saved_path,
        page_size=2,
        pages_at_once=2,
    )
    countries = dict(collect_rows(result_df.select("image_id", "origin_country")))
    assert countries == {"older": "saved", **dict.fromkeys("01234", "live")}
    responses = read_stored(spark, f"{tmp_path}/output/responses").collect()
    assert sorted(row.response_id for row in responses) == [42, 43, 44, 45]


def test_page_url_builds_paginated_query_and_rejects_invalid_entity_ids():
    (query,) = parse_qs(
        urlsplit(page_url("http://graph.example/sparql", 3, 10, "Q1", "fr")).query
    )["query"]
    assert "wdt:P31*/wdt:P279* wd:Q1 " in query and query.endswith("LIMIT 10 OFFSET 30")
    with pytest.raises(ValueError):
        page_url("http://graph.example/sparql", 0, 10, root="Q1 }")
