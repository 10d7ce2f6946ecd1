from picturemill.jobs import harvest
from picturemill.sources import web
from tests.support.counting import counted_rows
from tests.support.tables import collect_rows


def test_large_catalog_is_fetched_in_few_batches():
    page_sizes, n_batches = {}, 0
    while missing_pages := harvest._find_missing_pages(page_sizes, 10, 4):
        page_sizes |= {page: 10 if page < 5000 else 0 for page in missing_pages}
        n_batches += 1
    assert (
        page_sizes.keys() >= set(range(5001))
        and len(page_sizes) <= 7500
        and n_batches <= 20
    )


def test_recorded_fetcher_skips_redirect_join_unless_requested_url_redirects(spark):
    rows = [("a", 301, "b", None), ("b", 200, None, b"body")]
    responses_df = spark.createDataFrame(
        rows, "url string, status_code int, redirect_to string, payload binary"
    )
    for url, n_redirects in (("b", 0), ("a", 1)):
        with counted_rows(web, "_follow") as join_row_counts:
            fetched_df = web.RecordedWeb(responses_df)(
                spark.sql(f"SELECT '{url}' AS url")
            )
        assert collect_rows(fetched_df) == [(url, "b", n_redirects, 200, "ok", b"body")]
        assert bool(join_row_counts) == bool(n_redirects)
