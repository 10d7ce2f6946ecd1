"""Re-download existing image files to repair corrupt downloads and pick up upstream changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
)

from picturemill.functions.names import stem
from picturemill.jobs.download import URLS_PER_BUCKET, in_buckets
from picturemill.operators import downloads
from picturemill.operators.errors import as_errors
from picturemill.operators.grouping import first_per_group
from picturemill.scratch import run_concurrently, materialize, scratch_folder
from picturemill.sources.filesystem import working_folder
from picturemill.sources.folders import read_images, write_folder
from picturemill.sources.pixels import summarize_pixels
from picturemill.sources.stored import store
from picturemill.sources.tables import read_table
from picturemill.sources.web import (
    Fetcher,
    read_bodies,
    spooled_location,
    with_spooling,
)

STAGE = "refresh"


def refresh_downloads(
    spark: SparkSession,
    responses: str,
    images: str,
    output: str,
    web: Fetcher,
    target: str | None = None,
    urls_per_bucket: int = URLS_PER_BUCKET,
) -> DataFrame:
    """Overwrite each image whose source now returns different, decodable bytes, either in place or under ``target``.

    If a file has several valid sources, the one with the last binding is used. No images are added or removed and
    sidecars are untouched, so annotations are preserved. Files whose sources all failed, and files that still do not
    decode, are logged to ``output/errors``. Returns the outcome and post-refresh metadata of every file.
    """
    files = read_images(spark, images).withColumn(
        "file_bytes", coalesce("file_bytes", lit(b""))
    )
    bindings = downloads.flatten_bindings(
        downloads.parse_responses(read_table(spark, responses, "catalog_responses"))
    )
    existing, requests = run_concurrently(
        spark,
        lambda: materialize(
            _summarize_files(files).selectExpr(
                "file_name", "struct(error, n_bytes, sha256) AS old"
            )
        ),
        lambda: materialize(
            downloads.plan_requests(bindings, files).filter("is_safe AND is_present")
        ),
    )

    def refresh_bucket(bucket: DataFrame) -> DataFrame:
        with working_folder(scratch_folder(spark, "bodies")) as spool_dir:
            return fetch_and_write(bucket, with_spooling(web, spool_dir))

    def fetch_and_write(bucket: DataFrame, fetch: Fetcher) -> DataFrame:
        fetched = materialize(downloads.with_checksums(fetch(bucket.select("url"))))
        validated = _validate_responses(bucket.join(existing, "file_name"), fetched)
        selected = first_per_group(
            validated, ["file_name"], [isnotnull("failure"), desc("last")]
        )
        outcome = """CASE WHEN failure IS NOT NULL THEN 'failed' WHEN new.sha256 = old.sha256 THEN 'unchanged'
                          WHEN old.error IS NOT NULL THEN 'repaired' ELSE 'replaced' END AS outcome"""
        classified = materialize(
            selected.selectExpr("file_name", "url", outcome, "failure", "new")
        )
        changed = classified.filter("outcome IN ('repaired', 'replaced')").select(
            "url", "file_name"
        )
        write_folder(
            fetched.join(changed, "url"),
            target or images,
            "payload",
            spooled_location(fetched),
        )
        return classified

    results = existing.join(
        in_buckets(requests, refresh_bucket, urls_per_bucket), "file_name", "left"
    ).select(
        "file_name",
        expr("if(failure IS NULL, url, NULL) AS url"),
        expr("coalesce(outcome, 'no_source') AS outcome"),
        "failure",
        expr("if(outcome IN ('repaired', 'replaced'), new, old) AS now"),
    )
    failed = as_errors(
        results.filter("outcome = 'failed'"), STAGE, "file_name", "outcome", "failure"
    )
    unreadable = as_errors(
        results.filter("now.error IS NOT NULL"),
        STAGE,
        "file_name",
        lit("unreadable"),
        "now.error",
    )
    store(failed.unionByName(unreadable), f"{output}/errors")
    metadata_cols = [isnull("now.error").alias("decoded"), "now.n_bytes", "now.sha256"]
    return results.select(
        "file_name",
        stem("file_name").alias("image_id"),
        "url",
        "outcome",
        *metadata_cols,
    )


def _validate_responses(sources: DataFrame, fetched: DataFrame) -> DataFrame:
    """Add ``failure`` and ``new`` columns to each source. Most bodies match the ``old`` file and skip decoding."""
    attempts = sources.join(
        fetched.select("url", "outcome", "status_code", "n_bytes", "sha256"), "url"
    )
    changed_urls = materialize(attempts.filter("sha256 != old.sha256").select("url"))
    bodies = read_bodies(fetched.join(changed_urls, "url", "left_semi")).toDF(
        "file_name", "file_bytes"
    )
    decoded = attempts.join(
        summarize_pixels(bodies).selectExpr("file_name AS url", "error"), "url", "left"
    )
    return decoded.withColumn(
        "error", expr("if(sha256 = old.sha256, old.error, error)")
    ).selectExpr(
        *sources.columns,
        "if(outcome = 'ok', error, concat_ws(' ', outcome, status_code)) AS failure",
        "struct(error, n_bytes, sha256) AS new",
    )


def _summarize_files(files: DataFrame) -> DataFrame:
    metadata_cols = {
        "n_bytes": octet_length("file_bytes").cast("bigint"),
        "sha256": sha2("file_bytes", 256),
    }
    return summarize_pixels(files.withColumns(metadata_cols))
