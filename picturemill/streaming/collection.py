"""Streaming jobs for catalog responses, image files and sidecars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, size

from picturemill.functions.exif import CAMERA_MODEL_KEY
from picturemill.functions.names import stem
from picturemill.operators import downloads
from picturemill.operators.grouping import count_by, first_per_group
from picturemill.operators.images import describe, get_decode_errors
from picturemill.operators.records import parse_sidecars
from picturemill.schemas import ERRORS_SCHEMA
from picturemill.scratch import run_concurrently, materialize
from picturemill.sources.filesystem import qualify
from picturemill.sources.stored import BatchLog, KeyedTable
from picturemill.sources.tables import stream_table
from picturemill.sources.web import Fetcher, with_spooling
from picturemill.streaming.runner import AVAILABLE_NOW, Pace, run_stream

DOWNLOADS_SCHEMA = "url string, first_seen timestamp_ntz, outcome string, n_bytes bigint, sha256 string"
BODIES_SCHEMA = (
    "url string, outcome string, n_bytes bigint, sha256 string, payload binary"
)
ANNOTATIONS_SCHEMA = (
    "image_id string, file_name string, width int, height int, orientation string, camera_model string, n_exif int, "
    "modified_at timestamp_ntz"
)


def stream_downloads(
    spark: SparkSession,
    responses: str,
    output: str,
    web: Fetcher,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Fetch each new URL in the catalog responses, maintaining ``output/downloads``, ``bodies`` and ``errors``.

    Large bodies from live hosts are spooled to files in ``output/large_bodies`` and referenced from their rows.
    """
    web = with_spooling(web, qualify(spark, f"{output}/large_bodies"))
    table = KeyedTable(spark, f"{output}/downloads", DOWNLOADS_SCHEMA, ["url"])
    body_log = BatchLog(spark, f"{output}/bodies", BODIES_SCHEMA)
    error_log = BatchLog(spark, f"{output}/errors", ERRORS_SCHEMA)

    def fetch_new_urls(responses_df: DataFrame, batch_id: int) -> None:
        parsed_df = downloads.parse_responses(materialize(responses_df, spark))
        bindings_df = downloads.flatten_bindings(parsed_df).filter("url IS NOT NULL")
        urls_df = bindings_df.groupBy("url").agg(F.min("received_at").alias("seen"))
        urls_df, _ = run_concurrently(
            spark,
            lambda: materialize(
                urls_df.join(table.read(batch_id, near=urls_df), "url", "left")
            ),
            lambda: error_log.write(
                downloads.get_response_errors(parsed_df, "download"), batch_id
            ),
        )
        new_urls_df = urls_df.filter("outcome IS NULL").select("url", "seen")
        if not body_log.part(batch_id).current():
            body_log.write(
                downloads.with_checksums(web(new_urls_df.select("url"))), batch_id
            )
        columns = ["url", "seen AS first_seen", "outcome", "n_bytes", "sha256"]
        fetched_df = new_urls_df.join(
            body_log.part(batch_id).read(BODIES_SCHEMA), "url"
        ).selectExpr(*columns)
        table.merge(
            fetched_df.unionByName(
                urls_df.filter("seen < first_seen").selectExpr(*columns)
            ),
            batch_id,
        )

    run_stream(
        stream_table(spark, responses, "catalog_responses", pace.files_per_batch),
        fetch_new_urls,
        output,
        pace,
    )
    return table.read()


def stream_new_images(
    spark: SparkSession, images: str, output: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert each image's latest readable file into ``output/annotations``. Decode errors go to ``output/errors``."""
    table = KeyedTable(spark, f"{output}/annotations", ANNOTATIONS_SCHEMA, ["image_id"])
    error_log = BatchLog(spark, f"{output}/errors", ERRORS_SCHEMA)

    def upsert_latest_annotations(files_df: DataFrame, batch_id: int) -> None:
        metadata_df = describe(files_df).select(
            stem("file_name").alias("image_id"),
            "file_name",
            "width",
            "height",
            "orientation",
            col("exif")[CAMERA_MODEL_KEY].alias("camera_model"),
            size("exif").alias("n_exif"),
            "modified_at",
            "error",
        )
        metadata_df = materialize(metadata_df, spark)
        valid_df = metadata_df.filter("error IS NULL").drop("error")
        existing_df = table.read(batch_id, near=valid_df).join(
            valid_df, "image_id", "left_semi"
        )
        latest_df = first_per_group(
            valid_df.unionByName(existing_df),
            ["image_id"],
            [desc("modified_at"), "file_name"],
        )
        run_concurrently(
            spark,
            lambda: table.merge(latest_df, batch_id),
            lambda: error_log.write(get_decode_errors(metadata_df), batch_id),
        )

    run_stream(
        stream_table(spark, images, "image_files", pace.files_per_batch),
        upsert_latest_annotations,
        output,
        pace,
    )
    return table.read().drop("modified_at")


def stream_collection_counts(
    spark: SparkSession, sidecars: str, output: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain ``output/counts``: counts of valid and corrupt files, and of records per orientation and per camera."""
    table = KeyedTable(
        spark,
        f"{output}/counts",
        "counter string, subject string, n bigint",
        ["counter", "subject"],
    )
    counters_expr = """array_compact(array(
        ('files' AS counter, if(is_complete, 'ok', 'corrupt') AS subject),
        if(is_complete, ('orientations' AS counter, orientation AS subject), NULL),
        if(camera_model != '', ('cameras' AS counter, camera_model AS subject), NULL)))"""
    parsed_df = parse_sidecars(
        stream_table(spark, sidecars, "sidecar_files", pace.files_per_batch)
    )
    run_stream(
        count_by(
            parsed_df.selectExpr(f"inline({counters_expr})"), ["counter", "subject"]
        ),
        table.merge,
        output,
        pace,
    )
    return table.read()
