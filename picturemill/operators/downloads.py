"""Determine which files to download from saved catalog query responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from picturemill.functions.documents import create_document, parse_documents
from picturemill.functions.names import (
    is_safe_name,
    sidecar_name,
    sidecar_path,
    stem,
    url_file_name,
)
from picturemill.operators.errors import as_errors
from picturemill.operators.grouping import attach, count_by, repartition_for_compute
from picturemill.schemas import CATALOG_RESPONSE_FIELDS, CATALOG_VARIABLES

CATALOG_KEY = ("item", "url", "country")
CATALOG_LABELS = ("item_label", "country_label")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and parse their ``bindings``, which are null for invalid responses."""
    return parse_documents(responses.distinct(), "json_text", CATALOG_RESPONSE_FIELDS)


def get_response_errors(parsed: DataFrame, stage: str) -> DataFrame:
    return as_errors(
        parsed.filter("bindings IS NULL"),
        stage,
        "response_id",
        lit("unusable_answer"),
        "json_text",
    )


def flatten_bindings(parsed: DataFrame) -> DataFrame:
    """Return one row per binding, with a column for each query variable."""
    values = (
        f"binding.{variable}.value AS {column}"
        for column, variable in CATALOG_VARIABLES.items()
    )
    return parsed.selectExpr(
        "response_id", "received_at", "posexplode(bindings) AS (position, binding)"
    ).selectExpr("response_id", "position", "received_at", *values)


def get_distinct_urls(bindings: DataFrame) -> DataFrame:
    return bindings.select("url").dropna().distinct()


def with_file_names(urls: DataFrame) -> DataFrame:
    """Add ``file_name``, ``is_safe`` and ``image_id`` for each ``url``. Unsafe names get a null ``image_id``."""
    return (
        urls.withColumn("file_name", url_file_name("url"))
        .withColumn("is_safe", is_safe_name("file_name"))
        .withColumn("image_id", when(col("is_safe"), stem("file_name")))
    )


def find_name_collisions(urls: DataFrame) -> DataFrame:
    """Derive each URL's file name and sidecar path, and count the URLs that map to the same image ID."""
    named_urls = with_file_names(urls).withColumn(
        "sidecar_path", sidecar_path("image_id")
    )
    return attach(
        named_urls,
        count_by(named_urls.filter("is_safe"), ["image_id"], "n_same_id"),
        ["image_id"],
        "left",
    )


def with_checksums(fetched: DataFrame) -> DataFrame:
    """Add ``n_bytes`` and ``sha256`` for each response body, whether inline or spooled."""
    columns = {
        "n_bytes": octet_length("payload").cast("bigint"),
        "sha256": sha2("payload", 256),
    }
    if "spooled" in fetched.columns:
        columns = {
            name: coalesce(f"spooled.{name}", inline_value)
            for name, inline_value in columns.items()
        }
    return fetched.withColumns(columns)


def plan_requests(bindings: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per URL with its file name, ``last`` binding and whether the file ``is_present`` in ``files``."""
    last_binding = F.max(
        struct("response_id", "position", "url", "country_label")
    ).alias("last")
    urls = with_file_names(
        bindings.filter("url IS NOT NULL").groupBy("url").agg(last_binding)
    )
    existing_files = files.selectExpr("file_name", "true AS is_present")
    return urls.join(existing_files, "file_name", "left").fillna({"is_present": False})


def resolve_download_outcomes(
    requests: DataFrame, fetched: DataFrame, sidecars: DataFrame
) -> DataFrame:
    """Determine the ``outcome`` of each URL and whether its ``sidecar`` is kept or created.

    When URLs collide, the one with the latest binding takes the file name and determines the image's country.
    """
    fetch_results = fetched.selectExpr(
        "url", "outcome AS fetch_outcome", "status_code", "n_bytes", "sha256"
    )
    attempts = requests.join(fetch_results, "url", "left").selectExpr(
        "*", "is_safe AND (is_present OR fetch_outcome <=> 'ok') AS is_available"
    )
    per_file = (
        attempts.filter("is_available")
        .groupBy("image_id", "file_name")
        .agg(F.max("last").alias("last"))
    )
    per_image = (
        per_file.groupBy("image_id")
        .agg(F.max("last")["country_label"].alias("country"))
        .join(
            sidecars.selectExpr("file_name AS existing"),
            sidecar_name("image_id") == col("existing"),
            "left",
        )
    )
    with_winners = attach(
        attempts,
        per_file.selectExpr("file_name", "last.url AS winner"),
        ["file_name"],
        "left",
    )
    outcomes = attach(with_winners, per_image, ["image_id"], "left").selectExpr(
        "*",
        """CASE WHEN NOT is_safe THEN 'unsafe_name' WHEN is_present THEN 'present' WHEN NOT is_available THEN 'failed'
                WHEN url != winner THEN 'overwritten' ELSE 'saved' END AS outcome""",
        "CASE WHEN outcome IN ('present', 'saved') THEN if(existing IS NULL, 'created', 'kept') END AS sidecar",
    )
    return outcomes.selectExpr(
        "url",
        "file_name",
        "image_id",
        "outcome",
        "if(outcome = 'saved', n_bytes, NULL) AS n_bytes",
        "if(outcome = 'saved', sha256, NULL) AS sha256",
        "sidecar",
        "if(sidecar = 'created', country, NULL) AS origin_country",
        """CASE outcome WHEN 'failed' THEN concat_ws(' ', fetch_outcome, status_code) WHEN 'overwritten' THEN winner
           END AS detail""",
    )


def build_new_sidecars(outcomes: DataFrame) -> DataFrame:
    """Build the new sidecar files, each with empty EXIF and tag maps and the country of origin."""
    content = expr("""named_struct(
            'exif', CAST(map() AS map<string,string>),
            'metadata', named_struct('originCountry', origin_country),
            'tags', CAST(map() AS map<string,bigint>))""")
    new_sidecars = (
        outcomes.filter("sidecar = 'created'")
        .select("image_id", "origin_country")
        .distinct()
    )
    return repartition_for_compute(new_sidecars, "image_id").select(
        sidecar_name("image_id").alias("file_name"),
        create_document(content, keep_nulls=True).alias("json_text"),
    )


def build_catalog_rows(bindings: DataFrame) -> DataFrame:
    """Aggregate bindings to one row per item, URL and country. Labels are timestamped so rows can be merged later."""
    latest_labels = [
        expr(
            f"max(struct(received_at, response_id, position, {name} AS text)) FILTER (WHERE {name} IS NOT NULL)"
        )
        for name in CATALOG_LABELS
    ]
    per_response = (
        bindings.dropna(subset=list(CATALOG_KEY))
        .groupBy(*CATALOG_KEY, "response_id", "received_at")
        .agg(*(label.alias(name) for label, name in zip(latest_labels, CATALOG_LABELS)))
    )
    return combine_catalog_rows(
        per_response.selectExpr(
            "*",
            "received_at AS first_seen",
            "received_at AS last_seen",
            "1L AS n_responses",
        )
    )


def combine_catalog_rows(catalog_rows: DataFrame) -> DataFrame:
    """Merge ``build_catalog_rows`` output from different responses. The result is independent of processing order."""
    return catalog_rows.groupBy(*CATALOG_KEY).agg(
        *(F.max(name).alias(name) for name in CATALOG_LABELS),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_responses").alias("n_responses"),
    )
