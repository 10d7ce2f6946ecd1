"""Approximate aggregations using bounded-size sketches."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    to_date,
    xxhash64,
    year,
)

from picturemill.functions.names import stem
from picturemill.operators.records import with_attributes
from picturemill.operators.statistics import SHOOTING_SETTINGS, setting_values
from picturemill.operators.votes import votes

# 2**13 registers: at most 8 KB per sketch and a standard error of about 1.2%.
AUDIENCE_PRECISION = 13
QUANTILE_ACCURACY = 1000


def build_daily_tag_sketches(entries: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of ``users`` and ``images`` per day and tag. Duplicate entries have no effect."""
    return (
        entries.filter("tag IS NOT NULL")
        .groupBy(to_date("entered_at").alias("day"), "tag")
        .agg(
            hll_sketch_agg("user_id", AUDIENCE_PRECISION).alias("users"),
            # Hash the stem because it can be an empty string, which sketches ignore.
            hll_sketch_agg(xxhash64(stem("image_file")), AUDIENCE_PRECISION).alias(
                "images"
            ),
        )
    )


def estimate_tag_audience(
    sketches: DataFrame,
    first_day: datetime.date = datetime.date.min,
    last_day: datetime.date = datetime.date.max,
) -> DataFrame:
    """Estimate distinct users and images per tag over an inclusive date range, from ``build_daily_tag_sketches``."""
    return (
        sketches.filter(f"day BETWEEN DATE '{first_day}' AND DATE '{last_day}'")
        .groupBy("tag")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
                for name in ("users", "images")
            )
        )
    )


def estimate_frequent_tags(entries: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every tag with at least ``min_share`` of the votes, and none with less than half that share.

    Each task maintains a frequent-items sketch whose count error is less than a quarter of that share.
    """
    k = round(2 / min_share)
    max_items_tracked = round(16 / min_share)
    return (
        votes(entries)
        .selectExpr(
            f"approx_top_k(tag, {k}, {max_items_tracked}) AS top",
            "count(*) AS total_votes",
        )
        .selectExpr("inline(top) AS (tag, approx_votes)", "total_votes")
        .filter(f"approx_votes >= {0.75 * min_share}D * total_votes")
    )


def estimate_setting_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of width and shooting settings per capture year."""
    attributes = with_attributes(records).withColumn("taken_year", year("taken_at"))
    return (
        setting_values(attributes, "taken_year", ("width", *SHOOTING_SETTINGS))
        .groupBy("taken_year", "setting")
        .agg(
            count("*").alias("n"),
            percentile_approx("value", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
        )
        .selectExpr(
            "taken_year", "setting", "n", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
        )
    )
