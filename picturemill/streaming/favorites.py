"""Streaming jobs for checkbox selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from picturemill.functions.time import time_slot
from picturemill.operators.favorites import (
    STATE_SCHEMA,
    get_checkbox_events,
    get_checkbox_states,
    select_visual_attributes,
)
from picturemill.operators.records import to_records
from picturemill.operators.votes import votes
from picturemill.scratch import run_concurrently, materialize
from picturemill.sources.folders import read_sidecars
from picturemill.sources.stored import DELETED_COLUMN, BatchLog, KeyedTable
from picturemill.sources.tables import stream_table
from picturemill.streaming.runner import AVAILABLE_NOW, Pace, run_stream

PICKS_SCHEMA = (
    "event_id bigint, entry_id bigint, user_id bigint, image_id string, tag string, "
    "submitted_at timestamp_ntz, entered_at timestamp_ntz"
)


def stream_favorites(
    spark: SparkSession, selections: str, output: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain ``output/states``: the latest checkbox state per user and image, regardless of arrival order."""
    table = KeyedTable(spark, f"{output}/states", STATE_SCHEMA, ["user_id", "image_id"])
    states_df = get_checkbox_states(
        stream_table(spark, selections, "selections", pace.files_per_batch)
    )
    run_stream(states_df, table.merge, output, pace)
    return table.read()


def stream_favorite_tags(
    spark: SparkSession,
    selections: str,
    sidecars: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``output/tag_counts``: the number of favorites per user and tag.

    Each favorite is stored with the tags it contributed, so unchecking it decrements exactly those counts,
    even if the sidecars have changed between runs.
    """
    keys = ["user_id", "image_id"]
    favorites_table = KeyedTable(
        spark,
        f"{output}/favorites",
        "user_id bigint, image_id string, tags array<string>",
        keys,
    )
    counts_table = KeyedTable(
        spark,
        f"{output}/tag_counts",
        "user_id bigint, tag string, n bigint",
        ["user_id", "tag"],
    )
    image_tags_df = materialize(
        select_visual_attributes(to_records(read_sidecars(spark, sidecars))).selectExpr(
            "image_id", "tags AS carried"
        )
    )

    def update_tag_counts(states_df: DataFrame, batch_id: int) -> None:
        states_df = materialize(states_df.select(*keys, "is_favorite"), spark)
        changes_df = (
            states_df.join(favorites_table.read(batch_id, near=states_df), keys, "left")
            .filter("is_favorite = (tags IS NULL)")
            .join(image_tags_df, "image_id", "left")
            .selectExpr(
                *keys,
                "coalesce(tags, carried, array()) AS tags",
                f"NOT is_favorite AS {DELETED_COLUMN}",
            )
        )
        totals_df = (
            changes_df.selectExpr(
                "user_id",
                "explode(tags) AS tag",
                f"if({DELETED_COLUMN}, -1, 1) AS step",
            )
            .groupBy("user_id", "tag")
            .agg(F.sum("step").alias("step"))
            .filter("step != 0")
            .join(
                counts_table.read(batch_id, near=states_df), ["user_id", "tag"], "left"
            )
            .selectExpr("user_id", "tag", "coalesce(n, 0) + step AS n")
            .selectExpr("*", f"n = 0 AS {DELETED_COLUMN}")
        )
        run_concurrently(
            spark,
            lambda: favorites_table.merge(changes_df, batch_id),
            lambda: counts_table.merge(totals_df, batch_id),
        )

    states_df = get_checkbox_states(
        stream_table(spark, selections, "selections", pace.files_per_batch)
    )
    run_stream(states_df, update_tag_counts, output, pace)
    return counts_table.read()


def stream_tagged_picks(
    spark: SparkSession,
    selections: str,
    entries: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    minutes: int = 30,
    lanes: int = 1,
) -> DataFrame:
    """Maintain ``output/picks``: favorite events joined to the user's tags for that image in the next ``minutes``.

    Time buckets of that length are part of the join key, so a hot user-image pair is spread over many keys
    and each row is compared only with rows close in time. If bursts within one bucket still overload a task,
    ``lanes`` salts the key into a square grid: an event is replicated across one row and a tag across one column, so
    each pair matches once. This multiplies the state size by ``lanes``, which must not change for a given ``output``.
    """
    log = BatchLog(spark, f"{output}/picks", PICKS_SCHEMA)
    slot = time_slot("submitted_at", minutes)
    favorite_events_df = (
        get_checkbox_events(
            stream_table(spark, selections, "selections", pace.files_per_batch)
        )
        .filter("is_favorite")
        .dropDuplicates(["event_id"])
        .withColumn("slot", explode(array(slot, slot + 1)))
    )
    user_entries_df = stream_table(
        spark, entries, "tag_entries", pace.files_per_batch
    ).filter("user_id IS NOT NULL")
    tags_df = votes(user_entries_df, "user_id", "image_id", "entered_at").withColumn(
        "slot", time_slot("entered_at", minutes)
    )
    join_keys = ["user_id", "image_id", "slot"]
    if lanes > 1:
        favorite_events_df = _salt_and_replicate(
            favorite_events_df, "event_id", "tick_lane", "tag_lane", lanes
        )
        tags_df = _salt_and_replicate(
            tags_df, "entry_id", "tag_lane", "tick_lane", lanes
        )
        join_keys += ["tick_lane", "tag_lane"]
    matches_df = (
        favorite_events_df.join(tags_df, join_keys)
        .filter(
            f"entered_at BETWEEN submitted_at AND submitted_at + INTERVAL {minutes} MINUTES"
        )
        .select(
            "event_id",
            "entry_id",
            "user_id",
            "image_id",
            "tag",
            "submitted_at",
            "entered_at",
        )
    )
    run_stream(matches_df, log.write, output, pace, "append")
    return log.read()


def _salt_and_replicate(
    df: DataFrame, id_column: str, salt_column: str, replica_column: str, lanes: int
) -> DataFrame:
    """Add a hash-based ``salt_column`` and replicate each row ``lanes`` times, numbered in ``replica_column``."""
    salt_expr = f"int(pmod(xxhash64({id_column}), {lanes}))"
    replica_expr = f"explode(sequence(0, {lanes - 1}))"
    return df.selectExpr(
        "*", f"{salt_expr} AS {salt_column}", f"{replica_expr} AS {replica_column}"
    )
