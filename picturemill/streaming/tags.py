"""Streaming aggregations over tag entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    lit,
    sequence,
    to_date,
)

from picturemill.operators.grouping import attach, count_by, top_per_group
from picturemill.operators.votes import distinct_entries, tagging_sessions, votes
from picturemill.scratch import materialize
from picturemill.sources.stored import BatchLog, KeyedTable
from picturemill.sources.tables import stream_table
from picturemill.streaming.runner import AVAILABLE_NOW, Pace, run_stream

TAG_COUNTS_SCHEMA = (
    "image_id string, tag string, votes bigint, last_entered_at timestamp_ntz"
)
TRENDS_SCHEMA = "window_start timestamp_ntz, rank int, tag string, votes bigint"
SESSIONS_SCHEMA = (
    "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
    "n_entries bigint, n_votes bigint, n_images bigint, first_batch bigint"
)


def stream_tag_counts(
    spark: SparkSession, entries: str, output: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert vote counts per image and tag into ``output/tag_counts``, ignoring duplicate entries."""
    table = KeyedTable(
        spark, f"{output}/tag_counts", TAG_COUNTS_SCHEMA, ["image_id", "tag"]
    )
    counts = (
        votes(
            stream_table(spark, entries, "tag_entries", pace.files_per_batch),
            "image_id",
            "entered_at",
        )
        .groupBy("image_id", "tag")
        .agg(count("*").alias("votes"), F.max("entered_at").alias("last_entered_at"))
    )
    run_stream(counts, table.merge, output, pace)
    return table.read()


def stream_trending_tags(
    spark: SparkSession,
    entries: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    days: int = 7,
    k: int = 10,
) -> DataFrame:
    """Maintain ``output/trends``: the top ``k`` tags per sliding window of ``days`` days, starting each midnight.

    The state holds one count per day and tag. Each micro-batch re-ranks only the windows that overlap its
    range of updated dates.
    """
    daily_table = KeyedTable(
        spark,
        f"{output}/daily_votes",
        "day date, tag string, votes bigint",
        ["day", "tag"],
    )
    trends_table = KeyedTable(
        spark, f"{output}/trends", TRENDS_SCHEMA, ["window_start", "rank"]
    )

    def rank_windows(updated_counts: DataFrame, batch_id: int) -> None:
        updated_counts = materialize(updated_counts, spark)
        first_day, last_day = updated_counts.agg(F.min("day"), F.max("day")).first()
        if first_day is None:
            return
        daily_table.merge(updated_counts, batch_id)
        first_start = date_sub(lit(first_day), days - 1)
        last_start = lit(last_day)
        date_range = explode(
            sequence(first_start, date_add(last_start, days - 1))
        ).alias("day")
        window_totals = (
            daily_table.read(batch_id + 1, near=spark.range(1).select(date_range))
            .filter(col("day").between(first_start, date_add(last_start, days - 1)))
            .withColumn(
                "start",
                expr(
                    f"explode(transform(sequence(0, {days - 1}), back -> day - back))"
                ),
            )
            .filter(col("start").between(first_start, last_start))
            .groupBy(col("start").cast("timestamp_ntz").alias("window_start"), "tag")
            .agg(F.sum("votes").alias("votes"))
        )
        trends_table.merge(
            top_per_group(window_totals, ["window_start"], [desc("votes"), "tag"], k),
            batch_id,
        )

    tag_votes = votes(
        stream_table(spark, entries, "tag_entries", pace.files_per_batch), "entered_at"
    )
    run_stream(
        count_by(tag_votes, [to_date("entered_at").alias("day"), "tag"], "votes"),
        rank_windows,
        output,
        pace,
    )
    return trends_table.read()


def stream_tagging_sessions(
    spark: SparkSession,
    entries: str,
    output: str,
    pace: Pace = AVAILABLE_NOW,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each user's entries into ``output/sessions``, splitting on gaps longer than ``gap_minutes``.

    Spark's session windows are emitted only once the watermark closes them. Here a late entry may extend or merge
    sessions of any age, so each micro-batch rebuilds its users' sessions from the earliest one it can affect.
    """
    log_schema = "entry_id bigint, user_id bigint, entered_at timestamp_ntz, image_id string, tag string"
    entry_log = BatchLog(spark, f"{output}/entries", log_schema)
    sessions_table = KeyedTable(
        spark, f"{output}/sessions", SESSIONS_SCHEMA, ["user_id", "session_start"]
    )

    def rebuild_sessions(new_entries: DataFrame, batch_id: int) -> None:
        earliest_per_user = (
            entry_log.write(new_entries, batch_id)
            .groupBy("user_id")
            .agg(F.min("entered_at").alias("since"))
        )
        existing_sessions = attach(
            sessions_table.read(batch_id, near=earliest_per_user),
            earliest_per_user,
            ["user_id"],
        )
        affected_sessions = materialize(
            existing_sessions.filter(
                f"session_end + INTERVAL {gap_minutes} MINUTES >= since"
            )
        )
        (min_batch_id,) = affected_sessions.selectExpr(
            f"coalesce(min(first_batch), {batch_id})"
        ).first()
        start_times = earliest_per_user.unionByName(
            affected_sessions.selectExpr("user_id", "session_start AS since")
        )
        replay_starts = start_times.groupBy("user_id").agg(
            F.min("since").alias("since")
        )
        recent_entries = entry_log.read(
            after=min_batch_id - 1, before=batch_id + 1, numbered=True
        )
        replay_entries = attach(recent_entries, replay_starts, ["user_id"]).filter(
            "entered_at >= since"
        )
        sessions_table.replace(
            affected_sessions,
            tagging_sessions(
                replay_entries, gap_minutes, F.min("batch").alias("first_batch")
            ),
            batch_id,
        )

    user_entries = stream_table(
        spark, entries, "tag_entries", pace.files_per_batch
    ).filter("user_id IS NOT NULL")
    run_stream(
        distinct_entries(user_entries, "user_id", "entered_at", "image_id", "tag"),
        rebuild_sessions,
        output,
        pace,
    )
    return sessions_table.read().drop("first_batch")
