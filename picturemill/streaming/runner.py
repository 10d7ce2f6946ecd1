"""Run a streaming query with a ``foreachBatch`` sink."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from picturemill.scratch import short_lived_scratch
from picturemill.session import set_defaults
from picturemill.sources.filesystem import qualify

STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without an ``interval``, such as ``1 minute``, the query processes available data and stops."""

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()

# PySpark starts the Py4J callback server on first use, and that initialization is not thread-safe.
_start_lock = threading.Lock()


def run_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output: str,
    config: Pace,
    mode: str = "update",
) -> None:
    """Run the query, resuming from the checkpoint under ``output``, and block until it terminates."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            write_batch(batch_df, batch_id)

    spark = set_defaults(df.sparkSession, STATE_DEFAULTS)
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = df.writeStream.outputMode(mode).option(
        "checkpointLocation", qualify(spark, f"{output}/checkpoint")
    )
    with _start_lock:
        query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
