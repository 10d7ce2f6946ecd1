"""Shared training utilities: sampling labelled examples and data-parallel training across shards."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from picturemill.llm.corpus import materialize_and_cleanup, text_or_empty

MAX_EXAMPLES = 100_000

# Parameter deltas are summed as fixed-point integers in this unit, so summation order cannot affect the model.
_UNIT = 2.0**-24


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``order, text, label`` for at most ``max_examples`` labelled documents, sampled by id hash.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Null ids, null labels and labels with no matching document
    are ignored. Multiple labels for an id are resolved by majority vote (1 on a tie), and one text is kept per id.
    ``order`` is a deterministic pseudorandom sort key. The size limit allows the sampled labels to be broadcast, so
    the corpus is scanned but not shuffled.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id")
    majority_labels = labels_by_doc.agg(
        (avg(col("label").cast("int")) >= 0.5).cast("int").alias("label")
    )
    matched_labels = majority_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = (
        matched_labels.withColumn("order", xxhash64("doc_id"))
        .orderBy("order")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return materialize_and_cleanup(
        examples.groupBy("order", "label").agg(F.max("text").alias("text"))
    )


def train_on_shards(
    examples: DataFrame,
    n_shards: int,
    state: np.ndarray,
    train_fn: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
) -> np.ndarray:
    """Run one round of iterative parameter mixing (McDonald et al., 2010) and return the new ``state``.

    Examples are partitioned into shards and sorted by the bigint column ``order``. One task per shard calls
    ``train_fn`` to update a copy of the state in place, and Spark averages the copies. The state has a fixed size,
    and the result is independent of input partitioning and task retries.
    """
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        train_fn(local_state, batches)
        delta = np.rint((local_state - broadcast_state.value).ravel() / _UNIT).astype(
            np.int64
        )
        changed_indices = np.flatnonzero(delta)
        yield pa.record_batch(
            {"parameter": changed_indices, "change": delta[changed_indices]}
        )

    sharded = examples.repartitionById(
        n_shards, pmod("order", lit(n_shards)).cast("int")
    ).sortWithinPartitions("order")
    deltas = sharded.mapInArrow(train_shard, "parameter bigint, change bigint")
    total_deltas = materialize_and_cleanup(
        deltas.groupBy("parameter").agg(F.sum("change").alias("change"))
    ).toArrow()
    broadcast_state.destroy()
    new_state = state.copy()
    new_state.ravel()[total_deltas["parameter"].to_numpy()] += total_deltas[
        "change"
    ].to_numpy() * (_UNIT / n_shards)
    return new_state
