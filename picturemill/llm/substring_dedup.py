"""Substring deduplication: remove passages seen in earlier documents, using Rabin-Karp hashes of word windows."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, octet_length

from picturemill.llm.arrays import (
    WIDE_BATCH_BYTES,
    binary_array,
    split_batches_by_size,
    list_array,
    unpack_list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    find_run_offsets,
    sum_runs,
    mix64,
    struct_array,
)
from picturemill.llm.corpus import materialize_and_cleanup
from picturemill.llm.tokens import HASH_BASES, Tokens, rolling_hashes

# Two independent hashes, 80 bits in total: with 10**13 windows, about one in 10**11 has a hash collision.
_WINDOW_DTYPE = np.dtype([("hash", "<u8"), ("check", "<u2"), ("doc_id", "<i8")])

FAN_OUT = 1024
# Each bucket gets its own task up to this limit; above it, tasks process several buckets sequentially.
_MAX_TASKS = 1 << 16

_PACKED_WINDOWS_SCHEMA = "bucket int, firsts binary, later binary"
_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, bucket_bytes: int = 1 << 23
) -> DataFrame:
    """Remove duplicate passages and return ``doc_id, text, n_words, n_removed, removed`` for every row.

    A word is removed if it is part of ``window`` consecutive words that also occur in an input document with a
    smaller ``doc_id``. ``removed`` lists the maximal intervals of removed words, zero-based and end-exclusive.
    ``text`` contains the remaining words, each with its trailing whitespace.

    Null texts are treated as empty. Repeats within a document are kept, and rows that share an id count as one
    document. Rows with a null id are excluded from matching. Other columns are ignored, and empty input returns no
    rows. Texts are never truncated. A task holds the windows for about ``bucket_bytes`` of text at a time,
    regardless of skew in window frequency.
    """
    docs = docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    duplicates = find_repeated_windows(
        docs.filter("doc_id IS NOT NULL"), window, bucket_bytes
    )
    duplicates_by_doc = materialize_and_cleanup(
        duplicates.groupBy("doc_id").agg(collect_set("hash").alias("repeats"))
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_passages(batch, window) for batch in split_batches_by_size(batches)
        )

    return docs.join(duplicates_by_doc, "doc_id", "left").mapInArrow(
        deduplicate_batches, _RESULT_SCHEMA
    )


def find_repeated_windows(docs: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return ``doc_id, hash`` for windows that also occur in a document with a smaller id.

    Each batch is deduplicated locally first. Its duplicates are partitioned by document, and only the first
    occurrence of each window is partitioned by window hash. Windows are packed for the shuffle, since one row per
    window would double the size and cost many times more to process. To keep the packed rows large, each writer
    targets at most ``FAN_OUT`` buckets: a large corpus is first deduplicated in independent bucket groups (waves),
    and only the first occurrences are then compared across groups.
    """
    spark = docs.sparkSession
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        math.ceil(text_bytes / bucket_bytes),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    layouts = [_BucketLayout(min(n_buckets, FAN_OUT), n_buckets)]
    while layouts[-1].n_ranges < n_buckets:
        layouts.append(
            _BucketLayout(min(n_buckets, layouts[-1].n_ranges * FAN_OUT), n_buckets)
        )

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, size=WIDE_BATCH_BYTES):
            yield layouts[0].packs(
                *_split_repeats(_hash_windows(batch, window)),
                TaskContext.get().partitionId(),
            )

    # Bucket assignment depends on a window's batch, so a retried task must produce the same batches.
    packed_df = docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        partition_windows, _PACKED_WINDOWS_SCHEMA
    )
    for layout, next_layout in itertools.pairwise(layouts):
        packed_df = layout.buckets(packed_df).applyInArrow(
            next_layout.dealer_after(layout), _PACKED_WINDOWS_SCHEMA
        )
    return (
        layouts[-1]
        .buckets(packed_df)
        .applyInArrow(_repeats, "doc_id bigint, hash bigint")
    )


@dataclass(frozen=True)
class _BucketLayout:
    """A partitioning into about ``n_buckets`` buckets: ``n_waves`` groups, each split into ``n_ranges`` hash ranges."""

    n_ranges: int
    n_buckets: int

    @property
    def n_waves(self) -> int:
        return math.ceil(self.n_buckets / self.n_ranges)

    def packs(
        self, first_seen: np.ndarray, duplicates: np.ndarray, source_id: int
    ) -> pa.RecordBatch:
        """Pack the windows into one row per non-empty bucket. ``first_seen`` must be sorted by hash."""
        doc_hashes = mix64(duplicates["doc_id"])
        sort_order = np.argsort(doc_hashes)
        first_seen, duplicates = self._pack(first_seen, first_seen["hash"]), self._pack(
            duplicates.take(sort_order), doc_hashes[sort_order]
        )
        range_ids = sorted(first_seen.keys() | duplicates.keys())
        bucket_ids = (
            np.array(range_ids, np.int32) + source_id % self.n_waves * self.n_ranges
        )
        packed = (
            pa.array(list(map(by_range.get, range_ids)), pa.binary())
            for by_range in (first_seen, duplicates)
        )
        return pa.record_batch([bucket_ids, *packed], ["bucket", "firsts", "later"])

    def _pack(self, windows: np.ndarray, keys: np.ndarray) -> dict[int, bytes]:
        """Serialize windows by range of their sorted ``keys``, in column-major byte order for better compression."""
        range_ids = (keys >> 32) * self.n_ranges >> 32
        columns = windows.view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize).T.copy()
        runs = itertools.pairwise(find_run_offsets(range_ids).tolist())
        return {
            int(range_ids[start]): columns[:, start:end].copy().tobytes()
            for start, end in runs
        }

    def buckets(self, packed_df: DataFrame) -> GroupedData:
        n_tasks = min(self.n_ranges * self.n_waves, _MAX_TASKS)
        return packed_df.repartitionById(n_tasks, "bucket").groupBy("bucket")

    def dealer_after(
        self, previous_layout: _BucketLayout
    ) -> Callable[[pa.Table], pa.Table]:
        return lambda bucket: pa.table(
            self.packs(
                *_deduplicate_bucket(bucket),
                bucket["bucket"][0].as_py() // previous_layout.n_ranges,
            )
        )


def _deduplicate_bucket(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's first occurrences and all its duplicates, including those found in earlier stages."""
    first_seen, new_duplicates = _split_repeats(_unpack_windows(bucket["firsts"]))
    return first_seen, np.concatenate(
        [new_duplicates, _unpack_windows(bucket["later"])]
    )


def _repeats(bucket: pa.Table) -> pa.Table:
    _, duplicates = _deduplicate_bucket(bucket)
    duplicates = duplicates.take(np.argsort(duplicates["doc_id"]))
    return pa.table(
        {
            "doc_id": duplicates["doc_id"].copy(),
            "hash": duplicates["hash"].astype(np.int64),
        }
    )


def _hash_windows(batch: pa.RecordBatch, window: int) -> np.ndarray:
    tokens = Tokens(batch["text"])
    word_hashes = tokens.hashes()
    window_starts, offsets = tokens.windows(window)
    windows = np.empty(len(window_starts), _WINDOW_DTYPE)
    windows["hash"] = rolling_hashes(word_hashes, window_starts, window)
    windows["check"] = (
        rolling_hashes(word_hashes, window_starts, window, HASH_BASES[1]) >> 48
    )
    windows["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
    return windows


def _split_repeats(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split windows into first occurrences (smallest ``doc_id``) and duplicates in other documents.

    Both results are sorted by hash and have one entry per window and document.
    """
    windows = windows.take(np.argsort(windows["hash"].copy()))
    counts = np.diff(find_run_offsets(windows["hash"]))
    tie_indices = np.flatnonzero(np.repeat(counts > 1, counts))
    ties = windows.take(tie_indices)
    windows[tie_indices] = ties.take(
        np.lexsort((ties["doc_id"], ties["check"], ties["hash"]))
    )
    first_indices = find_run_offsets(windows["hash"], windows["check"])[:-1]
    is_duplicate = np.zeros(len(windows), bool)
    is_duplicate[find_run_offsets(windows["doc_id"])[:-1]] = True
    is_duplicate[first_indices] = False
    return windows.take(first_indices), windows.compress(is_duplicate)


def _unpack_windows(packed: pa.ChunkedArray) -> np.ndarray:
    parts = [
        np.frombuffer(part or b"", np.uint8).reshape(_WINDOW_DTYPE.itemsize, -1)
        for part in packed.to_pylist()
    ]
    return np.concatenate(parts, axis=1).T.ravel().view(_WINDOW_DTYPE)


def _remove_passages(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    tokens = Tokens(batch["text"])
    window_starts, offsets = tokens.windows(window)
    row_ids = offsets_to_run_ids(offsets)
    duplicate_hashes, duplicate_offsets = unpack_list_array(batch["repeats"])
    # Salt each hash with a hash of its row index so that one lookup set covers all rows.
    duplicate_keys = pa.array(
        duplicate_hashes.view(np.uint64) + mix64(offsets_to_run_ids(duplicate_offsets))
    )
    window_keys = pa.array(
        rolling_hashes(tokens.hashes(), window_starts, window) + mix64(row_ids)
    )
    is_duplicate = pc.is_in(window_keys, duplicate_keys).to_numpy(zero_copy_only=False)
    window_starts = window_starts[is_duplicate]
    row_ids = row_ids[is_duplicate]

    # Merge overlapping or adjacent windows into one interval.
    intervals = find_run_offsets(
        row_ids, np.cumsum(np.diff(window_starts, prepend=0) > window)
    )
    starts = window_starts[intervals[:-1]]
    ends = window_starts[intervals[1:] - 1] + window
    row_ids = row_ids[intervals[:-1]]
    row_offsets = np.searchsorted(row_ids, np.arange(len(batch) + 1))

    byte_starts = tokens.starts[starts]
    byte_ends = np.minimum(
        np.append(tokens.starts, len(tokens.data))[ends],
        tokens.text_offsets[row_ids + 1],
    )
    remaining = b"".join(
        tokens.data[start:end]
        for start, end in zip([0, *byte_ends], [*byte_starts, None])
    )
    removed = struct_array(
        start=starts - tokens.offsets[row_ids], end=ends - tokens.offsets[row_ids]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": binary_array(
                tokens.text_offsets
                - lengths_to_offsets(byte_ends - byte_starts)[row_offsets],
                remaining,
            ).view(pa.string()),
            "n_words": tokens.counts,
            "n_removed": sum_runs(ends - starts, row_offsets),
            "removed": list_array(row_offsets, removed),
        }
    )
