"""Vectorised building blocks for the work inside tasks: ragged arrays, hashes and bounded batches."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Temporaries are some tens of times the size of the text, so a batch of this size stays near the processor's cache.
BATCH_BYTES = 1 << 20
# Steps that pre-aggregate within a batch gain from larger ones.
WIDE_BATCH_BYTES = 1 << 22

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_ROW_OVERHEAD_BYTES = 256


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, a bijection of 64-bit integers in which each bit affects all others."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run, 0 for an empty one."""
    filled = np.diff(offsets) > 0
    sums = np.zeros(len(filled), np.int64 if values.dtype == bool else values.dtype)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which all ``keys`` stay the same."""
    edge = np.ones(len(keys[0]) + 1, bool)
    edge[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(edge)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements and offsets of lists of numbers. A null list is empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(_value_lengths(lists))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary_array(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """The concatenated bytes and the offsets of strings or binaries. A null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def hash_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, which is read eight bytes at a time."""
    lengths = ends - starts
    octets = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    hashes = (
        mix64(octets[starts] & masks[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO
    )

    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    skipped = 8 * concat_ranges(1, further)
    spans = np.repeat(long, further)
    rest = (
        octets[starts[spans] + skipped] & masks[np.minimum(lengths[spans] - skipped, 8)]
    )
    hashes[long] += sum_runs(
        mix64(mix64(rest) + skipped.astype(np.uint64) * GOLDEN_RATIO),
        lengths_to_offsets(further),
    )
    return mix64(hashes)


def hash_values(values: pa.Array) -> np.ndarray:
    """``hash_bytes`` of each string or binary."""
    data, offsets = unpack_binary_array(values)
    return hash_bytes(data, offsets[:-1], offsets[1:])


def _value_lengths(column: pa.Array) -> np.ndarray:
    measure = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return measure(column).fill_null(0).to_numpy()


def _slice_by_size(column: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive whole rows that hold about ``size`` bytes or elements; a longer row ends its slice."""
    starts = lengths_to_offsets(
        _value_lengths(column).astype(np.int64) + _ROW_OVERHEAD_BYTES
    )[:-1]
    return itertools.starmap(
        slice, itertools.pairwise(find_run_offsets(starts // size).tolist())
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Spark's batches, which are sized in rows, by the size of one column."""
    for batch in batches:
        for rows in _slice_by_size(batch[column], size):
            yield batch[rows]


def batch_udf(
    function: Callable[..., pa.Array], return_type: str, size: int = BATCH_BYTES
) -> Callable[..., Column]:
    """A column function that applies ``function`` to batches which are bounded by the size of the first argument."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = _slice_by_size(columns[0], size)
        return pa.concat_arrays(
            [function(*(column[rows] for column in columns)) for rows in slices]
        )

    apply.__name__ = function.__name__
    # Without the mark, the optimizer may copy the call into each filter and projection that uses its result.
    return arrow_udf(apply, return_type).asNondeterministic()
