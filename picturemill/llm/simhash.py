"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and pigeonhole blocking (Manku et al., 2007).

Fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` disjoint bit blocks, so they are
bucketed by block value and compared only within a bucket. The same property holds for the bits that still vary
within a bucket, so oversized buckets are split recursively until all are small, without missing any matching pair.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
)

from picturemill.llm.arrays import batch_udf, unpack_binary_array, find_run_offsets
from picturemill.llm.corpus import (
    document_key,
    filter_kept_rows,
    materialize_and_cleanup,
)
from picturemill.operators.graph import connected_components
from picturemill.operators.grouping import attach, repartition_for_compute, union_all

BITS = 64
BUCKET_SIZE = 1024


def compute_fingerprint(
    text: Column | str = "text", shingle_words: int = 4, seed: int = 42
) -> Column:
    """Compute a bigint SimHash, setting each bit that is set in over half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text shorter than ``shingle_words``
    is a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def iter_shingles(words: list[bytes]) -> Iterator[bytes]:
        return map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        data, offsets = unpack_binary_array(texts)
        word_lists = (
            data[start:end].lower().split()
            for start, end in itertools.pairwise(offsets.tolist())
        )
        shingle_hashes = (
            map(xxhash.xxh64_intdigest, iter_shingles(words), itertools.repeat(seed))
            for words in word_lists
        )
        return pa.array(
            _majority_bits([np.fromiter(hashes, "<u8") for hashes in shingle_hashes])
        )

    return batch_udf(fingerprint_batch, "bigint")(text)


def _majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """Return the bitwise majority of each hash array, using byte histograms to count eight bits at a time."""
    counts = np.array(list(map(len, hashes)))
    histogram_starts = np.repeat(256 * np.arange(len(counts)), counts)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(histogram_starts + byte, minlength=256 * len(counts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > counts[:, None]).view("<i8")


def find_simhash_duplicates(
    docs: DataFrame, max_distance: int = 4, shingle_words: int = 4
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, fingerprint, component_id, kept`` for every row.

    Rows are linked if their fingerprints are within Hamming distance ``max_distance``. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and ``kept`` is true for every row with that id. Texts are never
    truncated. Null texts and texts without words have fingerprint 0, which is matched like any other.
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored, and empty input
    returns no rows.
    """
    fingerprints = materialize_and_cleanup(
        docs.select(
            "doc_id", compute_fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    return _with_components(fingerprints, "doc_id", max_distance).withColumn(
        "kept", expr("doc_id <=> component_id")
    )


def drop_simhash_duplicates(
    docs: DataFrame, max_distance: int = 4, shingle_words: int = 4
) -> DataFrame:
    """Keep exactly one row per ``find_simhash_duplicates`` component, choosing the smallest id.

    All columns are preserved. Ties are broken by text hash, then by the other columns. Nearly all texts without a
    duplicate bypass the shuffle.
    """
    fingerprints = materialize_and_cleanup(
        docs.select(
            document_key().alias("key"),
            compute_fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    clustered = _with_components(
        fingerprints,
        struct(isnull("key.doc_id").alias("is_unnamed"), "key"),
        max_distance,
    )
    return filter_kept_rows(
        docs,
        document_key(),
        clustered.selectExpr("key", "key = component_id.key AS kept"),
    )


def _with_components(
    df: DataFrame, id_col: Column | str, max_distance: int
) -> DataFrame:
    """Add ``component_id``, the minimum ``id_col`` in the connected component of each row's ``fingerprint``."""
    unique_fingerprints = materialize_and_cleanup(
        df.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    )
    components = link_fingerprints(
        unique_fingerprints.select("fingerprint"), max_distance
    )
    clustered = unique_fingerprints.join(components, "fingerprint", "left")
    clustered = clustered.withColumn("component", coalesce("component", "fingerprint"))
    component_ids = clustered.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = attach(clustered, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return attach(df, component_lookup, ["fingerprint"])


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Cluster distinct fingerprints and return ``fingerprint, component``.

    Each component is identified by its smallest fingerprint, which has no row of its own in the output.
    """
    entries = repartition_for_compute(
        build_candidate_buckets(fingerprints, max_distance, bucket_size),
        "mask",
        "shared",
    )
    find_edges = functools.partial(_find_spanning_links, max_distance=max_distance)
    edges = entries.sortWithinPartitions("mask", "shared").mapInArrow(
        find_edges, "one bigint, other bigint"
    )
    return connected_components(edges.distinct()).toDF("fingerprint", "component")


def build_candidate_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return ``fingerprint, mask, shared`` such that every pair within ``max_distance`` shares a bucket.

    Members of a bucket match on the bits in its mask. No bucket has more than ``max(bucket_size, 2**max_distance)``
    members.
    """

    def split_buckets(entries: DataFrame) -> DataFrame:
        exploded = entries.select(
            "fingerprint", "mask", explode("blocks").alias("block")
        )
        return exploded.selectExpr("fingerprint", "mask | block AS mask").selectExpr(
            "*", "fingerprint & mask AS shared"
        )

    initial_cols = {
        "mask": lit(0).cast("bigint"),
        "blocks": lit(_blocks(max_distance + 1)).cast("array<bigint>"),
    }
    entries, finished = split_buckets(fingerprints.withColumns(initial_cols)), []
    while True:
        bucket_stats = entries.groupBy("mask", "shared").agg(
            count("*").alias("size"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        oversized = bucket_stats.filter(col("size") > max(bucket_size, 2**max_distance))
        oversized = materialize_and_cleanup(
            oversized.select(
                "mask",
                "shared",
                _block_masks("varying", max_distance + 1).alias("blocks"),
            )
        )
        if oversized.isEmpty():
            return union_all([*finished, entries])
        finished.append(entries.join(oversized, ["mask", "shared"], "left_anti"))
        entries = materialize_and_cleanup(
            split_buckets(entries.join(oversized, ["mask", "shared"])).distinct()
        )


def _blocks(n_blocks: int) -> list[int]:
    """Return bitmasks that assign all bits round-robin to ``n_blocks`` blocks."""
    masks = [
        sum(1 << bit for bit in range(block, BITS, n_blocks))
        for block in range(n_blocks)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _block_masks(bits_col: str, n_blocks: int) -> Column:
    """Return bitmasks that assign the set bits of ``bits_col`` round-robin to ``n_blocks`` blocks."""
    set_positions = (
        f"filter(sequence(0, {BITS - 1}), place -> getbit({bits_col}, place) = 1)"
    )
    block_positions = (
        f"filter({set_positions}, (place, turn) -> turn % {n_blocks} = block)"
    )
    mask = f"aggregate({block_positions}, 0L, (so_far, place) -> so_far | shiftleft(1L, place))"
    return expr(f"transform(sequence(0, {n_blocks - 1}), block -> {mask})")


def _find_spanning_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket and yield at most one edge per entry rather than all pairs.

    The input must be sorted by bucket.
    """
    last_bucket = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        entries = np.hstack(
            [
                last_bucket,
                [batch[name].to_numpy() for name in ("fingerprint", "mask", "shared")],
            ]
        )
        fingerprints = entries[0].view(np.uint64)
        offsets = find_run_offsets(*entries[1:])
        roots = np.arange(len(fingerprints))
        # A pair within max_distance is a valid edge even if it crosses a bucket boundary.
        for lag in range(1, np.diff(offsets).max()):
            matches = np.flatnonzero(
                np.bitwise_count(fingerprints[lag:] ^ fingerprints[:-lag])
                <= max_distance
            )
            roots = _union_roots(roots, matches, matches + lag)
        non_roots = np.flatnonzero(fingerprints != fingerprints[roots])
        yield pa.record_batch(
            {"one": entries[0, non_roots], "other": entries[0, roots[non_roots]]}
        )
        last_bucket = entries[:, offsets[-2] :]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each ``left``/``right`` pair and return every element's root."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
