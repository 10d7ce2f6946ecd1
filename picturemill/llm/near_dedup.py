"""Near-duplicate detection using MinHash LSH, odd-sketch filtering and exact Jaccard verification."""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    xxhash64,
)

from picturemill.llm.arrays import (
    batch_udf,
    binary_array,
    list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    find_run_offsets,
    sum_runs,
    mix64,
    struct_array,
)
from picturemill.llm.corpus import (
    document_key,
    filter_kept_rows,
    deduplicate_by_key,
    materialize_and_cleanup,
)
from picturemill.llm.linking import link_within_groups
from picturemill.llm.tokens import Tokens
from picturemill.operators.grouping import attach, count_by, first_per_group

_SIGNATURE_TYPE = (
    "struct<n_shingles:bigint,set_key:binary,bands:array<bigint>,sketch:array<bigint>>"
)
# Cost of one sketch against a task's size budget, measured in shingles.
_SKETCH_WEIGHT = 256


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair is a candidate if it matches in at least ``shared_bands`` of ``bands`` bands of ``band_rows`` samples, and
    its estimated similarity is at most ``margin`` standard errors below ``threshold``. With the defaults, the false
    negative rate is about 1e-5 at the threshold and about 1e-8 at a similarity of 0.8.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 4
    shared_bands: int = 3
    sketch_bits: int = 1024
    margin: float = 4.75

    @property
    def samples(self) -> int:
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text, and their offsets."""
        shingles, offsets = Tokens(texts, lower=True).shingles(self.shingle_words)
        shingles = mix64(shingles)
        for start, end in itertools.pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_indices = find_run_offsets(shingles, offsets_to_run_ids(offsets))[:-1]
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit shingle set key, band hashes and odd sketch."""
        shingles, offsets = self.shingle_sets(texts)
        row_offsets = np.arange(len(texts) + 1)
        minhashes = self._sample(shingles, offsets)
        band_hashes = minhashes.reshape(-1, self.band_rows).sum(axis=1)
        set_keys = np.stack(
            [sum_runs(shingles, offsets), sum_runs(mix64(shingles), offsets)], axis=1
        )
        return struct_array(
            n_shingles=np.diff(offsets),
            set_key=binary_array(16 * row_offsets, set_keys),
            bands=list_array(self.bands * row_offsets, band_hashes.view(np.int64)),
            sketch=list_array(
                self.sketch_bits // 64 * row_offsets, self._fold(minhashes)
            ),
        )

    def _sample(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's minimum under each random permutation, hashed with the permutation's seed."""
        seeds = mix64(np.arange(1, self.samples + 1))
        elements = shingles.astype(np.uint32) | 1
        nonempty_sets = np.flatnonzero(np.diff(offsets))
        minima = np.zeros((self.samples, len(offsets) - 1), np.uint64)
        for row, multiplier in zip(minima, seeds.astype(np.uint32) | 1):
            row[nonempty_sets] = np.minimum.reduceat(
                elements * multiplier, offsets[nonempty_sets]
            )
        return mix64(minima.T + seeds)

    def _fold(self, minhashes: np.ndarray) -> np.ndarray:
        """Build odd sketches (Mitzenmacher et al., 2014). Each hash flips a bit, so shared hashes cancel under XOR."""
        bits = (minhashes % self.sketch_bits).astype(
            np.int64
        ) + self.sketch_bits * np.arange(len(minhashes))[:, None]
        flip_counts = np.bincount(
            bits.ravel(), minlength=self.sketch_bits * len(minhashes)
        )
        return np.packbits(flip_counts % 2 == 1).view(np.int64)

    def estimate(self, sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from the Hamming distances between sketches."""
        hamming_distances = np.bitwise_count(
            (sketch ^ other_sketches).view(np.uint64)
        ).sum(axis=-1)
        bit_correlation = np.maximum(1 - 2 * hamming_distances / self.sketch_bits, 1e-9)
        return 1 + self.sketch_bits / (4 * self.samples) * np.log(bit_correlation)

    def lowest_estimate(self) -> float:
        """Return the threshold minus ``margin`` standard errors, accounting for sampling and bit collisions."""
        load_factor = 2 * self.samples * (1 - self.threshold) / self.sketch_bits
        sampling_variance = self.threshold * (1 - self.threshold) / self.samples
        sketch_variance = (
            self.sketch_bits
            * (math.expm1(4 * load_factor) - 4 * load_factor)
            / (4 * self.samples) ** 2
        )
        return self.threshold - self.margin * math.sqrt(
            sampling_variance + sketch_variance
        )

    def verify(self, batch: pa.RecordBatch) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return an approximate matcher that uses only sketches and accepts every potentially similar pair."""
        sketches = batch["sketch"].flatten().to_numpy().reshape(len(batch), -1)
        cutoff = self.lowest_estimate()
        return lambda row, candidates: candidates[
            self.estimate(sketches[row], sketches.take(candidates, axis=0)) >= cutoff
        ]

    def confirm(self, batch: pa.RecordBatch) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a matcher that checks exact Jaccard similarity for the pairs that pass the sketch filter."""
        sketch_filter = self.verify(batch)
        threshold = Fraction(str(self.threshold))
        shingles, offsets = self.shingle_sets(batch["text"])
        shingle_ids = pc.dictionary_encode(shingles).indices.to_numpy()
        sizes = np.diff(offsets)

        def filter_by_jaccard(row: int, candidates: np.ndarray) -> np.ndarray:
            candidates = sketch_filter(row, candidates)
            if not len(candidates):
                return candidates
            in_row = np.zeros(len(shingle_ids), bool)
            in_row[shingle_ids[offsets[row] : offsets[row + 1]]] = True
            overlap = sum_runs(
                in_row[
                    shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
                ],
                lengths_to_offsets(sizes[candidates]),
            )
            return candidates[
                overlap * threshold.denominator
                >= (sizes[row] + sizes[candidates] - overlap) * threshold.numerator
            ]

        return filter_by_jaccard


def find_near_duplicates(
    docs: DataFrame, method: MinHash = MinHash(), block_shingles: int = 1 << 19
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for every row.

    Each text is represented by its distinct word shingles after ASCII lowercasing; a text shorter than a shingle
    counts as one shingle. Sets are linked if their Jaccard similarity meets the threshold, and ``component_id`` is
    the smallest ``doc_id`` in the connected component. ``kept`` is true for every row with that id, including
    duplicate rows. Null texts and texts without words have empty sets and are never linked. ``component_id`` is null
    only if all ids in the component are null. Other columns are ignored, and empty input returns no rows. Texts are
    never truncated; a task holds about twice ``block_shingles`` shingles at a time, unless a single text is longer.
    """
    rows = _with_representatives(docs, method, block_shingles)
    rows = rows.select(
        "key.doc_id", "n_shingles", col("survivor.doc_id").alias("component_id")
    )
    return rows.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, method: MinHash = MinHash(), block_shingles: int = 1 << 19
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with the smallest id and all its columns."""
    keep_flags = _with_representatives(docs, method, block_shingles).selectExpr(
        "key", "key = survivor AS kept"
    )
    return filter_kept_rows(docs, document_key(), keep_flags)


def _with_representatives(
    docs: DataFrame, method: MinHash, block_shingles: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and the key of its component's representative (``survivor``)."""
    signature = batch_udf(method.signatures, _SIGNATURE_TYPE)("text")
    signatures = materialize_and_cleanup(
        docs.select(document_key().alias("key"), signature.alias("signature")).select(
            "key", "signature.*"
        )
    )
    # Deduplicate identical shingle sets so that each is searched only once.
    sort_key = struct(isnull("key.doc_id"), "key")
    sets = first_per_group(signatures.filter("n_shingles > 0"), ["set_key"], [sort_key])
    sets = materialize_and_cleanup(
        sets.withColumn("node", monotonically_increasing_id())
    )

    def with_texts(nodes: DataFrame) -> DataFrame:
        texts = deduplicate_by_key(
            docs.select("doc_id", "text"), document_key(), among=nodes
        )
        return nodes.join(texts.select("key", "row.text"), "key")

    candidates = materialize_and_cleanup(
        _find_candidate_groups(
            sets, method.shared_bands, block_shingles // _SKETCH_WEIGHT
        )
    )
    entries = candidates.select(
        explode("groups").alias("group"), "node", "centrality", "sketch"
    )
    if not (skewed_candidates := candidates.filter("is_crowded")).isEmpty():
        prefix_groups = _prefix_filter_groups(
            with_texts(skewed_candidates.selectExpr("0L AS group", "node", "key")),
            method,
        )
        entries = entries.union(
            prefix_groups.join(skewed_candidates, "node").select(
                "subgroup", *entries.columns[1:]
            )
        )

    # Cluster by sketch first. No match crosses these clusters, so each text is shuffled to only one of them.
    sketch_components = link_within_groups(
        entries.withColumn("weight", lit(_SKETCH_WEIGHT)), method.verify, block_shingles
    )
    clusters = sketch_components.union(
        sketch_components.selectExpr("component AS node", "component").distinct()
    ).toDF("node", "group")
    weight = (col("n_shingles") + _SKETCH_WEIGHT).alias("weight")
    members = clusters.join(candidates, "node").select(
        "group", "node", weight, "centrality", "sketch", "key"
    )
    members = with_texts(materialize_and_cleanup(members)).drop("key")
    prefix_filter = functools.partial(_prefix_filter_groups, method=method)
    components = link_within_groups(
        members, method.confirm, block_shingles, prefix_filter
    )

    sets = sets.join(components, "node", "left").selectExpr(
        "set_key", "key", "coalesce(component, node) AS component"
    )
    representatives = sets.groupBy("component").agg(
        F.min(sort_key)["key"].alias("survivor")
    )
    set_representatives = attach(sets, representatives, ["component"]).select(
        "set_key", "survivor"
    )
    return signatures.join(set_representatives, "set_key", "left").selectExpr(
        "key", "n_shingles", "coalesce(survivor, key) AS survivor"
    )


def _find_candidate_groups(
    sets: DataFrame, shared_bands: int, max_bucket_size: int
) -> DataFrame:
    """Return the sets that may have a near duplicate, with the ``groups`` in which to compare them.

    LSH buckets with identical members form one group. Each set skips its ``shared_bands - 1`` largest buckets,
    since a pair that shares ``shared_bands`` buckets is still compared in the smallest. A set with a remaining bucket
    larger than ``max_bucket_size`` is flagged ``is_crowded`` and must be matched with other flagged sets separately.
    """
    entries = sets.select("node", explode("bands").alias("bucket"))
    shared_buckets = entries.join(_group_by_shared_value(entries, "bucket"), "bucket")
    buckets_by_node = shared_buckets.groupBy("node").agg(
        sort_array(collect_list(struct("size", "group"))).alias("buckets"),
        F.sum("size").alias("centrality"),
    )
    probed_buckets = F.slice("buckets", 1, size("buckets") - (shared_bands - 1))
    candidates = buckets_by_node.filter(size("buckets") >= shared_bands).select(
        "node",
        "centrality",
        array_distinct(
            F.filter(probed_buckets, lambda bucket: bucket["size"] <= max_bucket_size)[
                "group"
            ]
        ).alias("groups"),
        exists(probed_buckets, lambda bucket: bucket["size"] > max_bucket_size).alias(
            "is_crowded"
        ),
    )
    return candidates.join(sets.select("node", "key", "n_shingles", "sketch"), "node")


def _prefix_filter_groups(texts: DataFrame, method: MinHash) -> DataFrame:
    """Split groups by prefix filtering (Xiao et al., 2008) and return ``group, subgroup, node``.

    Similar texts in a group always share a subgroup. With shingles sorted by ascending frequency within the group,
    a pair's overlap is bounded by the suffix length (``left``) from its first common shingle, and earlier shingles
    only add to the union. This prunes texts that share a bucket because of boilerplate but otherwise differ too much.
    """

    def shingle_sets(texts: pa.Array) -> pa.ListArray:
        shingles, offsets = method.shingle_sets(texts)
        return list_array(offsets, shingles.view(np.int64))

    sets = materialize_and_cleanup(
        texts.select(
            "group",
            "node",
            batch_udf(shingle_sets, "array<bigint>")("text").alias("shingles"),
        )
    )
    entries = sets.selectExpr(
        "(group, node) AS node", "bigint(size(shingles)) AS n", "shingles"
    )
    entries = entries.selectExpr("node", "n", "explode(shingles)").selectExpr(
        "node", "n", "col ^ node.group AS hash"
    )
    shared_counts = count_by(
        entries.join(_group_by_shared_value(entries, "hash"), "hash"),
        ["node", "n", "size", "group"],
        "n_alike",
    )
    suffix_lengths = shared_counts.selectExpr(
        "*", "sum(n_alike) OVER (PARTITION BY node ORDER BY size DESC, group) AS left"
    )
    threshold = Fraction(str(method.threshold))
    prefixes = materialize_and_cleanup(
        suffix_lengths.filter(
            col("left") * threshold.denominator >= col("n") * threshold.numerator
        )
    )
    min_positions = prefixes.groupBy("group").agg(expr("min(n - left) AS least_before"))
    can_link = (
        col("left") * threshold.denominator
        >= expr("n + least_before") * threshold.numerator
    )
    candidate_prefixes = attach(prefixes, min_positions, ["group"]).filter(can_link)
    return candidate_prefixes.selectExpr("node.group", "group AS subgroup", "node.node")


def _group_by_shared_value(entries: DataFrame, value_col: str) -> DataFrame:
    """Return the node count (``size``) and node set hash (``group``) for each value shared by multiple nodes."""
    groups = entries.groupBy(value_col).agg(
        count("*").alias("size"), bit_xor(xxhash64("node")).alias("group")
    )
    return materialize_and_cleanup(groups.filter("size > 1"))
