"""Select documents that resemble a target corpus by importance resampling on hashed n-grams (Xie et al., 2023).

A document's weight is the mean log probability ratio of its features. The sum uses bit-sliced arithmetic (O'Neil and
Quass, 1997): bit plane ``i`` holds bit ``i`` of each value, so the dot product of counts and log ratios is the sum,
over all pairs of planes, of the popcount of their AND times their two place values. This arithmetic is exact.
"""

from __future__ import annotations

import itertools
import math
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    expr,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    when,
)

from picturemill.llm.arrays import (
    batch_udf,
    unpack_binary_array,
    split_batches_by_size,
    offsets_to_run_ids,
    find_run_offsets,
    struct_array,
)
from picturemill.llm.corpus import materialize_and_cleanup
from picturemill.operators.grouping import with_position

# Words are runs of digits, letters and non-ASCII bytes. This table lowercases A-Z and maps non-word bytes to spaces.
_WORD_BYTES = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that buckets space-joined n-grams of 1 to ``longest`` words by their CRC-32."""

    buckets: int = 10_000
    longest: int = 2

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket of every n-gram, ordered by text, and the word count of each text."""
        data, offsets = unpack_binary_array(texts)
        data = data.translate(_WORD_BYTES)
        checksums = []
        n_words = []
        for start, end in itertools.pairwise(offsets.tolist()):
            words = data[start:end].split()
            n_words.append(len(words))
            # Compute each n-gram's checksum incrementally from that of its (n-1)-gram prefix.
            prefix_checksums = itertools.repeat(0)
            for prefix_length in range(self.longest):
                ngram_checksums = list(
                    map(zlib.crc32, words[prefix_length:], prefix_checksums)
                )
                checksums += ngram_checksums
                prefix_checksums = map(
                    zlib.crc32, itertools.repeat(b" "), ngram_checksums
                )
        return np.array(checksums, np.int64) % self.buckets, np.array(n_words, np.int64)

    def n_features(self, n_words: np.ndarray) -> np.ndarray:
        return sum(
            np.maximum(n_words - prefix_length, 0)
            for prefix_length in range(self.longest)
        )

    def count(self, texts: DataFrame) -> np.ndarray:
        """Count the n-grams per bucket across ``texts``. Each task pre-aggregates to one count per bucket."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for batch in split_batches_by_size(batches):
                counts += np.bincount(
                    self.of_texts(batch["text"])[0], minlength=self.buckets
                )
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        partial_counts = texts.select("text").mapInArrow(
            count_partition, "bucket bigint, n bigint"
        )
        buckets, sums = partial_counts.groupBy("bucket").sum("n").toArrow().columns
        totals = np.zeros(self.buckets, np.int64)
        totals[buckets.to_numpy()] = sums.to_numpy()
        return totals


class BitSlicedLogRatios:
    """Per-bucket integer log ratios stored as two's complement bit planes; the last has a negative place value."""

    def __init__(self, log_ratios: np.ndarray):
        self.width = math.ceil(len(log_ratios) / 64)
        bit_indices = np.arange(int(abs(log_ratios).max()).bit_length() + 1)
        bits = (
            np.pad(log_ratios, (0, -len(log_ratios) % 64)) >> bit_indices[:, None] & 1
        )
        self.planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
        self.place_values = (
            np.where(bit_indices == bit_indices[-1], -1, 1) << bit_indices
        )

    def totals(self, buckets: np.ndarray, n_features: np.ndarray) -> np.ndarray:
        """Sum the log ratios for each text. ``n_features`` gives each text's number of entries in ``buckets``."""
        text_indices = np.repeat(np.arange(len(n_features)), n_features)
        flat_indices, counts = np.unique(
            text_indices * (64 * self.width) + buckets, return_counts=True
        )
        totals = np.zeros(len(n_features), np.int64)
        for bit_index in range(int(counts.max(initial=0)).bit_length()):
            text_indices, planes = self._planes(
                flat_indices[counts >> bit_index & 1 == 1]
            )
            for ratio_plane, place_value in zip(self.planes, self.place_values):
                popcounts = np.bitwise_count(planes & ratio_plane).sum(
                    axis=1, dtype=np.int64
                )
                totals[text_indices] += popcounts * (place_value << bit_index)
        return totals

    def _planes(self, flat_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert sorted, flattened (text, bucket) indices to distinct text indices and a bucket bitmap for each."""
        text_indices, buckets = np.divmod(flat_indices, 64 * self.width)
        offsets = find_run_offsets(text_indices)
        planes = np.zeros((len(offsets) - 1) * self.width, np.uint64)
        np.add.at(
            planes,
            offsets_to_run_ids(offsets) * self.width + buckets // 64,
            1 << (buckets % 64).astype(np.uint64),
        )
        return text_indices[offsets[:-1]], planes.reshape(-1, self.width)


@dataclass(frozen=True)
class ImportanceModel:
    """Hashed n-gram model. ``gains`` holds each bucket's target-to-corpus log probability ratio, in millinats."""

    features: HashedNgrams
    gains: np.ndarray

    def weigh(self, text: Column | str = "text") -> Column:
        """Return a struct ``n_words, n_features, weight``; weight is the floored mean log ratio, 0 without features."""
        features = self.features
        log_ratios = BitSlicedLogRatios(self.gains)

        def compute_weights(texts: pa.Array) -> pa.StructArray:
            buckets, n_words = features.of_texts(texts)
            n_features = features.n_features(n_words)
            weight = log_ratios.totals(buckets, n_features) // np.maximum(n_features, 1)
            return struct_array(n_words=n_words, n_features=n_features, weight=weight)

        return batch_udf(
            compute_weights, "struct<n_words:bigint,n_features:bigint,weight:bigint>"
        )(text)


def fit_importance(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit log ratios from the ``text`` column of both DataFrames, with add-one smoothing. Either may be empty."""
    corpus_counts, target_counts = (
        features.count(texts) + 1 for texts in (docs, target)
    )
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return ImportanceModel(
        features, np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios])
    )


def importance_resample(
    docs: DataFrame,
    model: ImportanceModel,
    share: float = 0.25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Return ``doc_id, n_features, weight, score, rank`` for every row; ``rank`` is null unless the row is sampled.

    ``score`` is the weight plus Gumbel noise from a hash of seed and id, so the top scores form a deterministic sample
    without replacement. The sample size is ``share`` of the rows with at least ``min_words`` words, rounded down. Ties
    are broken by ascending id, nulls last. A null id is hashed as an empty string, and duplicate rows are ranked
    separately. Null texts count as empty, long texts are not truncated, other columns are ignored, and empty input
    returns no rows.
    """
    ranked = _rank_by_score(_score_documents(docs, model, min_words, seed), share)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def sample_documents(
    docs: DataFrame,
    model: ImportanceModel,
    share: float = 0.25,
    min_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Return the rows ``importance_resample`` selects, unchanged and with all columns, regardless of their names.

    Only the scores are sorted. The last sampled row's sort key is then used as a filter, so no text is shuffled. If
    the cutoff falls among duplicate rows, only the sampled number of copies is kept.
    """
    scored = _score_documents(
        docs, model, min_words, seed, struct("*").alias("document")
    )
    sort_key = expr(
        "struct(-score AS shortfall, doc_id IS NULL AS is_unnamed, doc_id, n_features, row)"
    )
    sampled = _rank_by_score(scored.drop("document"), share).filter("rank IS NOT NULL")
    cutoff = materialize_and_cleanup(
        sampled.agg(F.max(sort_key).alias("place"))
    ).scalar()
    return scored.filter(~col("is_short") & (sort_key <= cutoff)).select("document.*")


def _score_documents(
    docs: DataFrame,
    model: ImportanceModel,
    min_words: int,
    seed: int,
    *extra_cols: Column,
) -> DataFrame:
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        2**32
    )
    score = col("weight") + floor(-1000 * log(-log(uniform)))
    weighted = (
        docs.select("doc_id", *extra_cols, model.weigh().alias("weighed"))
        .select("*", "weighed.*")
        .drop("weighed")
    )
    # A unique row id lets the sort spread any number of duplicate rows across tasks, avoiding skew.
    sort_cols = {
        "score": score,
        "is_short": col("n_words") < min_words,
        "row": monotonically_increasing_id(),
    }
    return materialize_and_cleanup(weighted.withColumns(sort_cols))


def _rank_by_score(scored: DataFrame, share: float) -> DataFrame:
    sample_size = math.floor(
        scored.filter("NOT is_short").count() * Fraction(str(share))
    )
    ranked = with_position(
        scored,
        ["is_short", desc("score"), asc_nulls_last("doc_id"), "n_features", "row"],
    )
    return ranked.withColumn(
        "rank", when(col("position") <= sample_size, col("position"))
    )
