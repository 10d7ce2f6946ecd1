"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from picturemill.llm.arrays import (
    GOLDEN_RATIO,
    batch_udf,
    split_batches_by_size,
    offsets_to_run_ids,
    find_run_offsets,
    sum_runs,
)
from picturemill.llm.logistic import sigmoid
from picturemill.llm.tokens import WORDS_AND_PUNCTUATION, Tokens, rolling_hashes
from picturemill.llm.training import (
    MAX_EXAMPLES,
    sample_labelled_examples,
    train_on_shards,
)


@dataclass(frozen=True)
class NgramHasher:
    """Converts texts to sparse vectors of ``2**bits`` hashed n-gram features, followed by a bias feature of 1.

    Case is preserved and runs of punctuation are tokens. A word that repeats the previous word is replaced with a
    sentinel, so repetition is detected regardless of the word. Each value is the square root of the n-gram's relative
    frequency, which gives the n-gram features unit L2 norm at any text length.
    """

    longest: int = 2
    bits: int = 18

    @property
    def size(self) -> int:
        return (1 << self.bits) + 1

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one feature vector per text in CSR format: row offsets, feature indices and values."""
        tokens = Tokens(texts, WORDS_AND_PUNCTUATION)
        token_hashes = _hash_tokens_masking_repeats(tokens)
        flat_indices = [np.arange(1, len(texts) + 1) * self.size - 1]
        ngram_totals = np.zeros(len(texts))
        for length in range(1, self.longest + 1):
            starts, offsets = tokens.windows(length)
            features = rolling_hashes(token_hashes, starts, length) >> (64 - self.bits)
            flat_indices.append(
                offsets_to_run_ids(offsets) * self.size + features.view(np.int64)
            )
            ngram_totals += np.diff(offsets)
        distinct_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, features = np.divmod(distinct_indices, self.size)
        values = np.sqrt(counts / np.maximum(ngram_totals, 1)[rows])
        offsets = find_run_offsets(rows)
        values[offsets[1:] - 1] = 1
        return offsets, features, values


def _hash_tokens_masking_repeats(tokens: Tokens) -> np.ndarray:
    """Hash tokens, using a sentinel for those in a consecutively repeated word. Contiguous tokens form one word."""
    hashes = tokens.hashes()
    rows = offsets_to_run_ids(tokens.offsets)
    word_offsets = find_run_offsets(
        rows, tokens.ends - np.cumsum(tokens.ends - tokens.starts)
    )
    is_first_in_run = np.zeros(len(word_offsets) - 1, bool)
    is_first_in_run[
        find_run_offsets(rows[word_offsets[:-1]], sum_runs(hashes, word_offsets))[:-1]
    ] = True
    return np.where(is_first_in_run.repeat(np.diff(word_offsets)), hashes, GOLDEN_RATIO)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal (McMahan et al., 2013). The state has two rows: adjusted and squared gradient sums."""

    alpha: float = 3.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, grad_sums: np.ndarray, squared_sums: np.ndarray) -> np.ndarray:
        """Compute the weights. L1 regularisation sets those of features with little evidence to exactly 0."""
        return (np.clip(grad_sums, -self.l1, self.l1) - grad_sums) / (
            (self.beta + np.sqrt(squared_sums)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        grad_sums, squared_sums = state.take(features, axis=1)
        weights = self.weights(grad_sums, squared_sums)
        gradient = (sigmoid(weights @ values) - label) * values
        new_squared_sums = squared_sums + gradient**2
        state[0, features] = (
            grad_sums
            + gradient
            - (np.sqrt(new_squared_sums) - np.sqrt(squared_sums)) / self.alpha * weights
        )
        state[1, features] = new_squared_sums


@dataclass(frozen=True)
class QualityClassifier:
    hasher: NgramHasher
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Predict the probability of label 1 from the full text alone. Null and empty texts use only the intercept."""

        def quality_score(texts: pa.Array) -> pa.Array:
            offsets, features, values = self.hasher.vectors(texts)
            return pa.array(sigmoid(sum_runs(self.weights[features] * values, offsets)))

        return batch_udf(quality_score, "double")(text)

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows scoring at least ``threshold`` without a shuffle, preserving all columns and duplicates."""
        return docs.filter(self.score() >= lit(threshold))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    epochs: int = 3,
    shard_examples: int = 8192,
    hasher: NgramHasher = NgramHasher(),
    optimizer: Ftrl = Ftrl(),
) -> QualityClassifier:
    """Fit the classifier to at most ``max_examples`` documents that have a ``label`` in ``labels``.

    Each epoch runs online training in parallel on shards of about ``shard_examples`` rows and averages their states.
    See ``sample_labelled_examples`` for null and duplicate handling. Other columns are ignored. With no training
    examples, every text scores 0.5.
    """

    def train_shard(state: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for batch in split_batches_by_size(batches):
            offsets, features, values = hasher.vectors(batch["text"])
            for (start, end), label in zip(
                itertools.pairwise(offsets), batch["label"].to_pylist()
            ):
                optimizer.update(state, features[start:end], values[start:end], label)

    examples = sample_labelled_examples(docs, labels, max_examples)
    n_shards = max(1, math.ceil(examples.count() / shard_examples))
    state = np.zeros((2, hasher.size))
    for _ in range(epochs):
        examples = examples.withColumn("order", xxhash64("order"))
        state = train_on_shards(examples, n_shards, state, train_shard)
    return QualityClassifier(hasher, optimizer.weights(*state))
