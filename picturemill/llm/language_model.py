"""Score texts with a causal self-attention subword language model trained on the corpus itself."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from picturemill.llm.arrays import (
    WIDE_BATCH_BYTES,
    batch_udf,
    binary_array,
    unpack_binary_array,
    split_batches_by_size,
    list_array,
)
from picturemill.llm.attention import Architecture, AttentionNetwork
from picturemill.llm.tokens import DictionaryEncodedWords, Tokens
from picturemill.llm.training import train_on_shards
from picturemill.scratch import scratch_folder
from picturemill.sources.stored import StoredTable

# Matches a word and its leading space.
_WORD_PIECE_PATTERN = " [^ ]*"
_ID_DTYPE = np.dtype("<u2")
_STEPS_PER_SHARD, _SMALLEST_STEP = 256, 1024
_MIN_MIXING_ROUNDS = 4
# Above this many splits, a full scan per split costs more than first writing the ids partitioned by split.
_MOST_SCANS = 4


class SubwordTokenizer:
    """Encodes the words of a text with a byte-level subword vocabulary, after lowercasing A-Z.

    Token ids are assigned in byte order, so tokens with a common prefix share a branch of the output tree.
    """

    def __init__(self, vocabulary: list[bytes]):
        if len(vocabulary) > np.iinfo(_ID_DTYPE).max:
            raise ValueError("subword ids must fit into 16 bits")
        self.vocabulary = vocabulary
        self.id_of_rank = np.argsort(np.argsort(np.array(vocabulary, object))).astype(
            _ID_DTYPE
        )
        self.opens_word = np.array([token.startswith(b" ") for token in vocabulary])
        self._encoding = None

    def ids(self, text: Column | str = "text") -> Column:
        """Return the token ids of the full text, packed as 16-bit integers. A null text has no tokens."""
        return batch_udf(self.spell, "binary", 2 * WIDE_BATCH_BYTES)(text)

    def spell(self, texts: pa.Array) -> pa.BinaryArray:
        return self.spell_words(Tokens(texts, lower=True).numbered())

    def spell_words(self, words: DictionaryEncodedWords) -> pa.BinaryArray:
        """Return packed token ids per text, encoding each distinct word once in a single tokenizer call."""
        if self._encoding is None:
            ranks = {token: rank for rank, token in enumerate(self.vocabulary)}
            self._encoding = tiktoken.Encoding(
                "words",
                pat_str=_WORD_PIECE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        joined_words = pc.binary_join(
            list_array([0, len(words.distinct)], words.distinct), " "
        )[0].as_py()
        ranks = self._encoding.encode_to_numpy(
            " " + joined_words, disallowed_special=()
        )
        word_offsets = np.append(np.flatnonzero(self.opens_word[ranks]), len(ranks))
        encoded_words = binary_array(
            word_offsets * _ID_DTYPE.itemsize, self.id_of_rank[ranks]
        )
        data, offsets = unpack_binary_array(encoded_words.take(words.numbers))
        return binary_array(offsets[words.offsets], data)


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and the offsets of the texts within them."""
    data, offsets = unpack_binary_array(packed)
    return np.frombuffer(data, _ID_DTYPE), offsets // _ID_DTYPE.itemsize


@dataclass(frozen=True)
class LanguageModel:
    network: AttentionNetwork
    weights: np.ndarray

    def score(self, ids: Column | str = "ids") -> Column:
        """Return the log10 probability of a text's tokens plus EOS, or of EOS alone for a null or empty text.

        Rows are scored independently. Long texts pass through the network in fixed-size steps.
        """

        def language_model_score(packed: pa.Array) -> pa.Array:
            return pa.array(
                self.network.log10_likelihoods(self.weights, *unpack_ids(packed))
            )

        return batch_udf(language_model_score, "double")(ids)


def train_language_model(
    texts: DataFrame,
    tokenizer: SubwordTokenizer,
    architecture: Architecture = Architecture(),
    mixings: int | None = None,
    shard_tokens: int = 1 << 23,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> LanguageModel:
    """Train for one epoch on ``texts``, which must have ``doc_id`` and ``ids`` and is scanned several times.

    The texts are hashed into ``mixings`` splits, one per parameter mixing round. Each round trains parallel tasks on
    about ``shard_tokens`` tokens each and averages their weights before the next begins. By default the number of
    rounds grows with the corpus; see ``default_mixing_rounds``. Duplicate rows count each time, and other columns are
    ignored. With no training text, all subwords are equally likely. The default architecture is small enough to train
    on over half a million tokens per second on one CPU core.
    """
    texts = texts.select("ids", xxhash64(lit(seed), "doc_id", "ids").alias("order"))
    counts = _count_ids(texts, len(tokenizer.vocabulary) + 1)
    network = AttentionNetwork(architecture, counts)
    mixings = mixings or default_mixing_rounds(counts.sum(), shard_tokens)
    split_tokens = counts.sum() / mixings
    n_shards = max(1, math.ceil(split_tokens / shard_tokens))
    step_tokens = max(_SMALLEST_STEP, split_tokens / n_shards / _STEPS_PER_SHARD)

    def train_shard(state: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for batch in split_batches_by_size(batches, "ids"):
            for inputs, targets in network.steps(
                *unpack_ids(batch["ids"]), step_tokens
            ):
                network.learn(state, inputs, targets, learning_rate)

    weights = network.initial_weights(seed)
    state = np.stack([weights, np.zeros_like(weights)])
    for split in _split_texts(texts, mixings):
        state = train_on_shards(split, n_shards, state, train_shard)
    return LanguageModel(network, state[0])


def default_mixing_rounds(n_tokens: float, shard_tokens: int) -> int:
    """Scale rounds with the cube root of the shard count, so more data adds sequential steps as well as replicas."""
    return max(_MIN_MIXING_ROUNDS, round(math.cbrt(n_tokens / shard_tokens)))


def _split_texts(texts: DataFrame, n_splits: int) -> list[DataFrame]:
    bucketed = texts.withColumn("part", pmod(xxhash64("order"), lit(n_splits)))
    if n_splits > _MOST_SCANS:
        table = StoredTable(
            texts.sparkSession, scratch_folder(texts.sparkSession, "parts")
        )
        bucketed = table.write(bucketed.hint("rebalance", "part"), ["part"])
    return [
        bucketed.filter(col("part") == split_id).drop("part")
        for split_id in range(n_splits)
    ]


def _count_ids(texts: DataFrame, vocab_size: int) -> np.ndarray:
    """Count the occurrences of each token id, including one EOS token per text."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches_by_size(batches, "ids"):
            counts += np.bincount(unpack_ids(batch["ids"])[0], minlength=vocab_size)
            counts[-1] += len(batch)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})

    partial_counts = texts.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["n"].to_numpy(), vocab_size)
