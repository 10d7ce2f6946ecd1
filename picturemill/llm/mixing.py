"""Mix sources according to target weights, producing shards of fixed-length word blocks.

Each source's documents are packed, in pseudorandom order, into one stream that is split into blocks. Every output
shard samples how many of its slots each source fills. A pseudorandom permutation maps a source's n-th slot to a
block, with a new permutation for each epoch. All of this operates on indices; the text is only brought in by the
final join.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline_outer,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from picturemill.llm.arrays import GOLDEN_RATIO, concat_ranges, mix64
from picturemill.llm.corpus import (
    SPACE,
    WORD,
    document_key,
    bind_once,
    deduplicate_by_key,
    materialize_and_cleanup,
    text_or_empty,
)
from picturemill.operators.grouping import (
    attach,
    repartition_for_compute,
    with_position,
    with_running_total,
)

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Number of shards sampled by one task, called a *run*. Each run gets its exact share of every source.
_RUN_SHARDS = 64
# Each source's documents are sorted in at most 2**16 chunks of about this many rows each.
_CHUNK_ROWS = 64

_SLOTS_SCHEMA = "shard bigint, slot bigint, source_id bigint, epoch bigint, block bigint, length bigint"


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up each source's weight by name."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(default)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_position(sources, [asc_nulls_last("source")])
        return ranked.withColumn(
            "weight", lit(list(weights))[(col("position") - 1) % len(weights)]
        )

    return add_weights


@dataclass(frozen=True)
class SourceMixture:
    """A sampled mixture, represented as materialized tables of indices into ``docs``."""

    docs: DataFrame
    # key, size, source_id, source_size, target, and the row's ``start`` offset in its source's stream.
    layout: DataFrame
    # The block assigned to each slot of each shard, and how many of its words are used.
    slots: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """Return the document spans in each slot: ``n_words`` words starting at the zero-based ``first_word``."""
        block_words = self.block_words
        blocks_expr = f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words})) AS block"
        doc_blocks = self.layout.filter("size > 0").selectExpr(
            "key", "source_id", "start", "size", blocks_expr
        )
        span_start = f"greatest(block * {block_words}, start)"
        span_end = f"least(block * {block_words} + length, start + size)"
        spans = doc_blocks.join(self.slots, ["source_id", "block"]).filter(
            f"{span_start} < {span_end}"
        )
        return spans.selectExpr(
            "*",
            f"{span_start} - start AS first_word",
            f"{span_end} - {span_start} AS n_words",
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken`` per input row; ``taken`` sums words over all epochs."""
        join_keys = ["source_id", "start", "size"]
        sampled_counts = (
            self.pieces().groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
        )
        joined = attach(self.layout, sampled_counts, join_keys, "left")
        return joined.selectExpr(
            "key.doc_id", "size", "source_size", "target", "coalesce(taken, 0) AS taken"
        )

    def blocks(self) -> DataFrame:
        """Return the training sequences as ``shard, slot, source, doc_ids, text``, with newlines between documents."""
        spans = collect_list(struct("shard", "slot", "first_word", "n_words")).alias(
            "stretches"
        )
        doc_spans = self.pieces().groupBy("key", "start").agg(spans)
        doc_spans = doc_spans.join(
            deduplicate_by_key(
                self.docs.select("doc_id", "text", "source"), _source_document_key()
            ),
            "key",
        )

        def add_span_texts(words: Column) -> Column:
            return transform(
                "stretches",
                lambda span: span.withField("text", _extract_excerpt(words, span)),
            )

        excerpts = doc_spans.select(
            "start",
            "row.doc_id",
            "row.source",
            inline_outer(bind_once(_words_with_whitespace(), add_span_texts)),
        )
        sorted_excerpts = sort_array(collect_list(struct("start", "doc_id", "text")))
        slot_excerpts = excerpts.groupBy("shard", "slot", "source").agg(
            sorted_excerpts.alias("parts")
        )
        text = array_join("parts.text", "\n").alias("text")
        return slot_excerpts.select(
            "shard", "slot", "source", col("parts.doc_id").alias("doc_ids"), text
        )

    def documents(self) -> DataFrame:
        """Return the mixture in the input schema, with one row per document and epoch in which it is sampled.

        The text is unchanged if the epoch uses all of it. Otherwise it holds the sampled spans, joined by newlines.
        """
        spans = sort_array(collect_list(struct("first_word", "n_words")))
        doc_epochs = self.pieces().groupBy("key", "start", "size", "epoch")
        doc_epochs = materialize_and_cleanup(
            doc_epochs.agg(
                when(F.sum("n_words") < col("size"), spans).alias("stretches")
            )
        )
        joined = doc_epochs.join(
            deduplicate_by_key(self.docs, _source_document_key(), among=doc_epochs),
            "key",
        )

        def concat_excerpts(words: Column) -> Column:
            return array_join(
                transform("stretches", lambda span: _extract_excerpt(words, span)), "\n"
            )

        text = when(isnull("stretches"), col("row.text")).otherwise(
            bind_once(_words_with_whitespace(), concat_excerpts)
        )
        return joined.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> SourceMixture:
    """Sample ``budget`` times the word count of ``docs``, allocated across the values of ``source`` by weight.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by weight. Each
    source contributes exactly its target, rounded to a whole word, and no word is reused until its entire source has
    been used. Only the last block of an epoch can be partial. The same rows and ``seed`` give the same mixture in any
    input order: documents are packed by a hash of seed, id, text and source, ties are broken by id, and duplicate
    rows are adjacent.

    A null source is treated like any other. Null and empty texts have size 0 and are never sampled. Every row counts
    as a document, even if it is a duplicate or its ``doc_id`` is null. Other columns only appear in
    ``SourceMixture.documents``. A long text spans as many blocks as it needs, and empty input gives an empty mixture.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("bigint")
    doc_sizes = materialize_and_cleanup(
        docs.select(
            _source_document_key().alias("key"), "source", word_count.alias("size")
        )
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_rows")
    )
    sources = materialize_and_cleanup(
        sources.withColumn("source_id", monotonically_increasing_id())
    )
    sources = _with_targets(weight_fn(sources), budget, max_epochs)

    doc_sizes = attach(doc_sizes, sources, ["source"]).withColumn(
        "order", xxhash64(lit(seed), "key")
    )
    chunk = expr(f"floor((order >> 48) * least(source_rows / {_CHUNK_ROWS << 16}, 1))")
    packed = with_running_total(
        doc_sizes, ["source_id"], chunk, ["order", "key"], "size", "end"
    )
    layout = materialize_and_cleanup(
        packed.selectExpr(
            "key", "size", "source_id", "source_size", "target", "end - size AS start"
        )
    )
    return SourceMixture(
        docs,
        layout,
        materialize_and_cleanup(
            _sample_slots(sources, block_words, shard_blocks, seed)
        ),
        block_words,
    )


def _source_document_key() -> Column:
    return document_key("source")


def _words_with_whitespace() -> Column:
    return regexp_extract_all("row.text", lit(f"{WORD}{SPACE}*"), 0)


def _extract_excerpt(words: Column, span: Column) -> Column:
    return rtrim(
        array_join(F.slice(words, span.first_word + 1, span.n_words), ""),
        lit(string.whitespace),
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weight = col("weight").cast("double")
    max_words = col("source_size") * max_epochs
    level = 0.0
    while True:
        is_uncapped = weight * level < max_words
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_uncapped, 0).otherwise(max_words)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(is_uncapped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(weight * level, max_words))
        level = next_level


def _sample_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a source block to each slot of each shard.

    Randomness is keyed on ``lot``, a seeded hash of the source name, because ``source_id`` depends on partitioning.
    """
    source_hash_expr = f"xxhash64({seed}, source) AS lot"
    targets = sources.selectExpr(
        "source_id", source_hash_expr, "source_size", "bigint(rint(target)) AS words"
    ).filter("words > 0")
    blocks_per_epoch = ceil(col("source_size") / block_words)
    quota = expr("words div source_size") * blocks_per_epoch + ceil(
        expr("words % source_size") / block_words
    )
    targets = targets.withColumn("quota", quota)
    n_runs = max(
        1,
        math.ceil(
            (targets.agg(F.sum("quota")).first()[0] or 0) / (_RUN_SHARDS * shard_blocks)
        ),
    )
    with_part_counts = targets.withColumn("parts", least("quota", lit(n_runs)))
    allocations = with_part_counts.selectExpr(
        "*", "explode(sequence(1, parts)) AS part"
    ).selectExpr(
        f"pmod(part * {n_runs} div parts + hash(lot), {n_runs}) AS run",
        *targets.columns,
        "quota * (part - 1) div parts AS first",
        "quota * part div parts AS end",
    )

    def sample_run(allocation: pa.Table) -> pa.Table:
        allocation = {
            name: column.to_numpy()
            for name, column in zip(allocation.column_names, allocation.sort_by("lot"))
        }
        run = int(allocation["run"][0])
        quotas = allocation["end"] - allocation["first"]
        slot_sources = sample_slot_sources(
            quotas, shard_blocks, np.random.default_rng([seed, run])
        )
        source_positions = np.empty_like(slot_sources)
        source_positions[np.argsort(slot_sources, kind="stable")] = concat_ranges(
            allocation["first"], quotas
        )

        source_id, size, target_words = (
            allocation[name][slot_sources]
            for name in ("source_id", "source_size", "words")
        )
        epoch, index = np.divmod(source_positions, -(-size // block_words))
        # Keep a source's partial block last in each epoch, so the number of words before any slot is known.
        block = index.copy()
        is_full = index < size // block_words
        keys = mix64(allocation["lot"][slot_sources] + epoch)
        block[is_full] = permute(
            index[is_full], size[is_full] // block_words, keys[is_full]
        )
        length = np.minimum(
            block_words,
            np.minimum(size, target_words - epoch * size) - index * block_words,
        )
        shard, slot = np.divmod(np.arange(len(slot_sources)), shard_blocks)
        columns = [shard * n_runs + run, slot, source_id, epoch, block, length]
        return pa.table(
            columns, names=[field.split()[0] for field in _SLOTS_SCHEMA.split(",")]
        )

    return (
        repartition_for_compute(allocations, "run")
        .groupBy("run")
        .applyInArrow(sample_run, _SLOTS_SCHEMA)
    )


def sample_slot_sources(
    quotas: np.ndarray, shard_blocks: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the source index of each slot, in shard order.

    Each shard's counts are multinomial, weighted by the remaining quotas. Draws that exceed a quota are resampled.
    """
    remaining, slot_sources = quotas.copy(), []
    while remaining.any():
        counts = np.zeros_like(quotas)
        while n_unfilled := min(shard_blocks - counts.sum(), remaining.sum()):
            sampled = np.minimum(
                rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
            )
            counts += sampled
            remaining -= sampled
        slot_sources.append(rng.permutation(np.repeat(np.arange(len(quotas)), counts)))
    return np.concatenate(slot_sources)


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``, without a lookup table.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        round_keys = keys[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(6):
            round_keys = round_keys + GOLDEN_RATIO
            left, right = right, left ^ (mix64(right + round_keys) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
