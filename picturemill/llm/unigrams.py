"""A corpus-wide unigram model with add-one smoothing, used as the baseline for language-model scores."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from picturemill.llm.arrays import (
    WIDE_BATCH_BYTES,
    batch_udf,
    split_batches_by_size,
    hash_values,
    list_array,
    sum_runs,
    struct_array,
)
from picturemill.llm.corpus import materialize_and_cleanup
from picturemill.llm.tokens import DictionaryEncodedWords, Tokens

_LOOKUP_TYPE = (
    "struct<n_words:bigint,n_known:bigint,mass:double,rare:array<bigint>,ids:binary>"
)

WordEncoder = Callable[[DictionaryEncodedWords], pa.BinaryArray]


def count_words(docs: DataFrame, is_training: Column) -> DataFrame:
    """Return the training ``count`` and corpus ``total`` per ``word``, a 64-bit hash of the ASCII-lowercased word."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, size=2 * WIDE_BATCH_BYTES):
            tokens = Tokens(batch["text"], lower=True)
            hashes = tokens.hashes().view(np.int64)
            train_mask = np.repeat(
                batch["is_training"].to_numpy(zero_copy_only=False), tokens.counts
            )
            unique_hashes, total_counts = np.unique(hashes, return_counts=True)
            held_out_hashes, held_out_counts = np.unique(
                hashes[~train_mask], return_counts=True
            )
            train_counts = total_counts.copy()
            train_counts[
                np.searchsorted(unique_hashes, held_out_hashes)
            ] -= held_out_counts
            yield pa.record_batch(
                {"word": unique_hashes, "count": train_counts, "total": total_counts}
            )

    texts = docs.select("text", is_training.eqNullSafe(True).alias("is_training"))
    partial_counts = texts.mapInArrow(
        count_partition, "word bigint, count bigint, total bigint"
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("count", "total"))
    )


def compute_unigram_scores(
    docs: DataFrame,
    is_training: Column,
    *passthrough_cols: Column | str,
    spell: WordEncoder | None = None,
    common: int = 1 << 22,
) -> tuple[DataFrame, DataFrame]:
    """Score every row, and materialize its ``passthrough_cols`` and the word ``ids`` encoded by ``spell``.

    Returns two DataFrames with the join key ``row``: one with those columns, and one with
    ``n_tokens, n_known, train_tokens, base_score``.

    A text's tokens are its words plus an end-of-text token; a null text has only the latter. The score is the
    sum of ``log10((c + 1) / (N + V + 1))`` over its tokens, where ``c`` is the token's count, ``N`` the total
    token count and ``V`` the vocabulary size, all taken from the rows matching ``is_training``. Duplicate rows
    are counted and scored separately, and empty input produces empty output.

    Words with a relative frequency above ``1 / common`` go in an in-memory lookup table in each task, which
    has fewer than ``common`` entries. All other words are joined, so the vocabulary can be any size and the
    join has no hot keys.
    """
    word_counts = materialize_and_cleanup(count_words(docs, is_training))
    totals = word_counts.agg(
        F.sum("count"), count_if(col("count") > 0), F.sum("total")
    ).first()
    n_train_words, n_distinct_words, n_total_words = (value or 0 for value in totals)
    n_end_tokens = docs.where(is_training).count()
    lookup_udf = _make_lookup_udf(
        word_counts.where(col("total") > n_total_words / common)
        .select("word", "count")
        .toArrow(),
        spell,
    )

    rows = docs.select(
        struct(*passthrough_cols).alias("carried"), lookup_udf("text").alias("found")
    )
    rows = materialize_and_cleanup(
        rows.select("carried", "found.*", monotonically_increasing_id().alias("row"))
    )
    rare_words = rows.select("row", explode("rare").alias("word")).join(
        word_counts.where("count > 0"), "word"
    )
    rare_words = rare_words.groupBy("row").agg(
        expr("count(*) AS rare_known"), expr("sum(log10(count + 1)) AS rare_mass")
    )
    log_normalizer = math.log10(
        n_train_words + n_end_tokens + n_distinct_words + (n_end_tokens > 0) + 1
    )
    n_tokens = col("n_words") + 1
    scores = rows.join(rare_words, "row", "left").select(
        "row",
        n_tokens.alias("n_tokens"),
        (col("n_known") + zeroifnull("rare_known") + int(n_end_tokens > 0)).alias(
            "n_known"
        ),
        lit(n_train_words + n_end_tokens).cast("bigint").alias("train_tokens"),
        (
            col("mass")
            + zeroifnull("rare_mass")
            + math.log10(n_end_tokens + 1)
            - n_tokens * log_normalizer
        ).alias("base_score"),
    )
    return rows.select("row", "carried.*", "ids"), scores


def _make_lookup_udf(
    common: pa.Table, spell: WordEncoder | None
) -> Callable[..., Column]:
    """Build a UDF that sums the smoothed log counts of a text's words in ``common`` and lists the other words' hashes."""
    word_index = pd.Index(common["word"].to_numpy())
    log_counts = np.log10(np.append(common["count"].to_numpy(), 0) + 1)

    def look_up_words(texts: pa.Array) -> pa.StructArray:
        words = Tokens(texts, lower=True).numbered()
        hashes = hash_values(words.distinct).view(np.int64)
        lookup_idx = word_index.get_indexer(hashes)
        rare_idx = np.flatnonzero((lookup_idx < 0).take(words.numbers))
        word_log_counts = log_counts[lookup_idx].take(words.numbers)
        return struct_array(
            n_words=np.diff(words.offsets),
            n_known=sum_runs(word_log_counts > 0, words.offsets),
            mass=sum_runs(word_log_counts, words.offsets),
            rare=list_array(
                np.searchsorted(rare_idx, words.offsets),
                hashes[words.numbers[rare_idx]],
            ),
            ids=spell(words) if spell else pa.nulls(len(texts), pa.binary()),
        )

    return batch_udf(look_up_words, _LOOKUP_TYPE, 2 * WIDE_BATCH_BYTES)
