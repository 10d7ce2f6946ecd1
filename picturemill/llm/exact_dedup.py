"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972), using only native Spark expressions.

Texts are split into blocks, which are sorted to give each distinct block an integer id (the ``name`` column). Adjacent
ids are paired and assigned new ids, level by level, until each text has a single id. Two texts end with the same id at
the same level if and only if they are equal. Hashes are used to partition the blocks, never to decide equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract_all,
    sha2,
    shiftleft,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from picturemill.llm.corpus import (
    filter_kept_rows,
    materialize_and_cleanup,
    collapse_whitespace,
    text_or_empty,
)
from picturemill.operators.grouping import attach, count_by, union_all

# A block id is the bucket number followed by _RANK_BITS bits for the block's rank within the bucket.
_BUCKETS, _RANK_BITS = 1 << 22, 40
# Hot blocks (more than ``crowd`` occurrences) are salted across _SALTS buckets. Only the most frequent blocks cause
# skew, so salting at most _CROWDED_BLOCKS of them bounds the broadcast size without affecting results.
_SALTS, _CROWDED_BLOCKS = 1 << 14, 1 << 12


def find_exact_duplicates(
    docs: DataFrame, block_chars: int = 4096, crowd: int = 256
) -> DataFrame:
    """Group identical texts and return ``doc_id, keep_id, group_size, kept, digest`` for every input row.

    Texts are compared after collapsing whitespace, with null treated as empty; ``digest`` is the SHA-256 of the
    normalised text. Exactly one row per group is ``kept``: the one with the smallest ``doc_id`` (nulls last), which
    becomes ``keep_id``. Duplicate rows are each counted and each get an output row. Other columns are ignored, and
    empty input returns no rows. Texts of any length are compared in full: the text is shuffled once, and each
    doubling of the maximum length adds one level of integer ids.
    """
    text_ids = assign_text_ids(docs, block_chars, crowd)
    groups = text_ids.groupBy("level", "name").agg(
        F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    df = attach(text_ids, groups, ["level", "name"])
    # Explode in two steps so that a heavily duplicated row never produces one huge array.
    df = df.withColumn("first_copy", explode(expr("sequence(1, copies, 65536)")))
    df = df.withColumn(
        "copy", explode(expr("sequence(first_copy, least(first_copy + 65535, copies))"))
    )
    return df.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AND copy = 1 AS kept",
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, **kwargs: int) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns and the original text unchanged."""
    keep_flags = find_exact_duplicates(docs, **kwargs).select(
        struct("doc_id", "digest").alias("key"), "kept"
    )
    return filter_kept_rows(
        docs, struct("doc_id", _digest(_normalize_text())), keep_flags
    )


def assign_text_ids(docs: DataFrame, block_chars: int, crowd: int) -> DataFrame:
    """Return the text id (``level, name``) and number of ``copies`` for each distinct ``doc_id, digest``."""
    texts = docs.select("doc_id", _normalize_text().alias("text"))
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{block_chars}}}+"), 0)
    chunks = when(octet_length("text") > block_chars, chunks).otherwise(array("text"))
    blocks = texts.select(
        "doc_id", _digest(col("text")), chunks.alias("blocks")
    ).withColumn("length", size("blocks"))
    # The array is never empty. A plain explode would make Spark normalise each text two more times to check that.
    blocks = blocks.selectExpr(
        "*", "1L AS copies", "posexplode_outer(blocks) AS (place, block)"
    ).drop("blocks")

    levels = [_assign_block_ids(blocks, crowd)]
    max_blocks = levels[0].agg(F.max("length")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(_assign_pair_ids(levels[-1].filter("length > 1")))
    text_ids = union_all(
        df.filter("length = 1").withColumn("level", lit(level))
        for level, df in enumerate(levels)
    )
    return materialize_and_cleanup(
        text_ids.groupBy("doc_id", "digest", "level", "name").agg(
            F.sum("copies").alias("copies")
        )
    )


def _normalize_text() -> Column:
    return collapse_whitespace(text_or_empty())


def _digest(text: Column) -> Column:
    """Return the SHA-256 that separates the blocks of rows sharing a ``doc_id``. Not used to compare documents."""
    return unhex(sha2(text, 256)).alias("digest")


def _assign_block_ids(blocks: DataFrame, crowd: int) -> DataFrame:
    """Replace each ``block`` with an id (``name``) built from its bucket and its sort rank within that bucket.

    Assigning ids with a window shuffles the text only once. A hot block is salted across many buckets and then
    takes the smallest id assigned to it in any of them.
    """
    other_cols = blocks.drop("block").columns
    blocks = blocks.withColumn("hash", xxhash64("block"))
    hot_keys = (
        count_by(blocks, ["hash"])
        .filter(col("n") > crowd)
        .orderBy(desc("n"), "hash")
        .limit(_CROWDED_BLOCKS)
    )
    is_hot = col("n").isNotNull()
    salt = when(is_hot, pmod(xxhash64("doc_id", "place"), lit(_SALTS)))
    bucketed = blocks.join(broadcast(hot_keys), "hash", "left")
    bucketed = bucketed.withColumn(
        "bucket", pmod(xxhash64("hash", salt), lit(_BUCKETS))
    )

    block_id = shiftleft("bucket", _RANK_BITS) + dense_rank().over(
        Window.partitionBy("bucket").orderBy("block")
    )
    ids = materialize_and_cleanup(
        bucketed.select(
            *other_cols,
            block_id.alias("name"),
            when(is_hot, col("block")).alias("block"),
        )
    )
    canonical_ids = (
        ids.filter("block IS NOT NULL")
        .groupBy("block")
        .agg(F.min("name").alias("agreed"))
    )
    ids = ids.join(broadcast(canonical_ids), "block", "left")
    return materialize_and_cleanup(
        ids.select(*other_cols, coalesce("agreed", "name").alias("name"))
    )


def _assign_pair_ids(ids: DataFrame) -> DataFrame:
    """Build the next level by sorting and numbering distinct pairs of adjacent ids. A leftover id pairs with null."""
    grouped = ids.groupBy(
        "doc_id",
        "digest",
        expr("(length + 1) >> 1 AS length"),
        expr("place >> 1 AS place"),
    )
    pair = struct(
        *(F.max(when(col("place") % 2 == side, col("name"))) for side in (0, 1))
    )
    pairs = grouped.agg(
        expr("sum(copies) FILTER (WHERE place % 2 = 0) AS copies"), pair.alias("pair")
    )
    distinct_pairs = pairs.select("pair").distinct().sortWithinPartitions("pair")
    return materialize_and_cleanup(
        attach(
            pairs,
            distinct_pairs.withColumn("name", monotonically_increasing_id()),
            ["pair"],
        ).drop("pair")
    )
