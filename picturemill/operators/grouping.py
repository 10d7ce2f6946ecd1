"""Joins, rankings and running totals that tolerate heavily skewed keys."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from picturemill.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_BITS = 33


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def count_by(df: DataFrame, keys: Order, output_col: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def total(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery, usable in expressions on any other DataFrame."""
    return df.select(count("*")).scalar()


def attach(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, using null-safe equality on the join keys.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from a shuffle,
    which an aggregate on the same key does not. The null-safe comparison gives each side its own shuffle.
    """
    renamed = lookup.withColumnsRenamed({key: f"_{key}" for key in keys})
    condition = expr(" AND ".join(f"`{key}` <=> `_{key}`" for key in keys))
    return df.join(renamed, condition, how).drop(*(f"_{key}" for key in keys))


def repartition_for_compute(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to full parallelism before a step that is compute-heavy relative to its input size."""
    return df.repartition(_get_parallelism(df.sparkSession), *keys)


def _get_parallelism(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
        spark.sparkContext.defaultParallelism,
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so each task contributes at most ``k`` rows per group.
    """
    return df.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ).filter(f"{rank} <= {k}")


def first_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")


def first_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order``, with a 1-based ``position`` as the first column."""
    columns = [*order, *(name for name in df.columns if name not in order)]
    head = (
        df.orderBy(*order)
        .limit(n)
        .agg(sort_array(collect_list(struct(*columns))).alias("head"))
    )
    return head.select(posexplode("head")).selectExpr("pos + 1 AS position", "col.*")


def most_frequent(
    value_col: str, count_col: str, condition: Column | None = None
) -> Column:
    """Build an aggregate that selects the value with the highest count, breaking ties by smallest value."""
    sort_key = struct(-col(count_col), value_col)
    return F.min(sort_key if condition is None else when(condition, sort_key))[
        value_col
    ]


def with_position(
    df: DataFrame, order: Order, output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number in ``order`` without moving all rows to a single partition.

    Rows are numbered within each partition of a distributed sort, then offset by the sizes of earlier partitions.
    """
    numbered = materialize(
        df.orderBy(*order).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    sizes = dict(count_by(numbered, [partition_id]).collect())
    offsets = itertools.accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[partition_id]
    return numbered.withColumn(
        output_col, offset + col("_place") % (1 << _ROW_BITS)
    ).drop("_place")


def with_range_chunks(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition by ``order`` and add a non-decreasing ``chunk`` ID. Chunks are similar in size; ties share one.

    Spark resamples the range boundaries on every action, so materialize anything derived from the IDs in one action.
    """
    return df.repartitionByRange(_get_parallelism(df.sparkSession), *order).withColumn(
        "chunk", spark_partition_id()
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Order,
    amount_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``amount_col`` per group, partitioning the window by chunk to avoid sorting whole groups.

    ``chunk`` must be non-decreasing in ``order``.
    """
    df = df.withColumn("chunk", chunk)
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*keys, "chunk")
        .agg(F.sum(amount_col).alias("subtotal"))
        .select(
            *keys,
            "chunk",
            coalesce(F.sum("subtotal").over(offset_window), lit(0)).alias("offset"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "chunk")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        attach(df, offsets, [*keys, "chunk"])
        .withColumn(output_col, col("offset") + F.sum(amount_col).over(running_window))
        .drop("chunk", "offset")
    )
