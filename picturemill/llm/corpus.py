"""Document table readers, plus native Spark expressions and transformations shared by several operators."""

from __future__ import annotations

import collections
import contextlib
import functools
import operator
import threading
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    crc32,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from picturemill.llm.id_filter import split_by_ids
from picturemill.operators.grouping import first_per_group
from picturemill.scratch import materialize
from picturemill.session import configure, set_defaults
from picturemill.sources.filesystem import escape_glob

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_refcounts: collections.Counter[SparkSession] = collections.Counter()
_shuffle_cleanup_lock = threading.Lock()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's session defaults and cap the Arrow batch size to fit small executors."""
    return set_defaults(
        configure(spark), {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return configure_session(spark).read.parquet(
        escape_glob(f"{data_dir}/{table}.parquet")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and one column of the labels table, aliased as ``label``."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space. Most texts take a fast path that skips the regex."""

    def collapse_runs(col: Column) -> Column:
        return when(
            contains_any(col, ["  ", *"\t\v\f\r"]),
            regexp_replace(col, f"{SPACE}+", " "),
        ).otherwise(col)

    return bind_once(replace(text, lit("\n"), lit(" ")), collapse_runs)


def contains_any(text: Column, parts: Iterable[str]) -> Column:
    return functools.reduce(operator.or_, map(text.contains, parts))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it inside a lambda."""
    return transform(array(value), func)[0]


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def document_key(*content: Column | str) -> Column:
    """Build a non-null join key that distinguishes rows with the same ``doc_id`` but different content."""
    # Match the key's stored type so that joins need no cast, which would shuffle the texts a second time.
    return struct("doc_id", xxhash64("text", *content)).cast(
        "struct<doc_id:bigint,content:bigint>"
    )


def deduplicate_by_key(
    docs: DataFrame, key: Column, among: DataFrame | None = None
) -> DataFrame:
    """Return one row per ``key``, with all input columns in the struct ``row``.

    If ``among``, a materialized table, is given, only its keys are returned. A Bloom filter on the ``doc_id`` of
    those keys then keeps nearly all other texts out of the shuffle.
    """
    if among is None:
        keyed = _to_keyed_rows(docs, key)
    else:
        candidates, _ = split_by_ids(docs, among.select("key.doc_id"))
        keyed = _to_keyed_rows(candidates, key).join(
            among.select("key"), "key", "left_semi"
        )
    return first_per_group(keyed, ["key"], [to_json(F.col("row").dropFields("text"))])


def filter_kept_rows(docs: DataFrame, key: Column, keep_flags: DataFrame) -> DataFrame:
    """Return one unchanged row of ``docs`` for each ``key`` marked ``kept`` in ``keep_flags``.

    ``keep_flags`` must have one row per input row. Rows whose id is definitely unaffected are not shuffled. The rest
    are anti-joined against the keys with rows to drop, and only keys that also keep a row need deduplicating.
    """
    key_stats = keep_flags.groupBy("key").agg(
        F.max("kept").alias("kept"), count("*").alias("n")
    )
    affected_keys = materialize_and_cleanup(
        key_stats.filter("n > 1 OR NOT kept").drop("n")
    )
    candidates, unaffected = split_by_ids(docs, affected_keys.select("key.doc_id"))
    df = _to_keyed_rows(unaffected, key).union(
        _to_keyed_rows(candidates, key).join(affected_keys, "key", "left_anti")
    )
    if not (duplicate_keys := affected_keys.filter("kept")).isEmpty():
        df = df.union(deduplicate_by_key(docs, key, among=duplicate_keys))
    return df.select("row.*")


def _to_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    return docs.select(key.alias("key"), struct("*").alias("row"))


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and delete its upstream shuffle files.

    Spark would otherwise keep them until the next garbage collection, so disk usage would accumulate across steps.
    """
    with shuffles_released(df.sparkSession):
        return materialize(df)


@contextlib.contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup while any thread is in this context, unless the user has set it explicitly."""
    with _shuffle_cleanup_lock:
        owns_conf = (
            _shuffle_cleanup_refcounts[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        )
        if owns_conf:
            _shuffle_cleanup_refcounts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            _shuffle_cleanup_refcounts[spark] -= owns_conf
            if owns_conf and not _shuffle_cleanup_refcounts[spark]:
                spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
