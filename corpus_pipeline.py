"""Build a tokenized training mix from raw documents: quality filtering, deduplication, source mixing, encoding.

Each stage takes a session, the previous stage's output, and the data directory. All stages process texts of any
length without truncation, drop columns outside the document schema, and return no rows for empty input. Rows are
never dropped for having a null id, language or source. The two deduplication stages keep one of each set of
duplicate rows; the other stages treat each row as a separate document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from picturemill.llm.corpus import (
    DOCUMENT_COLUMNS,
    configure_session,
    read_documents,
    shuffles_released,
)
from picturemill.llm.exact_dedup import drop_exact_duplicates
from picturemill.llm.mixing import cyclic_weights, mix_sources
from picturemill.llm.near_dedup import drop_near_duplicates
from picturemill.llm.quality_classifier import train_quality_classifier
from picturemill.llm.queries import (
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    tokenize,
    read_training_labels,
)
from picturemill.scratch import IterationCheckpointer, short_lived_scratch
from picturemill.sources.stored import StoredTable


def _prepare_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Configure the session, since any stage may run first, and select only the document columns."""
    configure_session(spark)
    return docs.select(*DOCUMENT_COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the labels in ``sf_dir``. Null text is treated as empty."""
    docs = _prepare_documents(spark, docs)
    return train_quality_classifier(
        docs, read_training_labels(spark, sf_dir, "quality")
    ).keep(docs, QUALITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that match up to whitespace, keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(_prepare_documents(spark, docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id. Texts without words never match."""
    return drop_near_duplicates(_prepare_documents(spark, docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target word shares. A document may appear up to three times, truncated, or not at all.

    Texts without words are always dropped. ``n_chars`` is recomputed from the output text.
    """
    mixed = mix_sources(
        _prepare_documents(spark, docs), cyclic_weights(SOURCE_WEIGHTS)
    ).documents()
    return mixed.withColumn("n_chars", length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and digests of the ids and decoded text. Null text yields no tokens."""
    return tokenize(_prepare_documents(spark, docs), "lang", "source")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, removing each stage's intermediate tables when it finishes.

    If ``output`` is set, each result is saved there under its stage name, and a rerun with the same path resumes
    after the last completed stage. Otherwise, each result stays in the shared folder until the next one is written.
    """
    docs = read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    for name, stage in STAGES:
        table = output and StoredTable(spark, f"{output}/{name}")
        if table and table.current():
            docs = table.read()
            continue
        with short_lived_scratch():
            stage_df = stage(spark, docs, sf_dir)
            with shuffles_released(spark):
                docs = (
                    table.write(stage_df) if table else checkpointer.advance(stage_df)
                )
    return docs
