"""Queries that run each operator with production settings on a data directory's full ``documents`` or ``embeddings``.

Every document query returns one row per input row. Rows with a null ``doc_id`` are never held out.
"""

from __future__ import annotations

import hashlib
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    format_string,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    trim,
)

from picturemill.llm.arrays import (
    WIDE_BATCH_BYTES,
    batch_udf,
    binary_array,
    unpack_list_array,
    struct_array,
)
from picturemill.llm.bpe import BytePairCodec, read_vocabulary
from picturemill.llm.corpus import (
    in_fold,
    read_documents,
    read_labels,
    read_table,
    collapse_whitespace,
)
from picturemill.llm.exact_dedup import find_exact_duplicates
from picturemill.llm.importance import fit_importance, importance_resample
from picturemill.llm.language_model import SubwordTokenizer, train_language_model
from picturemill.llm.mixing import cyclic_weights, mix_sources
from picturemill.llm.near_dedup import find_near_duplicates
from picturemill.llm.personal_data import BASE_KINDS, find_personal_data
from picturemill.llm.quality_classifier import train_quality_classifier
from picturemill.llm.quality_rules import COUNTS, apply_quality_rules
from picturemill.llm.simhash import find_simhash_duplicates
from picturemill.llm.substring_dedup import remove_repeated_passages
from picturemill.llm.toxicity import train_toxicity_model
from picturemill.llm.unigrams import compute_unigram_scores
from picturemill.llm.vector_codes import compress_vectors
from picturemill.operators.grouping import attach

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
VOCABULARY = "byte_bpe_50k.tiktoken"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# (held-out fold index, number of folds)
CLASSIFIER_HOLDOUT = (0, 5)
LANGUAGE_MODEL_HOLDOUT = (2, 7)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used per document in a corpus-sized mix with source weights 5, 2, 1, 5, ..."""
    return mix_sources(
        read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS)
    ).usage()


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return tokenize(read_documents(spark, data_dir)).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training without the held-out labels."""
    docs = read_documents(spark, data_dir)
    classifier = train_quality_classifier(
        docs, read_training_labels(spark, data_dir, "quality")
    )
    return docs.select("doc_id", classifier.score().alias("score")).select(
        *_prediction_columns(QUALITY_THRESHOLD)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and toxic spans, training without the held-out labels."""
    docs = read_documents(spark, data_dir)
    scored = train_toxicity_model(
        docs, read_training_labels(spark, data_dir, "toxic")
    ).score(docs)
    return scored.select(
        *_prediction_columns(TOXICITY_THRESHOLD),
        _format_spans(col("passages"), "start", "end").alias("passages"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with a five-word shingle similarity of at least 0.75."""
    return find_near_duplicates(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under attention and unigram models fit on the training folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    tokenizer = SubwordTokenizer(read_vocabulary(MULTILINGUAL_VOCABULARY))
    texts, baseline = compute_unigram_scores(
        docs, ~held_out, "doc_id", spell=tokenizer.spell_words
    )
    model = train_language_model(texts.filter(~held_out), tokenizer)
    scored = texts.select("row", "doc_id", model.score().alias("score")).join(
        baseline, "row"
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), *baseline.drop("row").columns, "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a digest of those matched by the fixed base rules."""
    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span.is_base)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        sha2(_format_spans(base_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(spans, "kind", "start", "end").alias("spans"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, symbols and repetitions, and flag outliers for its language and source."""
    rule_results = apply_quality_rules(read_documents(spark, data_dir))
    failed_rules = array_join("broken_rules", ",").alias("broken_rules")
    return rule_results.select("doc_id", *COUNTS, "base_failed", "kept", failed_rules)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalized text."""
    result = find_exact_duplicates(read_documents(spark, data_dir))
    return result.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    digest = sha2(trim(collapse_whitespace("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-byte code per valid embedding, with per-vector and per-label squared error and a codebook digest."""
    compressed = compress_vectors(read_table(spark, data_dir, "embeddings"), "label")
    digest = hashlib.sha256(
        ",".join(map(str, compressed.codebooks.ravel().tolist())).encode()
    ).hexdigest()
    label_errors = compressed.rows.groupBy("label").agg(
        F.sum("error").alias("label_error")
    )
    code = array_join(
        transform("codes", lambda index: format_string("%02x", index)), ""
    ).alias("code")
    return attach(compressed.rows, label_errors, ["label"]).select(
        "vec_id", code, "error", "label_error", lit(digest).alias("codebooks_sha256")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, linking pairs within Hamming distance 4."""
    result = find_simhash_duplicates(read_documents(spark, data_dir))
    return result.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark texts, and rank those selected for the 25% sample."""
    docs = read_documents(spark, data_dir)
    return importance_resample(
        docs, fit_importance(docs, read_table(spark, data_dir, "benchmark"))
    )


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_labels(spark, data_dir, column).filter(~in_fold(*CLASSIFIER_HOLDOUT))


def tokenize(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols`` and the token ``ids``, with digests for downstream verification."""
    codec = BytePairCodec(read_vocabulary(VOCABULARY))

    # Encode and decode in a single UDF, since each additional UDF would need another Python worker per task.
    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = codec.encode_batch(texts)
        flat_ids, offsets = unpack_list_array(ids)
        packed = binary_array(4 * offsets, flat_ids.astype("<u4"))
        return struct_array(ids=ids, packed=packed, decoded=codec.decode_batch(ids))

    round_trip = batch_udf(
        encode_and_decode,
        "struct<ids:array<int>,packed:binary,decoded:binary>",
        WIDE_BATCH_BYTES,
    )("text")
    return docs.select("doc_id", *passthrough_cols, round_trip.alias("trip")).select(
        "doc_id",
        *passthrough_cols,
        "trip.ids",
        size("trip.ids").cast("bigint").alias("n_tokens"),
        sha2("trip.packed", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def equivalent_sql(name: str) -> str:
    """Load the named brute-force DuckDB reference query over ``documents``."""
    return (resources.files("picturemill.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [
        "doc_id",
        in_fold(*CLASSIFIER_HOLDOUT).alias("held_out"),
        "score",
        predicted,
    ]


def _format_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )
