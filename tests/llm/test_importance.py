import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from picturemill.llm.corpus import read_documents
from picturemill.llm.importance import (
    HashedNgrams,
    ImportanceModel,
    BitSlicedLogRatios,
    sample_documents,
    fit_importance,
    importance_resample,
)
from picturemill.llm.queries import importance_sample
from tests.llm.corpora import as_documents, lower_ascii, generate_text
from tests.support.tables import assert_same_rows, collect_rows


def hash_feature_buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    return [
        zlib.crc32(feature.encode()) % 10_000
        for feature in [*words, *map(" ".join, zip(words, words[1:]))]
    ]


def noise_of(doc_id):
    hash_value = int(
        hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[
            :8
        ],
        16,
    )
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 4294967296)))


def reference_importance_scores(documents, target_texts):
    raw_counts = collections.Counter(
        bucket for _, text, *_ in documents for bucket in hash_feature_buckets(text)
    )
    target_counts = collections.Counter(
        bucket for text in target_texts for bucket in hash_feature_buckets(text)
    )
    raw_total = raw_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    rows = []
    for doc_id, text, *_ in documents:
        buckets = hash_feature_buckets(text)
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        rows.append([doc_id, len(buckets), weight, weight + noise_of(doc_id), None])
    eligible = sorted(
        (row for row in rows if row[1] >= 39),
        key=lambda row: (-row[3], row[0] is None, row[0] or 0),
    )
    for rank, row in enumerate(eligible[: 25 * len(eligible) // 100], 1):
        row[4] = rank
    return list(map(tuple, rows))


def test_weights_scores_and_ranks_match_brute_force(spark, corpus_dir, documents):
    target_texts = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
    assert_same_rows(
        collect_rows(importance_sample(spark, corpus_dir)),
        reference_importance_scores(documents, target_texts),
    )


def test_sample_returns_ranked_rows_with_all_columns(spark, corpus_dir):
    docs = read_documents(spark, corpus_dir)
    target = spark.read.parquet(f"{corpus_dir}/benchmark.parquet")
    rows = collect_rows(docs)
    ranked = reference_importance_scores(rows, [row.text for row in target.collect()])
    sampled = sample_documents(docs, fit_importance(docs, target))
    assert sampled.columns == docs.columns
    assert_same_rows(
        collect_rows(sampled), [row for row, (*_, rank) in zip(rows, ranked) if rank]
    )


@pytest.mark.parametrize(("share", "n_drawn"), [(0.05, 0), (0.3, 3), (1, 10)])
def test_sample_size_is_exact_for_duplicate_rows_with_null_ids(spark, share, n_drawn):
    docs = spark.range(10).selectExpr(
        "bigint(NULL) AS doc_id",
        "repeat('a ', 20) AS text",
        "1 AS document",
        "2 AS row",
    )
    sampled = sample_documents(
        docs, ImportanceModel(HashedNgrams(), np.zeros(10_000, int)), share
    )
    assert collect_rows(sampled) == [(None, "a " * 20, 1, 2)] * n_drawn


@settings(deadline=None)
@given(
    st.lists(st.integers(-(2**20), 2**20), min_size=1, max_size=200),
    st.lists(st.integers(0, 3000), min_size=1),
)
def test_bit_sliced_sums_are_exact(log_ratios, lengths):
    log_ratios, rng = np.array(log_ratios), np.random.default_rng(0)
    buckets_per_doc = [rng.integers(0, len(log_ratios), length) for length in lengths]
    totals = BitSlicedLogRatios(log_ratios).totals(
        np.concatenate(buckets_per_doc), np.array(lengths)
    )
    assert totals.tolist() == [log_ratios[buckets].sum() for buckets in buckets_per_doc]


def test_sample_breaks_ties_by_smaller_id_and_excludes_short_texts(spark):
    docs = as_documents(spark, ["a " * (19 + i % 2) for i in range(1000)])
    sampled = importance_resample(
        docs, ImportanceModel(HashedNgrams(), np.zeros(10_000, int)), share=0.58
    ).filter("rank > 0")
    expected = sorted(range(1, 1000, 2), key=lambda doc_id: -noise_of(doc_id))[:290]
    assert [row.doc_id for row in sampled.orderBy("rank").collect()] == expected
    assert len(set(map(noise_of, expected))) < len(expected)


def test_sample_favours_texts_from_target_distribution(spark):
    def generate_target_text(seed):
        return generate_text(seed, 80).translate(str.maketrans("aeiou", "yzqxj"))

    docs = as_documents(
        spark,
        [
            generate_text(seed, 80) if seed % 4 else generate_target_text(seed)
            for seed in range(400)
        ],
    )
    model = fit_importance(
        docs,
        as_documents(spark, [generate_target_text(seed) for seed in range(400, 1000)]),
    )
    sampled_ids = [
        row.doc_id
        for row in importance_resample(docs, model).filter("rank > 0").collect()
    ]
    assert (
        len(sampled_ids) == 100 and sum(doc_id % 4 == 0 for doc_id in sampled_ids) > 50
    )
