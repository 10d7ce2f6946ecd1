import numpy as np
import pytest
import xxhash

from picturemill.llm.corpus import read_documents
from picturemill.llm.queries import simhash_duplicates
from picturemill.llm.simhash import (
    drop_simhash_duplicates,
    compute_fingerprint,
    link_fingerprints,
    build_candidate_buckets,
)
from tests.llm.corpora import as_documents, lower_ascii, words_of
from tests.support.settings import configured
from tests.support.tables import assert_same_rows, collect_rows


def reference_fingerprint(text):
    words = words_of(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(values, max_distance=4):
    """Label each fingerprint with its connected component, linking pairs within the given Hamming distance."""
    values = np.array(values, np.uint64)
    labels = np.arange(len(values))
    for value in values:
        neighbor_labels = labels[np.bitwise_count(values ^ value) <= max_distance]
        labels[np.isin(labels, neighbor_labels)] = neighbor_labels.min()
    return labels.tolist()


def make_fingerprint_df(spark, values):
    return spark.createDataFrame(
        [(value,) for value in values.view(np.int64).tolist()], "fingerprint bigint"
    )


def cloud(n, flip_probability, seed=0):
    """Generate distinct fingerprints by randomly flipping bits of a fixed base fingerprint."""
    flips = np.random.default_rng(seed).random((n, 64)) < flip_probability
    return np.unique(np.packbits(flips).view(np.uint64) ^ np.uint64(0xF00DFACE12345678))


def test_fingerprints_and_components_match_brute_force(spark, corpus_dir, documents):
    values = [reference_fingerprint(text) for _, text, *_ in documents]
    labels = reference_components(values)
    expected = []
    for (doc_id, *_), value, label in zip(documents, values, labels):
        members = [
            other_id
            for (other_id, *_), other_label in zip(documents, labels)
            if other_label == label and other_id is not None
        ]
        expected.append(
            (
                doc_id,
                f"{value:016x}",
                min(members, default=None),
                doc_id == min(members, default=None),
            )
        )
    assert_same_rows(collect_rows(simhash_duplicates(spark, corpus_dir)), expected)


def test_deduplication_keeps_first_row_of_each_component_unchanged(spark, corpus_dir):
    docs = read_documents(spark, corpus_dir)
    rows = sorted(docs.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0))
    labels = dict(
        zip(
            rows,
            reference_components([reference_fingerprint(row.text) for row in rows]),
        )
    )
    first_ids = {labels[row]: row.doc_id for row in reversed(rows)}
    deduplicated_df = drop_simhash_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        [(labels[row], row.doc_id) for row in deduplicated_df.collect()],
        first_ids.items(),
    )


def test_fingerprint_bit_requires_strict_majority_of_shingles(spark):
    first_hash, second_hash = spark.sql(
        "SELECT xxhash64('a b c d'), xxhash64('b c d É')"
    ).first()
    actual_df = as_documents(spark, ["A  b\nc d", "a b c d É", " "]).select(
        "doc_id", compute_fingerprint()
    )
    assert dict(collect_rows(actual_df)) == {
        0: first_hash,
        1: first_hash & second_hash,
        2: 0,
    }


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(4, 4096), (4, 200), (1, 16), (0, 16)]
)
def test_splitting_oversized_buckets_preserves_components(
    spark, max_distance, bucket_size
):
    values = cloud(2500, 0.07)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "333"}):
        actual = dict(
            collect_rows(
                link_fingerprints(
                    make_fingerprint_df(spark, values), max_distance, bucket_size
                )
            )
        )
    signed = values.view(np.int64)
    labels = np.array(reference_components(values, max_distance))
    component_ids = {
        value: int(signed[labels == label].min())
        for value, label in zip(signed.tolist(), labels)
    }
    assert actual == {
        value: component
        for value, component in component_ids.items()
        if value != component
    }
    assert len(set(labels)) > 100


def test_links_pairs_at_hamming_distance_four_but_not_five(spark):
    rng = np.random.default_rng(1)
    originals = rng.integers(0, 2**64, 600, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, 4 + i % 2, replace=False))
        for i in range(600)
    ]
    pairs = np.stack([originals, originals ^ np.array(flip_masks, np.uint64)], axis=1)
    links_df = link_fingerprints(make_fingerprint_df(spark, pairs.ravel()), 4)
    assert sorted(collect_rows(links_df)) == sorted(
        (max(pair), min(pair)) for pair in pairs.view(np.int64)[::2].tolist()
    )


def test_bucket_size_is_bounded_when_all_fingerprints_share_a_block(spark):
    values = cloud(20_000, 0.5) & np.uint64(
        sum(1 << bit for bit in range(64) if bit % 5)
    )
    bucket_sizes_df = (
        build_candidate_buckets(make_fingerprint_df(spark, values), 4, 100)
        .groupBy("mask", "shared")
        .count()
    )
    max_size, total_entries = bucket_sizes_df.selectExpr(
        "max(count)", "sum(count)"
    ).first()
    assert max_size <= 100 and total_entries == 9 * len(values)
