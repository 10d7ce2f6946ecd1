"""Tests for behaviour shared by the quality classifier and the toxicity model."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from picturemill.llm import queries
from picturemill.llm.training import sample_labelled_examples
from tests.llm.corpora import assign_fold, labelled_corpus, write_corpus
from tests.support.tables import assert_same_rows, collect_rows

CASES = pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)


@CASES
def test_scores_every_row_and_predicts_held_out_labels(
    spark, corpus_dir, documents, query, label, threshold
):
    result = query(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:2] for row in result],
        [(doc_id, assign_fold(doc_id, 5) == 0) for doc_id, *_ in documents],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in result
    )

    labels = pq.read_table(f"{corpus_dir}/labels.parquet").drop_null()
    true_labels = dict(zip(labels["doc_id"].to_pylist(), labels[label].to_pylist()))
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in result
        if row.held_out and row.doc_id in true_labels
    ]
    assert not documents or np.mean(is_correct) >= 0.95


@CASES
def test_scores_ignore_held_out_labels_sources_and_row_order(
    spark, tmp_path_factory, query, label, threshold
):
    docs, labels = labelled_corpus()
    flipped_labels = [
        (i, 1 - quality, 1 - toxic) if assign_fold(i, 5) == 0 else (i, quality, toxic)
        for i, quality, toxic in labels
    ]
    perturbed_docs = [
        (doc_id, text, None, str(doc_id)) for doc_id, text, *_ in reversed(docs)
    ]
    data_dirs = [
        write_corpus(tmp_path_factory.mktemp(label), *corpus)
        for corpus in ((docs, labels), (perturbed_docs, flipped_labels))
    ]
    assert_same_rows(*(collect_rows(query(spark, data_dir)) for data_dir in data_dirs))


def test_sampled_examples_respect_limit_and_use_majority_label(spark):
    docs = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, None), (3, "c")], "doc_id bigint, text string"
    )
    label_rows = [
        (1, 0),
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        *((unmatched_id, 1) for unmatched_id in range(10, 99)),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, label int")
    assert sorted(
        collect_rows(sample_labelled_examples(docs, labels, 2).select("text", "label"))
    ) == [("", 1), ("a", 0)]
    assert sample_labelled_examples(docs, labels, 1).count() == 1
