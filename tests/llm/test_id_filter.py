import collections

import pytest
from pyspark.sql.functions import col

from picturemill.llm.corpus import document_key, filter_kept_rows
from picturemill.llm.id_filter import MAX_WORDS, split_by_ids


def ids_in(rows):
    return collections.Counter(rows.toArrow()["doc_id"].to_pylist())


@pytest.mark.parametrize(
    ("max_words", "most_false"), [(MAX_WORDS, 0.01), (128, 0.25), (4, 1)]
)
def test_filter_has_no_false_negatives_even_when_saturated(
    spark, max_words, most_false
):
    docs = spark.range(-10_000, 10_000).selectExpr(
        "nullif(id, 0) AS doc_id", "'x' AS word", "id AS bits"
    )
    target_ids = docs.filter("bits % 10 = 0").selectExpr("int(doc_id) AS doc_id")
    candidates, unmatched = map(ids_in, split_by_ids(docs, target_ids, max_words))
    assert candidates + unmatched == ids_in(docs)
    assert ids_in(target_ids) <= candidates
    assert candidates.total() - 2000 <= most_false * 18_000


def test_empty_id_set_excludes_all_rows_without_shuffle(spark):
    docs = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, None)], "doc_id bigint, text string"
    )
    candidates, unmatched = split_by_ids(docs, docs.filter("false"))
    assert candidates.isEmpty() and ids_in(unmatched) == {1: 2, None: 1}
    assert (
        "hashpartitioning"
        not in unmatched._jdf.queryExecution().executedPlan().toString()
    )


def test_rows_sharing_id_with_dropped_row_are_filtered_by_document_key(spark):
    rows = [
        (1, "kept"),
        (1, "gone"),
        (2, "kept"),
        (2, "kept"),
        (None, "kept"),
        (None, "gone"),
        (3, "kept"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    keep_flags = docs.select(
        document_key().alias("key"), (col("text") == "kept").alias("kept")
    )
    row_counts = collections.Counter(
        map(tuple, filter_kept_rows(docs, document_key(), keep_flags).collect())
    )
    assert row_counts == {(doc_id, "kept"): 1 for doc_id in (1, 2, 3, None)}
