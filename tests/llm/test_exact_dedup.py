import itertools

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from picturemill.llm import exact_dedup, queries
from tests.llm.corpora import as_documents
from tests.support.tables import assert_same_rows, collect_rows

TEXTS = [
    "".join(letters)
    for length in range(8)
    for letters in itertools.product("a😀", repeat=length)
]


def test_duplicate_groups_match_sql_grouping_by_normalised_text(
    spark, corpus_dir, by_sql
):
    assert_same_rows(
        collect_rows(queries.exact_duplicates(spark, corpus_dir)),
        by_sql("exact_duplicates"),
    )


def test_skewed_blocks_get_consistent_ids_at_every_level(spark):
    texts = TEXTS + TEXTS[::3] + [TEXTS[-1]] * 200
    result = exact_dedup.find_exact_duplicates(
        as_documents(spark, texts), block_chars=2, crowd=3
    )
    expected = [
        (doc_id, texts.index(text), texts.count(text))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(collect_rows(result.select("doc_id", "keep_id", "group_size")))
        == expected
    )


def test_text_ids_are_unique_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: (F.hash(*columns) % 2).cast("bigint")
    )
    monkeypatch.setattr(F, "sha2", lambda *_: lit("00"))
    text_ids = exact_dedup.assign_text_ids(
        as_documents(spark, TEXTS), block_chars=3, crowd=1000
    )
    assert len(set(collect_rows(text_ids.select("level", "name")))) == len(TEXTS)
