import itertools
import random
import statistics

import pyarrow as pa
import pytest

from picturemill.llm import queries, substring_dedup
from picturemill.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import as_documents, words_of
from tests.support.settings import configured
from tests.support.tables import assert_same_rows, collect_rows


def test_removed_passages_match_brute_force_sql(spark, corpus_dir, by_sql):
    assert_same_rows(
        collect_rows(queries.repeated_passages(spark, corpus_dir)),
        by_sql("repeated_passages"),
    )


def test_preserves_remaining_whitespace_and_matches_windows_against_original_text(
    spark,
):
    texts = ["a b c a b c", " x\ty a  b\nc d\n", "b c d", "é a b c"]
    rows = sorted(
        remove_repeated_passages(as_documents(spark, texts), window=3).collect()
    )
    assert [(row.text, list(map(tuple, row.removed))) for row in rows] == [
        ("a b c a b c", []),
        (" x\ty d\n", [(2, 5)]),
        ("", [(0, 3)]),
        ("é ", [(1, 4)]),
    ]


@pytest.mark.parametrize(("bucket_bytes", "fan_out"), [(1 << 23, 1024), (700, 3)])
def test_intervals_are_maximal_across_batches_partitions_and_fan_outs(
    spark, monkeypatch, bucket_bytes, fan_out
):
    monkeypatch.setattr(substring_dedup, "FAN_OUT", fan_out)
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcdef", k=rng.randrange(40))) for _ in range(200)]
    seen, expected = set(), []
    for words in map(words_of, texts):
        windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        removed = sorted(
            {
                start + offset
                for start, window in enumerate(windows)
                if window in seen
                for offset in range(5)
            }
        )
        runs = [
            [pos for _, pos in run]
            for _, run in itertools.groupby(
                enumerate(removed), lambda pair: pair[1] - pair[0]
            )
        ]
        expected.append([(run[0], run[-1] + 1) for run in runs])
        seen.update(windows)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        rows = remove_repeated_passages(
            as_documents(spark, texts).repartition(3, "text"), 5, bucket_bytes
        ).collect()
    assert [list(map(tuple, row.removed)) for row in sorted(rows)] == expected


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark, monkeypatch):
    def count_windows(bucket, unpack=substring_dedup._unpack_windows):
        return pa.table(
            {
                "doc_id": [
                    len(unpack(bucket["firsts"])) + len(unpack(bucket["later"]))
                ],
                "hash": [0],
            }
        )

    monkeypatch.setattr(
        substring_dedup, "_repeats", lambda bucket: count_windows(bucket)
    )
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id", "concat('a b c d e f g h i j k l m ', id) AS text"
    )
    sizes = [
        row[0]
        for row in substring_dedup.find_repeated_windows(docs, 13, 200_000).collect()
    ]
    assert len(sizes) > 30 and sum(sizes) == 400_000
    assert max(sizes) < 1.1 * statistics.median(sizes)
