import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from picturemill.llm import bpe, queries
from picturemill.llm.perfect_hash import PerfectHash
from tests.llm.corpora import as_documents
from tests.support.tables import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def ranks():
    return {
        token: rank
        for rank, token in enumerate(bpe.read_vocabulary(queries.VOCABULARY))
    }


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_round_trip_digests_match_tiktoken_and_original_text(
    spark, corpus_dir, documents, library
):
    def expected_summary(text):
        ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    result = queries.byte_pair_round_trip(spark, corpus_dir)
    assert_same_rows(
        collect_rows(result),
        [(doc_id, *expected_summary(text or "")) for doc_id, text, *_ in documents],
    )


def test_tokenization_matches_tiktoken_across_unicode_ranges(spark, ranks, library):
    characters = [
        chr(code)
        for code in [
            *range(0x800),
            *range(0x2000, 0x2200),
            0x3000,
            0x4E00,
            0xFEFF,
            0x1F600,
        ]
    ]
    texts = [f"a{char}{char} {char}1 \n{char}'s  {char}" for char in characters] + [
        "ab" * 20_000,
        " " * 3000,
        "-" * 999,
    ]
    codec = bpe.BytePairCodec(list(ranks))
    encoded = as_documents(spark, texts).withColumn("ids", codec.encode())
    for text, ids, decoded in encoded.select(
        "text", "ids", codec.decode("ids")
    ).collect():
        assert (ids, decoded) == (library.encode_ordinary(text), text.encode())


def test_exact_vocabulary_match_is_used_even_if_unreachable_by_merges(spark):
    codec = bpe.BytePairCodec([bytes([byte]) for byte in range(256)] + [b"abc"])
    assert as_documents(spark, ["abc,abcd"]).select(codec.encode()).first()[0] == [
        256,
        *b",abcd",
    ]


def test_heap_merge_matches_naive_lowest_rank_merge(ranks):
    @given(
        st.binary(min_size=1, max_size=30)
        | st.text("aeht =", min_size=1, max_size=60).map(str.encode)
    )
    @settings(deadline=None)
    def check(piece):
        parts = [bytes([byte]) for byte in piece]
        while pairs := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]:
            _, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        assert np.frombuffer(bpe.merge_bytes(ranks, piece), np.int32).tolist() == [
            ranks[part] for part in parts
        ]

    check()


@pytest.mark.parametrize("size", [1, 2, 5, 300, 50_256])
def test_hash_is_minimal_and_perfect(ranks, size):
    keys = pa.array(list(ranks)[:size], pa.binary())
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == table.find(keys).tolist() == list(range(size))
    assert table.find(pa.array([b"", b"no such token", b"!\0"])).tolist() == [
        -1,
        -1,
        -1,
    ]


def test_rejects_vocabulary_with_missing_bytes_or_duplicates():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.BytePairCodec([b"a"])
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash(pa.array([b"a", b"a"]))
