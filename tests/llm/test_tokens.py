import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from picturemill.llm.arrays import split_batches_by_size
from picturemill.llm.tokens import HASH_BASES, Tokens, rolling_hashes
from tests.llm.corpora import lower_ascii, words_of

TEXTS = st.lists(
    st.none() | st.text("aAbÉ😀\0 \t\n\v\f\r\x1c\xa0", max_size=40), max_size=8
)


@given(TEXTS)
@settings(deadline=None)
def test_tokens_match_regex_tokenizer(texts):
    tokens = Tokens(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    words = tokens.strings().to_pylist()
    assert [words[start:end] for start, end in itertools.pairwise(tokens.offsets)] == [
        words_of(lower_ascii(text)) for text in texts
    ]
    assert (
        len(set(words))
        == len(set(tokens.hashes()))
        == len(set(zip(words, tokens.hashes())))
    )


def test_hashes_distinguish_words_differing_only_in_suffix_or_character_order():
    words = [
        "x" * 8 + "a" * 8 + "b" * 8,
        "x" * 8 + "b" * 8 + "a" * 8,
        "a",
        "a\0",
        *("x" * n + "y" for n in range(40)),
    ]
    assert len(set(Tokens(pa.array(words)).hashes())) == len(words)


def test_rolling_hashes_match_polynomial_definition():
    values = np.random.default_rng(0).integers(0, 2**64, 30, np.uint64)
    expected = [
        sum(int(values[start + i]) * HASH_BASES[0] ** i for i in range(13)) % 2**64
        for start in range(18)
    ]
    assert rolling_hashes(values, np.arange(18), 13).tolist() == expected


def test_splits_batches_by_size_without_dropping_rows():
    texts = ["x" * 3000, None, "", "y" * 50_000, *["z" * 3000] * 20]
    batches = list(
        split_batches_by_size([pa.record_batch({"text": texts})], size=10_000)
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(map(len, batches)) <= 4
