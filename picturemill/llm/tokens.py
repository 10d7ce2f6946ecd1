"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from picturemill.llm.arrays import (
    binary_array,
    unpack_binary_array,
    hash_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# Byte class lookup tables. A token is a maximal run of bytes in the same nonzero class.
WORDS = bytes(chr(byte) not in string.whitespace for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(
    2 if chr(byte) in string.punctuation else class_id
    for byte, class_id in enumerate(WORDS)
)
WORDS_WITHOUT_PUNCTUATION = bytes(class_id == 1 for class_id in WORDS_AND_PUNCTUATION)

# Odd multipliers of full order modulo 2**64, with good spectral scores (Steele and Vigna, 2022).
HASH_BASES = (0xD1342543DE82EF95, 0xF1357AEA2E62A9C5)


class DictionaryEncodedWords(NamedTuple):
    """Texts encoded as indices (``numbers``) into a word dictionary (``distinct``), with per-text ``offsets``."""

    distinct: pa.StringArray
    numbers: np.ndarray
    offsets: np.ndarray


class Tokens:
    """Tokens for a batch of texts, stored as byte spans from ``starts`` to ``ends`` in the concatenated ``data``.

    Text ``i`` has the byte range ``text_offsets[i:i + 2]`` and the token range ``offsets[i:i + 2]``.
    """

    def __init__(
        self, texts: pa.Array, byte_classes: bytes = WORDS, lower: bool = False
    ):
        data, self.text_offsets = unpack_binary_array(texts)
        self.data = data.lower() if lower else data
        class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
        self._in_token = class_ids > 0
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self._in_token)
        self.ends = np.flatnonzero(is_boundary[1:] & self._in_token) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.StringArray:
        token_bytes = np.frombuffer(self.data, np.uint8)[self._in_token]
        return binary_array(
            lengths_to_offsets(self.ends - self.starts), token_bytes
        ).view(pa.string())

    def numbered(self) -> DictionaryEncodedWords:
        encoded = self.strings().dictionary_encode()
        return DictionaryEncodedWords(
            encoded.dictionary, encoded.indices.to_numpy(), self.offsets
        )

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of ``length`` tokens within a text, and per-text offsets."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text offsets. A text with 1 to ``length`` tokens is a single shingle."""
        counts = np.maximum(self.counts - length + 1, self.counts > 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        lengths = np.repeat(np.minimum(self.counts, length), counts)
        return rolling_hashes(self.hashes(), starts, lengths), lengths_to_offsets(
            counts
        )


def rolling_hashes(
    values: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    base: int = HASH_BASES[0],
) -> np.ndarray:
    """Compute Rabin-Karp hashes, ``sum(values[start + i] * base**i)`` modulo 2**64, in constant time per sequence.

    The computation is vectorized: each hash is a difference of prefix sums, rescaled to start at ``base**0``.
    """
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.cumulative_sum(values * powers, include_initial=True)
    return (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[
        starts
    ]
