"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary."""

from __future__ import annotations

import base64
import functools
import itertools
import os
import sys
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column

from picturemill.llm.arrays import (
    WIDE_BATCH_BYTES,
    batch_udf,
    binary_array,
    unpack_binary_array,
    list_array,
    unpack_list_array,
    find_run_offsets,
)
from picturemill.llm.perfect_hash import PerfectHash

# Pre-tokenization pattern used by the common 50k vocabularies. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits of the per-task merge cache: number of pre-tokens, and bytes per cached pre-token.
_REMEMBERED, _REMEMBERED_BYTES = 1 << 18, 64


def read_vocabulary(name: str, folder: str | None = None) -> list[bytes]:
    """Read the tokens of a ``.tiktoken`` file in rank order.

    ``folder`` defaults to ``TOKENIZER_DIR``. Executors do not need access to it.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        lines = (line.split() for line in file if line.strip())
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if tokens_by_rank.keys() != set(range(len(tokens_by_rank))):
        raise ValueError("the ranks of a vocabulary must count from 0 without gaps")
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]


def _newer_unicode_ranges() -> str:
    """Return the ranges of letters and numbers that ``regex`` matches but tiktoken's Unicode tables lack."""
    all_chars = "".join(
        map(chr, itertools.chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    pattern = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    tiktoken_chars = bytes(encoding.encode_ordinary(all_chars)).decode()
    code_points = np.array(
        sorted(map(ord, set(regex.findall(pattern, all_chars)) - set(tiktoken_chars)))
    )
    runs = itertools.pairwise(
        find_run_offsets(code_points - np.arange(len(code_points)))
    )
    return "".join(
        f"{chr(code_points[start])}-{chr(code_points[end - 1])}" for start, end in runs
    )


class PreTokenizer:
    """Splits texts into pre-tokens, keeping token ids stable when ``regex`` uses a newer Unicode version."""

    def __init__(self, pattern: str):
        # The last code point is a noncharacter; it keeps the character class from being empty.
        self.newer = f"[{_newer_unicode_ranges()}{chr(sys.maxunicode)}]"
        self.plain = regex.compile(pattern)
        self.careful = regex.compile(
            regex.sub(r"\\p\{[LN]\}", rf"[\g<0>--{self.newer}]", pattern), regex.V1
        )

    def split(self, texts: pa.Array) -> list[pa.StringArray]:
        newer_unicode_mask = pc.match_substring_regex(texts, self.newer).to_pylist()
        return [
            pa.array(
                (self.careful if has_newer_unicode else self.plain).findall(
                    text, concurrent=False
                ),
                pa.string(),
            )
            for text, has_newer_unicode in zip(texts.to_pylist(), newer_unicode_mask)
        ]


def merge_bytes(ranks: dict[bytes, int], piece: bytes) -> bytes:
    """Apply BPE merges to ``piece`` in O(n log n) and return its token ids, packed as 32-bit integers.

    Parts form a doubly linked list indexed by start offset. A min-heap holds the adjacent pairs that form a token,
    lowest rank first and leftmost on ties. Entries invalidated by an earlier merge are skipped.
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size - 1))
    pair_ranks = [get_rank(piece[start : start + 2]) for start in range(size - 1)]
    heap = [
        rank * size + start for start, rank in enumerate(pair_ranks) if rank is not None
    ]
    heapify(heap)
    pair_ranks.append(None)
    while heap:
        rank, start = divmod(heappop(heap), size)
        if pair_ranks[start] != rank:
            continue
        right_start = next_start[start]
        end = next_start[start] = next_start[right_start]
        pair_ranks[start] = pair_ranks[right_start] = None
        if end < size:
            prev_start[end] = start
            rank = pair_ranks[start] = get_rank(piece[start : next_start[end]])
            if rank is not None:
                heappush(heap, rank * size + start)
        if start:
            start = prev_start[start]
            rank = pair_ranks[start] = get_rank(piece[start:end])
            if rank is not None:
                heappush(heap, rank * size + start)
    ids, start = [], 0
    while start < size:
        end = next_start[start]
        ids.append(ranks[piece[start:end]])
        start = end
    return array("i", ids).tobytes()


class BytePairCodec:
    """Column functions that convert between text and token ids. Ids match tiktoken's, without special tokens.

    Most pre-tokens in natural text are already single tokens, and a minimal perfect hash looks those up for a whole
    batch at once. Only the rest need BPE merges. Rows are independent and never shuffled, so duplicate rows, extra
    columns and empty tables need no special handling. Texts of any length are encoded without truncation.
    """

    def __init__(self, vocabulary: list[bytes], pattern: str = SPLIT_PATTERN):
        if sum(len(token) == 1 for token in vocabulary) != 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.tokens = pa.array(vocabulary, pa.binary())
        self.whole_tokens = PerfectHash(self.tokens)
        self.splitter = PreTokenizer(pattern)
        self._merge = self._recall = None

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text as an ``array<int>`` of token ids. Null or empty text yields an empty array."""
        return batch_udf(self.encode_batch, "array<int>", WIDE_BATCH_BYTES)(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. The result is binary because a slice of ids may end mid-character.

        A null array yields empty bytes. A null or out-of-vocabulary id raises an error.
        """
        return batch_udf(self.decode_batch, "binary")(ids)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        pieces_per_text = self.splitter.split(texts.fill_null(""))
        pieces = pa.concat_arrays(pieces_per_text).view(pa.binary()).dictionary_encode()
        ids, piece_offsets = unpack_list_array(
            self._resolve(pieces.dictionary).take(pieces.indices)
        )
        return list_array(
            piece_offsets[np.cumsum([0, *map(len, pieces_per_text)])], ids
        )

    def decode_batch(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids, offsets = unpack_list_array(id_lists)
        data, token_offsets = unpack_binary_array(self.tokens.take(ids))
        return binary_array(token_offsets[offsets], data)

    def __getstate__(self) -> dict:
        """Exclude the merge function and its cache from pickling. Each task builds them on first use."""
        return vars(self) | {"_merge": None, "_recall": None}

    def _resolve(self, pieces: pa.BinaryArray) -> pa.ListArray:
        if self._merge is None:
            ranks = {token: rank for rank, token in enumerate(self.tokens.to_pylist())}
            self._merge = functools.partial(merge_bytes, ranks)
            self._recall = functools.lru_cache(_REMEMBERED)(self._merge)
        vocab_ids = self.whole_tokens.find(pieces)
        needs_merge = vocab_ids < 0
        merged = [
            (
                self._recall(piece)
                if len(piece) <= _REMEMBERED_BYTES
                else self._merge(piece)
            )
            for piece in pieces.filter(needs_merge).to_numpy(zero_copy_only=False)
        ]
        lengths = np.ones(len(vocab_ids), np.int64)
        lengths[needs_merge] = np.fromiter(map(len, merged), np.int64) // 4
        ids = np.repeat(vocab_ids, lengths)
        ids[ids < 0] = np.frombuffer(b"".join(merged), np.int32)
        return list_array(np.cumulative_sum(lengths, include_initial=True), ids)
