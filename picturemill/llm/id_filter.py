"""A Bloom filter of document ids, in native expressions, that spares most texts the shuffle of a join.

All bits of an id lie in one word of 64 (Putze et al., 2007), so the filter is a small table of words, and testing a
document is one broadcast lookup. It has false positives but no false negatives: an exact join still decides.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from picturemill.scratch import materialize

# The filter has at most this many rows of two longs, whatever the corpus, which bounds what is broadcast.
MAX_WORDS = 1 << 21
# With the first load, under 1 % of other ids pass. Beyond the second, so many do that the filter saves nothing.
_IDS_PER_WORD, _SATURATED = 4, 32
_BITS_PER_ID = 4


def split_by_ids(
    docs: DataFrame, ids: DataFrame, max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Divide ``docs`` into the rows whose ``doc_id`` may be one in ``ids``, and those whose id is certainly not.

    Every row is in exactly one of the two, with all its columns, and none is shuffled. Null is an id like any other.
    ``ids`` is read twice. If it has too many rows for ``max_words``, all documents count as possible.
    """
    n_ids = ids.count()
    if n_ids > max_words * _SATURATED:
        return docs, docs.filter(lit(False))
    n_words = min(max_words, max(1, math.ceil(n_ids / _IDS_PER_WORD)))
    word, bits = _place(ids["doc_id"], n_words)
    words = broadcast(
        materialize(ids.groupBy(word.alias("word")).agg(bit_or(bits).alias("bits")))
    )
    word, bits = _place(docs["doc_id"], n_words)
    passes = (words["word"] == word) & (words["bits"].bitwiseAND(bits) == bits)
    return docs.join(words, passes, "left_semi"), docs.join(words, passes, "left_anti")


def _place(doc_id: Column, n_words: int) -> tuple[Column, Column]:
    """The number of an id's word, and its bits there. Both come from one hash, of which each bit takes six."""
    hashed = xxhash64(doc_id.cast("bigint"))
    places = (
        shiftright(hashed, 6 * number).bitwiseAND(63).cast("int")
        for number in range(_BITS_PER_ID)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), place) for place in places
    )
    return shiftrightunsigned(hashed, 6 * _BITS_PER_ID) % n_words, functools.reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
