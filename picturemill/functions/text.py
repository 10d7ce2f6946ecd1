"""Normalize user-entered tags and format display labels."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    lit,
    lower,
    regexp_replace,
    rint,
    substr,
    substring,
    upper,
)


def _normalize_and_lowercase(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    normalized = [
        unicodedata.normalize("NFC", text).lower()
        for text in encoded.dictionary.to_pylist()
    ]
    return pa.array(normalized, pa.string()).take(encoded.indices)


def clean_tag(tag: Column | str) -> Column:
    """Normalize a tag to lowercase NFC, collapse and trim whitespace, and strip any leading ``#``.

    Spark has no Unicode normalization, so that step runs in Python, once per distinct value in each batch.
    """
    normalized = arrow_udf(_normalize_and_lowercase, "string")(tag)
    return regexp_replace(
        regexp_replace(normalized, r"[ \t\r\n]+", " "), r"^[# ]+| \z", ""
    )


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def format_percent(part: Column, total: Column) -> Column:
    """Format ``part / total`` as a percentage such as ``12.5%``, rounding half to even."""
    tenths = rint(part * 1000 / total).cast("int")
    return concat(
        (tenths / 10).cast("int").cast("string"),
        lit("."),
        (tenths % 10).cast("string"),
        lit("%"),
    )
