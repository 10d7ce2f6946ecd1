"""Strict parsing and non-destructive patching of JSON documents."""

from __future__ import annotations

import json
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, to_json
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

INDENT = 4
# JVM parser limits: the maximum number length, and a lower bound on the maximum key and string length.
_LONGEST_NUMBER, _LONGEST_KEY = 1000, 50_000
# Tokenizes any text into strings, numbers and the text between them. A number used as a key includes its colon.
_JSON_TOKEN_PATTERN = (
    r'(?s)"(?:[^"\\]++|\\.)*+"?|[-+.0-9eE]++(?:\s*+:)?|[^"\-+.0-9eE]++'
)
_JSON_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*+)(\.[0-9]++)?([eE][-+]?[0-9]++)?\z"

# Equal values get equal placeholders. The document hash prefix prevents collisions with the document's content.
_PLACEHOLDER_SQL = "concat(_seal, sha2({}, 256))"
_SHORTENED_JSON_SQL = f"""array_join(transform(
    _pieces, one -> coalesce('"' || {_PLACEHOLDER_SQL.format("one.value")} || '"', one.piece)), '')"""
_PLACEHOLDER_MAP_SQL = f"""map_from_entries(transform(
    array_distinct(array_compact(_pieces.value)), value -> ({_PLACEHOLDER_SQL.format("value")}, value)))"""


def parse_documents(
    df: DataFrame, json_col: str, fields: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Parse the JSON in ``json_col`` and add ``is_complete`` and the declared ``fields`` as columns.

    ``is_complete`` is true if the text is exactly one JSON object. Otherwise all fields are null, so a truncated
    document is never partially parsed. A field of the wrong type is null and does not affect other fields.

    The JVM parser rejects very long keys, strings and numbers. In the rare documents that may contain them, they are
    replaced with short placeholders during parsing. Each document is parsed once, natively, in batch and streaming.
    """
    # Spark's parsers stop after the first value. To detect trailing text, wrap the document in an array
    # followed by its own hash as a sentinel, which the document cannot contain.
    parse_sql = f"try_parse_json(concat('[', coalesce({_SHORTENED_JSON_SQL}, {json_col}), ',', _seal, ']'))"
    precheck_sql = rf"{json_col} RLIKE r'^[ \t\r\n]*\{{' AND is_valid_utf8({json_col})"
    field_exprs = (
        f"if(is_complete, try_variant_get(_sealed, '$[0].{path}', '{ddl_type}'), NULL) AS {name}"
        for name, (path, ddl_type) in fields.items()
    )
    restore_exprs = (
        f"if(_originals IS NULL, {name}, {_restore_placeholders_sql(name, DataType.fromDDL(ddl_type))}) AS {name}"
        for name, (_, ddl_type) in fields.items()
    )
    return (
        df.selectExpr(
            "*",
            f"xxhash64({json_col}) AS _seal",
            f"{_tokenize_json_sql(json_col)} AS _pieces",
        )
        # A generator blocks predicate pushdown, so each document is parsed once however many fields are used.
        .selectExpr(
            "*",
            f"inline(array((if({precheck_sql}, {parse_sql}, NULL) AS _sealed, {_PLACEHOLDER_MAP_SQL} AS _originals)))",
        )
        .selectExpr(
            "*", "try_variant_get(_sealed, '$[1]', 'bigint') <=> _seal AS is_complete"
        )
        .selectExpr("*", *field_exprs)
        .selectExpr(*df.columns, "is_complete", *restore_exprs)
    )


def _tokenize_json_sql(json_col: str) -> str:
    """Build SQL that tokenizes JSON text, or yields null if no token can exceed the parser limits.

    Each token has its raw text in ``piece``. Long, valid strings and numbers also have a ``value``.
    """
    # A number has up to three runs of digits: integer part, fraction and exponent.
    has_long_number = f"octet_length({json_col}) > {_LONGEST_NUMBER} AND {json_col} RLIKE '[0-9]{{{_LONGEST_NUMBER // 3}}}'"
    unquote_sql = f"get(from_json('[' || piece || ']', 'array<string>', map('maxStringLen', '{2**31 - 1}')), 0)"
    value_sql = f"""CASE WHEN octet_length(piece) <= {_LONGEST_NUMBER} THEN NULL WHEN startswith(piece, '"') THEN {unquote_sql}
                     WHEN piece RLIKE r'{_JSON_NUMBER_PATTERN}' THEN piece END"""
    tokens_sql = f"transform(regexp_extract_all({json_col}, r'{_JSON_TOKEN_PATTERN}', 0), piece -> (piece AS piece, {value_sql} AS value))"
    return f"if(octet_length({json_col}) > {_LONGEST_KEY} OR {has_long_number}, {tokens_sql}, NULL)"


def _restore_placeholders_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that recursively replaces the placeholders in ``expr`` with their original values."""
    match data_type:
        case StringType():
            return f"coalesce(_originals[{expr}], {expr})"
        case ArrayType():
            return f"transform({expr}, item -> {_restore_placeholders_sql('item', data_type.elementType)})"
        case MapType():
            restore_keys_sql = f"transform_keys({expr}, (key, item) -> {_restore_placeholders_sql('key', data_type.keyType)})"
            return f"transform_values({restore_keys_sql}, (key, item) -> {_restore_placeholders_sql('item', data_type.valueType)})"
        case StructType():
            field_exprs = (
                f"'{field.name}', {_restore_placeholders_sql(f'{expr}.{field.name}', field.dataType)}"
                for field in data_type
            )
            return f"if({expr} IS NULL, NULL, named_struct({', '.join(field_exprs)}))"
    return expr


def _merge(old: object, new: object) -> object:
    if not (isinstance(old, dict) and isinstance(new, dict)):
        return new
    return old | {key: _merge(old.get(key), value) for key, value in new.items()}


def _apply_patches(texts: pa.Array, patches: pa.Array) -> pa.Array:
    documents = (
        _merge(json.loads(text or "{}"), json.loads(patch))
        for text, patch in zip(texts.to_pylist(), patches.to_pylist())
    )
    serialized = (
        json.dumps(document, indent=INDENT, ensure_ascii=False)
        for document in documents
    )
    # Lone surrogates cannot be encoded as UTF-8, so write them back as escape sequences.
    return pa.array(
        [text.encode(errors="backslashreplace") for text in serialized], pa.string()
    )


def patch_document(text: Column, patch: Column, keep_nulls: bool = False) -> Column:
    """Deep-merge the struct ``patch`` into the JSON object ``text`` and return indented JSON.

    A null ``text`` is treated as an empty object. Objects are merged key by key and other values are
    replaced, so fields unknown to this library keep their value and position.
    """
    options = {"ignoreNullFields": str(not keep_nulls).lower()}
    return arrow_udf(_apply_patches, "string")(text, to_json(patch, options))


def create_document(content: Column, keep_nulls: bool = False) -> Column:
    """Serialize the struct ``content`` as an indented JSON object."""
    return patch_document(lit("{}"), content, keep_nulls)
