import json
import posixpath
from urllib.parse import unquote

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, expr

from picturemill.functions import colors, geometry, names, text
from picturemill.functions.documents import parse_documents, patch_document
from picturemill.functions.sql import register_sql_functions
from picturemill.operators.colors import color_name_tags, load_color_names
from tests.support.awkward import BAD_COLORS, COLORS, URL_NAMES

URL_TOKENS = [
    *"aZ9./+%? é\n\\",
    "%2F",
    "%2b",
    "%25",
    "%C3",
    "%A9",
    "%E2%82",
    "%AC",
    "%ED",
    "%A0",
    "%F0%9F",
    "%FF",
    "%0",
]
SIZES = [(3, 2), (2, 3), (2, 2), (-1, -1), (None, 2)]
MEANS = [(254.9, 0.0, 15.0), (1.0, None, 1.0)]
given_url_batches = given(
    st.lists(
        st.lists(st.sampled_from(URL_TOKENS), max_size=9).map("".join),
        min_size=150,
        max_size=150,
    )
)
fast_settings = settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate_expression(spark, schema, rows, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@fast_settings
@given_url_batches
def test_url_file_name_matches_stdlib(spark, urls):
    assert evaluate_expression(
        spark, "url string", urls, names.url_file_name("url")
    ) == [unquote(posixpath.basename(url)) for url in urls]


@fast_settings
@given_url_batches
def test_stem_and_extension_match_stdlib(spark, paths):
    parts = [posixpath.splitext(posixpath.basename(path)) for path in paths]
    assert evaluate_expression(
        spark, "path string", paths, array(names.stem("path"), names.extension("path"))
    ) == [[stem, suffix[1:].lower() if suffix else None] for stem, suffix in parts]


def test_is_safe_name_rejects_path_traversal_and_reserves_suffix_length(spark):
    safe = ["x.jpg", "...", ".\n", "é" * 125]
    unsafe = ["", ".", "..", "a/b", "a\\b", "a\0b", "é" * 125 + "x"]
    actual = evaluate_expression(
        spark, "name string", safe + unsafe, names.is_safe_name("name")
    )
    assert actual == [True] * len(safe) + [False] * len(unsafe)


def test_rgb_to_hex_truncates_and_round_trips(spark):
    rows = [
        (254.9, 0.0, 15.5),
        *((float(v), float(255 - v), float(v * 7 % 256)) for v in range(256)),
    ]
    hex_col = colors.rgb_to_hex(col("r"), col("g"), col("b"))
    assert (
        evaluate_expression(spark, "r double, g double, b double", rows, hex_col)[0]
        == "#fe000f"
    )
    round_tripped = evaluate_expression(
        spark, "r double, g double, b double", rows, colors.hex_to_rgb(hex_col)
    )
    assert [tuple(color) for color in round_tripped] == [
        tuple(map(int, row)) for row in rows
    ]


def test_orientation_is_null_for_undecoded_images(spark):
    orientations = evaluate_expression(
        spark, "w int, h int", SIZES, geometry.orientation(col("w"), col("h"))
    )
    assert orientations == ["landscape", "portrait", "square", None, None]


def test_format_percent_rounds_half_to_even(spark):
    fractions = [(1, 16), (3, 16), (1, 1), (1, 2000), (3, 2000), (1, 3), (23, 80)]
    labels = evaluate_expression(
        spark,
        "n bigint, total bigint",
        fractions,
        text.format_percent(col("n"), col("total")),
    )
    assert labels == ["6.2%", "18.8%", "100.0%", "0.0%", "0.2%", "33.3%", "28.8%"]


def test_clean_tag_normalizes_text_and_preserves_accents(spark):
    raw_tags = ["# #Cre\u0300me \t\r\n Brûlée ", "a#", "\u00a0x", " # ", "ΟΔΟΣ", None]
    cleaned = evaluate_expression(spark, "tag string", raw_tags, text.clean_tag("tag"))
    assert cleaned == ["crème brûlée", "a#", "\u00a0x", "", "οδος", None]


@pytest.mark.parametrize(
    ("name", "rule", "schema", "rows"),
    [
        ("url_file_name", lambda: names.url_file_name("a"), "a string", URL_NAMES),
        (
            "is_safe_name",
            lambda: names.is_safe_name("a"),
            "a string",
            [unquote(name) for name in URL_NAMES],
        ),
        ("file_stem", lambda: names.stem("a"), "a string", URL_NAMES),
        (
            "hex_to_rgb",
            lambda: colors.hex_to_rgb(col("a")),
            "a string",
            COLORS + BAD_COLORS,
        ),
        (
            "image_orientation",
            lambda: geometry.orientation(*map(col, "ab")),
            "a int, b int",
            SIZES,
        ),
        (
            "rgb_to_hex",
            lambda: colors.rgb_to_hex(*map(col, "abc")),
            "a double, b double, c double",
            MEANS,
        ),
    ],
)
def test_sql_functions_match_column_expressions(spark, name, rule, schema, rows):
    register_sql_functions(spark)
    columns = [column.split()[0] for column in schema.split(",")]
    rows = [*rows, (None,) * len(columns)]
    sql_results = evaluate_expression(
        spark, schema, rows, expr(f"{name}({', '.join(columns)})")
    )
    assert sql_results == evaluate_expression(spark, schema, rows, rule())
    assert sql_results[-1] is None


def test_parse_documents_requires_a_single_complete_json_object(spark):
    # The malformed documents are synthetic.
    valid = {
        '{"a": 1}': 1,
        ' \n{"a": 2}\n': 2,
        "{}": None,
        '{"a": []}': None,
        '{"a": 1, "a": 3}': 3,
    }
    malformed = [
        None,
        "",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '[{"a": 1}]',
    ]
    malformed += ["{'a': 1}", '{"a": 1,}']
    df = spark.createDataFrame([(doc,) for doc in [*valid, *malformed]], "text string")
    documents_df = parse_documents(df, "text", {"a": ("a", "int")})
    parsed = {row.text: (row.is_complete, row.a) for row in documents_df.collect()}
    assert parsed == {
        doc: (True, value) for doc, value in valid.items()
    } | dict.fromkeys(malformed, (False, None))


def test_valid_documents_with_long_tokens_are_not_marked_corrupt(spark):
    long_key = "k" * 50_001
    tail = '"n": 7, "deep": {"list": [{"text": "é"}, null], "none": null}, "odd": [1]}'
    valid = [
        f'{{"{long_key}": 1, {tail}',
        f'{{"k": "{"v" * 21_000_000}", {tail}',
        f'{{"k": 0.{"1" * 2000}, {tail}',
    ]
    # The malformed documents are synthetic.
    malformed = [valid[0][:-1], valid[0] + "{}", valid[0].replace("7", "NaN")]
    fields = {"n": ("n", "bigint"), "list": ("deep.list", "array<struct<text:string>>")}
    fields["odd"] = ("odd", "map<string,int>")
    df = spark.createDataFrame(
        list(enumerate(["{" + tail, *valid, *malformed])), "place int, text string"
    )
    parsed = [
        row[1:]
        for row in sorted(parse_documents(df, "text", fields).drop("text").collect())
    ]
    assert (
        parsed
        == [(True, 7, [("é",), None], None)] * 4 + [(False, None, None, None)] * 3
    )


def test_long_keys_strings_and_numbers_are_preserved_at_any_depth(spark):
    long_text = 'é "quoted" \\ \n 😀' * 4000
    digits = "9" * 5000
    document = {
        "words": {long_text: long_text + "!", "short": "1e5", "number": 0},
        "list": [{"text": long_text}, None],
    }
    texts = [
        json.dumps(document, ensure_ascii=escaped).replace(": 0", f": {digits}")
        for escaped in (True, False)
    ]
    # Synthetic cases: a duplicate key with different escaping, followed by malformed long values.
    texts.append(
        texts[0].replace(
            '{"words": {',
            f'{{"words": {{{json.dumps(long_text, ensure_ascii=False)}: "first", ',
        )
    )
    texts += [
        texts[0].replace("quoted", "\\x", 1),
        texts[0].replace("quoted", "\t", 1),
        texts[0][:60_000],
    ]
    texts += [
        texts[0].replace(digits, f"0{digits}"),
        f'{{"words": {{{digits}: "a number is no key"}}}}',
    ]
    fields = {
        "words": ("words", "map<string,string>"),
        "list": ("list", "array<struct<text:string>>"),
    }
    df = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
    parsed = [
        row[1:]
        for row in sorted(parse_documents(df, "text", fields).drop("text").collect())
    ]
    expected = (
        True,
        {long_text: long_text + "!", "short": "1e5", "number": digits},
        [(long_text,), None],
    )
    assert [row == expected for row in parsed[:3]] == [True] * 3
    assert [row[0] for row in parsed[3:]] == [False] * 5


def test_patch_document_preserves_unknown_fields_and_order(spark):
    original = (
        '{"note": [1.5, "\\ud800"], "exif": {"z": "old", "kept": "é"}, "tags": ["x"]}'
    )
    patch = expr("named_struct('exif', map('z', ''), 'tags', map('x', 1))")
    (patched,) = evaluate_expression(
        spark, "text string", [original], patch_document(col("text"), patch)
    )
    assert list(json.loads(patched).items()) == [
        ("note", [1.5, "\ud800"]),
        ("exif", {"z": "", "kept": "é"}),
        ("tags", {"x": 1}),
    ]
    assert '\n        "kept": "é"' in patched


def test_color_name_tags_handles_thousands_of_names(spark):
    shades = [
        (f"{red}-{blue}", red, 0, blue)
        for red in range(0, 256, 4)
        for blue in range(0, 256, 8)
    ]
    color_names = load_color_names(
        spark.createDataFrame(shades, "color_name string, r int, g int, b int")
    )
    records_df = spark.createDataFrame(
        [("a", ["#fd0317", "#fc0018"])], "image_id string, palette array<string>"
    )
    assert color_name_tags(records_df, color_names).collect() == [("a", "252-24", 2, 0)]
