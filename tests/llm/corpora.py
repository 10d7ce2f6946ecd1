"""Small test corpora. All texts, junk, insults and personal data are synthetic."""

import random
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
INSULTS = ("grobnak", "grobnix", "snivelwort", "zorpface")
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "score",
    "size",
    "ids",
    "kept",
    "value",
    "label",
    "order",
    "passages",
    "digest",
    "words",
)
CONFLICTING_COLUMNS += (
    "fingerprint",
    "mask",
    "component",
    "weight",
    "rank",
    "position",
)

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé wü".split()
_WORDS = [*_SYLLABLES, *(a + b for a in _SYLLABLES for b in _SYLLABLES)]
_WORDS += [word + c for word in _WORDS[12:] for c in _SYLLABLES]
_ZIPF_WEIGHTS = [1 / (rank + 5) for rank in range(len(_WORDS))]


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def assign_fold(doc_id, n_folds):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_folds


def generate_text(seed, n_words):
    rng = random.Random(seed)
    words = rng.choices(_WORDS, _ZIPF_WEIGHTS, k=n_words)
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_words(text, positions, prefix="edit"):
    """Replace the words at ``positions`` in ``text`` with out-of-vocabulary placeholders."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(words_of(text))
    )


def junk(seed):
    words = words_of(generate_text(seed, 80))
    variants = (
        "### ".join(words),
        " | ".join(words),
        "!! ".join(words).upper(),
        f"{words[-1]}{seed} " * 60,
    )
    return variants[seed // 5 % len(variants)]


def insulting(seed):
    words = words_of(generate_text(seed, 120))
    rng = random.Random(-seed)
    for position in rng.sample(range(len(words)), 4):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def labelled_corpus():
    """Return documents and a ``(doc_id, quality, toxic)`` label row for each."""
    docs, labels = [], []
    for doc_id in range(300):
        is_junk = doc_id % 5 == 1
        is_toxic = doc_id % 5 == 2
        text = (
            junk(doc_id)
            if is_junk
            else insulting(doc_id) if is_toxic else generate_text(doc_id, 30 + doc_id)
        )
        docs.append(
            (
                doc_id,
                text,
                "en" if doc_id % 7 else "fr",
                ("hot", "hot", "b", "Z", "é", None)[doc_id % 6],
            )
        )
        labels.append((doc_id, int(not is_junk), int(is_toxic)))
    return docs, labels


def odd_corpus():
    """Return the labelled corpus plus edge cases.

    These cover nulls, duplicate rows and IDs, exact and near-duplicate texts, shared passages, unusual characters
    and a very long text.
    """
    docs, labels = labelled_corpus()
    original = generate_text(1000, 200)
    passage = generate_text(1001, 60)
    texts = [
        None,
        None,
        "",
        " ",
        "\t\r\n",
        "one",
        "One",
        " one",
        "a b c d",
        "a  b\vc\fd",
        "É b",
        "é b",
        "nul\0 byte",
    ]
    texts += [
        "no break \x1c\x85  space",
        "😀" * 1500,
        "😀" * 1500 + "x",
        "x" * 5000,
        "it's 'll <|endoftext|>",
    ]
    texts += [
        original,
        original.replace(" ", " \n"),
        replace_words(original, {50}),
        replace_words(original, range(0, 200, 9)),
    ]
    texts += [
        f"{generate_text(seed, 90)} {passage} {generate_text(-seed, 5 * (seed % 3))}"
        for seed in range(1002, 1006)
    ]
    texts += [f"{passage}\n{passage}\n \n \n{passage}", generate_text(1006, 60_000)]
    texts += ["call +1 (017) 555-7713 or a.b@mail.example"]
    docs += [(doc_id, text, None, "odd") for doc_id, text in enumerate(texts, 2**40)]
    docs += [
        (-5, original, "en", None),
        (None, original, None, None),
        (None, generate_text(1007, 40), "en", "hot"),
    ]
    docs += [
        (None, None, None, None),
        docs[0],
        docs[0],
        (3, generate_text(1008, 50), "en", "b"),
        (999, "", "en", "hollow"),
    ]
    labels += [(None, 1, 1), (4, None, None), labels[0], (123456, 0, 1)]
    return docs, labels


def write_corpus(output_dir, docs, labels):
    """Write a corpus as Parquet files, adding document columns that conflict with internal column names."""
    columns = [list(column) for column in zip(*docs)] or [[]] * 4
    arrays = {"doc_id": pa.array(columns[0], pa.int64())}
    arrays |= {
        name: pa.array(column, pa.string())
        for name, column in zip(("text", "lang", "source"), columns[1:])
    }
    arrays["n_chars"] = pa.array(
        [text and len(text) or None for text in columns[1]], pa.int64()
    )
    arrays |= {
        name: pa.array([name] * len(docs), pa.string()) for name in CONFLICTING_COLUMNS
    }
    pq.write_table(pa.table(arrays), Path(output_dir) / "documents.parquet")
    label_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    label_rows = [dict(zip(label_schema.names, row)) for row in labels]
    pq.write_table(
        pa.Table.from_pylist(label_rows, label_schema),
        Path(output_dir) / "labels.parquet",
    )
    benchmark_texts = (
        [generate_text(1001, 60), junk(1), "It's A_b ÉÉ", "", None] if docs else []
    )
    pq.write_table(
        pa.table({"text": pa.array(benchmark_texts, pa.string())}),
        Path(output_dir) / "benchmark.parquet",
    )
    return str(output_dir)


def as_documents(spark, texts):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return spark.createDataFrame(
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
