"""Tests for PII detection. All addresses, numbers, names and tokens are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from picturemill.llm import queries
from picturemill.llm.personal_data import LabelModel, find_personal_data
from tests.llm.corpora import as_documents, generate_text, write_corpus
from tests.support.tables import assert_same_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


def is_ip(value):
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_base_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def assert_base_spans_detected(result, documents):
    spans_by_digest, expected = {}, []
    for doc_id, text, *_ in documents:
        spans = find_base_spans(text)
        spans_by_digest[
            digest := hashlib.sha256(",".join(spans).encode()).hexdigest()
        ] = spans
        expected.append(
            (
                doc_id,
                *(
                    sum(span.startswith(kind) for span in spans)
                    for kind in REFERENCE_RULES
                ),
                digest,
            )
        )
    assert_same_rows([row[:-1] for row in result], expected)
    for row in result:
        spans = row.spans.split(",") if row.spans else []
        assert set(spans_by_digest[row.base_sha256]) <= set(spans)
        assert spans == sorted(spans, key=lambda span: int(span.split(":")[1]))


def test_base_spans_match_reference_rules(spark, corpus_dir, documents):
    assert_base_spans_detected(
        queries.personal_data(spark, corpus_dir).collect(), documents
    )


def test_base_spans_match_reference_rules_for_adjacent_candidates(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "😀",
        "\n",
        "1",
        "255",
        "256",
        "0000007",
        "1.2.3.4",
        "x",
    ]
    fragments += ["4111 1111 1111 1111", "+33 1 23 45 67", "000000000000", "٣"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 12))) for _ in range(1500)
    ]
    documents = [
        (doc_id, text, None, None)
        for doc_id, text in enumerate([*texts, "a@b.c_d@e.f", "999.1.2.3.4"])
    ]
    assert_base_spans_detected(
        queries.personal_data(spark, write_corpus(tmp_path, documents, [])).collect(),
        documents,
    )


def test_long_inputs_and_many_matches_do_not_overflow_or_hang(spark):
    texts = [
        "7" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000 + "c",
        "at 10.0.0.1, " * 20_000,
    ]
    result = sorted(find_personal_data(as_documents(spark, texts)).collect())
    assert [len(row.spans) for row in result] == [0, 0, 0, 1, 20_000]


def test_classifier_detects_pii_without_false_positives(spark):
    token = "9f2c7a41d08be6357c1a90fe42b7d5c83a6e01bd"
    pii_cases = [
        ("Please call (202) 555-0147 today.", "phone", "(202) 555-0147"),
        ("Dear Maria Garcia, welcome.", "name", "Maria Garcia"),
        ("It was signed by Dr. Quillon Varesh.", "name", "Quillon Varesh"),
        (
            "Write to jo.bloggs [at] mail [dot] example soon.",
            "email",
            "jo.bloggs [at] mail [dot] example",
        ),
        ("Her SSN is 219-09-9999.", "national_id", "219-09-9999"),
        (
            "Pay to IBAN GB82 WEST 1234 5698 7654 32.",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("He lives at 12 Orchard Lane now.", "address", "12 Orchard Lane"),
        (f'token = "{token}"', "secret", token),
        ("Ring +1 (202) 555-0147 once.", "phone", "+1 (202) 555-0147"),
        ("We met John McDonald there.", "name", "John McDonald"),
        ("It is for Maria Elena Garcia alone.", "name", "Maria Elena Garcia"),
        ("So said Jean-Luc O'Brien.", "name", "Jean-Luc O'Brien"),
        ("Ask Mr. Smith about it.", "name", "Smith"),
    ]
    non_pii_texts = [
        f"Fixed in commit {token}.",
        "Licensed under the General Public License.",
        "We sold 120 450 300 items.",
    ]
    non_pii_texts += [
        "See order 4111 1111 1111 1112.",
        "It ran from 2019-05-04 on.",
        "Kilo Muna tu.",
        generate_text(1, 500),
    ]
    texts = [text for text, *_ in pii_cases] + non_pii_texts
    detected = [
        (texts[row.doc_id], span.kind, texts[row.doc_id][span.start : span.end])
        for row in sorted(find_personal_data(as_documents(spark, texts)).collect())
        for span in row.spans
    ]
    assert detected == pii_cases


def test_secret_containing_card_number_is_detected_in_full(spark):
    secret = "sk_live_Ab4111111111111111XyZq9w8e7r6t5y4u3"
    (row,) = find_personal_data(as_documents(spark, [secret])).collect()
    assert [(span.kind, span.start, span.end) for span in row.spans] == [
        ("secret", 0, len(secret)),
        ("card", 10, 26),
    ]


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(
        rng.random((50_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.7)
    assert LabelModel().fit(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)
