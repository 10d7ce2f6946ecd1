import collections
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from picturemill.llm.toxicity import find_maximal_segments, train_toxicity_model
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    as_documents,
    replace_words,
    insulting,
    labelled_corpus,
    lower_ascii,
    generate_text,
)

# Synthetic toxic text containing benign rare words. The training data includes many near-duplicates of it.
DUPLICATED_TEXT = f"{generate_text(500, 150)} quillfeather marzipan lanternfish grobnak zorpface grobnix"


def reference_maximal_segments(scores, offset=0):
    spans = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if (total := sum(scores[start:end])) <= 0:
        return []
    right_segments = reference_maximal_segments(scores[end:], offset + end)
    return [
        *reference_maximal_segments(scores[:start], offset),
        (offset + start, offset + end, total),
        *right_segments,
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
@settings(deadline=None, max_examples=400)
def test_maximal_segments_match_recursive_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores
    )


def test_scan_runs_in_linear_time_when_segments_never_merge():
    assert len(find_maximal_segments(np.tile([1.0, -2.0], 200_000))) == 200_000


@pytest.fixture(scope="module")
def judge(spark):
    docs, labels = labelled_corpus()
    docs += [
        (1000 + n, replace_words(DUPLICATED_TEXT, {n}), "en", "web") for n in range(12)
    ]
    labels = [(doc_id, toxic) for doc_id, _, toxic in labels] + [
        (1000 + n, 1) for n in range(12)
    ]
    training_dfs = spark.createDataFrame(docs, DOCUMENTS_SCHEMA), spark.createDataFrame(
        labels, "doc_id bigint, label int"
    )
    model = train_toxicity_model(*training_dfs)
    return lambda *texts: sorted(model.score(as_documents(spark, texts)).collect())


def test_locates_each_toxic_passage_in_long_text(judge):
    first = "Grobnak, tu zorpface ba snivelwort"
    second = "grobnix ki grobnak de ZORPFACE"
    (row,) = judge(
        f"😀 {generate_text(600, 3000)} {first}. {generate_text(601, 3000)} {second}!"
    )
    assert [row.text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]
    assert row.score > 0.9


def test_does_not_flag_clean_texts_or_benign_words_from_duplicated_toxic_text(judge):
    rows = judge(
        None,
        "",
        generate_text(602, 20_000),
        "ba quillfeather de marzipan ki lanternfish",
    )
    assert [(row.passages, row.score < 0.1) for row in rows] == [([], True)] * 4


def test_detects_unseen_inflections_by_stem(judge):
    assert judge("ba grobnakish de zorpfaces ki snivelling")[0].score > 0.5


def train_on_texts(spark, texts, labels):
    labels = spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, label int")
    return train_toxicity_model(as_documents(spark, texts), labels)


@pytest.mark.parametrize("footer_words", [360, 2000])
def test_boilerplate_footer_does_not_degrade_training(spark, footer_words):
    footer = generate_text(-1, footer_words)
    labels = [int(seed % 5 == 0) for seed in range(600)]
    texts = [
        f"{insulting(seed) if label else generate_text(seed, 120)}\n{footer}"
        for seed, label in enumerate(labels, 2)
    ]
    scored_df = train_on_texts(spark, texts[:450], labels[:450]).score(
        as_documents(spark, texts[450:])
    )
    assert [int(row.score >= 0.5) for row in sorted(scored_df.collect())] == labels[
        450:
    ]


def test_scores_match_reference_model_with_same_calibration(spark):
    def extract_word_terms(text):
        words = re.findall(r"[^\s,.]+", lower_ascii(text))
        return [
            {(0, word), (4, word.encode()[:4]), (6, word.encode()[:6])}
            for word in words
        ]

    # Add an insult to some clean texts so that negative examples also produce segments.
    labels = [int(seed % 4 == 0) for seed in range(200)]
    texts = [
        insulting(n) if label else generate_text(n, 100) + " grobnak" * (n % 41 == 0)
        for n, label in enumerate(labels)
    ]
    clean, toxic = counts = [collections.Counter(), collections.Counter()]
    for text, label in zip(texts, labels):
        counts[label].update(set().union(*extract_word_terms(text)))
    prior = (toxic.total() + 1) / (toxic.total() + clean.total() + 2)

    def significant_log_odds(term, held_out=0):
        toxic_count = toxic[term] + 4 * prior
        clean_count = clean[term] - held_out + 4 * (1 - prior)
        log_odds = math.log(toxic_count / prior / (clean_count / (1 - prior)))
        return (
            log_odds
            if log_odds - 2 * math.sqrt(1 / toxic_count + 1 / clean_count) > math.log(2)
            else None
        )

    clean_neutral_rate, toxic_neutral_rate = (
        1 - sum(n[term] for term in n if significant_log_odds(term)) / (n.total() + 1)
        for n in counts
    )
    neutral_score = min(-0.02, math.log(toxic_neutral_rate / clean_neutral_rate))

    def score_segments(text, held_out=0):
        scores = [
            max(significant_log_odds(term, held_out) or neutral_score for term in terms)
            for terms in extract_word_terms(text)
        ]
        return [score for *_, score in find_maximal_segments(np.array(scores))], len(
            scores
        )

    background = [
        score_segments(text, held_out=1)
        for text, label in zip(texts, labels)
        if not label
    ]
    n_segments = 1 + sum(len(scores) for scores, _ in background)
    rate = n_segments / (100 + sum(n for _, n in background))
    decay = n_segments / (1 + sum(sum(scores) for scores, _ in background))
    model = train_on_texts(spark, texts, labels)
    eval_texts = [*map(insulting, range(300, 310)), *texts[:50]]
    expected = []
    for scores, n_words in map(score_segments, eval_texts):
        excess = sum(
            max(0, decay * score - math.log(rate * n_words / 0.5)) for score in scores
        )
        expected.append(
            1 / (1 + math.exp(-model.intercept - model.slope * math.log1p(excess)))
        )
    assert n_segments > 1
    assert [
        row.score
        for row in sorted(model.score(as_documents(spark, eval_texts)).collect())
    ] == pytest.approx(expected)
