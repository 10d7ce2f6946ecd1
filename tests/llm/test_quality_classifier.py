import collections
import math
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from picturemill.llm.quality_classifier import (
    Ftrl,
    NgramHasher,
    train_quality_classifier,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    as_documents,
    junk,
    labelled_corpus,
    generate_text,
)


def test_feature_values_are_square_roots_of_ngram_frequencies():
    offsets, features, values = NgramHasher().vectors(
        pa.array(["a b a b", None, "x x x", "y y y", "x!!"])
    )
    vectors = [
        dict(zip(features[start:end], values[start:end]))
        for start, end in zip(offsets, offsets[1:])
    ]
    assert sorted(vectors[0].values()) == pytest.approx(
        [math.sqrt(n / 7) for n in (1, 2, 2, 2, 7)]
    )
    assert vectors[1] == {NgramHasher().size - 1: 1}
    # The two repeated-word texts share the repeat token, its bigram and the bias feature.
    assert len(vectors[2].keys() & vectors[3].keys()) == 3
    assert len(vectors[4]) == 4


def test_ftrl_weight_minimises_regularised_cumulative_loss():
    learner = Ftrl(alpha=0.5, beta=1, l1=0.3, l2=0.2)
    state = np.zeros((2, 1))
    history = []
    for value, label in [(0.4, 1), (1.0, 1), (0.5, 0), (2.0, 1), (1.0, 1)]:
        weight = learner.weights(*state)[0]
        history.append((weight, (1 / (1 + math.exp(-weight * value)) - label) * value))
        learner.update(state, np.array([0]), np.array([value]), label)
    assert history[1][0] == 0

    weights, gradients = np.array(history).T
    proximal_coeffs = (
        np.diff(np.sqrt(np.cumsum(gradients**2)), prepend=0) / learner.alpha
    )
    grid = np.linspace(-2, 2, 40_001)
    objective = (
        gradients.sum() * grid + (grid[:, None] - weights) ** 2 @ proximal_coeffs / 2
    )
    objective += (
        learner.l1 * abs(grid)
        + (learner.l2 + learner.beta / learner.alpha) * grid**2 / 2
    )
    assert learner.weights(*state)[0] == pytest.approx(
        grid[objective.argmin()], abs=1e-4
    )


def test_shard_averaged_model_classifies_unseen_documents_by_full_text(spark):
    docs, labels = labelled_corpus()
    labels = spark.createDataFrame(
        [row[:2] for row in labels], "doc_id bigint, label int"
    )
    classifier = train_quality_classifier(
        spark.createDataFrame(docs, DOCUMENTS_SCHEMA), labels, shard_examples=100
    )
    text_with_junk_suffix = generate_text(900, 300) + "".join(
        f" {junk(seed)}" for seed in range(1000, 3000, 20)
    )
    texts = [
        generate_text(900, 300),
        generate_text(901, 5),
        "",
        text_with_junk_suffix,
        *map(junk, range(900, 920, 5)),
    ]
    assert sorted(
        row.doc_id for row in classifier.keep(as_documents(spark, texts), 0.3).collect()
    ) == [0, 1, 2]


def reference_vector(text):
    """Return feature values keyed by n-gram tuple, with None for a repeated word and ``()`` for the bias feature."""
    words = text.split()
    punctuation = re.escape(string.punctuation)
    tokens = []
    for prev_word, word in zip([None, *words], words):
        tokens += [
            token if word != prev_word else None
            for token in re.findall(f"[{punctuation}]+|[^{punctuation}]+", word)
        ]
    ngram_counts = collections.Counter([*zip(tokens), *zip(tokens, tokens[1:])])
    return {
        ngram: math.sqrt(n / ngram_counts.total()) for ngram, n in ngram_counts.items()
    } | {(): 1}


def test_training_and_scoring_match_reference_ftrl(spark):
    texts = [
        " ".join((junk(seed) if seed % 3 else generate_text(seed, 8)).split()[:8])
        for seed in range(30)
    ]
    labels = spark.createDataFrame(
        [(seed, int(seed % 3 == 0)) for seed in range(20)], "doc_id bigint, label int"
    )
    linear_terms = collections.defaultdict(float)
    grad_sq_sums = collections.defaultdict(float)

    def compute_weight(ngram):
        soft_thresholded = math.copysign(
            max(abs(linear_terms[ngram]) - 0.02, 0), -linear_terms[ngram]
        )
        return soft_thresholded / ((0.1 + math.sqrt(grad_sq_sums[ngram])) / 3 + 0.01)

    def score(text):
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(ngram) * value
                    for ngram, value in reference_vector(text).items()
                )
            )
        )

    for shuffle_expr in (
        "xxhash64(xxhash64(doc_id))",
        "xxhash64(xxhash64(xxhash64(doc_id)))",
    ):
        for _, doc_id, label in sorted(labels.selectExpr(shuffle_expr, "*").collect()):
            error = score(texts[doc_id]) - label
            for ngram, value in reference_vector(texts[doc_id]).items():
                new_sq_sum = grad_sq_sums[ngram] + (error * value) ** 2
                linear_terms[ngram] += error * value - (
                    math.sqrt(new_sq_sum) - math.sqrt(grad_sq_sums[ngram])
                ) / 3 * compute_weight(ngram)
                grad_sq_sums[ngram] = new_sq_sum
    docs = as_documents(spark, texts)
    classifier = train_quality_classifier(
        docs, labels, epochs=2, hasher=NgramHasher(bits=21)
    )
    scores = [
        row[1] for row in sorted(docs.select("doc_id", classifier.score()).collect())
    ]
    assert scores == pytest.approx(list(map(score, texts)), abs=1e-4)
