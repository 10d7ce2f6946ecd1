import collections
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from picturemill.llm import queries
from picturemill.llm.attention import Architecture, AttentionNetwork
from picturemill.llm.bpe import read_vocabulary
from picturemill.llm.corpus import in_fold, materialize_and_cleanup
from picturemill.llm.language_model import (
    SubwordTokenizer,
    default_mixing_rounds,
    train_language_model,
    unpack_ids,
)
from picturemill.llm.unigrams import compute_unigram_scores
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    as_documents,
    assign_fold,
    lower_ascii,
    odd_corpus,
    words_of,
)

VOCABULARY, STRIDE = 40, 3


def reference_unigram_scores(documents):
    tokenized_docs = [
        (doc_id, assign_fold(doc_id, 7) == 2, [*words_of(lower_ascii(text)), None])
        for doc_id, text, *_ in documents
    ]
    counts = collections.Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    total = counts.total()
    return [
        (doc_id, held_out, len(tokens), sum(token in counts for token in tokens), total)
        + (
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, held_out, tokens in tokenized_docs
    ]


def assert_same_scores(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: (repr(row[:-1]), row[-1]))
        for rows in (actual, expected)
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-9
    )


def test_unigram_baseline_matches_reference_and_every_row_is_scored(
    spark, corpus_dir, documents
):
    result = queries.language_model_scores(spark, corpus_dir).collect()
    assert_same_scores(
        [row[:-1] for row in result], reference_unigram_scores(documents)
    )
    assert all(-math.inf < row.score < 0 for row in result)


def test_join_and_map_side_lookup_give_same_unigram_scores(spark):
    documents = odd_corpus()[0]
    held_out = in_fold(2, 7)
    docs = spark.createDataFrame(documents, DOCUMENTS_SCHEMA)
    rows, scores = compute_unigram_scores(
        docs, ~held_out, "doc_id", held_out.alias("held_out"), common=500
    )
    result = rows.drop("ids").join(scores, "row").collect()
    assert_same_scores([row[1:] for row in result], reference_unigram_scores(documents))


def test_subword_ids_decode_to_normalised_text():
    vocabulary = read_vocabulary(queries.MULTILINGUAL_VOCABULARY)
    texts = [text for _, text, *_ in odd_corpus()[0]]
    tokens = sorted(vocabulary)
    for batch in (texts, [None, " "]):
        ids, offsets = unpack_ids(
            SubwordTokenizer(vocabulary).spell(pa.array(batch, pa.string()))
        )
        decoded = [
            b"".join(tokens[i] for i in ids[start:end]).decode()
            for start, end in zip(offsets, offsets[1:])
        ]
        assert decoded == [
            "".join(f" {word}" for word in words_of(lower_ascii(text)))
            for text in batch
        ]


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    network = AttentionNetwork(
        Architecture(width=4, stride=STRIDE, depth=4), rng.integers(0, 50, VOCABULARY)
    )
    return network, rng.normal(0, 0.7, len(network.initial_weights(0)))


def score_token_by_token(network, weights, ids):
    embeddings, (query_key, value), distance_bias, nodes = network.split(weights)
    inputs = [network.end] * (STRIDE + 1) + ids
    for position, target in enumerate([*ids, network.end]):
        context = embeddings[
            inputs[position // STRIDE * STRIDE : position + STRIDE + 1]
        ]
        attention = np.exp(
            context @ (context[-1] @ query_key) + distance_bias[: len(context)][::-1]
        )
        hidden = np.append(
            context[-1] + attention / attention.sum() @ context @ value, 1
        )
        node = network.classes[target] + len(nodes)
        log_prob = network.log_shares[target]
        while node > 1:
            log_prob -= np.logaddexp(0, (-1) ** (node % 2) * nodes[node // 2] @ hidden)
            node //= 2
        yield log_prob


def test_batched_window_scores_match_token_by_token_reference(model, monkeypatch):
    network, weights = model
    sequences = [
        random.Random(n).choices(range(VOCABULARY - 1), k=n)
        for n in (0, 1, 2, 3, 4, 100, 0, 17)
    ]
    expected = [
        log_prob
        for ids in sequences
        for log_prob in score_token_by_token(network, weights, ids)
    ]
    monkeypatch.setattr("picturemill.llm.attention._SCORING_STEP", 25)
    actual = network.log_probabilities(
        weights, np.array(sum(sequences, [])), np.cumsum([0, *map(len, sequences)])
    )
    assert actual.tolist() == pytest.approx(expected)


def test_next_token_probabilities_sum_to_one(model):
    network, weights = model
    sequences = [
        np.array([5, 9, 2, 7, 7, next_token]) for next_token in range(VOCABULARY)
    ]
    probabilities = np.exp(
        [
            network.log_probabilities(weights, ids, np.array([0, 6]))[5]
            for ids in sequences
        ]
    )
    assert probabilities.sum() == pytest.approx(1)


def test_gradients_match_finite_differences(model):
    network, weights = model
    ids = np.random.default_rng(1).integers(0, VOCABULARY - 1, 60)
    offsets = np.array([0, 11, 60])
    analytic_gradient = np.zeros_like(weights)
    for step in network.steps(ids, offsets, 30):
        for param_gradient, (rows, gradient) in zip(
            network.split(analytic_gradient), network.gradients(weights, *step)
        ):
            param_gradient[rows] += gradient
    perturbed_log_probs = [
        [
            network.log_probabilities(weights + sign * delta, ids, offsets).sum()
            for delta in 1e-6 * np.eye(len(weights))
        ]
        for sign in (1, -1)
    ]
    assert analytic_gradient == pytest.approx(
        np.subtract(*perturbed_log_probs) / 2e-6, abs=1e-5
    )


def test_attention_learns_dependency_between_non_adjacent_tokens(spark):
    rng = random.Random(0)

    def generate_triples(last_by_first):
        """Generate word triples where the first word determines the last and the middle word is constant."""
        return " ".join(
            f"{first} x {last_by_first[first]}" for first in rng.choices("ab", k=40)
        )

    regular = {"a": "c", "b": "d"}
    swapped = {"a": "d", "b": "c"}
    tokenizer = SubwordTokenizer(
        [bytes([byte]) for byte in range(256)] + [b" a", b" b", b" c", b" d", b" x"]
    )
    docs = as_documents(
        spark,
        [
            generate_triples(regular),
            generate_triples(swapped),
            *(generate_triples(regular) for _ in range(1500)),
        ],
    )
    docs = materialize_and_cleanup(docs.select("doc_id", tokenizer.ids().alias("ids")))
    partition_variants = docs.filter("doc_id > 1"), docs.filter(
        "doc_id > 1"
    ).repartition(3)
    trained_model, repartitioned_model = (
        train_language_model(df, tokenizer, mixings=2, shard_tokens=50_000)
        for df in partition_variants
    )
    (_, regular_score), (_, swapped_score) = sorted(
        docs.filter("doc_id < 2").select("doc_id", trained_model.score()).collect()
    )
    assert (
        regular_score > 1.5 * 40 * math.log10(0.5) and swapped_score < 3 * regular_score
    )
    assert np.array_equal(trained_model.weights, repartitioned_model.weights)


def test_default_model_outperforms_unigram_baseline_on_held_out_text(
    spark, large_sample_dir
):
    held_out = (
        queries.language_model_scores(spark, large_sample_dir)
        .filter("held_out")
        .collect()
    )
    assert sum(row.score - row.base_score for row in held_out) > 0.03 * sum(
        row.n_tokens for row in held_out
    )
    assert sum(row.score > row.base_score for row in held_out) > len(held_out) / 2


def test_mixing_rounds_scale_with_corpus_size_and_materialization_preserves_weights(
    spark, monkeypatch
):
    assert [
        default_mixing_rounds(n_shards * 100, 100) for n_shards in (0, 64, 1000, 10**6)
    ] == [4, 4, 10, 100]
    tokenizer = SubwordTokenizer([bytes([byte]) for byte in range(256)])
    docs = as_documents(spark, [f"text number {number}" for number in range(40)])
    docs = materialize_and_cleanup(docs.select("doc_id", tokenizer.ids().alias("ids")))
    reference_model = train_language_model(docs, tokenizer, mixings=2)
    monkeypatch.setattr("picturemill.llm.language_model._MOST_SCANS", 1)
    assert np.array_equal(
        train_language_model(docs, tokenizer, mixings=2).weights,
        reference_model.weights,
    )
