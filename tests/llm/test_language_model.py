"""Tests for the attention language model and its unigram baseline."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fieldwork.llm import bpe, language_model, queries, unigram
from fieldwork.llm.attention import AttentionNetwork
from tests.llm.helpers import (
    sorted_rows,
    documents,
    lower_ascii,
    edge_case_documents,
    generate_text,
    write_corpus,
)

TINY_NETWORK = AttentionNetwork(window=6, stride=4, width=3, hidden=5, classes=4)
VOCAB_SIZE = 9


def random_model():
    rng = np.random.default_rng(1)
    classes = np.arange(VOCAB_SIZE) % TINY_NETWORK.classes
    counts = rng.random(VOCAB_SIZE)
    weights = rng.normal(
        0, 0.7, TINY_NETWORK.dense_size + VOCAB_SIZE * TINY_NETWORK.width
    )
    return language_model.LanguageModel(
        TINY_NETWORK,
        weights,
        classes,
        np.log(counts / np.bincount(classes, counts)[classes]),
    )


def reference_log10_probability(model, ids):
    """Compute the log10 probability token by token, attending only as far back as each token's window start."""
    layers = TINY_NETWORK.layers(model.weights)
    overlap = TINY_NETWORK.window - TINY_NETWORK.stride
    total = 0
    padded_ids = [VOCAB_SIZE - 1] * (overlap + 1) + [*ids, VOCAB_SIZE - 1]
    for position in range(len(ids) + 1):
        context = layers.embeddings[
            padded_ids[
                position // TINY_NETWORK.stride * TINY_NETWORK.stride : position
                + overlap
                + 1
            ]
        ]
        attention = np.exp(
            context @ (context[-1] @ layers.query_key)
            + layers.distance_bias[: len(context)][::-1]
        )
        hidden = np.tanh(
            context[-1] @ layers.from_current
            + attention @ context / attention.sum() @ layers.from_context
        )
        exp_logits = np.exp(hidden @ layers.output + layers.class_bias)
        probabilities = (
            exp_logits[model.classes] / exp_logits.sum() * np.exp(model.log_shares)
        )
        assert probabilities.sum() == pytest.approx(1)
        total += math.log10(probabilities[padded_ids[position + overlap + 1]])
    return total


def reference_baseline(rows, is_training):
    tokenized_docs = [
        [*re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(row[1])), None] for row in rows
    ]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokenized_docs)
        if is_training(row[0])
        for token in tokens
    )
    total = counts.total()
    return [
        (
            row[0],
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            round(
                math.fsum(
                    math.log10(
                        (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
                    )
                    for token in tokens
                ),
                3,
            ),
        )
        for row, tokens in zip(rows, tokenized_docs)
    ]


def test_batched_windows_score_each_token_once_without_lookahead():
    model = random_model()
    lengths = np.array([0, 1, 3, 4, 5, 8, 500, 0])
    ids = np.random.default_rng(2).integers(0, VOCAB_SIZE - 1, lengths.sum())
    expected = [
        reference_log10_probability(model, sequence.tolist())
        for sequence in np.split(ids, np.cumsum(lengths)[:-1])
    ]
    assert model.log10_probabilities(ids, lengths) == pytest.approx(expected)


def test_gradients_match_finite_differences():
    model = random_model()
    inputs, targets, loss_mask, _ = TINY_NETWORK.windows(
        np.arange(13) % 8, np.array([10, 3]), VOCAB_SIZE - 1
    )

    def compute_loss(weights):
        return -TINY_NETWORK.log_probabilities(
            TINY_NETWORK.layers(weights), inputs, model.classes[targets]
        )[loss_mask].mean()

    *dense_grads, input_grads = TINY_NETWORK.gradients(
        TINY_NETWORK.layers(model.weights), inputs, model.classes[targets], loss_mask
    )
    embedding_grads = np.zeros((VOCAB_SIZE, TINY_NETWORK.width))
    np.add.at(embedding_grads, inputs.ravel(), input_grads)
    numerical_grads = [
        (compute_loss(model.weights + step) - compute_loss(model.weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(model.weights))
    ]
    assert np.concatenate(
        [grad.ravel() for grad in (*dense_grads, embedding_grads)]
    ) == pytest.approx(numerical_grads, abs=1e-6)


def test_learns_dependencies_beyond_previous_word(spark):
    rng = np.random.default_rng(1)
    vocabulary = bpe.load_vocabulary()

    def sample_text(phrases):
        return " ".join(rng.choice(phrases, 100))

    correct_phrases = ["cat of the milk", "dog of the bone"]
    swapped_phrases = ["cat of the bone", "dog of the milk"]
    train_df = documents(
        spark, [(n, sample_text(correct_phrases)) for n in range(2000)]
    ).coalesce(2)
    model = language_model.fit_language_model(
        language_model.encode_subwords(train_df, vocabulary), vocabulary
    )
    held_out_df = language_model.encode_subwords(
        documents(
            spark,
            [(0, sample_text(correct_phrases)), (1, sample_text(swapped_phrases))],
        ),
        vocabulary,
    )
    scores = dict(
        language_model.score_subwords(held_out_df, model)
        .select("doc_id", "score")
        .collect()
    )
    # Conditioning on the previous word alone leaves two bits of entropy per phrase; attention leaves one.
    assert scores[1] < -200 * math.log10(2) < -150 * math.log10(2) < scores[0]


def test_report_scores_edge_case_documents(spark, tmp_path):
    rows = edge_case_documents() + [(n, generate_text(n, 30)) for n in range(100, 130)]
    held_out_ids = {
        row[0]
        for row in rows
        if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 1
    }
    actual = queries.language_model_scores(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert held_out_ids and all(
        row.held_out == (row.doc_id in held_out_ids) and -math.inf < row.score < 0
        for row in actual
    )
    assert sorted_rows(
        (
            row.doc_id,
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            round(row.base_score, 3),
        )
        for row in actual
    ) == sorted_rows(
        reference_baseline(rows, lambda doc_id: doc_id not in held_out_ids)
    )


@pytest.mark.parametrize("frequent_words, below", [(0, 9), (30, 9), (30, -(2**63))])
def test_baseline_matches_reference_with_few_frequent_or_known_words(
    spark, frequent_words, below
):
    docs_df = documents(spark, edge_case_documents())
    model = unigram.fit_unigram_model(docs_df.filter(docs_df.doc_id < below))
    actual = unigram.score_unigrams(docs_df, model, frequent_words).collect()
    expected = reference_baseline(
        edge_case_documents(), lambda doc_id: doc_id is not None and doc_id < below
    )
    assert sorted_rows(
        (row.doc_id, row.n_tokens, row.n_known, model.tokens, round(row.base_score, 3))
        for row in actual
    ) == sorted_rows(expected)
