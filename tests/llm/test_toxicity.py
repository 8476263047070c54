"""Tests for k-nearest-neighbour toxicity scoring. The insults are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from fieldwork.llm import queries, toxicity
from fieldwork.llm.block_max import NO_EXAMPLE, BlockMaxIndex
from fieldwork.llm.corpus import read_corpus_table
from fieldwork.llm.words import SparseRows
from tests.helpers import get_sample_dir
from tests.llm.helpers import (
    sorted_rows,
    documents,
    edge_case_documents,
    generate_text,
    create_df,
)


def random_vectors(seed, num_rows):
    rng = np.random.default_rng(seed)
    dense = rng.integers(1, 3, (num_rows, 25)) * (rng.random((num_rows, 25)) < 0.08)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    return dense, SparseRows(
        (dense > 0).sum(axis=1), np.nonzero(dense)[1], dense[dense > 0]
    )


@pytest.mark.parametrize("examples, k", [(0, 3), (10, 15), (900, 1), (900, 15)])
def test_index_search_matches_brute_force(examples, k):
    (dense, sparse), (dense_queries, sparse_queries) = random_vectors(
        1, examples
    ), random_vectors(2, 200)
    neighbours, cosines = BlockMaxIndex(sparse, 25, block_size=16).search(
        sparse_queries, k
    )
    for actual_ids, scores, dot_products in zip(
        neighbours, cosines, (dense_queries @ dense.T).round(12)
    ):
        expected_ids = sorted(
            np.flatnonzero(dot_products),
            key=lambda example: (-dot_products[example], example),
        )[:k]
        assert actual_ids.tolist() == expected_ids + [NO_EXAMPLE] * (
            k - len(expected_ids)
        )
        assert scores[: len(expected_ids)] == pytest.approx(dot_products[expected_ids])


def test_upper_bounds_prune_most_blocks(monkeypatch):
    index = BlockMaxIndex(random_vectors(1, 3000)[1], 25, block_size=16)
    visited_blocks = []
    score_blocks = index._block_scores
    monkeypatch.setattr(
        index,
        "_block_scores",
        lambda query_batch, blocks: visited_blocks.extend(blocks)
        or score_blocks(query_batch, blocks),
    )
    index.search(random_vectors(2, 100)[1], 5)
    assert len(visited_blocks) < 0.25 * 100 * len(index.members)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on insults that share a stem and on many near-duplicates of one toxic document."""
    insults = [f"grobnik{suffix}" for suffix in ("", "s", "ish", "ly", "er")]
    rows = [
        (n, f"{generate_text(n, 60)} {insults[n % 5] if n < 40 else ''}")
        for n in range(400)
    ]
    rows += [
        (n, f"{generate_text(999, 300)} harmless grobnik copy{n}")
        for n in range(400, 440)
    ]
    labels = [(n, None, int(n < 40 or n >= 400)) for n in range(440)] + [
        (None, None, 1),
        (50, None, None),
        (1, None, 1),
    ]
    return toxicity.fit_toxicity_model(
        documents(spark, rows), create_df(spark, "labels", labels)
    )


def test_detects_unseen_insult_variant_in_long_text_and_returns_evidence(spark, model):
    docs_df = documents(spark, [(1, generate_text(7, 20_000) + " “GROBNIKKEST”")])
    (result,) = toxicity.score_toxicity(docs_df, model).collect()
    assert result.score > 0.9 and result.terms == ["grobni*"]
    cosines = [neighbour.cosine for neighbour in result.neighbours]
    assert len(cosines) == toxicity.NEIGHBOURS and cosines == sorted(
        cosines, reverse=True
    )
    assert all(
        neighbour.toxic and not 40 <= neighbour.doc_id < 400
        for neighbour in result.neighbours
    )


def test_drops_only_toxic_rows(spark, model):
    clean_rows = [
        *edge_case_documents(),
        (20, "harmless ground " + generate_text(999, 300)),
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (20, "grobnik"),
            (None, "a grobniks b"),
            (21, "grobnik"),
            (21, "grobnik"),
        ],
    )
    assert sorted_rows(toxicity.drop_toxic(docs_df, model)) == sorted_rows(
        documents(spark, clean_rows)
    )


def test_detects_every_insult_in_large_vocabulary(spark):
    # Each of the 729 insults has six unique stems, giving a vocabulary of over 5,000 terms.
    insults = [
        "".join(letters) + "grobnik"
        for letters in itertools.product("bcfghjqwx", repeat=3)
    ]
    shuffled_insults = [
        insult
        for seed in range(8)
        for insult in random.Random(seed).sample(insults, len(insults))
    ]
    toxic_texts = [
        " ".join(shuffled_insults[start : start + 6])
        for start in range(0, len(shuffled_insults), 6)
    ]
    rows = list(enumerate([*toxic_texts, *(generate_text(n, 60) for n in range(3000))]))
    labels = [(n, None, int(n < len(toxic_texts))) for n, _ in rows]
    model = toxicity.fit_toxicity_model(
        documents(spark, rows), create_df(spark, "labels", labels)
    )
    scored_rows = toxicity.score_toxicity(
        documents(spark, list(enumerate(insults))), model
    ).collect()
    assert sum(
        bool(row.neighbours) and row.score >= toxicity.TOXICITY_THRESHOLD
        for row in scored_rows
    ) == len(insults)


def test_held_out_accuracy_and_calibration_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out_pdf = (
        scored_df.where("held_out").select("toxic", "predicted", "score").toPandas()
    )
    positive_rate_by_label = held_out_pdf.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[0] <= 0.01 and positive_rate_by_label[1] >= 0.85
    assert abs(held_out_pdf.score.mean() - held_out_pdf.toxic.mean()) < 0.015
