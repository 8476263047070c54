"""Tests for the factorisation machine quality classifier."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.llm import quality, queries
from fieldwork.llm.corpus import sample_labelled_documents, read_corpus_table
from fieldwork.llm.words import SparseRows
from tests.helpers import get_sample_dir
from tests.llm.helpers import (
    sorted_rows,
    documents,
    edge_case_documents,
    generate_text,
    create_df,
    write_corpus,
)


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=(5, 30))
    features = SparseRows(
        np.array([7, 0, 1, 12]), rng.permutation(30)[:20], rng.normal(size=20)
    )
    for row_index, logit in enumerate(
        quality.factorization_machine_logits(weights, features)[0]
    ):
        entries = list(zip(*features.take(np.array([row_index]))[1:]))
        interactions = (
            weights[1:, i] @ weights[1:, j] * x * y
            for (i, x), (j, y) in itertools.combinations(entries, 2)
        )
        assert logit == pytest.approx(
            sum(weights[0, i] * x for i, x in entries) + sum(interactions)
        )


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.01")
    scored_df = queries.quality_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        scored_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[0] <= 0.1 and positive_rate_by_label[1] >= 0.97


def test_learns_word_and_metadata_interactions(spark):
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(600):
        word = rng.choice(["apple", "pear"])
        source = rng.choice(["apple", "pear"])
        rows.append((doc_id, f"{word} {generate_text(doc_id, 2)}", None, source))
        labels.append((doc_id, int(word == source)))
    docs_df = documents(spark, rows)
    model = quality.fit_quality_model(
        docs_df, create_df(spark, "labels", labels[:500]), metadata=["source"]
    )
    scores = dict(quality.score_quality(docs_df, model).collect())
    assert (
        np.mean([(scores[doc_id] >= 0.5) == label for doc_id, label in labels[500:]])
        >= 0.95
    )


def test_scores_edge_cases_without_leaking_held_out_labels(spark, tmp_path_factory):
    def compute_scores(labels):
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"),
            documents=edge_case_documents(),
            labels=labels,
        )
        return sorted_rows(queries.quality_scores(spark, data_dir))

    labels = [(doc_id, doc_id % 2) for doc_id in range(20)] + [
        (6, 1),
        (None, 1),
        (7, None),
    ]
    scored_rows = compute_scores(labels)
    assert sorted_rows((row[0],) for row in scored_rows) == sorted_rows(
        row[:1] for row in edge_case_documents()
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in scored_rows
    )
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in scored_rows if is_held_out}
    assert (
        held_out_ids
        and compute_scores([row for row in labels if row[0] not in held_out_ids])
        == scored_rows
    )


def test_labelled_sample_is_bounded_and_has_one_row_per_id(spark):
    docs_df = documents(
        spark, [(doc_id % 500, str(doc_id)) for doc_id in range(1000)] + [(None, "x")]
    )
    labels_df = create_df(
        spark,
        "labels",
        [(doc_id % 900, doc_id // 900) for doc_id in range(1800)] + [(None, 1)],
    )
    sample_df = sample_labelled_documents(docs_df, labels_df, "quality", 40)
    assert tuple(
        sample_df.agg(F.count("*"), F.count_distinct("doc_id"), F.min("label")).first()
    ) == (40, 40, 1)
