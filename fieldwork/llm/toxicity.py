"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

Toxicity depends on a few words regardless of topic, so similarity over the full vocabulary would find
neighbours by topic. The vectors are therefore restricted to terms (words and prefix stems) associated
with the toxic label. Neighbour votes are distance-weighted and calibrated on the training examples.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.llm.averaging import sigmoid
from fieldwork.llm.batches import flatten_list_array, map_texts, to_list_array
from fieldwork.llm.block_max import NO_EXAMPLE, BlockMaxIndex
from fieldwork.llm.corpus import (
    sample_labelled_documents,
    text_digest,
    exclude_documents,
)
from fieldwork.llm.words import SparseRows, Words, count_matrix, tokenize_alphanumeric
from fieldwork.session import materialize

MAX_EXAMPLES = 20_000
NEIGHBOURS = 15
TOXICITY_THRESHOLD = 0.7

_STEM_LENGTHS = range(3, 9)
_MIN_ODDS_RATIO = 4
_NUM_MINHASHES = 3
_MIN_DISTANCE = 0.5
# Pseudo-count of non-toxic texts used to smooth a term's precision.
_DOUBT = 5


def _words_and_stems(words: Words) -> pa.Array:
    """Return the distinct words, then their stems of each length (e.g. ``idio*``; null unless the word is longer)."""
    word_lengths = pc.utf8_length(words.distinct)
    stems = (
        pc.if_else(
            pc.greater(word_lengths, size),
            pc.utf8_replace_slice(words.distinct, size, 2**31, "*"),
            None,
        )
        for size in _STEM_LENGTHS
    )
    return pa.concat_arrays([words.distinct, *stems])


def term_counts(words: Words, terms: pa.Array) -> SparseRows:
    """Count occurrences of ``terms`` per text. Each word counts only towards its first matching term."""
    candidate_ids = (
        pc.index_in(_words_and_stems(words), terms).fill_null(len(terms)).to_numpy()
    )
    term_ids = candidate_ids.reshape(1 + len(_STEM_LENGTHS), -1).min(axis=0)[words.word]
    return count_matrix(
        words.row[term_ids < len(terms)], term_ids[term_ids < len(terms)], words.n_rows
    )


def _extract_example_features(texts: pa.Array) -> dict:
    """Extract each text's words and stems, plus MinHashes of its word trigrams for near-duplicate detection."""
    words = tokenize_alphanumeric(texts)
    encoded = _words_and_stems(words).dictionary_encode()
    term_ids = (
        encoded.indices.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_STEM_LENGTHS), -1)[:, words.word]
    )
    counts = count_matrix(
        words.row[np.nonzero(term_ids >= 0)[1]], term_ids[term_ids >= 0], len(texts)
    )
    hashes = words.hashes()
    trigrams = hashes.copy()
    for lag in (1, 2):
        trigrams[lag:] += np.where(
            words.row[lag:] == words.row[:-lag],
            hashes[:-lag] * np.uint64(2 * lag + 1),
            0,
        )
    signatures = np.full((_NUM_MINHASHES, len(texts)), np.iinfo(np.int64).max)
    for minhashes in signatures:
        trigrams = pd.util.hash_array(trigrams)
        np.minimum.at(minhashes, words.row, trigrams.view(np.int64))
    return {
        "terms": to_list_array(encoded.dictionary.take(counts.columns), counts.lengths),
        "families": to_list_array(
            signatures.T.ravel(), np.full(len(texts), _NUM_MINHASHES)
        ),
    }


def select_terms(examples: DataFrame) -> pa.Array:
    """Return all terms significantly over-represented in toxic examples, highest precision first.

    Near-duplicates count once; otherwise every word of a widely copied toxic text would look toxic. To
    correct for multiple testing, a term's likelihood ratio must exceed the number of terms at least as frequent.
    """
    features = materialize(
        map_texts(
            examples,
            _extract_example_features,
            "terms array<string>, families array<long>",
        )
    )
    # The number of examples is capped, so their ids are safe to broadcast.
    deduplicated_ids = F.broadcast(
        features.select("doc_id", "label", F.posexplode("families"))
        .groupBy("label", "pos", "col")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .where(F.col("count") == _NUM_MINHASHES)
    )
    term_stats = materialize(
        features.join(deduplicated_ids, "doc_id", "left_semi")
        .select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
    )
    base_rate = term_stats.agg(
        (F.zeroifnull(F.sum("toxic")) + 0.5) / (F.zeroifnull(F.sum("texts")) + 1)
    ).first()[0]
    # The unpartitioned window has one row per document frequency, so the example count bounds its size.
    ranks = term_stats.groupBy("texts").agg(
        F.sum(F.count("*")).over(Window.orderBy(F.desc("texts"))).alias("rivals")
    )
    rate = F.col("toxic") / F.col("texts")
    log_likelihood_ratio = F.col("texts") * (
        rate * F.log(rate / base_rate)
        + F.zeroifnull((1 - rate) * F.log((1 - rate) / (1 - base_rate)))
    )
    significant_terms = (
        term_stats.where(
            rate * (1 - base_rate) >= _MIN_ODDS_RATIO * base_rate * (1 - rate)
        )
        .join(F.broadcast(ranks), "texts")
        .where(log_likelihood_ratio > F.log("rivals"))
    )
    selected = significant_terms.orderBy(F.desc(log_likelihood_ratio), "term").collect()
    # Break precision ties by longest stem, since it matches the fewest non-toxic words.
    selected.sort(key=lambda row: (-row.toxic / (row.texts + _DOUBT), -len(row.term)))
    return pa.array([row.term for row in selected], pa.string())


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF vectors with sublinear term frequencies."""
    return counts.with_unit_length((1 + np.log(counts.values)) * idf[counts.columns])


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier over indexed examples. ``prior`` is the toxic rate of examples with no selected terms."""

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    prior: float
    slope: float = 1.0
    intercept: float = 0.0

    def vote(self, nearest: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the log odds of the neighbour vote. Weights are inverse distances, shifted to zero at cosine 0."""
        weights = 1 / (1 - cosines + _MIN_DISTANCE) - 1 / (1 + _MIN_DISTANCE)
        toxic_weight = (weights * np.append(self.labels, 0)[nearest]).sum(axis=1)
        return np.log(
            (toxic_weight + self.prior)
            / (weights.sum(axis=1) - toxic_weight + 1 - self.prior)
        )

    def judge(self, texts: pa.Array) -> dict:
        """Return each text's toxicity score, matched terms and nearest neighbours."""
        counts = term_counts(tokenize_alphanumeric(texts), self.terms)
        nearest, cosines = self.index.search(tf_idf(counts, self.idf), self.neighbours)
        found = nearest != NO_EXAMPLE
        neighbour_structs = pa.StructArray.from_arrays(
            [self.doc_ids[nearest[found]], cosines[found], self.labels[nearest[found]]],
            ["doc_id", "cosine", "toxic"],
        )
        return {
            "score": sigmoid(self.slope * self.vote(nearest, cosines) + self.intercept),
            "terms": to_list_array(self.terms.take(counts.columns), counts.lengths),
            "neighbours": to_list_array(neighbour_structs, found.sum(axis=1)),
        }


def _calibrate(model: ToxicityModel, examples: SparseRows) -> ToxicityModel:
    """Fit Platt scaling on leave-one-out votes, regularized towards the identity transform."""
    nearest, cosines = model.index.search(examples, model.neighbours + 1)
    is_self = nearest == np.arange(len(nearest))[:, None]
    non_self = np.argsort(is_self, axis=1, kind="stable")[:, :-1]
    votes = model.vote(
        np.take_along_axis(nearest, non_self, axis=1),
        np.take_along_axis(cosines, non_self, axis=1),
    )
    inputs = np.column_stack([votes, np.ones(len(votes))])
    identity_params = np.array([1.0, 0.0])
    params = np.zeros(2)
    for _ in range(25):
        probabilities = sigmoid(inputs @ params)
        hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs + np.eye(2)
        params -= np.linalg.solve(
            hessian,
            inputs.T @ (probabilities - model.labels) + params - identity_params,
        )
    return replace(model, slope=params[0], intercept=params[1])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_neighbours: int = NEIGHBOURS,
) -> ToxicityModel:
    """Select terms and fit the model on at most ``max_examples`` documents labelled in ``labels.toxic``.

    The examples bound the model size. Document frequencies are computed over all of ``docs``.
    ``corpus.sample_labelled_documents`` samples the examples and resolves null, duplicate and conflicting labels.
    With no labels, every score is 0.5.
    """
    examples = materialize(
        sample_labelled_documents(docs, labels, "toxic", max_examples)
    )
    terms = select_terms(examples)

    def count_terms(texts: pa.Array) -> dict:
        lengths, columns, values = term_counts(tokenize_alphanumeric(texts), terms)
        return {
            "terms": to_list_array(columns, lengths),
            "counts": to_list_array(values, lengths),
        }

    def vectorize(df: DataFrame) -> DataFrame:
        return map_texts(df, count_terms, "terms array<int>, counts array<long>")

    doc_frequencies = np.zeros(len(terms))
    for term_id, count in (
        vectorize(docs.select("text"))
        .select(F.explode("terms"))
        .groupBy("col")
        .count()
        .collect()
    ):
        doc_frequencies[term_id] = count
    idf = 1 + np.log((1 + docs.count()) / (1 + doc_frequencies))

    table = vectorize(examples).toArrow().sort_by("doc_id")
    columns, lengths = flatten_list_array(table["terms"].combine_chunks())
    vectors = tf_idf(
        SparseRows(
            lengths, columns, flatten_list_array(table["counts"].combine_chunks())[0]
        ),
        idf,
    )
    doc_ids = table["doc_id"].to_numpy().astype(np.int64)
    is_toxic = table["label"].to_numpy()
    prior = (is_toxic[lengths == 0].sum() + 0.5) / ((lengths == 0).sum() + 1)
    model = ToxicityModel(
        terms,
        idf,
        BlockMaxIndex(vectors, len(terms)),
        doc_ids,
        is_toxic,
        n_neighbours,
        prior,
    )
    return _calibrate(model, vectors)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's key and ``score``, with the ``terms`` and nearest ``neighbours`` that explain it.

    A text with no selected terms, including a null or empty one, has no neighbours and is scored from
    the prior. Cosine ties go to the lower id. Duplicate rows and null ids each get their own result.
    Texts may be any length, other columns are ignored, and empty input returns no rows.
    """
    schema = "score double, terms array<string>, neighbours array<struct<doc_id: long, cosine: double, toxic: int>>"
    return map_texts(docs.select("doc_id", text_digest(), "text"), model.judge, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return exclude_documents(
        docs, score_toxicity(docs, model).where(F.col("score") >= threshold)
    )
