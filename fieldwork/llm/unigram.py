"""An exact word unigram model, used as a baseline for the attention model. The vocabulary stays in a DataFrame."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.batches import LONG_SLICE_BYTES, map_texts, to_list_array
from fieldwork.llm.corpus import DOCUMENT_KEY, text_digest
from fieldwork.llm.words import tokenize_whitespace
from fieldwork.operators.joins import skew_safe_join
from fieldwork.session import materialize

# Limits on the map-side lookup of frequent words: number of words and bytes per word.
MAX_FREQUENT_WORDS = 200_000
_MAX_FREQUENT_WORD_BYTES = 64

_SMOOTHING = 0.5


@dataclass(frozen=True)
class UnigramModel:
    """Word counts and corpus totals. Each text also contributes one end-of-text token."""

    counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def fit_unigram_model(docs: DataFrame) -> UnigramModel:
    """Count words across all rows, splitting on ASCII whitespace and lowercasing ASCII letters."""

    def count_words(texts: pa.Array) -> dict:
        words = tokenize_whitespace(texts)
        return {"word": words.distinct, "count": np.bincount(words.word)}

    partial_counts = map_texts(
        docs.select("text"), count_words, "word string, count long", LONG_SLICE_BYTES
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_texts = docs.count()
    n_words, n_distinct = counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
    return UnigramModel(counts, n_texts, n_words + n_texts, n_distinct + (n_texts > 0))


def _collect_frequent_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` of the most frequent short words, taking only whole log2 count buckets."""
    eligible = counts.filter(
        F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
    ).withColumn("level", F.floor(F.log2("count")))
    sizes = dict(eligible.groupBy("level").count().collect())
    buckets = [
        bucket
        for bucket in sizes
        if sum(size for other, size in sizes.items() if other >= bucket) <= max_words
    ]
    return (
        eligible.filter(F.col("level").isin(buckets)).select("word", "count").toArrow()
    )


def score_unigrams(
    docs: DataFrame, model: UnigramModel, max_frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Return each row's key, ``n_tokens``, ``n_known`` and ``base_score`` (log10 probability).

    Frequent words are scored map-side to avoid shuffle skew. The remaining words are joined to
    the counts table. The result does not depend on ``max_frequent_words``.

    A null, empty or blank text is a single end-of-text token. Duplicate rows and null ids each get their
    own result. Texts may be any length, other columns are ignored, and empty input returns no rows.
    """
    frequent = _collect_frequent_words(model.counts, max_frequent_words)
    vocab = frequent["word"].combine_chunks()
    log_counts = np.append(np.log10(frequent["count"].to_numpy() + _SMOOTHING), 0)

    def score_frequent_words(texts: pa.Array) -> dict:
        words = tokenize_whitespace(texts)
        vocab_ids = (
            pc.index_in(words.distinct, vocab).fill_null(-1).to_numpy()[words.word]
        )
        is_rare = vocab_ids < 0
        return {
            "n_words": words.per_row(),
            "frequent_logs": words.per_row(log_counts[vocab_ids]).astype(np.float64),
            "rare": to_list_array(
                words.distinct.take(words.word[is_rare]),
                np.bincount(words.row[is_rare], minlength=len(texts)),
            ),
        }

    schema = "n_words long, frequent_logs double, rare array<string>"
    partial_scores = map_texts(
        docs.select("doc_id", text_digest(), "text"),
        score_frequent_words,
        schema,
        LONG_SLICE_BYTES,
    )
    indexed = materialize(
        partial_scores.withColumn("row_id", F.monotonically_increasing_id())
    )
    rare_totals = (
        skew_safe_join(
            indexed.select("row_id", F.explode("rare").alias("word")),
            model.counts,
            ["word"],
        )
        .groupBy("row_id")
        .agg(
            F.count_if(F.col("count").isNull()).alias("n_unknown"),
            F.sum(F.log10(F.zeroifnull("count") + _SMOOTHING)).alias("rare_logs"),
        )
    )
    n_tokens = F.col("n_words") + 1
    log_numerator = (
        F.col("frequent_logs")
        + F.zeroifnull("rare_logs")
        + math.log10(model.texts + _SMOOTHING)
    )
    log_denominator = math.log10(
        model.tokens + _SMOOTHING * (model.distinct_tokens + 1)
    )
    return indexed.join(rare_totals, "row_id", "left").select(
        *DOCUMENT_KEY,
        n_tokens.alias("n_tokens"),
        (F.col("n_words") - F.zeroifnull("n_unknown") + int(model.texts > 0)).alias(
            "n_known"
        ),
        (log_numerator - n_tokens * log_denominator).alias("base_score"),
    )
