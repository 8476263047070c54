"""Score documents with a causal self-attention language model trained on the same corpus.

A full softmax over 50,000 subwords at every position would dominate the cost, so the model uses a
class-based softmax (Goodman, ICASSP 2001). The network predicts the next subword's class, and corpus
counts give P(subword | class). The product is a normalised distribution over the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.attention import AttentionNetwork, Trainer
from fieldwork.llm.averaging import run_averaging_round
from fieldwork.llm.batches import (
    LONG_SLICE_BYTES,
    map_column,
    map_texts,
    pack,
    slice_batches,
    unpack,
)
from fieldwork.llm.bpe import Vocabulary
from fieldwork.llm.corpus import DOCUMENT_KEY, text_digest
from fieldwork.llm.words import tokenize_whitespace
from fieldwork.session import materialize

# (Hash buckets out of 16, learning rate) for each round of one epoch. The first rounds are short
# because per-partition models diverge quickly early in training and then average poorly.
_TRAINING_SCHEDULE = (
    (range(0, 1), 0.04),
    (range(1, 3), 0.02),
    (range(3, 8), 0.008),
    (range(8, 16), 0.003),
)


def _id_type(vocab_size: int) -> str:
    return "<u2" if vocab_size <= 2**16 else "<u4"


def encode_subwords(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's document key and packed ``subwords``, materialised for reuse in later passes.

    Text is split on ASCII whitespace. Each word is ASCII-lowercased, prefixed with a space and encoded separately.
    """

    def encode_batch(texts: pa.Array) -> dict:
        words = tokenize_whitespace(texts)
        prefixed_words = pc.binary_join_element_wise("", words.distinct, " ")
        token_ids, lengths = vocabulary.encode_pieces(
            prefixed_words, words.word, words.per_row()
        )
        return {"subwords": pack(token_ids.astype(_id_type(len(vocabulary))), lengths)}

    keyed_docs = docs.select("doc_id", text_digest(), "text")
    return materialize(
        map_texts(keyed_docs, encode_batch, "subwords binary", LONG_SLICE_BYTES)
    )


def _count_subwords(encoded_docs: DataFrame, eos_id: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(eos_id + 1, np.int64)
        for batch in slice_batches(batches, "subwords"):
            counts += np.bincount(
                unpack(batch["subwords"], _id_type(eos_id))[0], minlength=eos_id + 1
            )
            counts[eos_id] += len(batch)
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = encoded_docs.select("subwords").mapInArrow(
        count_partition, "token long, count long"
    )
    token_counts = partial_counts.groupBy("token").sum("count").toArrow()
    return np.bincount(
        token_counts[0].to_numpy(), token_counts[1].to_numpy(), eos_id + 1
    )


def assign_token_classes(
    vocabulary: Vocabulary, counts: np.ndarray, classes: int
) -> np.ndarray:
    """Sort tokens by word shape and frequency, then bin them into classes of roughly equal weight.

    Sublinear count weighting gives frequent tokens very small classes without using too many classes on them.
    """
    tokens = [token or b"" for token in vocabulary.tokens.to_pylist()] + [b""]
    shape_features = np.array(
        [
            (token.isascii(), token.strip().isalpha(), token.startswith(b" "))
            for token in tokens
        ]
    )
    order = np.lexsort((-counts, *shape_features.T))
    weights = counts[order] ** 0.75 + 1 / len(counts)
    class_ids = np.empty(len(counts), np.intp)
    class_ids[order] = (np.cumsum(weights) - weights / 2) / weights.sum() * classes
    return np.minimum(class_ids, classes - 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with each token's class and log P(token | class). The last token is end-of-sequence (EOS)."""

    network: AttentionNetwork
    weights: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    def log10_probabilities(
        self, token_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token sequence, including a final EOS token."""
        layers = self.network.layers(self.weights)
        windows = self.network.windows(token_ids, lengths, len(self.classes) - 1)
        log_probs = np.zeros(len(lengths))
        for step in windows.steps(np.arange(len(windows.text))):
            class_log_probs = self.network.log_probabilities(
                layers, step.inputs, self.classes[step.targets]
            )
            np.add.at(
                log_probs,
                step.text,
                ((class_log_probs + self.log_shares[step.targets]) * step.scored).sum(
                    axis=1
                ),
            )
        return log_probs / np.log(10)


def _train_partition(
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
    network: AttentionNetwork,
    classes: np.ndarray,
    rate: float,
) -> int:
    trainer = Trainer(network, weights, rate)
    rng = np.random.default_rng(0)
    eos_id = len(classes) - 1
    num_tokens = 0
    for batch in slice_batches(batches, "subwords"):
        windows = network.windows(*unpack(batch["subwords"], _id_type(eos_id)), eos_id)
        for step in windows.steps(rng.permutation(len(windows.text))):
            trainer.step(step.inputs, classes[step.targets], step.scored)
        num_tokens += int(windows.scored.sum())
    return num_tokens


def fit_language_model(
    encoded_docs: DataFrame,
    vocabulary: Vocabulary,
    network: AttentionNetwork = AttentionNetwork(),
    epochs: int = 1,
) -> LanguageModel:
    """Count subwords and train a language model on all of ``encoded_docs``, without sampling.

    Partitions train in parallel and their weights are averaged after each round, so the result depends
    slightly on the partitioning. Empty input gives a uniform distribution over tokens.
    """
    counts = _count_subwords(encoded_docs, len(vocabulary))
    classes = assign_token_classes(vocabulary, counts, network.classes)
    smoothed_counts = counts + 0.01
    class_totals = np.bincount(classes, smoothed_counts, network.classes)
    weights = network.initial_weights(
        len(counts), np.log(np.maximum(class_totals / class_totals.sum(), 1e-30))
    )
    bucket = F.pmod(F.xxhash64(*DOCUMENT_KEY), 16)
    for round_buckets, rate in _TRAINING_SCHEDULE * epochs:
        round_docs = encoded_docs.filter(bucket.isin(*round_buckets)).select("subwords")
        weights = run_averaging_round(
            round_docs,
            weights,
            partial(_train_partition, network=network, classes=classes, rate=rate),
        )
    return LanguageModel(
        network, weights, classes, np.log(smoothed_counts / class_totals[classes])
    )


def score_subwords(encoded_docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the key, ``n_subwords`` (including EOS) and log10 ``score`` for each row from ``encode_subwords``.

    Null, empty or blank text is scored as a single EOS token. Duplicate rows and rows with null IDs each
    produce a result. Text length is unrestricted, other columns are ignored, and empty input returns no rows.
    """

    def score_batch(packed_ids: pa.Array) -> dict:
        token_ids, lengths = unpack(packed_ids, _id_type(len(model.classes) - 1))
        return {
            "n_subwords": lengths + 1,
            "score": model.log10_probabilities(token_ids, lengths),
        }

    return map_column(
        encoded_docs.select(*DOCUMENT_KEY, "subwords"),
        "subwords",
        score_batch,
        "n_subwords long, score double",
    )
