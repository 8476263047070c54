"""Document quality classifier: a factorization machine over hashed words, text structure and metadata.

Each feature has a linear weight and a small vector of latent factors, and each pair of features
interacts through the dot product of their factors (Rendle, ICDM 2010). The sum over all pairs is half
the difference between the squared sum and the sum of squares, so scoring is linear in the number of
features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fieldwork.llm.averaging import run_averaging_round, sigmoid
from fieldwork.llm.batches import (
    flatten_list_array,
    lengths_to_segment_ids,
    slice_batches,
    to_list_array,
    unpack,
)
from fieldwork.llm.corpus import sample_labelled_documents, text_or_empty
from fieldwork.llm.words import (
    SparseRows,
    Words,
    count_matrix,
    tokenize_alphanumeric,
    words_from_lists,
)
from fieldwork.session import materialize

MAX_TRAINING_ROWS = 20_000
HASHED_FEATURES = 2**15
FACTORS = 8

# Structure statistics are ratios with a piecewise linear encoding: one feature per bin, ramping from 0 to 1 across it.
_STATISTIC_BIN_EDGES = np.array(
    [0, 0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.45, 0.6, 0.8, 1]
)
_NUM_STATISTICS = 14
_NUM_STRUCTURE_FEATURES = 1 + _NUM_STATISTICS * (len(_STATISTIC_BIN_EDGES) - 1)
_STRUCTURE_SCALE = 0.5

_ROWS_PER_SHARD = 2500
_ROWS_PER_STEP = 32
_STEPS_PER_ROUND = 160
_WEIGHT_RATE, _FACTOR_RATE = 0.2, 0.02
_REGULARIZATION = 0.01


def _character_ratios(texts: pa.Array) -> np.ndarray:
    """Return per-text byte ratios of uppercase, digits, periods and commas, newlines, other whitespace and symbols."""
    predicates = (
        str.isupper,
        str.isdigit,
        ".,".__contains__,
        "\n".__eq__,
        str.isspace,
        lambda char: not char.isalpha(),
    )
    byte_to_class = np.full(256, len(predicates))
    for class_id, predicate in reversed(list(enumerate(predicates))):
        byte_to_class[[byte for byte in range(128) if predicate(chr(byte))]] = class_id
    text_bytes, lengths = unpack(texts)
    n_classes = len(predicates) + 1
    counts = np.bincount(
        lengths_to_segment_ids(lengths) * n_classes + byte_to_class[text_bytes],
        minlength=len(texts) * n_classes,
    )
    return counts.reshape(-1, n_classes)[:, :-1] / np.maximum(lengths, 1)[:, None]


def _structure_statistics(
    texts: pa.Array, words: Words, counts: SparseRows
) -> np.ndarray:
    """Compute ``_NUM_STATISTICS`` ratios per text, covering character classes, length and repetition."""
    n_words = np.maximum(words.per_row(), 1)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.word]
    repeats_previous = (np.diff(words.word, prepend=-1) == 0) & (
        np.diff(words.row, prepend=-1) == 0
    )
    lines = words_from_lists(pc.split_pattern(texts, "\n"))
    n_lines = np.maximum(lines.per_row(), 1)
    return np.column_stack(
        [
            _character_ratios(texts),
            n_words**-0.5,
            1 / n_lines,
            words.per_row(word_lengths <= 3) / n_words,
            words.per_row(word_lengths >= 15) / n_words,
            words.per_row(repeats_previous) / n_words,
            1 - counts.lengths / n_words,
            np.sqrt(counts.row_sums(counts.values**2)) / n_words,
            1 - count_matrix(lines.row, lines.word, len(texts)).lengths / n_lines,
        ]
    )


def extract_document_features(batch: pa.RecordBatch) -> SparseRows:
    """Build sparse features from each row's ``text`` and hashed ``metadata``, including a bias term."""
    words = tokenize_alphanumeric(batch["text"])
    counts = count_matrix(words.row, words.hashes() % HASHED_FEATURES, len(batch))
    bag_of_words = counts.with_unit_length(np.sqrt(counts.values))
    metadata_hashes, metadata_lengths = flatten_list_array(batch["metadata"])

    binned_stats = np.clip(
        (
            _structure_statistics(batch["text"], words, counts)[:, :, None]
            - _STATISTIC_BIN_EDGES[:-1]
        )
        / np.diff(_STATISTIC_BIN_EDGES),
        0,
        1,
    )
    structure = np.column_stack(
        [np.ones(len(batch)), _STRUCTURE_SCALE * binned_stats.reshape(len(batch), -1)]
    )
    structure_rows, structure_cols = np.nonzero(structure)

    row_ids = np.concatenate(
        [
            lengths_to_segment_ids(bag_of_words.lengths),
            lengths_to_segment_ids(metadata_lengths),
            structure_rows,
        ]
    )
    columns = np.concatenate(
        [
            bag_of_words.columns,
            metadata_hashes % HASHED_FEATURES,
            HASHED_FEATURES + structure_cols,
        ]
    )
    values = np.concatenate(
        [
            bag_of_words.values,
            np.full(len(metadata_hashes), _STRUCTURE_SCALE),
            structure[structure_rows, structure_cols],
        ]
    )
    order = np.argsort(row_ids, kind="stable")
    return SparseRows(
        np.bincount(row_ids),
        columns[order].astype(np.int32),
        values[order].astype(np.float32),
    )


def factorization_machine_logits(
    weights: np.ndarray, features: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logits, weighted terms and their row sums. Row 0 of ``weights`` is linear; the rest are factors."""
    terms = weights.take(features.columns, axis=1) * features.values
    sums = features.row_sums(terms)
    interactions = 0.5 * (
        (sums[1:] ** 2).sum(axis=0) - features.row_sums((terms[1:] ** 2).sum(axis=0))
    )
    return sums[0] + interactions, terms, sums


def _train_partition(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch], round_no: int
) -> int:
    """Update ``weights`` in place with mini-batch AdaGrad on one shard's logistic loss, and return its row count."""
    batches = list(batches)
    if not batches:
        return 0
    shard = pa.concat_batches(batches)
    columns, lengths = flatten_list_array(shard["columns"])
    examples = SparseRows(lengths, columns, flatten_list_array(shard["values"])[0])
    labels = shard["label"].to_numpy()
    learning_rates = np.r_[_WEIGHT_RATE, np.full(len(weights) - 1, _FACTOR_RATE)][
        :, None
    ] / (1 + round_no)
    squared_grad_sums = np.ones_like(weights)
    shuffled_indices = np.random.default_rng(round_no).permutation(len(labels))
    for batch_indices in np.resize(
        shuffled_indices, (_STEPS_PER_ROUND, min(_ROWS_PER_STEP, len(labels)))
    ):
        features = examples.take(batch_indices)
        logits, terms, sums = factorization_machine_logits(weights, features)
        term_grads = np.repeat(sums, features.lengths, axis=1) - terms
        term_grads[0] = 1
        term_grads *= features.values * np.repeat(
            sigmoid(logits) - labels[batch_indices], features.lengths
        )
        active_cols, inverse = np.unique(features.columns, return_inverse=True)
        gradient = (
            np.stack([np.bincount(inverse, grad) for grad in term_grads])
            + _REGULARIZATION * weights[:, active_cols]
        )
        squared_grad_sums[:, active_cols] += gradient**2
        weights[:, active_cols] -= (
            learning_rates * gradient / np.sqrt(squared_grad_sums[:, active_cols])
        )
    return len(labels)


def _input_columns(docs: DataFrame, metadata: Sequence[str]) -> list[Column]:
    """Return the text and hashed metadata columns. Numeric values are bucketed on a log2 scale before hashing."""

    def hash_column(name: str) -> Column:
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        return F.xxhash64(
            F.lit(name),
            (
                F.round(F.log2(F.abs(docs[name].cast("double"))))
                if is_numeric
                else docs[name]
            ),
        )

    metadata_hashes = F.array(*map(hash_column, metadata)).cast("array<long>")
    return [
        F.make_valid_utf8(text_or_empty()).alias("text"),
        metadata_hashes.alias("metadata"),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Fixed-size factorization machine weights and the metadata columns used as features."""

    weights: np.ndarray
    metadata: tuple[str, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = MAX_TRAINING_ROWS,
    n_factors: int = FACTORS,
    n_rounds: int = 3,
) -> QualityModel:
    """Train a classifier for ``labels.quality`` on at most ``max_rows`` documents, averaging per-shard models.

    ``corpus.sample_labelled_documents`` samples the rows and resolves null, duplicate and conflicting
    labels. If there are no labels, every score is close to 0.5.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            lengths, columns, values = extract_document_features(batch)
            feature_arrays = {
                "columns": to_list_array(columns, lengths),
                "values": to_list_array(values, lengths),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "label": batch["label"], **feature_arrays}
            )

    sample = sample_labelled_documents(docs, labels, "quality", max_rows, metadata)
    schema = "doc_id long, label int, columns array<int>, values array<float>"
    inputs = sample.select(
        F.col("doc_id").cast("long"), "label", *_input_columns(sample, metadata)
    )
    examples = materialize(inputs.mapInArrow(featurize, schema))
    n_shards = max(math.ceil(examples.count() / _ROWS_PER_SHARD), 1)
    shard_id = F.pmod(F.hash("doc_id"), n_shards)
    shards = materialize(
        examples.repartitionById(n_shards, shard_id).sortWithinPartitions("doc_id")
    )

    weights = np.zeros(
        (1 + n_factors, HASHED_FEATURES + _NUM_STRUCTURE_FEATURES), np.float32
    )
    weights[1:] = np.random.default_rng(0).normal(0, 0.01, weights[1:].shape)
    for round_no in range(n_rounds):
        weights = run_averaging_round(
            shards, weights, partial(_train_partition, round_no=round_no)
        )
    return QualityModel(weights, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of good quality, for each row without a shuffle.

    Null or empty text contributes only structure features, and null metadata is a separate category.
    Duplicate rows and rows with a null id each produce an output row, and identical rows score the
    same. Texts may be of any length, other columns are ignored, and empty input returns no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            logits, _, _ = factorization_machine_logits(
                model.weights, extract_document_features(batch)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": sigmoid(logits)})

    inputs = docs.select(
        F.col("doc_id").cast("long"), *_input_columns(docs, model.metadata)
    )
    return inputs.mapInArrow(score_batches, "doc_id long, score double")
