"""Data-parallel training by model averaging."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_averaging_round(
    df: DataFrame,
    weights: np.ndarray,
    train_fn: Callable[[np.ndarray, Iterator[pa.RecordBatch]], int],
) -> np.ndarray:
    """Train a local copy of the weights on each partition and return their weighted average.

    ``train_fn`` updates the copy in place and returns the number of examples processed, which is
    its weight in the average. Deltas are summed in a shuffle, so the driver collects only one model
    regardless of the task count. A retried task restarts from the same initial weights.
    """

    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = weights.copy()
        n_examples = train_fn(local_weights, batches)
        # Append an extra element to accumulate the example count.
        delta = (
            np.append((local_weights - weights).astype(np.float64), 1.0) * n_examples
        )
        nonzero_indices = np.flatnonzero(delta)
        yield pa.record_batch(
            {"entry": nonzero_indices, "change": delta[nonzero_indices]}
        )

    delta_sums = (
        df.mapInArrow(compute_deltas, "entry long, change double")
        .groupBy("entry")
        .agg(F.sum("change").alias("change"))
    )
    collected = delta_sums.toArrow()
    totals = np.zeros(weights.size + 1)
    totals[collected["entry"].to_numpy()] = collected["change"].to_numpy()
    return weights + (totals[:-1] / max(totals[-1], 1)).reshape(weights.shape).astype(
        weights.dtype
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
