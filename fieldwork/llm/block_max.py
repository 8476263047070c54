"""Exact top-k dot product search over a block-max inverted index (Ding and Suel, SIGIR 2011)."""

from __future__ import annotations

import numpy as np

from fieldwork.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from fieldwork.llm.words import SparseRows

BLOCK_SIZE = 64
NO_EXAMPLE = -1

# Round scores so floating-point summation order does not affect tie-breaking.
_DECIMALS = 12


class BlockMaxIndex:
    """Inverted index of vectors with positive weights, split into blocks that store each term's maximum weight."""

    def __init__(
        self, examples: SparseRows, n_terms: int, block_size: int = BLOCK_SIZE
    ):
        example_ids = lengths_to_segment_ids(examples.lengths)
        # Cluster examples by their highest-weighted term to keep the other blocks' upper bounds low.
        max_weight_indices = np.lexsort((-examples.values, example_ids))[
            lengths_to_offsets(examples.lengths)[:-1][examples.lengths > 0]
        ]
        sorted_ids = example_ids[
            max_weight_indices[
                np.lexsort(
                    (
                        examples.values[max_weight_indices],
                        examples.columns[max_weight_indices],
                    )
                )
            ]
        ]
        self.members = np.full(
            (len(sorted_ids) // block_size + 1, block_size), NO_EXAMPLE
        )
        self.members.flat[: len(sorted_ids)] = sorted_ids

        sorted_examples = examples.take(sorted_ids)
        block_ids, slots = np.divmod(
            lengths_to_segment_ids(sorted_examples.lengths), block_size
        )
        block_term_keys = block_ids * n_terms + sorted_examples.columns
        order = np.argsort(block_term_keys, kind="stable")
        self.cells = block_term_keys[order]
        self.slots = slots[order]
        self.weights = sorted_examples.values[order]
        # Store maxima only for (block, term) pairs with postings, so index size is O(postings), not O(blocks * terms).
        self.filled, starts = np.unique(self.cells, return_index=True)
        self.maxima = np.maximum.reduceat(self.weights, starts)
        self.n_terms = n_terms

    def _bounds(self, queries: SparseRows, block_id: int) -> np.ndarray:
        """Return an upper bound on each query's score against any example in the block."""
        block_slice = slice(
            *np.searchsorted(
                self.filled, [block_id * self.n_terms, (block_id + 1) * self.n_terms]
            )
        )
        maxima = np.zeros(self.n_terms)
        maxima[self.filled[block_slice] - block_id * self.n_terms] = self.maxima[
            block_slice
        ]
        return queries.row_sums(maxima[queries.columns] * queries.values)

    def _block_scores(self, queries: SparseRows, block_ids: np.ndarray) -> np.ndarray:
        """Compute the dot product of each query with every example in its corresponding block."""
        block_size = self.members.shape[1]
        query_ids = lengths_to_segment_ids(queries.lengths)
        lookup_keys = block_ids[query_ids] * self.n_terms + queries.columns
        starts = np.searchsorted(self.cells, lookup_keys)
        counts = np.searchsorted(self.cells, lookup_keys, side="right") - starts
        postings = concat_ranges(starts, counts)
        products = np.repeat(queries.values, counts) * self.weights[postings]
        scores = np.bincount(
            np.repeat(query_ids, counts) * block_size + self.slots[postings],
            products,
            len(block_ids) * block_size,
        )
        return scores.reshape(-1, block_size).round(_DECIMALS)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` example ids and scores by descending score, breaking ties by lowest id.

        Blocks are scanned by descending upper bound, stopping once a bound is below the query's k-th
        score. If fewer than ``k`` examples share a term with it, results are padded with ``NO_EXAMPLE`` and zero.
        """
        top_ids = np.full((len(queries.lengths), k), NO_EXAMPLE)
        top_scores = np.zeros(top_ids.shape)
        active = np.arange(len(top_ids))
        upper_bounds = np.stack(
            [self._bounds(queries, block_id) for block_id in range(len(self.members))]
        )
        for block_ids in np.argsort(-upper_bounds, axis=0):
            active_bounds = upper_bounds[block_ids[active], active]
            active = active[
                (active_bounds > 0)
                & (active_bounds + 10.0**-_DECIMALS >= top_scores[active, -1])
            ]
            if not len(active):
                break
            candidate_scores = np.hstack(
                [
                    top_scores[active],
                    self._block_scores(queries.take(active), block_ids[active]),
                ]
            )
            candidate_ids = np.hstack(
                [top_ids[active], self.members[block_ids[active]]]
            )
            top_indices = np.lexsort((candidate_ids, -candidate_scores))[:, :k]
            top_ids[active] = np.take_along_axis(candidate_ids, top_indices, axis=1)
            top_scores[active] = np.take_along_axis(
                candidate_scores, top_indices, axis=1
            )
        return top_ids, top_scores
