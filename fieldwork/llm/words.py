"""Splitting a batch of texts into words inside a task, and sparse rows of word features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fieldwork.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack,
    concat_ranges,
    unpack,
)


class Words(NamedTuple):
    """Every word of some texts, in order: the text it is in, and its place among the distinct words."""

    distinct: pa.Array
    word: np.ndarray
    row: np.ndarray
    n_rows: int

    def per_row(self, weights: np.ndarray | None = None) -> np.ndarray:
        """For each text, the number of its words or the sum of their weights."""
        return np.bincount(self.row, weights, self.n_rows)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every process."""
        return pd.util.hash_array(
            self.distinct.to_numpy(zero_copy_only=False), categorize=False
        )[self.word]


def words_from_lists(lists: pa.Array) -> Words:
    """The non-empty strings of each list."""
    flat = lists.flatten()
    filled = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(filled).dictionary_encode()
    rows = lengths_to_segment_ids(pc.list_value_length(lists).to_numpy())
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), rows[filled], len(lists)
    )


def tokenize_whitespace(texts: pa.Array) -> Words:
    """What stands between ASCII white space, with A to Z in lower case."""
    return words_from_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """The runs of letters, marks and digits of any script, in lower case."""
    content, lengths = unpack(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    blanked = np.array(
        [
            byte if byte > 127 or chr(byte).isalnum() else ord(" ")
            for byte in range(256)
        ],
        np.uint8,
    )
    return words_from_lists(
        pc.ascii_split_whitespace(pack(blanked[content], lengths).view(pa.string()))
    )


class SparseRows(NamedTuple):
    """A sparse matrix, row after row: how many entries each row has, and their columns and values."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        entries = concat_ranges(
            lengths_to_offsets(self.lengths)[rows], self.lengths[rows]
        )
        return SparseRows(
            self.lengths[rows], self.columns[entries], self.values[entries]
        )

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Add up, for each row, an array whose last axis runs over all entries."""
        sums = np.zeros((*entries.shape[:-1], len(self.lengths)))
        filled = self.lengths > 0
        sums[..., filled] = np.add.reduceat(
            entries, lengths_to_offsets(self.lengths)[:-1][filled], axis=-1
        )
        return sums

    def with_unit_length(self, values: np.ndarray) -> SparseRows:
        """The same entries with new values, scaled so that each row has length one."""
        return self._replace(
            values=values / np.repeat(np.sqrt(self.row_sums(values**2)), self.lengths)
        )


def count_matrix(rows: np.ndarray, columns: np.ndarray, n_rows: int) -> SparseRows:
    """How often each pair of a row and a column occurs."""
    cells, counts = np.unique(
        rows.astype(np.int64) << 32 | columns.astype(np.int64), return_counts=True
    )
    return SparseRows(
        np.bincount(cells >> 32, minlength=n_rows), cells.astype(np.int32), counts
    )
