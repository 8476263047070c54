"""Byte-level BPE encoding and decoding on padded NumPy matrices.

Each task pre-tokenizes its texts into pieces and deduplicates them. Pieces are bucketed by length
into padded matrices, one piece per row. Each iteration merges the leftmost lowest-rank pair in every
row, compacts the matrix, and looks up only the two pairs adjacent to each merge in a hash table.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.batches import (
    map_column,
    map_texts,
    lengths_to_offsets,
    pack,
    concat_ranges,
    unpack,
)

# Default rank file and pre-tokenization pattern. Merges are applied to each piece independently.
RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are stored as little-endian uint32 so a training data loader can memory-map them directly.
ID_TYPE = "<u4"

_PADDING = _NO_MERGE = np.iinfo(np.int32).max
_EMPTY_SLOT = -1
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_WIDE_ROW = 64


class _PairRankTable:
    """An open-addressing hash table mapping two adjacent tokens to the rank of their concatenation."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self.bits = (4 * len(ranks) + 1).bit_length()
        self.keys = np.full(1 << self.bits, _EMPTY_SLOT, np.int64)
        self.ranks = np.full(1 << self.bits, _NO_MERGE, np.int32)
        keys, slots = self._hash(left, right)
        while len(keys):
            is_empty = self.keys[slots] == _EMPTY_SLOT
            self.keys[slots[is_empty]] = keys[is_empty]
            inserted = self.keys[slots] == keys
            self.ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self.keys)

    def _hash(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self.bits)
        ).view(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's rank by linear probing. Unknown pairs reach an empty slot and return ``_NO_MERGE``."""
        keys, slots = self._hash(left, right)
        stored_keys = self.keys[slots]
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys != _EMPTY_SLOT))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self.keys)
            stored_keys = self.keys[slots[probing]]
            probing = probing[
                (stored_keys != keys[probing]) & (stored_keys != _EMPTY_SLOT)
            ]
        return self.ranks[slots]


def _select_merges(
    ids: np.ndarray,
    ranks: np.ndarray,
    min_ranks: np.ndarray,
    pair_table: _PairRankTable,
) -> tuple[np.ndarray, np.ndarray]:
    """Select each row's leftmost lowest-rank pair, plus later occurrences that are safe to merge with it.

    Selection stops after a merge that creates an even lower-rank pair. Batching these merges produces
    the same tokens, but a very long piece takes one iteration per distinct rank instead of per byte.
    """
    row, column = np.nonzero(ranks == min_ranks[:, None])
    indices = np.arange(len(row))
    overlaps = np.r_[False, (np.diff(column) == 1) & (np.diff(row) == 0)]
    non_overlapping = (
        indices - np.maximum.accumulate(np.where(overlaps, 0, indices))
    ) % 2 == 0
    row = row[non_overlapping]
    column = column[non_overlapping]

    new_ids = min_ranks[row]
    follows_merge = np.r_[False, (np.diff(column) == 2) & (np.diff(row) == 0)]
    left_ids = np.where(follows_merge, new_ids, ids[row, column - 1])
    creates_lower_rank = (
        np.minimum(
            pair_table.rank(left_ids, new_ids),
            pair_table.rank(new_ids, ids[row, column + 2]),
        )
        < new_ids
    )
    prior_stop_counts = np.cumsum(creates_lower_rank) - creates_lower_rank
    is_safe = prior_stop_counts == prior_stop_counts[np.searchsorted(row, row)]
    return row[is_safe], column[is_safe]


def _compact(
    matrix: np.ndarray, keep_mask: np.ndarray, output_mask: np.ndarray
) -> np.ndarray:
    compacted = np.full(output_mask.shape, _PADDING, np.int32)
    compacted[output_mask] = matrix[keep_mask]
    return compacted


def _merge_rows(ids: np.ndarray, pair_table: _PairRankTable) -> np.ndarray:
    """Apply BPE merges until none remain. Each row must be padded in its first column and after its last token."""
    ranks = np.full(ids.shape, _NO_MERGE, np.int32)
    has_next = ids[:, 1:] != _PADDING
    ranks[:, :-1][has_next] = pair_table.rank(
        ids[:, :-1][has_next], ids[:, 1:][has_next]
    )
    merged, pending = np.full_like(ids, _PADDING), np.arange(len(ids))
    while True:
        column = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(ranks)), column]
        done = min_ranks == _NO_MERGE
        if done.any():
            merged[pending[done], : ids.shape[1]] = ids[done]
            pending, ids, ranks, column, min_ranks = (
                array[~done] for array in (pending, ids, ranks, column, min_ranks)
            )
        if not len(pending):
            return merged

        row = np.arange(len(ids))
        if ids.shape[1] > _WIDE_ROW:
            row, column = _select_merges(ids, ranks, min_ranks, pair_table)
        new_ids = min_ranks[row]
        ids[row, column] = new_ids
        keep_mask = np.ones(ids.shape, bool)
        keep_mask[row, column + 1] = False
        merge_counts = np.bincount(row)
        output_mask = (
            np.arange(ids.shape[1] - merge_counts.min())
            < (ids.shape[1] - merge_counts)[:, None]
        )
        ids, ranks = _compact(ids, keep_mask, output_mask), _compact(
            ranks, keep_mask, output_mask
        )
        column = column - concat_ranges(np.zeros_like(merge_counts), merge_counts)
        ranks[row, column - 1] = pair_table.rank(ids[row, column - 1], new_ids)
        ranks[row, column] = pair_table.rank(new_ids, ids[row, column + 1])


class Vocabulary:
    """A BPE vocabulary of ranked byte strings and its pre-tokenization pattern. Must include all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self.pattern = pattern
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merge_rules = [
            (ranks[token[:split_index]], ranks[token[split_index:]], rank)
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        ]
        self._pairs = _PairRankTable(*np.array(merge_rules, np.int32).reshape(-1, 3).T)

    def __len__(self) -> int:
        return len(self.tokens)

    def _merge_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode pieces and return a token id buffer, plus each piece's start offset and token count."""
        piece_bytes, lengths = unpack(pieces)
        id_buffer = self._byte_ids[piece_bytes]
        starts = lengths_to_offsets(lengths)[:-1]
        counts = np.minimum(lengths, 1)
        exact_match_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        id_buffer[starts[exact_match_ids >= 0]] = exact_match_ids[exact_match_ids >= 0]

        buckets = np.ceil(2 * np.log2(np.maximum(lengths, 1)))
        for bucket in np.unique(buckets[exact_match_ids < 0]):
            rows = np.flatnonzero((buckets == bucket) & (exact_match_ids < 0))
            width = lengths[rows].max()
            matrix = np.full((len(rows), width + 2), _PADDING, np.int32)
            matrix[:, 1:-1][np.arange(width) < lengths[rows, None]] = id_buffer[
                concat_ranges(starts[rows], lengths[rows])
            ]
            matrix = _merge_rows(matrix, self._pairs)
            counts[rows] = (matrix != _PADDING).sum(axis=1)
            id_buffer[concat_ranges(starts[rows], counts[rows])] = matrix[
                matrix != _PADDING
            ]
        return id_buffer, starts, counts

    def encode_pieces(
        self,
        unique_pieces: pa.Array,
        piece_indices: np.ndarray,
        pieces_per_text: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but for pre-tokenized texts given as ``piece_indices`` into ``unique_pieces``."""
        id_buffer, starts, counts = self._merge_pieces(unique_pieces.cast(pa.binary()))
        counts = counts[piece_indices]
        return id_buffer[concat_ranges(starts[piece_indices], counts)], np.diff(
            lengths_to_offsets(counts)[lengths_to_offsets(pieces_per_text)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        pretokenized = list(map(regex.compile(self.pattern).findall, texts.to_pylist()))
        pieces = pa.array(
            list(itertools.chain.from_iterable(pretokenized)), pa.binary()
        ).dictionary_encode()
        return self.encode_pieces(
            pieces.dictionary,
            pieces.indices.to_numpy(),
            np.fromiter(map(len, pretokenized), int),
        )

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes, skipping out-of-vocabulary ids."""
        token_bytes, sizes = unpack(
            self.tokens.take(pa.array(ids, mask=ids >= len(self)))
        )
        return pack(
            token_bytes, np.diff(lengths_to_offsets(sizes)[lengths_to_offsets(lengths)])
        )


def load_vocabulary(
    rank_file: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a file with one base64 token and rank per line. Defaults to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
    with open(
        rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb"
    ) as file:
        entries = [line.split() for line in file if line.strip()]
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )


def _encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> dict:
    ids, lengths = vocabulary.encode(texts)
    return {"n_tokens": lengths, "token_ids": pack(ids.astype(ID_TYPE), lengths)}


def _decode_ids(vocabulary: Vocabulary, packed: pa.Array) -> dict:
    return {"token_ids": packed, "decoded": vocabulary.decode(*unpack(packed, ID_TYPE))}


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row without a shuffle, returning ``doc_id``, ``n_tokens`` and ``token_ids`` packed as ``ID_TYPE``.

    No special tokens are used. Null or empty text produces no ids, and texts and pieces may be of any
    length. Ties in rank go to the leftmost pair. Duplicate rows and rows with a null ``doc_id`` are
    preserved, other columns are ignored, and empty input produces no rows.
    """
    encode = partial(_encode_texts, vocabulary)
    return map_texts(
        docs.select("doc_id", "text"), encode, "n_tokens long, token_ids binary"
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``decoded`` column with the bytes for ``token_ids``. Null decodes to empty bytes."""
    df = encoded.drop("decoded").withColumn(
        "token_ids", F.coalesce("token_ids", F.lit(b""))
    )
    return map_column(
        df,
        "token_ids",
        partial(_decode_ids, vocabulary),
        "token_ids binary, decoded binary",
    )


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like ``encode_documents``, plus the SHA-256 of the ids and of the decoded bytes (equal to the text's hash).

    Each slice is encoded and decoded in the same pass, so a task needs one Python worker instead of two.
    """

    def round_trip(texts: pa.Array) -> dict:
        encoded = _encode_texts(vocabulary, texts)
        decoded = _decode_ids(vocabulary, encoded["token_ids"])["decoded"]
        digests = [
            hashlib.sha256(content).hexdigest() for content in decoded.to_pylist()
        ]
        return {**encoded, "decoded_sha256": pa.array(digests, pa.string())}

    schema = "n_tokens long, token_ids binary, decoded_sha256 string"
    return map_texts(docs.select("doc_id", "text"), round_trip, schema).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        "decoded_sha256",
        "token_ids",
    )
