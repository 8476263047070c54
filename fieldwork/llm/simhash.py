"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.batches import flatten_list_array, map_column, lengths_to_segment_ids
from fieldwork.llm.corpus import (
    DOCUMENT_KEY,
    select_kept_documents,
    text_digest,
    text_or_empty,
)
from fieldwork.llm.expressions import index_range, let, lower_ascii, find_all_matches
from fieldwork.llm.pigeonring import hamming_components
from fieldwork.operators.joins import skew_safe_join
from fieldwork.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def shingle_hashes(text: Column, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Return the XXH64 hash (seed 42) of each shingle of ``shingle_size`` words.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """

    def hash_shingles(words: Column) -> Column:
        n_shingles = F.least(
            F.size(words), F.greatest(F.size(words) - shingle_size + 1, F.lit(1))
        )
        return F.transform(
            index_range(F.lit(0), n_shingles),
            lambda start: F.xxhash64(
                F.concat_ws(
                    " ",
                    *(F.get(words, start + offset) for offset in range(shingle_size)),
                )
            ),
        )

    return let(find_all_matches(lower_ascii(text), r"[^\x20\x09-\x0D]+"), hash_shingles)


def _compute_simhash(hash_lists: pa.Array) -> dict:
    """Take a strict bitwise majority of each row's hashes, using byte histograms instead of per-bit counts."""
    hashes, counts = flatten_list_array(hash_lists)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    bin_offsets = lengths_to_segment_ids(counts) * 256
    fingerprints = np.zeros(len(counts), np.int64)
    for shift in range(0, 64, 8):
        histogram = np.bincount(
            bin_offsets + (hashes >> shift & 255), minlength=256 * len(counts)
        )
        bit_counts = histogram.reshape(-1, 256) @ byte_to_bits
        fingerprints |= (
            np.packbits(2 * bit_counts > counts[:, None]).astype(np.int64) << shift
        )
    return {"fingerprint": fingerprints}


def fingerprint_documents(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's document key and 64-bit ``fingerprint``, which is zero for a text with no words."""
    hashed = docs.select(
        "doc_id",
        text_digest(),
        shingle_hashes(text_or_empty(), shingle_size).alias("hashes"),
    )
    return map_column(hashed, "hashes", _compute_simhash, "fingerprint long")


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each row's ``fingerprint``, the smallest id in its cluster (``component_id``) and a ``kept`` flag.

    Clusters are the connected components of fingerprints that differ in at most ``max_distance`` bits.
    Fingerprints are deduplicated first, so a large group of copies is clustered as a single row.

    Null, empty and blank texts have fingerprint zero and are clustered like any other. ``kept`` marks
    the row with the smallest id in each cluster, along with its duplicate rows. Ties are broken by the
    lowest text digest, and null ids sort last. Texts may be of any length, other columns are ignored,
    and empty input returns no rows.
    """
    fingerprinted = materialize(fingerprint_documents(docs, shingle_size))
    sort_key = F.struct(F.col("doc_id").isNull().alias("has_no_id"), *DOCUMENT_KEY)
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = hamming_components(distinct_fingerprints, max_distance)
    clustered = materialize(
        skew_safe_join(distinct_fingerprints, components, ["fingerprint"]).withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    canonical_by_component = clustered.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    canonical_by_fingerprint = skew_safe_join(
        clustered, canonical_by_component, ["component"]
    ).select("fingerprint", "leader")
    return skew_safe_join(
        fingerprinted, canonical_by_fingerprint, ["fingerprint"]
    ).select(
        *DOCUMENT_KEY,
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, with all its columns unchanged."""
    return select_kept_documents(
        docs, find_near_duplicates(docs, shingle_size, max_distance)
    )
