"""Cluster 64-bit fingerprints by Hamming distance using the pigeonring principle.

The bits are split into a ring of m segments. If two fingerprints differ in at most d bits, there is a
starting segment from which every chain of l consecutive segments differs in at most l * d / m bits
(Qin and Xiao, VLDB 2018). With m = d + 1 those thresholds are 0, 1, 2 and so on. The first segments
of a chain form the bucket keys, the later ones prune candidate pairs within a bucket, and the
remaining candidates are verified against the full Hamming distance.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.corpus import broadcast_if_small
from fieldwork.operators.components import connected_components
from fieldwork.operators.joins import skew_safe_join
from fieldwork.session import materialize

FINGERPRINT_BITS = 64

# Oversized buckets are split into blocks of about this many fingerprints.
BLOCK_ROWS = 512

# Key width scales with the corpus so that at most about this many unrelated fingerprints collide per bucket.
_RANDOM_BUCKET_ROWS = 128


@dataclass(frozen=True)
class Ring:
    """Segment layout and per-chain distance thresholds for a given maximum Hamming distance."""

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}"
            )

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def budget(self, chain_length: int) -> int:
        """Return the number of bits allowed to differ in the first ``chain_length`` segments of a chain."""
        return chain_length * self.max_distance // self.segments

    def _halves(self, start: int, chain_length: int) -> list[int]:
        """Return the bit masks of a chain's half segments, in order."""
        n_halves = 2 * self.segments
        indices = (
            (2 * start + offset) % n_halves for offset in range(2 * chain_length)
        )
        return [
            (1 << FINGERPRINT_BITS * (i + 1) // n_halves)
            - (1 << FINGERPRINT_BITS * i // n_halves)
            for i in indices
        ]

    def chain_masks(self, chain_length: int) -> np.ndarray:
        """Return one bit mask per starting segment, covering ``chain_length`` consecutive segments."""
        return np.array(
            [sum(self._halves(start, chain_length)) for start in range(self.segments)],
            np.uint64,
        )

    def key_masks(self, chain_length: int) -> Iterator[tuple[int, int]]:
        """Yield ``(start, mask)`` pairs such that any chain within its thresholds matches on at least one mask.

        The thresholds bound how many half segments can contain a differing bit. Each mask excludes
        one allowed combination of mismatched halves from a chain of ``chain_length`` segments.
        """
        for mismatched in itertools.combinations(
            range(2 * chain_length), self.budget(chain_length)
        ):
            if all(
                count <= self.budget(half // 2 + 1)
                for count, half in enumerate(mismatched, 1)
            ):
                for start in range(self.segments):
                    half_masks = self._halves(start, chain_length)
                    yield start, sum(half_masks) - sum(
                        half_masks[half] for half in mismatched
                    )

    def key_links(self, n_fingerprints: int) -> int:
        """Choose the bucket key's chain length for a corpus size. This affects performance, not results."""
        for chain_length in range(1, self.segments):
            key_bits = (
                (2 * chain_length - self.budget(chain_length))
                * FINGERPRINT_BITS
                / (2 * self.segments)
            )
            if n_fingerprints <= _RANDOM_BUCKET_ROWS * 2**key_bits:
                return chain_length
        return self.segments


def _align_batches_to_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``cell`` so that no cell spans two batches."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        cells = combined["cell"].to_numpy()
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield combined.slice(0, last_cell_start)
        pending = combined.slice(last_cell_start)
    if pending is not None:
        yield pending


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _find_spanning_edges(batch: pa.RecordBatch, ring: Ring) -> pa.RecordBatch:
    """Compare each probe with the later rows of its cell and return at most one edge per component."""
    cells = batch["cell"].to_numpy()
    start_segments = batch["start"].to_numpy()
    nodes, node_indices = np.unique(batch["component"].to_numpy(), return_inverse=True)
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    roots = np.arange(len(nodes))
    cell_ends = np.searchsorted(cells, cells, side="right")
    chain_filters = [
        (ring.chain_masks(length), ring.budget(length))
        for length in range(2, ring.segments)
    ]

    probes = np.flatnonzero(batch["is_probe"].to_numpy(zero_copy_only=False))
    for offset in itertools.count(1):
        probes = probes[probes + offset < cell_ends[probes]]
        if not len(probes):
            break
        candidates = probes
        diff_bits = fingerprints[probes] ^ fingerprints[probes + offset]
        for masks, threshold in chain_filters:
            within_threshold = (
                np.bitwise_count(diff_bits & masks[start_segments[candidates]])
                <= threshold
            )
            candidates = candidates[within_threshold]
            diff_bits = diff_bits[within_threshold]
        matches = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
        roots = _union_roots(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    is_merged = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_merged], "anchor": nodes[roots[is_merged]]}
    )


def _build_cell_edges(cells: DataFrame, ring: Ring) -> DataFrame:
    """Return ``(node, anchor)`` edges between the components connected by matching pairs in each cell."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(batch, ring)
            for batch in _align_batches_to_cells(batches)
        )

    sorted_cells = (
        cells.select("cell", "start", "fingerprint", "component", "is_probe")
        .repartition("cell")
        .sortWithinPartitions("cell", F.desc("is_probe"))
    )
    return materialize(sorted_cells.mapInArrow(find_edges, "node long, anchor long"))


def _compute_components(edges: DataFrame) -> DataFrame:
    components = connected_components(
        edges.select(F.col("node").cast("string"), F.col("anchor").cast("string"))
    )
    return materialize(
        components.select(
            F.col("node").cast("long").alias("fingerprint"),
            F.col("component").cast("long"),
        )
    )


def _block_id(row_count: Column, block_rows: int) -> Column:
    return F.pmod(F.xxhash64("fingerprint", "bucket"), F.ceil(row_count / block_rows))


def _build_outlier_cells(
    members: DataFrame, components: DataFrame, block_rows: int
) -> DataFrame:
    """Build cells pairing each split bucket's outliers (rows outside its largest component) with all its rows."""
    members = skew_safe_join(members, components, ["fingerprint"]).withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    bucket_stats = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("strays"),
        )
    )
    members = materialize(
        skew_safe_join(
            members, bucket_stats.filter(F.col("strays") > 0), ["bucket"], "inner"
        )
    )

    def explode_block_ids(count_col: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(count_col) / block_rows) - 1)
        )

    probes = members.filter(F.col("component") != F.col("largest")).select(
        "*",
        _block_id(F.col("strays"), block_rows).alias("probe_block"),
        explode_block_ids("rows").alias("block"),
    )
    targets = members.select(
        "*",
        explode_block_ids("strays").alias("probe_block"),
        _block_id(F.col("rows"), block_rows).alias("block"),
    )
    combined = probes.withColumn("is_probe", F.lit(True)).unionByName(
        targets.withColumn("is_probe", F.lit(False))
    )
    return combined.withColumn("cell", F.xxhash64("bucket", "probe_block", "block"))


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    key_chain_length: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``component`` of each distinct ``fingerprint`` that is within ``max_distance`` of another.

    Oversized buckets are first compared within blocks, which connects most of a near-duplicate cluster.
    Only rows left outside the bucket's largest component are then compared against every block.
    No connection is missed, no task holds more than two blocks of a bucket at once, and candidate
    pairs are never materialized.
    """
    ring = Ring(max_distance)
    key_masks = [
        F.struct(
            F.lit(start).alias("start"),
            F.lit(int(np.uint64(mask).view(np.int64))).cast("long").alias("mask"),
        )
        for start, mask in ring.key_masks(
            key_chain_length or ring.key_links(fingerprints.count())
        )
    ]
    bucket = F.xxhash64(
        "start", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    ).alias("bucket")
    members = fingerprints.select("fingerprint", F.inline(F.array(*key_masks))).select(
        "fingerprint", "start", bucket
    )
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("rows"))
    oversized_buckets = materialize(bucket_sizes.filter(F.col("rows") > block_rows))
    members = skew_safe_join(members, broadcast_if_small(oversized_buckets), ["bucket"])

    cell_id = F.xxhash64("bucket", _block_id(F.col("rows"), block_rows))
    cells = members.withColumns(
        {"cell": cell_id, "component": F.col("fingerprint"), "is_probe": F.lit(True)}
    )
    components = _compute_components(_build_cell_edges(cells, ring))
    if oversized_buckets.isEmpty():
        return components
    outlier_edges = _build_cell_edges(
        _build_outlier_cells(
            members.filter(F.col("rows").isNotNull()), components, block_rows
        ),
        ring,
    )
    if outlier_edges.isEmpty():
        return components
    merged_components = _compute_components(outlier_edges)
    relabelled = skew_safe_join(
        components, merged_components.toDF("component", "joined"), ["component"]
    )
    return merged_components.union(
        relabelled.select("fingerprint", F.coalesce("joined", "component"))
    ).distinct()
