"""Distributed suffix array over many sequences, with longest common prefixes (LCP) and LCP intervals.

Suffixes are ranked by prefix doubling (Manber and Myers, 1993): the paired ranks of adjacent prefixes
form the sort key for prefixes of twice the length. Only distinct rank tuples are sorted, so a
substring shared by a third of the corpus is a single row in the sort.

Each level refines the ordering of the previous one. A suffix's *path*, its ranks up to the level that
covers its full length, therefore has the same sort order as the suffix. A sequence can thus skip the
levels beyond its own length, and one very long repeat does not increase the cost of short sequences.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.operators.joins import skew_safe_join
from fieldwork.operators.ordering import number_rows, running_min
from fieldwork.session import materialize

# Two doublings share one level's shuffles, so each level sorts tuples of four ranks.
DOUBLINGS_PER_LEVEL = 2

_END_SENTINEL = -1


class Level(NamedTuple):
    """Lookup from each distinct ``parts`` tuple to its ``rank``. Each part ranks a prefix of ``part_length``."""

    part_length: int
    ranks: DataFrame


def rank_distinct(df: DataFrame, column: str) -> DataFrame:
    """Add a zero-based ``rank`` ordered by ``column``, which must be unique. Ranks may have gaps."""
    return materialize(
        df.orderBy(column).withColumn("rank", F.monotonically_increasing_id())
    )


def sort_suffixes(
    symbols: DataFrame, doublings_per_level: int = DOUBLINGS_PER_LEVEL
) -> tuple[DataFrame, list[Level]]:
    """Replace each symbol's ``rank`` with the ``path`` of the suffix at its ``position`` in its ``sequence``.

    Equal suffixes share a path, and each suffix also gets a ``length`` column. Returns the suffixes
    and the levels, in the same order as the ranks in a path.
    """
    sequence_window = Window.partitionBy("sequence")
    ordered_window = sequence_window.orderBy("position")
    active = symbols.withColumns(
        {
            "length": F.max("position").over(sequence_window) - F.col("position") + 1,
            "sequence_length": F.count("*").over(sequence_window),
            "path": F.array().cast("array<long>"),
        }
    )
    n_parts, prefix_length, levels, completed = 2**doublings_per_level, 1, [], []
    while True:
        parts = F.array(
            *(
                F.lead("rank", i * prefix_length, _END_SENTINEL).over(ordered_window)
                for i in range(n_parts)
            )
        )
        with_parts = materialize(active.withColumn("parts", parts).drop("rank"))
        ranks = rank_distinct(
            with_parts.groupBy("parts").agg(F.max("length").alias("longest")), "parts"
        )
        levels.append(Level(prefix_length, ranks.drop("longest")))
        is_path_complete = (F.size("path") > 0) & (F.col("length") <= prefix_length)
        path = F.when(is_path_complete, F.col("path")).otherwise(
            F.concat("path", F.array("rank"))
        )
        ranked = (
            skew_safe_join(with_parts, levels[-1].ranks, ["parts"])
            .withColumn("path", path)
            .drop("parts")
        )

        new_ranks_expr = F.count("*") - F.count_distinct(F.col("parts")[0])
        n_new_ranks, max_length = ranks.agg(
            new_ranks_expr, F.zeroifnull(F.max("longest"))
        ).first()
        prefix_length *= n_parts
        # If a level breaks no ties, the ranking has converged and no later level will break any.
        if prefix_length >= max_length or not n_new_ranks:
            return (
                materialize(
                    reduce(DataFrame.union, completed, ranked).drop(
                        "rank", "sequence_length"
                    )
                ),
                levels,
            )
        completed.append(ranked.filter(F.col("sequence_length") <= prefix_length))
        active = ranked.filter(F.col("sequence_length") > prefix_length)


def _first_mismatch_index(left_col: str, right_col: str) -> Column:
    """Return the first index at which two arrays differ, or null if either is null or a prefix of the other."""
    matches = F.zip_with(left_col, right_col, lambda left, right: left == right)
    return F.nullifzero(F.array_position(matches, False)).cast("int") - 1


def _extend_lcp(pairs: DataFrame, level: Level) -> DataFrame:
    """Extend ``lcp`` by the matching leading parts of ``ours`` and ``theirs``, then advance both to the mismatch.

    A part past the end of its sequence has no sub-parts and adds nothing to ``lcp``.
    """
    for side in ("ours", "theirs"):
        parts_lookup = level.ranks.select(
            F.col("rank").alias(side), F.col("parts").alias(f"{side}_parts")
        )
        pairs = skew_safe_join(pairs, parts_lookup, [side])
    mismatch_index = _first_mismatch_index("ours_parts", "theirs_parts")
    return pairs.withColumns(
        {
            "lcp": F.col("lcp") + F.zeroifnull(mismatch_index) * level.part_length,
            "ours": F.get("ours_parts", mismatch_index),
            "theirs": F.get("theirs_parts", mismatch_index),
        }
    ).drop("ours_parts", "theirs_parts")


def with_lcp(distinct_suffixes: DataFrame, levels: list[Level]) -> DataFrame:
    """Add each suffix's index in the suffix array (``place``) and its ``lcp`` with the previous suffix.

    Expects one row per distinct ``path``, with its ``length``. Adjacent suffixes are expanded from the
    level at which their paths diverge, which is usually the first. If their paths never diverge, the
    earlier suffix is a prefix of the later one.
    """
    indexed = materialize(number_rows(distinct_suffixes, [], ["path"], "place"))
    previous = indexed.select(
        (F.col("place") + 1).alias("place"), F.struct("path", "length").alias("before")
    )
    adjacent = indexed.join(previous, "place", "left").withColumn(
        "level", _first_mismatch_index("path", "before.path")
    )
    mismatch_level = F.col("level")
    pairs = materialize(
        adjacent.withColumns(
            {
                "lcp": F.zeroifnull(
                    F.when(mismatch_level.isNull(), F.col("before.length"))
                ).cast("long"),
                "ours": F.get("path", mismatch_level),
                "theirs": F.get("before.path", mismatch_level),
            }
        ).drop("before")
    )
    expanded = pairs.limit(0)
    for level_index, level in reversed(list(enumerate(levels))):
        expanded = _extend_lcp(
            expanded.union(pairs.filter(mismatch_level == level_index)), level
        )
    return materialize(
        expanded.union(pairs.filter(mismatch_level.isNull())).drop(
            "level", "ours", "theirs"
        )
    )


def find_repeated_prefixes(
    symbols: DataFrame, min_length: int, doublings_per_level: int = DOUBLINGS_PER_LEVEL
) -> DataFrame:
    """Add ``shared``, the length of a prefix (at least ``min_length``) that each suffix shares with an earlier one.

    An LCP interval is a maximal range of the suffix array in which adjacent suffixes share at least
    ``min_length`` symbols, and ``shared`` is the length of the longest prefix common to all of them.
    It is null for unique suffixes and for the interval's first occurrence, by sequence and position.
    """
    suffixes, levels = sort_suffixes(symbols, doublings_per_level)
    location = F.struct("sequence", "position")
    candidates = suffixes.filter(F.col("length") >= min_length)
    distinct_suffixes = candidates.groupBy("path").agg(
        F.min(location).alias("first"), F.max("length").alias("length")
    )
    is_interval_start = F.col("lcp") < min_length
    with_boundaries = with_lcp(distinct_suffixes, levels).select(
        "path",
        "place",
        "first",
        F.when(is_interval_start, -F.col("place")).alias("interval"),
        F.when(is_interval_start, F.col("length"))
        .otherwise(F.col("lcp"))
        .alias("common"),
    )
    interval_members = materialize(
        running_min(with_boundaries, [], ["place"], ["interval"])
    )
    intervals = interval_members.groupBy("interval").agg(
        F.min("first").alias("original"), F.min("common").alias("shared")
    )
    intervals_by_path = skew_safe_join(
        interval_members.select("path", "interval"), intervals, ["interval"]
    )
    return skew_safe_join(suffixes, intervals_by_path, ["path"]).select(
        *symbols.drop("rank").columns,
        F.when(location != F.col("original"), F.col("shared")).alias("shared"),
    )
