"""String and array column expressions that scale linearly with document length."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it inside every lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def index_range(start: Column, stop: Column) -> Column:
    """Return an array of integers from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(
        F.array().cast("array<int>")
    )


def join_range(parts: Column, start: Column, stop: Column) -> Column:
    """Return ``"".join(parts[start:stop])``. Avoids Spark's ``slice``, which copies the whole array inside a lambda."""
    return F.array_join(
        F.transform(index_range(start, stop), lambda index: parts[index]), ""
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, using ``lower`` as a fast path for all-ASCII text."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def consecutive_spans(positions: Column) -> Column:
    """Merge sorted, distinct integers into maximal consecutive ``(start, end)`` spans, with ``end`` exclusive."""

    def build_spans(values: Column) -> Column:
        run_starts = F.filter(
            values,
            lambda position, index: ~F.get(values, index - 1).eqNullSafe(position - 1),
        )
        run_ends = F.filter(
            values,
            lambda position, index: ~F.get(values, index + 1).eqNullSafe(position + 1),
        )
        return F.zip_with(
            run_starts,
            run_ends,
            lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
        )

    return let(positions, build_spans)
