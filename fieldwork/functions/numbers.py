"""Column expressions for parsing numeric strings and computing ratios."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _extract_int(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract(text, rf"\A{pattern}\z", 1).try_cast("int")


def rating(answer: Column | str) -> Column:
    """Parse an answer as a rating from 1 to 10. ``' 07 '`` returns 7; ``'5.5'`` and labels return null."""
    return _extract_int(answer, " *0*(10|[1-9]) *")


def answer_number(answer: Column | str) -> Column:
    """Parse an answer of one to nine digits as an integer, ignoring surrounding spaces; null if invalid."""
    return _extract_int(answer, " *([0-9]{1,9}) *")


def cell_integer(cell: Column | str) -> Column:
    """Parse a cell containing only an optional minus sign and one to nine digits; null if invalid."""
    return _extract_int(cell, "(-?[0-9]{1,9})")


def safe_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return reduce(
        operator.add, (F.when(condition, 1).otherwise(0) for condition in conditions)
    )
