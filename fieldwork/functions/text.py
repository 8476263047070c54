"""Column expressions for normalizing, matching and escaping user-entered text."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR_TEXT_LENGTH = 999

# Reserved HTML characters. The ampersand must be escaped first because the other entities contain one.
HTML_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"))


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def normalize_email(email: Column | str) -> Column:
    """Normalize an email for matching: lowercase it without trimming, and return null if empty."""
    return blank_to_null(F.lower(email))


def normalize_phone(phone: Column | str) -> Column:
    """Normalize a phone number for matching: keep at most the last ten digits, or return null if it has none."""
    return blank_to_null(F.substring(F.regexp_replace(phone, "[^0-9]+", ""), -10, 10))


def display_name(name: Column | str) -> Column:
    """Uppercase a caller's name for display on leaderboards."""
    return F.upper(name)


def contains_any(text: Column | str, *substrings: str) -> Column:
    """Check whether the text contains any of the substrings, ignoring case. Null input returns null."""
    lowercase_text = F.lower(text)
    return any_of(
        lowercase_text.contains(substring.lower()) for substring in substrings
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def error_text(message: Column | str, last_line: bool = False) -> Column:
    """Truncate a message, or the last line of a stack trace, to the error log's length limit."""
    if last_line:
        message = F.substring_index(F.btrim(message, F.lit("\r\n")), "\n", -1)
    return F.substring(message, 1, ERROR_TEXT_LENGTH)


def escape_html(text: Column | str) -> Column:
    """Escape text for use in an HTML body or quoted attribute."""
    for character, entity in HTML_ENTITIES:
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
