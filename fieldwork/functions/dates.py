"""UTC date and timestamp helpers, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_US_DATE = "[0-9]{2}/[0-9]{2}/" + _YEAR
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def to_timestamp_column(timestamp: datetime | Column | str) -> Column:
    """Return a timestamp column for a Python datetime, column name or column."""
    if isinstance(timestamp, datetime):
        return F.lit(to_utc(timestamp).isoformat()).cast("timestamp_ltz")
    return F.col(timestamp) if isinstance(timestamp, str) else timestamp


def truncate_to_seconds(timestamp: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(timestamp))


def utc_date(timestamp: datetime | Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(
        F.unix_seconds(to_timestamp_column(timestamp)) / SECONDS_PER_DAY
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def days_since(timestamp: Column | str, as_of: datetime | Column) -> Column:
    """Count calendar days from the timestamp to ``as_of``. Future dates give a negative result."""
    return F.datediff(utc_date(as_of), utc_date(timestamp))


def within_days(timestamp: Column | str, as_of: datetime | Column, days: int) -> Column:
    """Check whether the timestamp is at most ``days`` * 24 hours before ``as_of``, at second precision."""
    return (
        F.unix_seconds(to_timestamp_column(as_of)) - F.unix_seconds(timestamp)
        <= days * SECONDS_PER_DAY
    )


def _matches_pattern(text: Column | str, pattern: str) -> Column:
    return F.rlike(text, F.lit(rf"\A{pattern}\z"))


def _parse_utc_timestamp(iso_text: Column) -> Column:
    return F.concat(iso_text, F.lit("Z")).try_cast("timestamp_ltz")


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    return F.when(
        _matches_pattern(text, _ISO_DATE), F.substring(text, 1, 10).try_cast("date")
    )


def parse_timestamp(text: Column | str) -> Column:
    """Parse the first 19 characters as a ``yyyy-MM-dd HH:mm:ss`` UTC timestamp, returning null if invalid.

    Trailing characters, such as fractional seconds or an offset, are ignored.
    """
    iso_text = F.substring(text, 1, 19)
    return F.when(
        _matches_pattern(iso_text, f"{_ISO_DATE} {_TIME}"),
        _parse_utc_timestamp(iso_text),
    )


def parse_us_timestamp(text: Column | str) -> Column:
    """Parse a UTC timestamp in strict ``MM/dd/yyyy HH:mm:ss`` format, returning null if invalid."""
    month = F.substring(text, 1, 2)
    day = F.substring(text, 4, 2)
    year = F.substring(text, 7, 4)
    iso_text = F.concat(F.concat_ws("-", year, month, day), F.substring(text, 11, 9))
    return F.when(
        _matches_pattern(text, f"{_US_DATE} {_TIME}"), _parse_utc_timestamp(iso_text)
    )


def format_timestamp(
    timestamp: datetime | Column | str,
    style: Literal["iso", "us"] = "iso",
    with_time: bool = True,
) -> Column:
    """Format a timestamp in UTC as ``yyyy-MM-dd`` or ``MM/dd/yyyy``, optionally followed by ``HH:mm:ss``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(to_timestamp_column(timestamp)), epoch
    )
    text = (utc_ntz if with_time else utc_ntz.cast("date")).cast("string")
    if style == "us":
        return F.regexp_replace(text, r"\A(\d+)-(\d\d)-(\d\d)", "$2/$3/$1")
    return text
