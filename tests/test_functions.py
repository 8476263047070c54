"""Boundary value tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from fieldwork.functions import dates, numbers, text
from tests.helpers import collect_sorted_rows

CASES = [
    (
        text.normalize_email,
        {" A@Example.org": " a@example.org", "É": "é", "": None, None: None},
    ),
    (
        text.normalize_phone,
        {
            "+1 (555) 000-0001": "5550000001",
            "555-1234": "5551234",
            "n/a": None,
            "５５": None,
            None: None,
        },
    ),
    (text.display_name, {"zoë weiß": "ZOË WEISS"}),
    (
        text.escape_html,
        {'<a href="x">&amp;\'': "&lt;a href=&quot;x&quot;&gt;&amp;amp;'"},
    ),
    (text.error_text, {"x" * 1200: "x" * 999, "a\nb": "a\nb"}),
    (
        lambda c: text.error_text(c, last_line=True),
        {"Trace\n  line\nKeyError: 1\n": "KeyError: 1"},
    ),
    (
        lambda c: text.contains_any(c, "Moved", "wrong"),
        {"reMOVED": True, "fine": False, None: None},
    ),
    (
        numbers.rating,
        {
            " 7 ": 7,
            "010": 10,
            "0" * 30 + "3": 3,
            "0": None,
            "11": None,
            "5.5": None,
            "5\n": None,
            "": None,
        },
    ),
    (
        numbers.answer_number,
        {"03": 3, "0": 0, "999999999": 999999999, "0000000003": None, "-1": None},
    ),
    (
        numbers.cell_integer,
        {"-7": -7, "007": 7, " 7": None, "+7": None, "1234567890": None},
    ),
    (
        dates.parse_date,
        {"2020-02-29": date(2020, 2, 29), "2021-02-29": None, "2021-2-1": None},
    ),
    (
        dates.parse_timestamp,
        {
            "2021-03-14 02:30:00.9-05:00": datetime(2021, 3, 14, 2, 30),
            "2021-02-30 10:00:00": None,
            "2021-05-01 24:00:00": None,
            "2021-05-01 23:59:60": None,
            "2021-05-01T10:00:00": None,
            "0000-01-01 00:00:00": None,
            "2021-05-01": None,
        },
    ),
    (
        dates.parse_us_timestamp,
        {
            "12/31/2020 23:59:59": datetime(2020, 12, 31, 23, 59, 59),
            "13/01/2021 00:00:00": None,
            "1/2/2021 00:00:00": None,
            "01/02/2021 00:00:00\n": None,
        },
    ),
]


@pytest.mark.parametrize(("function", "expected"), CASES)
def test_column_expression_handles_boundary_values(spark, function, expected):
    df = spark.createDataFrame([(value,) for value in expected], "value string")
    assert dict(collect_sorted_rows(df.select("value", function("value")))) == expected


def test_date_functions_use_utc_regardless_of_session_timezone(spark):
    timestamp = datetime(2021, 3, 14, 4, 30, 0, 900_000, timezone(timedelta(hours=2)))
    columns = (
        dates.format_timestamp(timestamp),
        dates.format_timestamp(timestamp, "us"),
        dates.format_timestamp(timestamp, "us", with_time=False),
        dates.utc_date(timestamp),
        dates.utc_date(datetime(1969, 12, 31, 23, 59, 59, 500_000)),
    )
    assert collect_sorted_rows(spark.range(1).select(*columns)) == [
        (
            "2021-03-14 02:30:00",
            "03/14/2021 02:30:00",
            "03/14/2021",
            date(2021, 3, 14),
            date(1969, 12, 31),
        )
    ]


def test_elapsed_time_differs_from_calendar_days(spark):
    joined_at = dates.to_timestamp_column(datetime(2021, 5, 25, 11, 59, 59))
    as_of = datetime(2021, 6, 1, 12)
    columns = dates.days_since(joined_at, as_of), dates.within_days(joined_at, as_of, 7)
    assert collect_sorted_rows(spark.range(1).select(*columns)) == [(7, False)]
