"""Tests for templates, welcome messages and the volunteer conversion funnel."""

from __future__ import annotations

from datetime import datetime, timedelta
from fieldwork.plans.forms import volunteer_funnel
from tests.helpers import collect_sorted_rows, write_tables

FORM = ("form", "Form Responses")
HEADER = (*FORM, 1, ["Email", "First Name"])


def test_funnel_sixty_day_window_includes_both_bounds(spark, tmp_path):
    start = datetime(2021, 1, 1)
    window = timedelta(days=60)
    epsilon = timedelta(microseconds=1)
    signups = [
        ("a", timedelta(0), False),
        ("a", window, True),
        ("b", window, False),
        ("b", window + epsilon, True),
        ("c", -epsilon, True),
    ]
    data_dir = write_tables(
        tmp_path,
        hubs=[("north", "n")],
        hub_events=[(1, "Rally", "n")],
        sheet_rows=[
            HEADER,
            *((*FORM, n, [email], start) for n, email in enumerate("ABCa", start=2)),
        ],
        participations=[
            dict(
                id=n,
                event_id=1,
                user__email_address=email,
                created_date=start + offset,
                attended=attended,
            )
            for n, (email, offset, attended) in enumerate(signups)
        ],
    )
    assert collect_sorted_rows(volunteer_funnel(spark, data_dir)) == [
        ("form", 3, 2, 1, 720.0)
    ]
