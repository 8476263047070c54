"""Tests for reports against hand-computed results on small synthetic datasets, including boundary cases."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pyarrow as pa
import pytest

from fieldwork.cli import discover_commands
from tests.helpers import assert_results_equal, strip_timezones, write_tables

# Three consecutive Fridays and a Sunday. Line 2 is scheduled for AZ on the first two Fridays and the Sunday.
OCT_9 = date(2020, 10, 9)
OCT_16 = date(2020, 10, 16)
OCT_23 = date(2020, 10, 23)
SUNDAY = date(2020, 10, 11)
TALKED = "Talked to Correct Person"
REMOVE = "Remove Number From List"
NOBODY = "No Contact"
TALKING = "Talking to Correct Person"
HOT = "HOT LEAD"
NEW = "Prospective/New Member"
ACTIVE = "Active Member"
INACTIVE = "Inactive Member"
NEVER = "Never got involved"


def at(month, day, *time):
    return datetime(2021, month, day, *time)


def month_start(month):
    return date(2021, month, 1)


def signup(
    signup_id,
    email,
    created_date,
    event,
    start_date=None,
    attended=None,
    status="REGISTERED",
    slot=None,
):
    return (
        signup_id,
        created_date,
        None,
        "Ada",
        None,
        email,
        None,
        status,
        slot,
        event,
        attended,
        start_date,
    )


PHONE_BANK_TABLES = {
    "call_results": [
        (1, "(555) 000-0001", "az-1", OCT_9, "line2", "ann", TALKED),
        (1, "(555) 000-0001", "az-1", OCT_9, "line2", "ann", TALKED),
        (2, "+1 555 000 0002", "az-2", OCT_9, "line2", "bob", NOBODY),
        (3, "5550000001", "az-1", OCT_16, "line2", "ann", TALKED.lower()),
        (4, "5550000002", "AZ-2", OCT_16, "line2", "bob", REMOVE),
        (5, "5550000003", "az-3", OCT_16, "line2", "bob", None),
        (6, "5550000004", "az-3", OCT_16, "line2", "bob", NOBODY),
        (7, "5550000005", "tx-9", OCT_16, "line2", None, NOBODY),
    ],
    "script_results": [
        (1, "opening", TALKING),
        (1, "candidate_scale", "4"),
        (1, "final_rating", " 7 "),
        (1, "final_rating", "7"),
        (2, "opening", "Moved"),
        (3, "opening", TALKING),
        (3, "candidate_scale", "6"),
        (4, "Opening", "Refused"),
        (98, "Candidate Scale", "4"),
        (99, "candidate_scale", "4"),
        (99, "final_rating", "7"),
        (99, "notes", " "),
    ],
    "caller_sessions": [
        ("ann", None, OCT_9, "line2", 10.0, 1, 0, 1),
        ("ann", None, OCT_9, "line2", 20.0, 2, 0, 0),
        ("bob", None, OCT_9, "line2", None, 5, None, 0),
        (None, None, OCT_9, "line2", 10.0, 1, 0, 0),
        ("ann", None, SUNDAY, "line1", 3.0, 1, 1, 1),
        ("ann", None, SUNDAY, "line2", 4.0, 0, 0, 0),
        ("bob", None, OCT_23, None, None, None, None, None),
    ],
}

PHONE_BANK_REPORTS = {
    "call_metrics_drilldown": [
        (f"{s}{d}{l}", state, day, line, *metrics)
        for s, state in (("s", "AZ"), ("-", None))
        for l, line in (("l", "line2"), ("-", None))
        for d, day, metrics in (
            ("d", OCT_9, (2, 2, 1, 1, 0, 1 / 2, 0.0)),
            ("d", OCT_16, (4, 3, 1, 1, 1, 1 / 4, 0.0)),
            ("-", None, (6, 4, 2, 2, 1, 2 / 6, 0.0)),
        )
    ],
    "campaign_progress": [
        ("AZ", OCT_9, 2, 1, 2, 1, 1, 1 / 2),
        ("AZ", OCT_16, 4, 1, 6, 2, 0, 1 / 4),
    ],
    "miscoded_calls": [
        (2, OCT_9, "bob", NOBODY, "Moved", REMOVE),
        (5, OCT_16, "bob", None, None, NOBODY),
    ],
    "rating_transitions": [(4, 7, 2, 2 / 3), (4, None, 1, 1 / 3)],
    "top_script_answers": [
        ("opening", 1, TALKING.lower(), 2, 2 / 4),
        ("opening", 2, "moved", 1, 1 / 4),
        ("opening", 3, "refused", 1, 1 / 4),
        ("candidate_scale", 1, "4", 2, 2 / 3),
        ("candidate_scale", 2, "6", 1, 1 / 3),
        ("candidate scale", 1, "4", 1, 1.0),
        ("final_rating", 1, "7", 2, 1.0),
    ],
    "caller_metrics": [
        (OCT_9, "line2", 2, (30 + 10) / 2, (4 + 1) / 2),
        (SUNDAY, "line1", 1, 3.0, 3.0),
        (SUNDAY, "line2", 1, 4.0, 0.0),
        (OCT_23, None, 1, None, None),
    ],
    "callshifts_by_date": [(OCT_9, 3), (SUNDAY, 2), (OCT_23, 1)],
    "minutes_in_ready_by_phonebank": [(OCT_9, 20.0), (SUNDAY, 3.5), (OCT_23, None)],
    "line_day_report": [
        (OCT_9, "line2", 2, 1, 0, 2, 20.0, 2.5, 5, 3, 0.5),
        (OCT_16, "line2", 4, 1, 1, 0, None, None, 0, -4, None),
        (SUNDAY, "line1", 0, 0, 0, 1, 3.0, 3.0, 3, 3, 0.0),
        (SUNDAY, "line2", 0, 0, 0, 1, 4.0, 0.0, 0, 0, 0.0),
        (OCT_23, None, 0, 0, 0, 1, None, None, 0, 0, 0.0),
    ],
    "caller_scorecard": [
        ("ann", 2, 1, 2, 2, 1, 1 / 2 + 1 / 5),
        ("bob", 4, 3, 2, 0, 0, 1 / 2 + 3 / 5),
        (None, 1, 1, 1, 0, 0, 1 / 5),
    ],
    "caller_retention": [
        (date(2020, 10, 5), 0, 2, 2, 1.0),
        (date(2020, 10, 5), 2, 1, 2, 0.5),
    ],
    "voter_contact_history": [
        ("az-1", 2, 2, OCT_9, OCT_16, 4, 6, TALKING),
        ("az-2", 2, 0, OCT_9, OCT_16, None, None, "Refused"),
        ("az-3", 2, 0, OCT_16, OCT_16, None, None, None),
        ("tx-9", 1, 0, OCT_16, OCT_16, None, None, None),
    ],
    "do_not_call_list": [("5550000002", "refused", 2, OCT_9, 1)],
    "next_call_list": [
        ("tx-9", "5550000005", 1, OCT_16, 1),
        ("az-3", "5550000004", 2, OCT_16, 2),
    ],
}

HUB_TABLES = {
    "hubs": [("north", "N@hubs"), ("south", "s@hubs"), ("idle", "")],
    "hub_events": [
        (1, "Canvass", "n@hubs"),
        (1, "Canvass II", "n@hubs"),
        (2, "Social", "n@hubs"),
        (3, "Call", "s@hubs"),
        (4, None, ""),
        (5, None, " n@hubs"),
    ],
    "participations": [
        signup(1, "a", at(1, 25), 1, at(1, 30), True, slot=10),
        signup(2, "a", at(2, 5), 1, at(2, 6), False, slot=11),
        signup(3, "a", at(3, 1), 2, at(3, 3), True),
        signup(4, "b", at(5, 25), 2, at(5, 26), False),
        signup(5, "b", at(5, 27), 1, at(6, 1), status="CANCELLED", slot=11),
        signup(6, "b", at(5, 27), 2, at(6, 7, 23, 59, 59)),
        signup(7, "a", at(3, 10, 12, 0, 0, 500), 3, at(6, 8)),
        signup(8, "", at(5, 1), 3, at(5, 2), True),
        *(
            signup(signup_id, "c", at(1, 1), event)
            for signup_id, event in [
                (20, None),
                (21, None),
                (21, 99),
                (22, 4),
                (23, 4),
                (23, 5),
            ]
        ),
    ],
    "roster": [
        ("north", 3, None, None, "a"),
        (
            "north",
            4,
            None,
            None,
            "a",
            None,
            "2021-01-25 00:00:00",
            "3",
            "1",
            "2021-01-30",
            "2021-01-30",
            "1",
            "1",
            ACTIVE,
        ),
        ("north", 9, None, None, "a"),
        ("north", 10, None, None, "A"),
        *(
            ("gone", row_seq, None, None, email)
            for row_seq, email in enumerate(["x", "", "x", "", "x"], start=4)
        ),
    ],
    "sync_control": [
        ("north", "12/31/2020 00:00:00"),
        ("north", "01/14/2021 00:00:00"),
        ("north", "01/28/2021 00:00:01"),
        ("north", "05/18/2021 00:00:00"),
        ("north", "soon"),
        ("south", "03/10/2021 12:00:00"),
        ("gone", "01/01/2020 00:00:00"),
    ],
}

SECONDS_PER_DAY = 86_400
HUB_REPORTS = {
    "unassigned_signups": [
        (20, 1, "no_event_id"),
        (21, 2, "unknown_event"),
        (22, 1, "no_creator"),
        (23, 2, "creator_not_a_hub"),
    ],
    "event_turnout": [
        ("north", 1, "Canvass II", 2, 3, 1, 1, 0.5, 1, 1),
        ("north", 2, "Social", 0, 3, 0, 1, 0.5, 0, 0),
        ("south", 3, "Call", 0, 2, 0, 1, 1.0, 0, 0),
    ],
    "event_reminders": [("north", "b", "Ada", 1, at(6, 7, 23, 59, 59), 2, "Social")],
    "membership_history": [
        ("north", "a", month_start(2), month_start(3), HOT),
        ("north", "a", month_start(3), month_start(4), NEW),
        ("north", "a", month_start(4), month_start(6), ACTIVE),
        ("north", "a", month_start(6), None, INACTIVE),
        ("north", "b", month_start(6), None, HOT),
        ("south", "a", month_start(4), month_start(6), NEW),
        ("south", "a", month_start(6), None, NEVER),
    ],
    "membership_flows": [
        (month_start(2), None, HOT, 1),
        (month_start(3), HOT, NEW, 1),
        (month_start(4), NEW, ACTIVE, 1),
        (month_start(4), None, NEW, 1),
        (month_start(6), ACTIVE, INACTIVE, 1),
        (month_start(6), None, HOT, 1),
        (month_start(6), NEW, NEVER, 1),
    ],
    "member_retention": [
        (month_start(1), 0, 1, 1, 1.0),
        (month_start(1), 2, 1, 1, 1.0),
    ],
    "hub_health": [
        ("north", 2, 1, 0, 0, 1, 0, 0, 1, 6, 0.5),
        ("south", 1, 0, 0, 0, 0, 1, 0, 1, 2, 1.0),
        ("idle", *[0] * 9, None),
    ],
    "roster_changes": [
        ("north", 4, "a", "status_changed", ACTIVE, INACTIVE, 2),
        ("north", 11, "b", "appended", None, HOT, None),
        ("south", 4, "a", "appended", None, HOT, None),
    ],
    "roster_duplicates": [
        ("north", 9, "a", 4, 2),
        ("gone", 6, "x", 4, 3),
        ("gone", 8, "x", 4, 3),
    ],
    "sync_outages": [
        ("north", at(1, 14), at(1, 28, 0, 0, 1), 14 * SECONDS_PER_DAY + 1),
        ("north", at(1, 28, 0, 0, 1), at(5, 18), 110 * SECONDS_PER_DAY - 1),
        ("south", at(3, 10, 12), None, 82 * SECONDS_PER_DAY + SECONDS_PER_DAY // 2),
    ],
    "subscribers_missed": [("south", "a", at(3, 10, 12), at(3, 10, 12), 0)],
    "subscriber_backfill": [
        (
            "south",
            4,
            at(3, 10, 12),
            '{"firstName":"Ada","lastName":null,"emails":[{"email":"a","isSubscribed":"true"}]}',
        ),
    ],
}

SHEET_TABLES = {
    "source_registry": [
        (1, "book", "one"),
        (2, "book", "two"),
        (3, "book", "one"),
        (4, "book", "lost"),
    ],
    "sheet_rows": [
        ("book", worksheet, row_seq, cells)
        for worksheet, rows in {
            "one": [
                ["a", "7"],
                ["A", "8"],
                ["a", "2"],
                ["b", "1"],
                ["z", "9", "Zed", "05/01/2021"],
                ["new", "5"],
            ],
            "two": [["a", "7"], ["y", "3"], ["b", "1"], ["new", ""]],
        }.items()
        for row_seq, cells in enumerate(
            [["Email", "Phone", "First Name", "Synced Date"], *rows], start=1
        )
    ],
    "master_contacts": [
        (2, "", "", "a", "1"),
        (3, "", "", "a", "(1)"),
        (4, "", "", "b", "2"),
        (5, "", "", "", "3"),
        (6, "", "", "A", "-2"),
        (7, "", "", "", "n/a"),
        (8, "", "", " a", "3"),
    ],
}

SHEET_REPORTS = {
    "contact_field_updates": [
        (3, "phone", "(1)", "7", 2, 2, 3, 2),
        (5, "email", "", "y", 2, 3, 1, 1),
    ],
    "contact_conflicts": [(3, 4, 3, 2)],
    "source_yield": [
        (1, True, 6, 1, 1, 0, 2, 0, 2),
        (2, True, 4, 0, 0, 1, 1, 1, 1),
        (3, True, *[0] * 7),
        (4, False, *[0] * 7),
    ],
    "master_duplicates": [(6, "a", "2", 3, 4), (8, " a", "3", None, 5)],
}

PLACEHOLDER_TABLES = {
    "source_registry": [(1, "book", "tab")],
    "sheet_rows": [
        ("book", "tab", 1, ["Email", "Last Name"]),
        ("book", "tab", 2, ["NONE", "E"]),
    ],
    "master_contacts": [
        (row_seq, "", name, "none", "0")
        for row_seq, name in enumerate(["A", " a", "B", "C", "D", ""], start=3)
    ],
}

EXAMPLES = [
    (PHONE_BANK_TABLES, PHONE_BANK_REPORTS),
    (HUB_TABLES, HUB_REPORTS),
    (SHEET_TABLES, SHEET_REPORTS),
    (PLACEHOLDER_TABLES, {"placeholder_contacts": [("email", "none", 5, 7, 6)]}),
]
EXPECTED = {name: rows for _, reports in EXAMPLES for name, rows in reports.items()}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future per report, precomputed in a thread pool because each mostly waits on Spark."""
    commands, futures = discover_commands(), {}
    with ThreadPoolExecutor(6) as pool:
        for tables, reports in EXAMPLES:
            data_dir = write_tables(tmp_path_factory.mktemp("example"), **tables)
            for name in reports:
                futures[name] = pool.submit(
                    lambda report, input_dir: report(spark, input_dir).toArrow(),
                    commands[name],
                    data_dir,
                )
    return futures


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    actual = strip_timezones(results[name].result())
    expected_rows = [
        dict(zip(actual.column_names, row, strict=True)) for row in EXPECTED[name]
    ]
    assert_results_equal(actual, pa.Table.from_pylist(expected_rows, actual.schema))
