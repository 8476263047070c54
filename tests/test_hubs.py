"""Tests for membership status, roster sync, the CRM feed and the nightly job that orchestrates them."""

from __future__ import annotations

from datetime import timedelta

import pytest

from fieldwork.definitions import get_definition_sql
from fieldwork.functions.dates import to_utc
from fieldwork.jobs.nightly import hub_error_log, nightly_hub_run
from fieldwork.jobs.roster import roster_sync, roster_sync_daily_runs, run_roster_sync
from fieldwork.operators.membership import with_membership_status
from fieldwork.plans.hubs import roster_changes
from fieldwork.settings import AS_OF
from fieldwork.sources.published import list_commits
from fieldwork.sources.tables import read_output
from tests.helpers import (
    assert_results_equal,
    collect_sorted_rows,
    run_sql,
    stopped_before_writing,
    write_tables,
)

DAY = timedelta(days=1)
HUBS = {
    "hubs": [("north", "north@hubs.example"), ("south", "south@hubs.example")],
    "hub_events": [
        (1, "Rally", "NORTH@hubs.example"),
        (2, "Rally", "south@hubs.example"),
    ],
}


def signup(signup_id, email, days_ago=100, event=1):
    timestamp = AS_OF - days_ago * DAY
    return {
        "id": signup_id,
        "user__email_address": email,
        "event_id": event,
        "created_date": timestamp,
        "start_date": timestamp,
        "loaded_at": timestamp,
    }


def contact(row_seq, email, date_joined=None, hub="north", **cells):
    return {
        "hub": hub,
        "row_seq": row_seq,
        "email": email,
        "date_joined": date_joined,
        **cells,
    }


def test_membership_status_boundaries(spark):
    cases = [
        (-DAY, 1, 0, "HOT LEAD"),
        (7 * DAY, 1, 0, "HOT LEAD"),
        (7 * DAY + timedelta(milliseconds=1), 1, 0, "Prospective/New Member"),
        (60 * DAY, 5, 1, "Prospective/New Member"),
        (61 * DAY, 3, 59, "Active Member"),
        (61 * DAY, 3, -4, "Active Member"),
        (61 * DAY, 3, 60, "Inactive Member"),
        (61 * DAY, 2, None, "Never got involved"),
        (61 * DAY, 3, None, "error"),
        (None, 1, 0, "error"),
    ]
    summary_df = spark.createDataFrame(
        [("a", tenure and AS_OF - tenure, *rest) for tenure, *rest in cases],
        "email string, date_joined timestamp, total_signups int, days_since_last_signup int, expected string",
    )
    statuses = collect_sorted_rows(
        with_membership_status(summary_df, AS_OF).select("status", "expected")
    )
    assert statuses == sorted((case[-1], case[-1]) for case in cases)


def test_sync_updates_first_exact_match_and_appends_unmatched_members(
    spark, tmp_path, output_dir
):
    stale_values = {"status": "old", "first_attendance": "2019-01-01"}
    data_dir = write_tables(
        tmp_path,
        participations=[
            signup(1, "a"),
            signup(2, "b"),
            signup(3, "d", days_ago=200),
            signup(4, ""),
        ],
        roster=[
            contact(3, "b"),
            *(
                contact(n, email, **stale_values)
                for n, email in zip((4, 5, 6, 9), "aaBc")
            ),
        ],
        **HUBS,
    )
    roster_sync(spark, data_dir, output_dir)
    published_df = read_output(spark, output_dir, "roster")
    assert collect_sorted_rows(
        published_df.select("row_seq", "email", "first_attendance", "status")
    ) == [
        (3, "b", None, None),
        (4, "a", None, "Never got involved"),
        (5, "a", "2019-01-01", "old"),
        (6, "B", "2019-01-01", "old"),
        (9, "c", "2019-01-01", "old"),
        (10, "d", None, "HOT LEAD"),
        (11, "b", None, "HOT LEAD"),
    ]

    next_day_df = roster_sync(spark, data_dir, output_dir, AS_OF + DAY).filter(
        "row_seq > 9"
    )
    assert collect_sorted_rows(next_day_df.select("row_seq", "status")) == [
        (n, "Never got involved") for n in (10, 11)
    ]
    assert (
        collect_sorted_rows(read_output(spark, output_dir, "hub_errors").select("hub"))
        == [("south",)] * 2
    )


def test_row_seq_overflow_in_one_hub_does_not_block_other_hubs(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path,
        participations=[signup(1, "a"), signup(2, "b", event=2)],
        roster=[contact(2**63 - 1, "z")],
        **HUBS,
    )
    synced_df = roster_sync(spark, data_dir, output_dir).select("hub", "email")
    assert collect_sorted_rows(synced_df) == [("north", "z"), ("south", "b")]
    assert collect_sorted_rows(
        read_output(spark, output_dir, "hub_errors").select("hub", "error")
    ) == [("north", "No row numbers left for new members")]
    assert collect_sorted_rows(
        read_output(spark, output_dir, "record_errors").select("hub", "email")
    ) == [("north", "a")]
    assert collect_sorted_rows(
        roster_changes(spark, data_dir).select("hub", "row_seq", "email")
    ) == [("south", 4, "b")]


def test_backfill_resumes_after_last_published_day(spark, tmp_path, output_dir):
    late_signup = signup(3, "late", days_ago=300) | {"loaded_at": AS_OF + DAY}
    data_dir = write_tables(
        tmp_path,
        participations=[signup(1, "old"), signup(2, "new", days_ago=1), late_signup],
        **HUBS,
    )
    run_roster_sync(
        spark, data_dir, output_dir, AS_OF - 2 * DAY, loaded_by=AS_OF - 2 * DAY
    )
    with stopped_before_writing("roster"):
        roster_sync_daily_runs(spark, data_dir, output_dir)
    first_day_df = read_output(spark, output_dir, "roster")
    assert collect_sorted_rows(first_day_df.select("email", "status")) == [
        ("old", "HOT LEAD")
    ]

    final_df = roster_sync_daily_runs(spark, data_dir, output_dir)
    assert collect_sorted_rows(
        final_df.select("row_seq", "email", "days_since_last_signup", "status")
    ) == [
        (4, "old", "100", "Never got involved"),
        (5, "new", "1", "HOT LEAD"),
        (6, "late", "300", "HOT LEAD"),
    ]
    assert len(list_commits(spark, f"{output_dir}/roster")) == 3
    log_dates_df = read_output(spark, output_dir, "hub_errors").select("log_date")
    assert collect_sorted_rows(log_dates_df) == [
        ((AS_OF - n * DAY).date(),) for n in (2, 1, 0)
    ]


def test_daily_runs_match_three_sequential_sql_syncs(
    spark, awkward_rows, awkward_dir, tmp_path
):
    roster_rows = awkward_rows["roster"]
    preamble_rows = [row for row in roster_rows if row[1] <= 3]
    for as_of in (AS_OF - 2 * DAY, AS_OF - DAY, AS_OF):
        loaded_signups = [
            row
            for row in awkward_rows["participations"]
            if as_of == AS_OF or to_utc(row[-1]) <= as_of
        ]
        tables = awkward_rows | {
            "roster": roster_rows,
            "participations": loaded_signups,
        }
        sql = get_definition_sql("roster_sync").replace(
            str(AS_OF.date()), str(as_of.date())
        )
        expected_contacts = run_sql(
            write_tables(tmp_path / str(as_of.date()), **tables), sql
        )
        roster_rows = preamble_rows + expected_contacts.to_pylist()
    assert_results_equal(roster_sync_daily_runs(spark, awkward_dir), expected_contacts)


def test_sync_for_earlier_date_does_not_overwrite_newer_roster(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(tmp_path, participations=[signup(1, "a")], **HUBS)
    latest_df = roster_sync(spark, data_dir, output_dir)
    assert_results_equal(roster_sync_daily_runs(spark, data_dir, output_dir), latest_df)
    with pytest.raises(ValueError, match="synced past"):
        roster_sync(spark, data_dir, output_dir, AS_OF - DAY)
