"""Tests for parsing free-form worksheets and merging their contacts into the master list."""

from __future__ import annotations

from datetime import timedelta

import pytest

from fieldwork.definitions import get_definition_sql
from fieldwork.jobs.contacts import contact_merge, source_sync_marks
from fieldwork.operators import contacts, sheets
from fieldwork.plans.contacts import (
    contact_actions,
    golden_contacts,
    shifted_phone_columns,
    source_contacts,
)
from fieldwork.settings import AS_OF
from fieldwork.sources.tables import read_output, read_table
from tests.helpers import (
    append_parquet_file,
    assert_results_equal,
    create_df,
    collect_sorted_rows,
    run_sql,
    stopped_before_writing,
    write_tables,
)

TOMORROW = AS_OF + timedelta(days=1)
SIGNUPS = [
    ("A", "+1 (555) 000-0001", "noop"),
    ("a", "5550000008", "update_phone"),
    ("a", "5550000009", "update_phone"),
    ("z", "5550000002", "update_email"),
    ("a", "", "noop"),
    ("a", "5550000002", "noop"),
    ("c", "555-1234", "insert"),
    ("c", "5550000004", "duplicate"),
    ("d", "5550000004", "duplicate"),
    ("", None, "insert"),
]
EXPECTED_MERGED_ROWS = [
    (3, "a", "5550000009"),
    (4, "z", "555.000.0002"),
    (5, "c", "5551234"),
    (6, None, None),
]


@pytest.fixture
def data_dir(tmp_path):
    cells = [
        ["Email", "Phone", "First Name"],
        *([email, phone] for email, phone, _ in SIGNUPS),
    ]
    return write_tables(
        tmp_path,
        source_registry=[(1, "book", "tab")],
        sheet_rows=[
            ("book", "tab", row_seq, row) for row_seq, row in enumerate(cells, start=1)
        ],
        master_contacts=[
            (2, "", "", "c", ""),
            (3, "", "", "a", "5550000001"),
            (4, "", "", "b", "555.000.0002"),
        ],
    )


def collect_contact_keys(master_df):
    return collect_sorted_rows(master_df.select("row_seq", "email", "phone"))


def test_detect_column_roles_assigns_one_role_per_header_and_prefers_rightmost(spark):
    expected_roles = {
        ("First Name", "Last Name", "Email", "Phone", "synced date"): (2, 0, 1, 3, 4),
        ("Name (first)", "Email", "Backup Email"): (2, 0, None, None, None),
        ("First and Last Name", "Email or Phone"): (1, 0, None, None, None),
        ("Name", None, "E-mail"): (None,) * 5,
    }
    headers_df = create_df(
        spark,
        "sheet_rows",
        [("book", str(n), 1, list(h)) for n, h in enumerate(expected_roles)],
    )
    assert [
        row[2:7] for row in collect_sorted_rows(sheets.detect_column_roles(headers_df))
    ] == list(expected_roles.values())


def test_contact_actions_classifies_each_action_type(spark, data_dir):
    assert [
        row[-1] for row in collect_sorted_rows(contact_actions(spark, data_dir))
    ] == [row[-1] for row in SIGNUPS]


def test_merge_keeps_batch_duplicates_when_dedupe_is_disabled(spark, data_dir):
    master_df = read_table(spark, data_dir, "master_contacts")
    actions_df = contacts.classify_contacts(
        contacts.match_contacts(source_contacts(spark, data_dir), master_df)
    )
    merged_df = contacts.merge_contacts(
        master_df, actions_df, dedupe_batch=False
    ).filter("row_seq > 4")
    assert [email for _, email, _ in collect_contact_keys(merged_df)] == [
        "c",
        "c",
        "d",
        None,
    ]


def test_merge_is_idempotent(spark, data_dir, output_dir, tmp_path):
    assert (
        collect_contact_keys(contact_merge(spark, data_dir, output_dir))
        == EXPECTED_MERGED_ROWS
    )
    assert collect_contact_keys(read_output(spark, output_dir, "master_contacts"))[
        0
    ] == (2, "c", "")
    registry_df = read_output(spark, output_dir, "source_registry")
    assert collect_sorted_rows(registry_df) == [
        (1, "book", "tab", "Last Synced 06/01/2021")
    ]

    rerun_dir = str(tmp_path / "second")
    assert (
        collect_contact_keys(contact_merge(spark, output_dir, rerun_dir, TOMORROW))
        == EXPECTED_MERGED_ROWS
    )
    assert_results_equal(
        read_output(spark, rerun_dir, "sheet_rows"),
        read_output(spark, output_dir, "sheet_rows"),
    )


def test_row_added_after_interruption_is_not_marked_synced_until_merged(
    spark, data_dir, output_dir
):
    with stopped_before_writing("sheet_rows"):
        contact_merge(spark, data_dir, output_dir)
    append_parquet_file(data_dir, "sheet_rows", [("book", "tab", 99, ["late"])])

    assert (
        collect_contact_keys(contact_merge(spark, data_dir, output_dir))
        == EXPECTED_MERGED_ROWS
    )
    assert collect_sorted_rows(
        sheets.filter_unsynced_rows(source_contacts(spark, output_dir)).select("email")
    ) == [("late",)]

    assert collect_contact_keys(
        contact_merge(spark, data_dir, output_dir, TOMORROW)
    ) == [*EXPECTED_MERGED_ROWS, (7, "late", None)]
    sync_counts_df = source_contacts(spark, output_dir).groupBy("synced_date").count()
    assert collect_sorted_rows(sync_counts_df) == [
        ("06/01/2021", len(SIGNUPS)),
        ("06/02/2021", 1),
    ]


def test_next_day_run_completes_interrupted_merge(spark, awkward_dir, output_dir):
    with stopped_before_writing("master_contacts"):
        contact_merge(spark, awkward_dir, output_dir)
    merged_df = contact_merge(spark, awkward_dir, output_dir, TOMORROW)
    assert_results_equal(
        merged_df, run_sql(awkward_dir, get_definition_sql("contact_merge"))
    )


def test_sync_marks_add_missing_column_without_overwriting_cells(
    spark, tmp_path, output_dir
):
    sync_date = "06/01/2021"
    header = ["Email", "First Name"]
    before_and_after = {
        ("has", 1): (["Synced date", *header], ["Synced date", *header]),
        ("has", 2): ([None, "a", None, "x"], [sync_date, "a", None, "x"]),
        ("has", 3): ([" ", "b"], [" ", "b"]),
        ("invalid", 1): (["Email"], ["Email"]),
        ("invalid", 2): (["a"], ["a"]),
        ("lacks", 1): (header, [*header, "", "synced date"]),
        ("lacks", 2): ([], ["", "", "", sync_date]),
        ("lacks", 3): (["a", None, "note"], ["a", None, "note", sync_date]),
        ("unlisted", 1): (header, header),
    }
    data_dir = write_tables(
        tmp_path,
        source_registry=[
            (n, "book", worksheet)
            for n, worksheet in enumerate(["has", "lacks", "invalid"])
        ],
        sheet_rows=[
            ("book", *row_key, cells)
            for row_key, (cells, _) in before_and_after.items()
        ],
    )
    source_sync_marks(spark, data_dir, output_dir)
    assert (
        source_sync_marks(spark, data_dir, output_dir).filter("stamped_now").count()
        == 3
    )
    published_rows = read_output(spark, output_dir, "sheet_rows").collect()
    assert {(r.worksheet, r.row_seq): r.cells for r in published_rows} == {
        row_key: cells for row_key, (_, cells) in before_and_after.items()
    }


def test_golden_contacts_merge_linked_records_using_most_frequent_values(
    spark, data_dir
):
    assert collect_sorted_rows(golden_contacts(spark, data_dir)) == [
        (None, 3, None, None, "a", "5550000002", 8, 2, 3, 4),
        (1, 8, None, None, "c", "5550000004", 3, 0, 2, 2),
        (1, 11, None, None, None, None, 1, 0, 0, 0),
    ]


def test_detects_phone_column_shifted_by_one_row(spark, tmp_path):
    phones_by_worksheet = {"right": ["1", "2", "3"], "slipped": ["", "1", "2"]}
    data_dir = write_tables(
        tmp_path,
        source_registry=[
            (n, "book", worksheet) for n, worksheet in enumerate(phones_by_worksheet)
        ],
        sheet_rows=[
            ("book", worksheet, 1 + 10 * n, list(cells))
            for worksheet, phones in phones_by_worksheet.items()
            for n, cells in enumerate(
                [("Email", "Phone", "First Name"), *zip("abc", phones)]
            )
        ],
        master_contacts=[
            (3, "", "", "a", "1"),
            (4, "", "", "b", "2"),
            (5, "", "", "c", "3"),
        ],
    )
    assert collect_sorted_rows(shifted_phone_columns(spark, data_dir)) == [
        (0, 3, 0, 2, False),
        (1, 0, 2, 0, True),
    ]
