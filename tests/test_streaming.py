"""Tests that streaming results match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import random
from datetime import date

import pytest

from fieldwork.definitions import get_definition_sql
from fieldwork.sources.tables import master_table, read_output
from fieldwork.streaming.attendance import stream_attendance_summary
from fieldwork.streaming.contacts import start_contact_merge, stream_contact_merge
from fieldwork.streaming.forms import (
    start_form_volume,
    stream_form_volume,
    stream_welcome_messages,
)
from fieldwork.streaming.phonebank import stream_phonebank_board
from fieldwork.streaming.runner import Pace
from fieldwork.streaming.subscribers import stream_subscriber_feed
from tests.helpers import (
    append_parquet_file,
    assert_results_equal,
    collect_sorted_rows,
    run_sql,
    stopped_after_writing,
    stopped_before_writing,
    write_tables,
)


def run_in_three_batches(
    spark, stream, tables, streamed_tables, sink_table, input_dir, output_dir
):
    """Feed ``streamed_tables`` in three shuffled batches, interrupting and retrying the last two."""
    rng, pending_rows = random.Random(5), {}
    initial_rows = {
        name: rows for name, rows in tables.items() if name not in streamed_tables
    }
    for name in streamed_tables:
        initial_rows[name] = [
            row for row in tables[name] if name == "sheet_rows" and row[2] == 1
        ]
        remaining_rows = [row for row in tables[name] if row not in initial_rows[name]]
        pending_rows[name] = rng.sample(remaining_rows, len(remaining_rows))
    data_dir = write_tables(input_dir, **initial_rows)

    for batch_id, inject_failure in enumerate(
        [None, stopped_before_writing, stopped_after_writing]
    ):
        for name, rows in pending_rows.items():
            append_parquet_file(data_dir, name, rows[batch_id::3])
        if inject_failure:
            with inject_failure(sink_table):
                stream(spark, data_dir, output_dir)
        result = stream(spark, data_dir, output_dir)
    return result


@pytest.mark.parametrize(
    ("stream", "streamed", "written"),
    [
        (stream_welcome_messages, ["sheet_rows"], "mail_outbox"),
        (stream_form_volume, ["sheet_rows"], "form_volume"),
        (stream_phonebank_board, ["call_results", "script_results"], "phonebank_board"),
        (stream_attendance_summary, ["participations"], "attendance_profiles"),
    ],
)
def test_stream_equals_batch(
    spark, awkward_rows, awkward_dir, tmp_path, output_dir, stream, streamed, written
):
    result = run_in_three_batches(
        spark, stream, awkward_rows, streamed, written, tmp_path, output_dir
    )
    assert_results_equal(
        result, run_sql(awkward_dir, get_definition_sql(stream.__name__))
    )


def test_updated_call_is_reassigned_to_new_phone_bank(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path, script_results=[(1, "candidate_scale", "9")])
    assert (
        collect_sorted_rows(stream_phonebank_board(spark, data_dir, output_dir)) == []
    )
    for day, state in ((date(2020, 10, 9), "WI"), (date(2020, 10, 16), "MI")):
        append_parquet_file(data_dir, "call_results", [(1, None, "v", day, "line1")])
        assert collect_sorted_rows(
            stream_phonebank_board(spark, data_dir, output_dir)
        ) == [(day, state, 1, 0, 1, 1, 0)]


def test_contact_merge_upserts_into_previous_batch_output(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path,
        source_registry=[(1, "book", "tab")],
        sheet_rows=[
            ("book", "tab", 1, ["Email", "Phone", "First Name"]),
            ("book", "tab", 2, ["a", "1"]),
        ],
    )
    append_parquet_file(
        data_dir,
        "sheet_rows",
        [("book", "tab", 3, ["b", "1"]), ("unlisted", "tab", 2, ["x"])],
    )
    query = start_contact_merge(
        spark, data_dir, output_dir, pace=Pace(files_per_batch=1)
    )
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 1

    append_parquet_file(
        data_dir, "sheet_rows", [("book", "tab", 4, ["a"]), ("book", "tab", 5, [])]
    )
    with stopped_after_writing("master_contacts"):
        stream_contact_merge(spark, data_dir, output_dir)
    master = stream_contact_merge(spark, data_dir, output_dir).select(
        "row_seq", "email", "phone"
    )
    assert collect_sorted_rows(master) == [
        (3, "b", "1"),
        (4, "a", None),
        (5, None, None),
    ]


def test_contact_merge_reads_files_in_one_batch_and_writes_only_changes(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path,
        source_registry=[(1, "book", "tab")],
        sheet_rows=[("book", "tab", 1, ["Email", "Phone", "First Name"])],
        master_contacts=[
            (row_seq, "", "", f"m{row_seq}", None) for row_seq in range(3, 500)
        ],
    )
    for row_seq, cells in enumerate(
        [["a", "1"], ["b", "1"], ["m7", "2"], ["m8"]], start=2
    ):
        append_parquet_file(data_dir, "sheet_rows", [("book", "tab", row_seq, cells)])
    query = start_contact_merge(spark, data_dir, output_dir)
    query.awaitTermination()

    assert query.lastProgress["batchId"] == 0
    changes = (
        master_table(spark, output_dir)
        .changes("contact_merge-0")
        .select("row_seq", "email", "phone")
    )
    assert collect_sorted_rows(changes) == [(7, "m7", "2"), (500, "a", "1")]
    assert read_output(spark, output_dir, "master_contacts").count() == 498


def test_processing_time_trigger_picks_up_new_files(
    spark, awkward_rows, awkward_dir, tmp_path, output_dir
):
    rows = awkward_rows["sheet_rows"]
    data_dir = write_tables(tmp_path, sheet_rows=rows[::2])
    query = start_form_volume(
        spark, data_dir, output_dir, Pace(every="200 milliseconds")
    )
    try:
        query.processAllAvailable()
        append_parquet_file(data_dir, "sheet_rows", rows[1::2])
        query.processAllAvailable()
    finally:
        query.stop()
    expected = run_sql(awkward_dir, get_definition_sql("stream_form_volume"))
    assert_results_equal(stream_form_volume(spark, data_dir, output_dir), expected)
