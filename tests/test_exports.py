"""Tests for reading and writing CSV exports, using Python's csv module as the reference."""

from __future__ import annotations

import csv
import random
from datetime import date, datetime
from pathlib import Path

import pytest

from fieldwork.jobs import exports, intake
from fieldwork.jobs.contacts import contact_merge
from fieldwork.jobs.roster import roster_sync
from fieldwork.plans.forms import form_submissions
from fieldwork.schemas import WORKSHEET_KEY
from fieldwork.sources import sheet_exports, text_files
from fieldwork.sources.tables import read_output
from tests.awkward import NAMES
from tests.helpers import create_df, collect_sorted_rows, settings, write_tables


def random_grid(seed: int, num_rows: int) -> list[list[str]]:
    rng = random.Random(seed)
    cell_values = [*NAMES[1:], "\n\n", '"\n"', "007", ",", "long " * 2000]
    return [[rng.choice(cell_values) for _ in range(4)] for _ in range(num_rows)]


def collect_records(df) -> list[list[str]]:
    rows = sorted(df.select("row_seq", "cells").collect())
    assert [row.row_seq for row in rows] == list(range(1, len(rows) + 1))
    return [row.cells for row in rows]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_single_file_split_across_partitions(spark, tmp_path, line_end):
    grid = [["Name", "Name"], [""], *random_grid(1, 300)]
    with open(tmp_path / "día 1+2.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(grid)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "9k"}):
        records_df = sheet_exports.read_sheets(spark, str(tmp_path)).records
        assert collect_records(records_df.filter("location = 'día 1+2.csv'")) == grid


def test_exports_one_padded_csv_per_worksheet(spark, tmp_path, output_dir):
    grid = random_grid(2, 40)
    rows = [("book", "a/b: ü", 7 * n, cells) for n, cells in enumerate(grid)]
    ragged_rows = [
        ("book", "", 2**60, [None]),
        ("book", "", -1, []),
        ("book", "", 1, ["x", None]),
    ]
    exports.export_worksheets(
        spark, write_tables(tmp_path, sheet_rows=rows[::-1] + ragged_rows), output_dir
    )

    exported_grids = []
    for path in Path(output_dir).glob("*.csv"):
        with open(path, encoding="utf-8", newline="") as file:
            exported_grids.append(list(csv.reader(file)))
    assert sorted(exported_grids, key=len) == [[["", ""], ["x", ""], ["", ""]], grid]


def test_skewed_sparse_sheet_is_serialized_in_parallel_to_single_file(
    spark, output_dir, monkeypatch
):
    chunk_dfs = []
    materialize = text_files.materialize
    monkeypatch.setattr(
        text_files,
        "materialize",
        lambda df: chunk_dfs.append(materialize(df)) or chunk_dfs[-1],
    )
    grid = random_grid(3, 60)
    sheet_df = create_df(
        spark,
        "sheet_rows",
        [("book", "tab", 2**n - 20, cells) for n, cells in enumerate(grid)],
    )
    sheet_exports.write_sheets(sheet_df, WORKSHEET_KEY, f"{output_dir}/my exports")

    assert chunk_dfs[0].count() == 4
    assert sorted(
        path.suffix or path.name for path in Path(output_dir, "my exports").iterdir()
    ) == [".csv", "_registry"]
    assert (
        collect_records(
            sheet_exports.read_registered_sheets(
                spark, f"{output_dir}/my exports"
            ).records
        )
        == grid
    )
    with pytest.raises(FileExistsError):
        sheet_exports.write_sheets(sheet_df, WORKSHEET_KEY, output_dir)


def test_maps_cells_to_headers_per_file(spark, tmp_path):
    files = {
        "a.csv": "Email,Phone\n\nx,007,extra",
        "b.csv": "Phone,Email\n1,y\n",
        "unlisted.csv": "A\nz\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    registry_df = spark.createDataFrame(
        [("book", n, f"{n}.csv") for n in "abc"], [*WORKSHEET_KEY, "location"]
    )
    with pytest.warns(UserWarning, match="c.csv"):
        cells_df = exports.read_worksheet_cells(spark, str(tmp_path), registry_df)
    assert [row[1:] for row in collect_sorted_rows(cells_df)] == [
        ("a", 3, 0, "Email", "x"),
        ("a", 3, 1, "Phone", "007"),
        ("a", 3, 2, None, "extra"),
        ("b", 2, 0, "Phone", "1"),
        ("b", 2, 1, "Email", "y"),
    ]


def test_imported_worksheets_are_readable_as_input_tables(
    spark, tmp_path, empty_dir, output_dir
):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "join.csv").write_text(
        'First name,Email\n"Ada, Jr",a@example.org\n'
    )
    registry_df = spark.createDataFrame(
        [("form", "Form Responses", "join.csv")], [*WORKSHEET_KEY, "location"]
    )
    exports.import_worksheets(
        spark, empty_dir, str(tmp_path / "csv"), output_dir, registry_df
    )
    assert collect_sorted_rows(form_submissions(spark, output_dir)) == [
        ("form", 2, None, "Ada, Jr", "a@example.org")
    ]


def test_skips_file_with_malformed_quoting_and_reports_record_number(spark, tmp_path):
    # The malformed quotes are synthetic test data.
    files = {
        "cut": 'a,b\n1,"never closed\n2,3\n',
        "bare": 'a\nb\n5" tall\nc\n6" tall\n',
        "good": 'a,"b\n""c"""\n',
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    records_df, outcomes_df = sheet_exports.read_sheets(spark, str(tmp_path))
    assert collect_records(records_df) == [["a", 'b\n"c"']]
    assert collect_sorted_rows(outcomes_df) == [
        ("bare", "unreadable", "Record 3 is not valid CSV."),
        ("cut", "unreadable", "Record 2 is not valid CSV."),
        ("good", "loaded", None),
    ]


def test_load_rosters_casts_types_and_counts_invalid_cells(spark, tmp_path, output_dir):
    valid_cells = [
        " Ada\n",
        "",
        "a",
        "007",
        "2021-05-01 10:00:00.5",
        "3",
        "-0",
        "2021-05-02",
        None,
        "-7",
        "1",
        "x",
    ]
    invalid_cells = [None] * 4 + ["last spring", "#REF!", " 1", "2021-02-30"]
    roster_rows = [
        ("n", 2, "tips"),
        ("n", 9, *valid_cells),
        ("n", 11),
        ("n", 50, *invalid_cells),
        ("gone", 4),
    ]
    export_dir = str(tmp_path / "rosters")
    exports.export_rosters(
        spark,
        write_tables(tmp_path, roster=roster_rows, hubs=[("n",), ("idle",)]),
        export_dir,
    )

    assert len(list(Path(export_dir).glob("*.csv"))) == 2
    assert collect_sorted_rows(exports.load_rosters(spark, export_dir, output_dir)) == [
        (
            "n",
            4,
            " Ada\n",
            None,
            "a",
            "007",
            datetime(2021, 5, 1, 10),
            3,
            0,
            date(2021, 5, 2),
            None,
            -7,
            1,
            "x",
            0,
        ),
        ("n", 5, *[None] * 12, 0),
        ("n", 6, *[None] * 12, 4),
    ]


@pytest.mark.parametrize(
    ("export", "take_back", "job", "first_row"),
    [
        (exports.export_rosters, exports.import_rosters, roster_sync, 9),
        (
            exports.export_master,
            lambda spark, _, *dirs: exports.import_master(spark, *dirs),
            contact_merge,
            3,
        ),
    ],
)
def test_contact_appended_to_export_is_included_in_next_run(
    spark, tmp_path, output_dir, export, take_back, job, first_row
):
    data_dir = write_tables(
        tmp_path, hubs=[("n",)], roster=[("n", 9, "Ada")], master_contacts=[(9, "Ada")]
    )
    export_dir = tmp_path / "csv"
    export(spark, data_dir, str(export_dir))
    (csv_path,) = export_dir.glob("*.csv")
    with csv_path.open("a") as file:
        file.write("Bo,,bo@example.org\n")
    take_back(spark, data_dir, str(export_dir), output_dir)
    contacts_df = job(spark, data_dir, output_dir).select("row_seq", "first_name")
    assert collect_sorted_rows(contacts_df) == [
        (first_row, "Ada"),
        (first_row + 1, "Bo"),
    ]


def test_intake_uses_folder_registries_and_preserves_rows_of_unreadable_files(
    spark, tmp_path, output_dir
):
    tabs = ("good", "broken", "unlisted")
    export_dir = tmp_path / "csv"
    data_dir = write_tables(
        tmp_path,
        source_registry=[(1, "book", "unlisted")],
        sheet_rows=[
            ("book", tab, n, cells)
            for tab in tabs
            for n, cells in ((1, ["Email", "First Name"]), (5, [tab]))
        ],
        hubs=[("north", "n@example.org"), ("south",)],
        roster=[(hub, 7, "Ada") for hub in ("north", "south", "gone")],
    )
    locations = {
        row.worksheet or row.hub: row.location
        for row in intake.export_sheet_folder(
            spark, data_dir, str(export_dir)
        ).collect()
    }
    next(export_dir.glob("sources/*.csv")).write_text(
        "Our sheets\nid,tab,status\nbook,good,old\nbook,broken\nbook,lost\n"
    )
    # The corrupt file contents are synthetic test data.
    (export_dir / "worksheets" / locations["broken"]).write_text(
        'Email,First Name\n5" tall\n'
    )
    (export_dir / "rosters" / locations["south"]).write_text('"')

    outcomes_df = intake.sheet_folder_intake(
        spark, data_dir, str(export_dir), output_dir
    )
    assert [row[1:] for row in collect_sorted_rows(outcomes_df)] == [
        (2, "north", None, "loaded", 4, 1),
        (3, "south", None, "unreadable", 0, 0),
        (3, "book", "good", "loaded", 2, 3),
        (4, "book", "broken", "unreadable", 0, 0),
        (5, "book", "lost", "absent", 0, 0),
    ]
    with next(Path(output_dir).glob("registry_sheet/*/*.csv")).open(
        newline=""
    ) as registry_file:
        assert list(csv.reader(registry_file)) == [
            ["Our sheets", "", ""],
            ["id", "tab", "status"],
            ["book", "good", "old"],
            ["book", "broken", "Record 2 is not valid CSV."],
            ["book", "lost", "The file is missing."],
        ]
    errors_df = read_output(spark, output_dir, "hub_errors").select("hub", "error")
    assert collect_sorted_rows(errors_df) == [
        ("south", "Roster not loaded. Record 1 is not valid CSV.")
    ]
    assert collect_sorted_rows(read_output(spark, output_dir, "hubs")) == [
        ("north", "n@example.org", None),
        ("south", None, None),
    ]
    contacts_df = (
        read_output(spark, output_dir, "roster")
        .filter("row_seq > 3")
        .select("hub", "row_seq")
    )
    assert collect_sorted_rows(contacts_df) == [("gone", 7), ("north", 7), ("south", 7)]
    assert collect_sorted_rows(
        contact_merge(spark, data_dir, output_dir).select("row_seq", "email")
    ) == [(3, "good"), (4, "broken")]
