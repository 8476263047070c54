"""Export and import sheets as directories of CSV files, the format in which users exchange them.

By default, the loaders read a directory written by the exports. Any other CSV directory requires a
``registry`` that maps each file name (``location``) to its worksheet or hub.
A missing or unreadable file does not block the others, and its sheet retains its existing rows.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.jobs.runs import attempt_label, log_hub_errors
from fieldwork.operators.edits import extract_emails, take_back
from fieldwork.operators.errors import hub_failures
from fieldwork.operators.feed import filter_registered_hubs
from fieldwork.operators.roster import cast_roster_columns
from fieldwork.operators.sheets import HEADER_ROW
from fieldwork.schemas import (
    CONTACT_COLUMNS,
    MASTER_PREAMBLE_ROWS,
    ROSTER_COLUMNS,
    ROSTER_PREAMBLE_ROWS,
    WORKSHEET_KEY,
)
from fieldwork.session import resolve_output_folder
from fieldwork.settings import AS_OF
from fieldwork.sources import sheet_exports
from fieldwork.sources.published import publish_and_read, publish_snapshot
from fieldwork.sources.tables import read_table, read_tables
from fieldwork.sources.worksheets import current_sheets, open_sheets


def _log_failed_rosters(
    read_result: sheet_exports.SheetReadResult,
    output_dir: str,
    as_of: datetime,
    job: str,
) -> None:
    failures_df = hub_failures(
        read_result.set_aside, F.concat(F.lit("Roster not loaded. "), "fault")
    )
    log_hub_errors(failures_df, output_dir, as_of, job, attempt_label(as_of, job))


def export_worksheets(
    spark: SparkSession, data_dir: str, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one CSV file per worksheet, including updates in ``output_dir``, and return the file registry."""
    return sheet_exports.write_sheets(
        current_sheets(spark, data_dir, output_dir or data_dir), WORKSHEET_KEY, csv_dir
    )


def read_worksheet_cells(
    spark: SparkSession, csv_dir: str, registry: DataFrame | None = None
) -> DataFrame:
    """Return every non-empty cell in a directory of worksheets, with its source, position and column header."""
    read_result = sheet_exports.read_registered_sheets(spark, csv_dir, registry)
    if skipped_count := read_result.set_aside.count():
        warnings.warn(
            f"{skipped_count} worksheets were set aside, such as {read_result.set_aside.first()}.",
            stacklevel=2,
        )
    return sheet_exports.unpivot_cells(read_result.records, WORKSHEET_KEY)


def replace_worksheets(
    read_result: sheet_exports.SheetReadResult,
    data_dir: str,
    output_dir: str,
    as_of: datetime,
) -> None:
    """Publish ``sheet_rows``, replacing the stored versions of the loaded worksheets."""
    existing_df, publish_sheets = open_sheets(
        read_result.files.sparkSession, data_dir, output_dir
    )
    # If the first record contains an email, the sheet has no header and that record is a sign-up.
    is_header = (F.col("row_seq") == HEADER_ROW) & (
        F.size(extract_emails("cells")) == 0
    )
    updated_df = take_back(
        existing_df, read_result.records, read_result.readable, WORKSHEET_KEY, is_header
    )
    publish_sheets(updated_df, attempt_label(as_of, "import"))


def import_worksheets(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str,
    output_dir: str | None = None,
    registry: DataFrame | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Import edited worksheets into ``sheet_rows`` for merging and mailing; return each file's outcome."""
    read_result = sheet_exports.read_registered_sheets(spark, csv_dir, registry)
    replace_worksheets(
        read_result, data_dir, resolve_output_folder(spark, output_dir), as_of
    )
    return read_result.files


def _pad_preambles(
    df: DataFrame, sheets_df: DataFrame, columns: Sequence[str], preamble_rows: int
) -> DataFrame:
    """Convert a fixed-layout table to ``cells`` arrays, padding each sheet's missing preamble rows with blanks."""
    rows_df = df.select(*sheets_df.columns, "row_seq", F.array(*columns).alias("cells"))
    in_preamble = F.col("row_seq") <= preamble_rows
    return (
        sheets_df.withColumn(
            "row_seq", F.explode(F.sequence(F.lit(1), F.lit(preamble_rows)))
        )
        .join(rows_df.filter(in_preamble), [*sheets_df.columns, "row_seq"], "left")
        .withColumn(
            "cells", F.coalesce("cells", F.array_repeat(F.lit(""), len(columns)))
        )
        .union(rows_df.filter(~in_preamble))
    )


def export_rosters(
    spark: SparkSession, data_dir: str, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one CSV file per registered hub, including updates in ``output_dir``, and return the file registry."""
    roster_df, hubs_df = read_tables(
        spark, data_dir, "roster", "hubs", published_in=output_dir
    )
    sheets_df = hubs_df.select(F.col("hub_name").alias("hub"))
    rows_df = _pad_preambles(
        filter_registered_hubs(roster_df, hubs_df),
        sheets_df,
        ROSTER_COLUMNS,
        ROSTER_PREAMBLE_ROWS,
    )
    return sheet_exports.write_sheets(rows_df, ["hub"], csv_dir)


def replace_rosters(
    read_result: sheet_exports.SheetReadResult,
    data_dir: str,
    output_dir: str,
    as_of: datetime,
) -> None:
    """Publish ``roster``, replacing the stored versions of the loaded sheets, and log hubs that failed to load."""
    roster_df = read_table(
        read_result.files.sparkSession, data_dir, "roster", published_in=output_dir
    )
    existing_df = roster_df.select(
        "hub", "row_seq", F.array(*ROSTER_COLUMNS).alias("cells")
    )
    in_preamble = F.col("row_seq") <= ROSTER_PREAMBLE_ROWS
    updated_df = take_back(
        existing_df, read_result.records, read_result.readable, ["hub"], in_preamble
    )
    publish_snapshot(
        updated_df.select(
            "hub", "row_seq", *sheet_exports.cells_as_columns(ROSTER_COLUMNS)
        ),
        f"{output_dir}/roster",
    )
    _log_failed_rosters(read_result, output_dir, as_of, "import_rosters")


def import_rosters(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str,
    output_dir: str | None = None,
    registry: DataFrame | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Import edited rosters into ``roster`` so the next sync preserves the edits; return each file's outcome."""
    read_result = sheet_exports.read_registered_sheets(spark, csv_dir, registry)
    replace_rosters(
        read_result, data_dir, resolve_output_folder(spark, output_dir), as_of
    )
    return read_result.files


def load_rosters(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    registry: DataFrame | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish a directory of rosters as the ``typed_roster`` table, counting unparseable cells per row."""
    output_dir = resolve_output_folder(spark, output_dir)
    read_result = sheet_exports.read_registered_sheets(spark, csv_dir, registry)
    _log_failed_rosters(read_result, output_dir, as_of, "load_rosters")
    raw_df = sheet_exports.bind_columns(
        read_result.records, ROSTER_COLUMNS, skip_rows=ROSTER_PREAMBLE_ROWS
    )
    typed_df = cast_roster_columns(
        raw_df.select("hub", F.col("row_seq").alias("record_no"), *ROSTER_COLUMNS)
    )
    return publish_and_read(typed_df, f"{output_dir}/typed_roster")


def export_master(
    spark: SparkSession, data_dir: str, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the master list as one CSV file, including updates in ``output_dir``, and return the file registry."""
    title = F.lit("master_contacts").alias("title")
    master_df = read_table(
        spark, data_dir, "master_contacts", published_in=output_dir
    ).select("*", title)
    rows_df = _pad_preambles(
        master_df, spark.range(1).select(title), CONTACT_COLUMNS, MASTER_PREAMBLE_ROWS
    )
    return sheet_exports.write_sheets(rows_df, ["title"], csv_dir)


def import_master(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``master_contacts`` with the single sheet in ``csv_dir`` so the next merge preserves its edits."""
    master_df = sheet_exports.bind_columns(
        sheet_exports.read_single_sheet(spark, csv_dir), CONTACT_COLUMNS
    )
    return publish_and_read(
        master_df, f"{resolve_output_folder(spark, output_dir)}/master_contacts"
    )
