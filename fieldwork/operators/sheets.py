"""Column detection, source validation and sync markers for free-form sign-up sheets."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.dates import format_timestamp
from fieldwork.functions.text import blank_to_null, normalize_email, normalize_phone
from fieldwork.operators.joins import skew_safe_join
from fieldwork.schemas import CONTACT_COLUMNS, WORKSHEET_KEY

HEADER_ROW = 1
MARKER_HEADER = "synced date"

# Users can move and edit rows, so a row must match on all of these keys to count as already merged.
MERGED_ROW_JOIN_KEYS = (*WORKSHEET_KEY, "row_seq", *CONTACT_COLUMNS)

# Regex for each column role, matched against the lowercased header. The first matching role wins.
SOURCE_ROLE_PATTERNS = {
    "email_pos": "email",
    "first_name_pos": r"\A(?=.*name)(?=.*first)",
    "last_name_pos": r"\A(?=.*name)(?=.*last)",
    "phone_pos": "phone",
    "synced_pos": MARKER_HEADER,
}

# Status messages for sources that fail validation.
NO_SPREADSHEET = "Issue opening spreadsheet."
NO_WORKSHEET = "Issue accessing worksheet."
NO_CONTACT_COLUMN = "No email or phone column, or columns are mislabeled."
NO_NAME_COLUMN = "No first name nor last name columns, or columns are mislabeled."


def cell_at(position: Column | str) -> Column:
    """Return the cell at a zero-based position, or null if it is empty or missing."""
    return blank_to_null(F.get("cells", position))


def sync_stamp(as_of: datetime) -> Column:
    """Format ``as_of`` as the date string used to mark a row or source as synced."""
    return format_timestamp(as_of, "us", with_time=False)


def filter_header_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return each worksheet's header row, which is enough for ``detect_column_roles`` to assign roles."""
    return sheet_rows.filter(F.col("row_seq") == HEADER_ROW)


def detect_column_roles(
    sheet_rows: DataFrame, role_patterns: Mapping[str, str] = SOURCE_ROLE_PATTERNS
) -> DataFrame:
    """Return each worksheet's ``width`` and the position of the rightmost column matching each role.

    ``width`` is the number of cells in the widest row. All positions are null if there is no header row.
    """
    header = F.lower("header")
    role = F.coalesce(
        *(
            F.when(header.rlike(f"(?s){pattern}"), name)
            for name, pattern in role_patterns.items()
        )
    )
    headers = F.when(F.col("row_seq") == HEADER_ROW, F.col("cells"))
    return (
        sheet_rows.select(
            *WORKSHEET_KEY, "cells", F.posexplode_outer(headers).alias("pos", "header")
        )
        .withColumn("role", role)
        .groupBy(*WORKSHEET_KEY)
        .agg(
            *(
                F.max(F.when(F.col("role") == name, F.col("pos"))).alias(name)
                for name in role_patterns
            ),
            F.max(F.size("cells")).alias("width"),
        )
    )


def _column_errors() -> Column:
    errors = F.concat_ws(
        " ",
        F.when(F.coalesce("email_pos", "phone_pos").isNull(), NO_CONTACT_COLUMN),
        F.when(F.coalesce("first_name_pos", "last_name_pos").isNull(), NO_NAME_COLUMN),
    )
    return blank_to_null(errors)


def validate_sources(
    registry: DataFrame, roles: DataFrame, as_of: datetime
) -> DataFrame:
    """Validate each registered source and set its status to the sync date or the reason it was skipped."""
    spreadsheets = roles.select(
        "spreadsheet_id", F.lit(True).alias("opened")
    ).distinct()
    joined = skew_safe_join(
        skew_safe_join(registry, spreadsheets, ["spreadsheet_id"]),
        roles.withColumn("accessed", F.lit(True)),
        WORKSHEET_KEY,
    )
    error = (
        F.when(F.col("opened").isNull(), NO_SPREADSHEET)
        .when(F.col("accessed").isNull(), NO_WORKSHEET)
        .otherwise(_column_errors())
    )
    synced_status = F.concat(F.lit("Last Synced "), sync_stamp(as_of))
    return joined.select(
        "source_seq",
        *WORKSHEET_KEY,
        error.isNull().alias("is_valid"),
        F.coalesce(error, synced_status).alias("status"),
    )


def get_valid_sources(registry: DataFrame, roles: DataFrame) -> DataFrame:
    """Return one row per valid registered worksheet, with its column roles and lowest ``source_seq``."""
    unique_sources = registry.groupBy(*WORKSHEET_KEY).agg(
        F.min("source_seq").alias("source_seq")
    )
    return roles.filter(_column_errors().isNull()).join(
        unique_sources, list(WORKSHEET_KEY)
    )


def _contact_columns() -> list[Column]:
    return [
        cell_at("first_name_pos").alias("first_name"),
        cell_at("last_name_pos").alias("last_name"),
        normalize_email(cell_at("email_pos")).alias("email"),
        normalize_phone(cell_at("phone_pos")).alias("phone"),
    ]


def conform_contacts(sheet_rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Map the data rows of all ``sources`` to a common schema, normalizing emails and phone numbers."""
    data_rows = sheet_rows.filter(F.col("row_seq") > HEADER_ROW)
    return skew_safe_join(data_rows, sources, WORKSHEET_KEY, "inner").select(
        *WORKSHEET_KEY,
        "source_seq",
        "row_seq",
        *_contact_columns(),
        cell_at("synced_pos").alias("synced_date"),
    )


def filter_unsynced_rows(contacts: DataFrame) -> DataFrame:
    """Return the conformed rows that have not been marked as synced."""
    return contacts.filter(F.col("synced_date").isNull())


def _marker_pos() -> Column:
    return F.coalesce("synced_pos", "width").alias("marker_pos")


def _stamped_cells(sync_date: Column) -> Column:
    """Fill a blank cell at ``marker_pos`` with ``sync_date``, or with ``MARKER_HEADER`` in the header row."""
    position = F.col("marker_pos")
    row_seq = F.col("row_seq")
    length = F.size("cells")
    value = F.when(row_seq == HEADER_ROW, MARKER_HEADER).when(
        row_seq > HEADER_ROW, sync_date
    )
    updated_cells = F.concat(
        F.slice("cells", 1, position),
        F.array_repeat(F.lit(""), position - length),
        F.array(value),
        F.slice("cells", position + 2, length),
    )
    needs_update = position.isNotNull() & value.isNotNull() & cell_at(position).isNull()
    return F.when(needs_update, updated_cells).otherwise(F.col("cells"))


def mark_synced(
    sheet_rows: DataFrame, sources: DataFrame, sync_date: Column
) -> DataFrame:
    """Return all sheet rows, filling blank marker cells in the sources' data rows with ``sync_date``.

    If a source has no marker column, one is added to the right of its widest row to avoid overwriting
    data. Source rows also include ``marker_pos`` and a ``stamped_now`` flag for newly written markers.
    """
    markers = sources.select(*WORKSHEET_KEY, "source_seq", _marker_pos())
    return skew_safe_join(sheet_rows, markers, WORKSHEET_KEY).withColumns(
        {
            "stamped_now": cell_at("marker_pos").isNull(),
            "cells": _stamped_cells(sync_date),
        }
    )


def get_sync_markers(marked: DataFrame) -> DataFrame:
    """Return the marker position and value for each source data row in the output of ``mark_synced``."""
    return marked.filter(
        (F.col("row_seq") > HEADER_ROW) & F.col("marker_pos").isNotNull()
    ).select(
        "source_seq",
        "row_seq",
        "marker_pos",
        cell_at("marker_pos").alias("synced_date"),
        "stamped_now",
    )


def mark_merged(
    sheet_rows: DataFrame, sources: DataFrame, merged: DataFrame
) -> DataFrame:
    """Like ``mark_synced``, but only mark rows that still match a ``merged`` row, using its ``synced_date``.

    Rows that are already marked bypass the join with ``merged``.
    """
    rows = skew_safe_join(sheet_rows, sources.select("*", _marker_pos()), WORKSHEET_KEY)
    is_unmarked = F.col("marker_pos").isNotNull() & cell_at("marker_pos").isNull()
    unmarked = rows.filter(is_unmarked).select("*", *_contact_columns())
    joined = skew_safe_join(
        unmarked,
        merged.select(*MERGED_ROW_JOIN_KEYS, "synced_date"),
        MERGED_ROW_JOIN_KEYS,
        null_safe=True,
    )
    marked = joined.withColumn("cells", _stamped_cells(F.col("synced_date")))
    return (
        rows.filter(~is_unmarked)
        .select(*sheet_rows.columns)
        .union(marked.select(*sheet_rows.columns))
    )
