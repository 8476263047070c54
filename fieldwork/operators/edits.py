"""Re-import sheet exports in which users have sorted, deleted, updated or inserted rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.joins import skew_safe_join
from fieldwork.operators.ordering import number_inserts, number_rows
from fieldwork.session import materialize, run_concurrently


def extract_emails(cells_col: str) -> Column:
    """Return the cells that look like email addresses, trimmed and lowercased for comparison."""
    emails = F.filter(cells_col, lambda cell: cell.rlike(r"\A\s*[^@\s]+@[^@\s]+\s*\z"))
    return F.transform(emails, lambda email: F.lower(F.trim(email)))


def _with_row_identity(df: DataFrame, sheet_keys: Sequence[str]) -> DataFrame:
    """Key each row by a hash of its emails, or non-empty cells if none; ``turn`` numbers duplicates."""
    emails = extract_emails("cells")
    non_empty_cells = F.filter("cells", lambda cell: cell != "")
    row_hash = F.xxhash64(F.when(F.size(emails) > 0, emails).otherwise(non_empty_cells))
    return number_rows(
        df.withColumn("known_by", row_hash),
        [*sheet_keys, "known_by"],
        ["row_seq"],
        "turn",
    )


def take_back(
    stored: DataFrame,
    records: DataFrame,
    loaded_sheets: DataFrame,
    sheet_keys: Sequence[str],
    is_preamble: Column,
) -> DataFrame:
    """Merge the edited ``cells`` from ``records`` into ``stored`` for each of the ``loaded_sheets``.

    Messages are sent once per row, so a matched row keeps its ``row_seq`` and other columns even if
    it was moved, and re-importing the same file adds no rows. New rows are appended to the sheet.
    Rows missing from the file are deleted, unless they are beyond the export's ``last_row`` and were
    therefore added after the export. Preamble rows are matched by position.
    """
    flagged = skew_safe_join(
        stored,
        loaded_sheets.select(*sheet_keys, "last_row", F.lit(True).alias("is_loaded")),
        sheet_keys,
    )
    records = materialize(records.select(*sheet_keys, "row_seq", "cells"))
    target_rows = materialize(flagged.filter("is_loaded"))
    incoming, existing = run_concurrently(
        stored.sparkSession,
        lambda: _with_row_identity(records.filter(~is_preamble), sheet_keys),
        lambda: _with_row_identity(target_rows.filter(~is_preamble), sheet_keys),
    )
    preambles = records.filter(is_preamble).join(
        target_rows.drop("cells"), [*sheet_keys, "row_seq"], "left"
    )
    merged = materialize(
        incoming.withColumnsRenamed({"row_seq": "record_no", "cells": "edited"})
        .join(
            existing.join(preambles, [*sheet_keys, "row_seq"], "left_anti"),
            [*sheet_keys, "known_by", "turn"],
            "full",
        )
        .filter(F.col("record_no").isNotNull() | (F.col("row_seq") > F.col("last_row")))
        .withColumn("cells", F.coalesce("edited", "cells"))
        .drop("edited")
    )
    used_row_numbers = target_rows.select(*sheet_keys, "row_seq").union(
        preambles.select(*sheet_keys, "row_seq")
    )
    inserts = number_inserts(
        used_row_numbers,
        merged.filter(F.col("row_seq").isNull()),
        ["record_no"],
        sheet_keys,
        preamble_rows=1,
    )
    inserts = inserts.withColumn(
        "row_seq",
        F.coalesce("row_seq", F.raise_error("A sheet has no row numbers left.")),
    )
    parts = (
        flagged.filter(F.col("is_loaded").isNull()),
        preambles,
        merged.dropna(subset=["row_seq"]),
        inserts,
    )
    return reduce(DataFrame.union, (part.select(*stored.columns) for part in parts))
