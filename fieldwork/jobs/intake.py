"""Export and import all of a programme's sheets as one directory, indexed by its source and hub lists.

::

    sources/      one CSV file: two preamble records, then spreadsheet id, worksheet and status
    hubs/         one CSV file: a header, then hub name, hub email and spreadsheet id
    worksheets/   one file per worksheet, named as in export_worksheets
    rosters/      one file per hub, named as in export_rosters
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.text import blank_to_null
from fieldwork.jobs import exports
from fieldwork.jobs.runs import attempt_label
from fieldwork.operators.joins import skew_safe_join
from fieldwork.operators.ordering import number_rows
from fieldwork.schemas import WORKSHEET_KEY
from fieldwork.session import materialize, resolve_output_folder, run_concurrently
from fieldwork.settings import AS_OF
from fieldwork.sources import sheet_exports
from fieldwork.sources.published import publish_snapshot
from fieldwork.sources.tables import read_table
from fieldwork.sources.worksheets import INTAKE_JOB, current_registry

REGISTRY_COLUMNS = (*WORKSHEET_KEY, "status")
HUB_COLUMNS = ("hub_name", "hub_email", "spreadsheet_id")
REGISTRY_PREAMBLE = (("Sign-up sheets to merge",), REGISTRY_COLUMNS)
HUB_PREAMBLE = (HUB_COLUMNS,)


def _write_list(records_df: DataFrame, csv_dir: str) -> DataFrame:
    return sheet_exports.write_sheets(
        records_df.withColumn("title", F.lit("list")), ["title"], csv_dir
    )


def _to_sheet_records(
    df: DataFrame, order_col: str, preamble: Sequence[Sequence[str]]
) -> DataFrame:
    """Convert a table to sheet records, prepending a preamble whose last record holds the column names."""
    preamble_df = df.sparkSession.range(1).select(
        F.posexplode(F.array(*(F.lit(list(cells)) for cells in preamble)))
    )
    entries_df = number_rows(df, [], [order_col], "place").select(
        F.col("place") + len(preamble), F.array(*preamble[-1])
    )
    return preamble_df.union(entries_df).toDF("row_seq", "cells")


def export_sheet_folder(
    spark: SparkSession, data_dir: str, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the source and hub lists, worksheets and rosters as CSV, and return the file-to-sheet mapping."""
    registry = current_registry(spark, data_dir, output_dir or data_dir)
    hubs_df = read_table(spark, data_dir, "hubs", published_in=output_dir)
    worksheet_files_df, roster_files_df, *_ = run_concurrently(
        spark,
        lambda: exports.export_worksheets(
            spark, data_dir, f"{csv_dir}/worksheets", output_dir
        ),
        lambda: exports.export_rosters(
            spark, data_dir, f"{csv_dir}/rosters", output_dir
        ),
        lambda: _write_list(
            _to_sheet_records(registry, "source_seq", REGISTRY_PREAMBLE),
            f"{csv_dir}/sources",
        ),
        lambda: _write_list(
            _to_sheet_records(hubs_df, "hub_name", HUB_PREAMBLE), f"{csv_dir}/hubs"
        ),
    )
    return worksheet_files_df.unionByName(roster_files_df, allowMissingColumns=True)


def _parse_list_entries(
    records_df: DataFrame, preamble: Sequence[Sequence[str]]
) -> DataFrame:
    entries_df = sheet_exports.bind_columns(
        records_df, preamble[-1], skip_rows=len(preamble)
    )
    return entries_df.select(
        F.col("row_seq").alias("record_no"),
        *(blank_to_null(c).alias(c) for c in preamble[-1]),
    )


def _load_listed_sheets(
    entries_df: DataFrame, key_cols: Sequence[str], csv_dir: str
) -> tuple[sheet_exports.SheetReadResult, DataFrame]:
    """Read the listed sheets; return the read result and each entry with its file's outcome, record and cell counts."""
    locations_df = entries_df.select(
        *key_cols, sheet_exports.sheet_location(key_cols)
    ).distinct()
    read_result = sheet_exports.read_registered_sheets(
        entries_df.sparkSession, csv_dir, locations_df
    )
    counts_df = read_result.records.groupBy(*key_cols).agg(
        F.count("*").alias("records"),
        F.sum(F.size(F.array_remove("cells", ""))).alias("filled_cells"),
    )
    files_df = read_result.files.join(counts_df, list(key_cols), "left").fillna(0)
    return read_result, materialize(
        skew_safe_join(entries_df, files_df, key_cols, null_safe=True)
    )


def _ingest_sources(
    records_df: DataFrame, data_dir: str, csv_dir: str, output_dir: str, as_of: datetime
) -> DataFrame:
    label = attempt_label(as_of, INTAKE_JOB)
    read_result, entries_df = _load_listed_sheets(
        _parse_list_entries(records_df, REGISTRY_PREAMBLE),
        WORKSHEET_KEY,
        f"{csv_dir}/worksheets",
    )
    registry = entries_df.select(
        F.col("record_no").alias("source_seq"),
        *WORKSHEET_KEY,
        F.coalesce("fault", "status").alias("status"),
    )
    exports.replace_worksheets(read_result, data_dir, output_dir, as_of)
    publish_snapshot(registry, f"{output_dir}/source_registry", label)

    cells_with_error = F.concat(
        F.array(*WORKSHEET_KEY, "fault"),
        F.slice("cells", len(REGISTRY_COLUMNS) + 1, F.size("cells")),
    )
    updated_records_df = records_df.join(
        entries_df, F.col("row_seq") == F.col("record_no"), "left"
    ).select(
        "row_seq",
        F.when(F.col("fault").isNotNull(), cells_with_error)
        .otherwise(F.col("cells"))
        .alias("cells"),
    )
    _write_list(updated_records_df, f"{output_dir}/registry_sheet/{label}")
    return entries_df.withColumn("list_name", F.lit("sources")).withColumnRenamed(
        "spreadsheet_id", "name"
    )


def _ingest_hubs(
    records_df: DataFrame, data_dir: str, csv_dir: str, output_dir: str, as_of: datetime
) -> DataFrame:
    listed_hubs_df = _parse_list_entries(records_df, HUB_PREAMBLE)
    read_result, entries_df = _load_listed_sheets(
        listed_hubs_df.withColumnRenamed("hub_name", "hub"),
        ["hub"],
        f"{csv_dir}/rosters",
    )
    exports.replace_rosters(read_result, data_dir, output_dir, as_of)
    first_entry = F.min(F.struct("record_no", *HUB_COLUMNS)).alias("entry")
    hubs_df = (
        listed_hubs_df.dropna(subset=["hub_name"])
        .groupBy("hub_name")
        .agg(first_entry)
        .select("entry.*")
        .drop("record_no")
    )
    publish_snapshot(hubs_df, f"{output_dir}/hubs")
    return entries_df.withColumns({"list_name": F.lit("hubs"), "name": F.col("hub")})


def sheet_folder_intake(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Ingest the source and hub lists and the sheets they reference, and return each entry's outcome.

    The lists then drive the merge and nightly jobs for ``output_dir``. Missing, unreadable or unlisted
    sheets retain their existing rows. Failure reasons are recorded in ``hub_errors`` or in the source's
    status, and the updated registry sheet is written under ``registry_sheet``.
    """
    dirs = (data_dir, csv_dir, resolve_output_folder(spark, output_dir))
    registry_sheet_df, hub_sheet_df = run_concurrently(
        spark,
        lambda: materialize(
            sheet_exports.read_single_sheet(spark, f"{csv_dir}/sources")
        ),
        lambda: materialize(sheet_exports.read_single_sheet(spark, f"{csv_dir}/hubs")),
    )
    sources_df, hubs_df = run_concurrently(
        spark,
        lambda: _ingest_sources(registry_sheet_df, *dirs, as_of),
        lambda: _ingest_hubs(hub_sheet_df, *dirs, as_of),
    )
    return sources_df.unionByName(hubs_df, allowMissingColumns=True).select(
        "list_name",
        "record_no",
        "name",
        "worksheet",
        "outcome",
        "records",
        "filled_cells",
    )
