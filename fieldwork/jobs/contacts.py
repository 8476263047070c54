"""Merge all registered sign-up sheets into the master contact list.

Only the sync marker cell determines whether a row has been merged, so users can sort, delete and add
rows, or clear a marker to merge a row again. A journal acts as a write-ahead log between matching and
marking: both the master list and the markers are derived from it, so a failure at any point never
merges a row twice or marks an unmerged row. A journal is never replayed once its markers are published.
"""

from __future__ import annotations

from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from fieldwork.jobs.runs import has_written, run_label
from fieldwork.operators import contacts, sheets
from fieldwork.operators.joins import skew_safe_join
from fieldwork.schemas import SCHEMAS
from fieldwork.session import materialize, resolve_output_folder, run_concurrently
from fieldwork.settings import AS_OF
from fieldwork.sources.published import (
    Commit,
    append_rows,
    publish_and_read,
    publish_snapshot,
    read_commits,
    iter_recent_commits,
)
from fieldwork.sources.tables import read_output, read_table
from fieldwork.sources.worksheets import current_registry, current_sheets, open_sheets

JOB = "contact_merge"


def _get_unstamped_commits(spark: SparkSession, output_dir: str) -> list[Commit]:
    """Return the journal commits written since sync markers were last published, oldest first."""
    commits = iter_recent_commits(spark, f"{output_dir}/merge_journal")
    return sorted(
        takewhile(
            lambda commit: not has_written(
                spark, output_dir, commit.label, "sheet_rows"
            ),
            commits,
        )
    )


def _read_journal_entries(spark: SparkSession, commits: list[Commit]) -> DataFrame:
    return read_commits(spark, commits, SCHEMAS["merge_journal"])


def run_contact_merge(
    spark: SparkSession, data_dir: str, output_dir: str, as_of: datetime
) -> None:
    """Publish the updated master list, then the sheets with sync markers and the new registry statuses."""
    label = run_label(as_of, JOB)
    if has_written(spark, output_dir, label, "sheet_rows", "source_registry"):
        return
    registry = current_registry(spark, data_dir, output_dir)
    sheet_rows_df, publish_sheets = open_sheets(spark, data_dir, output_dir)
    roles_df = materialize(sheets.detect_column_roles(sheet_rows_df))
    sources_df = sheets.get_valid_sources(registry, roles_df)

    def read_master() -> DataFrame:
        return read_table(spark, data_dir, "master_contacts", published_in=output_dir)

    def apply_commit(commit: Commit) -> Commit:
        if not has_written(spark, output_dir, commit.label, "master_contacts"):
            merged_df = contacts.merge_contacts(
                read_master(), _read_journal_entries(spark, [commit])
            )
            publish_snapshot(merged_df, f"{output_dir}/master_contacts", commit.label)
        return commit

    commits = [
        apply_commit(commit) for commit in _get_unstamped_commits(spark, output_dir)
    ]
    if not has_written(spark, output_dir, label, "merge_journal"):
        unsynced_df = sheets.filter_unsynced_rows(
            sheets.conform_contacts(sheet_rows_df, sources_df)
        )
        incoming_df = skew_safe_join(
            unsynced_df,
            _read_journal_entries(spark, commits),
            sheets.MERGED_ROW_JOIN_KEYS,
            "left_anti",
            null_safe=True,
        )
        matches_df = contacts.match_contacts(
            incoming_df.withColumn("synced_date", sheets.sync_stamp(as_of)),
            read_master(),
        )
        commits.append(
            apply_commit(
                append_rows(
                    contacts.classify_contacts(matches_df),
                    f"{output_dir}/merge_journal",
                    label,
                )
            )
        )

    marked_df = sheets.mark_merged(
        sheet_rows_df, sources_df, _read_journal_entries(spark, commits)
    )
    statuses_df = sheets.validate_sources(registry, roles_df, as_of)
    run_concurrently(
        spark,
        lambda: publish_sheets(marked_df, label),
        lambda: publish_snapshot(statuses_df, f"{output_dir}/source_registry", label),
    )


def contact_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Merge all valid sources on email or phone, and return the updated master contacts."""
    output_dir = resolve_output_folder(spark, output_dir)
    run_contact_merge(spark, data_dir, output_dir, as_of)
    return contacts.master_contacts(read_output(spark, output_dir, "master_contacts"))


def source_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish and return the registry with each source's validation status, without merging."""
    output_dir = resolve_output_folder(spark, output_dir)
    roles_df = sheets.detect_column_roles(current_sheets(spark, data_dir, output_dir))
    statuses_df = sheets.validate_sources(
        current_registry(spark, data_dir, output_dir), roles_df, as_of
    )
    return publish_and_read(statuses_df, f"{output_dir}/source_registry")


def source_sync_marks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Mark every valid source row as synced without merging it, and return each row's published marker."""
    output_dir = resolve_output_folder(spark, output_dir)
    registry = current_registry(spark, data_dir, output_dir)
    sheet_rows_df, publish_sheets = open_sheets(spark, data_dir, output_dir)
    sources_df = sheets.get_valid_sources(
        registry, sheets.detect_column_roles(sheet_rows_df)
    )
    marked_df = sheets.mark_synced(sheet_rows_df, sources_df, sheets.sync_stamp(as_of))
    commit = publish_sheets(marked_df, run_label(as_of, "source_sync_marks"))
    return sheets.get_sync_markers(read_commits(spark, [commit], marked_df.schema))
