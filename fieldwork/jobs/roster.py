"""Daily sync of each hub's roster with its event sign-ups."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.dates import to_timestamp_column
from fieldwork.jobs.runs import (
    has_written,
    log_hub_errors,
    log_record_errors,
    run_label,
)
from fieldwork.operators.errors import (
    NOT_APPLICABLE,
    hub_failures,
    hubs_without_activity,
)
from fieldwork.operators.membership import attendance_summary
from fieldwork.operators.roster import match_members, get_roster_contacts, sync_roster
from fieldwork.operators.signups import build_hub_signups
from fieldwork.schemas import SCHEMAS
from fieldwork.session import materialize, resolve_output_folder, run_concurrently
from fieldwork.settings import AS_OF, MEMBERSHIP_RULES, MembershipRules
from fieldwork.sources.published import (
    list_commits,
    find_commit,
    publish_snapshot,
    read_commits,
)
from fieldwork.sources.tables import read_output, read_tables

JOB = "roster_sync"
ROW_NUMBERS_EXHAUSTED = "No row numbers left for new members"


def _is_superseded(spark: SparkSession, output_dir: str, as_of: datetime) -> bool:
    labels = (commit.label for commit in list_commits(spark, f"{output_dir}/roster"))
    return any(
        label.endswith(JOB) and label > run_label(as_of, JOB) for label in labels
    )


def run_roster_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: datetime,
    loaded_by: datetime | None = None,
    rules: MembershipRules = MEMBERSHIP_RULES,
) -> None:
    """Publish a new roster snapshot for all hubs, and log failed hubs and rejected records.

    Starts from the latest roster published in ``output_dir``, falling back to the one in
    ``data_dir``. If ``loaded_by`` is set, only sign-ups loaded at or before that time are included.
    """
    label = run_label(as_of, JOB)
    if has_written(spark, output_dir, label, "roster", "hub_errors", "record_errors"):
        return
    if _is_superseded(spark, output_dir, as_of):
        raise ValueError(
            f"The roster in {output_dir} has been synced past {as_of} already."
        )

    participations, events = read_tables(
        spark, data_dir, "participations", "hub_events"
    )
    if loaded_by is not None:
        participations = participations.filter(
            F.col("loaded_at") <= to_timestamp_column(loaded_by)
        )
    roster, hubs = read_tables(
        spark, data_dir, "roster", "hubs", published_in=output_dir
    )
    summary = attendance_summary(build_hub_signups(participations, events, hubs), as_of)
    matched = materialize(match_members(summary, roster, as_of, rules))
    synced, overflow_members = sync_roster(roster, matched)
    failures = hubs_without_activity(hubs, matched).union(
        hub_failures(
            overflow_members.select("hub").distinct(), F.lit(ROW_NUMBERS_EXHAUSTED)
        )
    )
    rejects = overflow_members.withColumns(
        {"error": F.lit(ROW_NUMBERS_EXHAUSTED), "traceback": F.lit(NOT_APPLICABLE)}
    )
    run_concurrently(
        spark,
        lambda: publish_snapshot(synced, f"{output_dir}/roster", label),
        lambda: log_hub_errors(failures, output_dir, as_of, JOB),
        lambda: log_record_errors(rejects, output_dir, as_of, label),
    )


def read_synced_contacts(
    spark: SparkSession, output_dir: str, as_of: datetime
) -> DataFrame:
    """Read the contacts published by a completed run, including each contact's ``sync_action``."""
    commit = find_commit(spark, f"{output_dir}/roster", run_label(as_of, JOB))
    return get_roster_contacts(
        read_commits(spark, [commit], f"{SCHEMAS['roster']}, sync_action string")
    )


def roster_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Refresh each roster's metrics and statuses, append new members, and return the contacts."""
    output_dir = resolve_output_folder(spark, output_dir)
    run_roster_sync(spark, data_dir, output_dir, as_of)
    return get_roster_contacts(read_output(spark, output_dir, "roster"))


def roster_sync_daily_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    missed_days: int = 2,
) -> DataFrame:
    """Backfill each missed day using the sign-ups available at the time, then run the sync for ``as_of``."""
    output_dir = resolve_output_folder(spark, output_dir)
    for days_ago in range(missed_days, 0, -1):
        run_date = as_of - timedelta(days=days_ago)
        if not _is_superseded(spark, output_dir, run_date):
            run_roster_sync(spark, data_dir, output_dir, run_date, loaded_by=run_date)
    return roster_sync(spark, data_dir, output_dir, as_of)
