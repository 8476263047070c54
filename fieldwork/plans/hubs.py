"""Reports on hubs, built from their sign-ups, events, rosters and sync high-water marks."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fieldwork.functions.dates import to_utc
from fieldwork.operators import feed, membership, roster, signups, sketches
from fieldwork.session import materialize
from fieldwork.settings import AS_OF
from fieldwork.sources.tables import read_sync_control, read_table, read_tables

_SIGNUP_TABLES = ("participations", "hub_events", "hubs")


def hub_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every sign-up for each hub that created its event."""
    return signups.build_hub_signups(*read_tables(spark, data_dir, *_SIGNUP_TABLES))


def unassigned_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sign-ups that match no hub, with the reason."""
    return signups.unassigned_signups(*read_tables(spark, data_dir, *_SIGNUP_TABLES))


def event_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sign-ups, attendance, first-time attendees and their retention for each event."""
    events = read_table(spark, data_dir, "hub_events")
    return signups.event_turnout(hub_signups(spark, data_dir), events)


def event_reminders(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List members to remind of an event in the coming week, with their no-show counts."""
    events = read_table(spark, data_dir, "hub_events")
    return signups.event_reminders(hub_signups(spark, data_dir), events, as_of)


def attendance_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarise attendance per hub and person."""
    return membership.attendance_summary(hub_signups(spark, data_dir), as_of)


def membership_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each member's lifecycle status, from hot lead to inactive."""
    members = membership.with_membership_status(
        attendance_summary(spark, data_dir, as_of), as_of
    )
    return members.select("hub", "email", "status")


def membership_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, months: int = 12
) -> DataFrame:
    """Build each member's status periods from start-of-month snapshots over the last ``months`` months."""
    as_of_utc = to_utc(as_of)
    current_month_index = as_of_utc.year * 12 + as_of_utc.month - 1
    snapshot_times = [
        datetime(month_index // 12, month_index % 12 + 1, 1, tzinfo=timezone.utc)
        for month_index in range(
            current_month_index - months + 1, current_month_index + 1
        )
    ]
    return membership.membership_history(hub_signups(spark, data_dir), snapshot_times)


def membership_flows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count monthly transitions between each pair of statuses, to show where members churn."""
    return membership.count_status_transitions(
        membership_history(spark, data_dir, as_of)
    )


def member_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly member cohort that attends in later months."""
    return membership.member_retention(hub_signups(spark, data_dir))


def hub_health(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare hubs by membership mix and turnout."""
    hubs = read_table(spark, data_dir, "hubs")
    return membership.hub_health(hub_signups(spark, data_dir), hubs, as_of)


def approx_active_volunteers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate distinct volunteers with an event in the trailing 60 days, daily for this year and last."""
    today = to_utc(as_of).date()
    return sketches.estimate_active_volunteers(
        hub_signups(spark, data_dir), date(today.year - 1, 1, 1), today
    )


def _load_matched_members(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    summary = attendance_summary(spark, data_dir, as_of)
    return roster.match_members(summary, read_table(spark, data_dir, "roster"), as_of)


def new_members(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List members a roster sync would append, flagging near matches that differ only in case or whitespace."""
    unmatched_members = roster.filter_new_members(
        _load_matched_members(spark, data_dir, as_of)
    )
    return roster.with_near_match(
        unmatched_members, read_table(spark, data_dir, "roster")
    )


def roster_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List contacts that a roster sync would insert or update, with their status changes."""
    matched = materialize(_load_matched_members(spark, data_dir, as_of))
    synced, _ = roster.sync_roster(read_table(spark, data_dir, "roster"), matched)
    return roster.roster_changes(synced)


def roster_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster rows that duplicate an earlier row's email and are therefore never updated."""
    return roster.roster_duplicates(read_table(spark, data_dir, "roster"))


def last_successful_syncs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hub's latest successful CRM sync, the high-water mark of its feed."""
    return feed.last_successful_syncs(read_sync_control(spark, data_dir))


def sync_outages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find periods of more than two weeks in which a hub had no successful CRM sync."""
    hubs = read_table(spark, data_dir, "hubs")
    return feed.sync_outages(read_sync_control(spark, data_dir), hubs, as_of)


def subscribers_missed(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find new members the batch feed will skip because they joined before their hub's high-water mark."""
    unmatched_members = roster.filter_new_members(
        _load_matched_members(spark, data_dir, as_of)
    )
    return feed.subscribers_missed(
        unmatched_members, last_successful_syncs(spark, data_dir)
    )
