"""Incremental sync of roster contacts to each hub's CRM account."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.dates import (
    SECONDS_PER_DAY,
    days_since,
    format_timestamp,
    to_timestamp_column,
    parse_timestamp,
    parse_us_timestamp,
    truncate_to_seconds,
)
from fieldwork.functions.text import blank_to_null
from fieldwork.operators.joins import skew_safe_join
from fieldwork.operators.roster import get_roster_contacts

MISSING_EMAIL = "missing email"
INVALID_JOIN_DATE = "invalid join date"


def filter_registered_hubs(df: DataFrame, hubs: DataFrame) -> DataFrame:
    """Keep rows whose hub is still registered for the nightly jobs."""
    return skew_safe_join(
        df, hubs.select(F.col("hub_name").alias("hub")), ["hub"], "left_semi"
    )


def last_successful_syncs(sync_control: DataFrame) -> DataFrame:
    """Return each hub's latest watermark by parsed timestamp and its count of unparseable watermarks."""
    return (
        sync_control.select(
            "hub", parse_us_timestamp("date_of_sync_success").alias("mark")
        )
        .groupBy("hub")
        .agg(
            F.max("mark").alias("last_sync"),
            F.count_if(F.isnull("mark")).alias("bad_marks"),
        )
    )


def advance_sync_control(hubs: DataFrame, as_of: datetime) -> DataFrame:
    """Build one watermark row per hub to append to the control table after a completed run."""
    return hubs.select(
        F.col("hub_name").alias("hub"),
        format_timestamp(as_of, "us").alias("date_of_sync_success"),
    )


def validate_contacts(roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate roster contacts for the CRM and return the valid and invalid rows.

    Valid rows have a ``joined_at``; invalid rows have an ``error`` and a ``traceback``.
    """
    error = F.when(blank_to_null("email").isNull(), MISSING_EMAIL).when(
        F.col("joined_at").isNull(), INVALID_JOIN_DATE
    )
    contacts = (
        get_roster_contacts(roster)
        .withColumn("joined_at", parse_timestamp("date_joined"))
        .withColumn("error", error)
    )
    error_context = F.to_json(
        F.struct("email", "date_joined"), {"ignoreNullFields": "false"}
    )
    return (
        contacts.filter(F.col("error").isNull()).drop("error"),
        contacts.filter(F.col("error").isNotNull()).withColumn(
            "traceback", error_context
        ),
    )


def filter_new_since_last_sync(
    contacts: DataFrame, hubs: DataFrame, last_syncs: DataFrame
) -> DataFrame:
    """Keep each registered hub's contacts who joined after its last sync, or all if it has never synced."""
    watermarks = hubs.select(F.col("hub_name").alias("hub")).join(
        last_syncs, "hub", "left"
    )
    last_sync = F.col("last_sync")
    return (
        skew_safe_join(contacts, watermarks.select("hub", last_sync), ["hub"], "inner")
        .filter(last_sync.isNull() | (F.col("joined_at") > last_sync))
        .drop("last_sync")
    )


def build_subscriber_payloads(contacts: DataFrame) -> DataFrame:
    """Build the JSON payload that subscribes each contact in the CRM."""
    subscription = F.struct("email", F.lit("true").alias("isSubscribed"))
    subscriber = F.struct(
        F.col("first_name").alias("firstName"),
        F.col("last_name").alias("lastName"),
        F.array(subscription).alias("emails"),
    )
    payload = F.to_json(subscriber, {"ignoreNullFields": "false"})
    return contacts.select(
        "hub", "row_seq", "email", "joined_at", payload.alias("payload")
    )


def subscribers_missed(new_members: DataFrame, last_syncs: DataFrame) -> DataFrame:
    """Return new members the feed skips because they joined at or before their hub's watermark."""
    return (
        skew_safe_join(new_members, last_syncs, ["hub"], "inner")
        .select(
            "hub",
            "email",
            truncate_to_seconds("date_joined").alias("joined_at"),
            "last_sync",
        )
        .filter(F.col("joined_at") <= F.col("last_sync"))
        .withColumn("days_behind", days_since("joined_at", F.col("last_sync")))
    )


def sync_outages(
    sync_control: DataFrame, hubs: DataFrame, as_of: datetime, max_gap_days: int = 14
) -> DataFrame:
    """Find sync gaps longer than ``max_gap_days``. Ongoing gaps have a null ``gap_end``.

    Watermarks are bucketed into periods of that length. An outage cannot fit within one period, so
    only each period's first and last watermarks are compared, regardless of how many a hub has.
    """
    period = F.floor(F.unix_seconds("mark") / (max_gap_days * SECONDS_PER_DAY))
    period_bounds = (
        sync_control.select(
            "hub", parse_us_timestamp("date_of_sync_success").alias("mark")
        )
        .filter(F.col("mark") <= to_timestamp_column(as_of))
        .groupBy("hub", period.alias("period"))
        .agg(F.min("mark").alias("first_mark"), F.max("mark").alias("gap_start"))
    )
    next_watermark = F.lead("first_mark").over(
        Window.partitionBy("hub").orderBy("period")
    )
    gap_seconds = F.unix_seconds(
        F.coalesce("gap_end", to_timestamp_column(as_of))
    ) - F.unix_seconds("gap_start")
    return (
        filter_registered_hubs(period_bounds, hubs)
        .select("hub", "gap_start", next_watermark.alias("gap_end"))
        .withColumn("gap_seconds", gap_seconds)
        .filter(F.col("gap_seconds") > max_gap_days * SECONDS_PER_DAY)
    )
