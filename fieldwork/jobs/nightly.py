"""Nightly pipeline for all hubs: run the roster sync, then the CRM feed on its output."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.dates import parse_us_timestamp
from fieldwork.jobs import roster, subscribers
from fieldwork.jobs.runs import log_hub_errors, run_label
from fieldwork.operators.errors import hubs_never_synced, hubs_without_activity
from fieldwork.operators.feed import last_successful_syncs, validate_contacts
from fieldwork.operators.roster import APPENDED, REFRESHED
from fieldwork.operators.signups import map_events_to_hubs
from fieldwork.session import resolve_output_folder
from fieldwork.settings import AS_OF
from fieldwork.sources.tables import (
    read_output,
    read_sync_control,
    read_table,
    read_tables,
)


def _run_nightly_jobs(
    spark: SparkSession, data_dir: str, output_dir: str, as_of: datetime
) -> None:
    roster.run_roster_sync(spark, data_dir, output_dir, as_of)
    subscribers.run_subscriber_sync(spark, data_dir, output_dir, as_of)


def nightly_hub_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the roster sync and the CRM feed, and return a report with one row per hub."""
    output_dir = resolve_output_folder(spark, output_dir)
    _run_nightly_jobs(spark, data_dir, output_dir, as_of)
    return nightly_report(spark, data_dir, output_dir, as_of)


def nightly_report(
    spark: SparkSession, data_dir: str, output_dir: str, as_of: datetime
) -> DataFrame:
    """Aggregate a completed nightly run's output tables into per-hub metrics, using a single shuffle."""
    log_sources = {
        "sent": ("crm_outbox", [subscribers.JOB]),
        "rejected": ("record_errors", [subscribers.JOB]),
        "hub_errors": ("hub_errors", [roster.JOB, subscribers.JOB]),
    }
    report_inputs = [
        read_table(spark, data_dir, "hubs", published_in=output_dir).select(
            F.col("hub_name").alias("hub"), F.lit(True).alias("registered")
        ),
        roster.read_synced_contacts(spark, output_dir, as_of),
        read_sync_control(spark, data_dir, output_dir),
        *(
            read_output(spark, output_dir, table, run_label(as_of, job)).select(
                "hub", F.lit(1).alias(metric)
            )
            for metric, (table, jobs) in log_sources.items()
            for job in jobs
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), report_inputs)
        .groupBy("hub")
        .agg(
            F.bool_or("registered").alias("registered"),
            F.count("row_seq").alias("roster_rows"),
            F.count_if(F.col("sync_action") == REFRESHED).alias("refreshed"),
            F.count_if(F.col("sync_action") == APPENDED).alias("appended"),
            *(F.count(metric).alias(metric) for metric in log_sources),
            F.max(parse_us_timestamp("date_of_sync_success")).alias("last_sync"),
        )
        .filter("registered")
        .drop("registered")
    )


def subscriber_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the nightly jobs, then queue and return the new members that the CRM feed skipped as backdated."""
    output_dir = resolve_output_folder(spark, output_dir)
    label = run_label(as_of, "backfill")
    _run_nightly_jobs(spark, data_dir, output_dir, as_of)
    appended = roster.read_synced_contacts(spark, output_dir, as_of).filter(
        F.col("sync_action") == APPENDED
    )
    valid_contacts, _ = validate_contacts(appended)
    subscribers.queue_subscriptions(valid_contacts, output_dir, label)
    queued = read_output(spark, output_dir, "crm_outbox", label)
    return queued.select("hub", "row_seq", "joined_at", "payload")


def hub_error_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Log and return hubs with no activity or no successful sync, without running the nightly jobs."""
    output_dir = resolve_output_folder(spark, output_dir)
    label = run_label(as_of, "check")
    participations, events = read_tables(
        spark, data_dir, "participations", "hub_events"
    )
    hubs = read_table(spark, data_dir, "hubs", published_in=output_dir)
    events_with_signups = map_events_to_hubs(events, hubs).join(
        participations.select("event_id").distinct(), "event_id"
    )
    last_syncs = last_successful_syncs(read_sync_control(spark, data_dir, output_dir))
    failures_by_job = {
        roster.JOB: hubs_without_activity(hubs, events_with_signups),
        subscribers.JOB: hubs_never_synced(hubs, last_syncs),
    }
    for job, failures in failures_by_job.items():
        log_hub_errors(failures, output_dir, as_of, job, f"{label}-{job}")
    return read_output(spark, output_dir, "hub_errors", label)
