"""Predictions and segments. Each model is trained on the tables that it scores."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from fieldwork.models import matching, reach, segments, turnout
from fieldwork.plans.contacts import source_contacts
from fieldwork.plans.hubs import attendance_summary, hub_signups
from fieldwork.plans.phonebank import call_facts
from fieldwork.settings import AS_OF
from fieldwork.sources.tables import read_table

# The default training cutoffs are in the past so that predictions can be backtested.
ATTENDANCE_CUTOFF = datetime(2021, 3, 1, tzinfo=timezone.utc)
REACH_CUTOFF = date(2020, 10, 19)
LAPSE_CUTOFF = AS_OF - timedelta(days=60)


def attendance_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = ATTENDANCE_CUTOFF
) -> DataFrame:
    """Predict each sign-up's attendance probability, so that hubs can target reminders."""
    events = read_table(spark, data_dir, "hub_events")
    return turnout.predict_attendance(hub_signups(spark, data_dir), events, cutoff)


def voter_reach_model(
    spark: SparkSession, data_dir: str, cutoff: date = REACH_CUTOFF
) -> DataFrame:
    """Predict the probability that each dial reaches the intended voter, for ranking call lists."""
    return reach.predict_reach(call_facts(spark, data_dir), cutoff)


def member_lapse_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAPSE_CUTOFF
) -> DataFrame:
    """Predict the probability that each member has no sign-ups in the next 60 days."""
    return turnout.predict_lapse(hub_signups(spark, data_dir), cutoff)


def volunteer_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Group hub members into five engagement segments."""
    return segments.segment_members(attendance_summary(spark, data_dir, as_of), as_of)


def contact_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely master contact, if any, for each sign-up row without an exact match."""
    master = read_table(spark, data_dir, "master_contacts")
    return matching.score_matches(source_contacts(spark, data_dir), master)
