"""Hub assignment, reminders and turnout metrics for event sign-ups."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.dates import to_timestamp_column
from fieldwork.functions.numbers import safe_rate
from fieldwork.functions.text import blank_to_null, normalize_email
from fieldwork.operators.dedupe import latest_per_key
from fieldwork.operators.joins import skew_safe_join

CANCELLED, CONFIRMED = "CANCELLED", "CONFIRMED"

# Maps the event platform's contact columns to their canonical names.
PERSON_COLUMNS = {
    "user__given_name": "first_name",
    "user__family_name": "last_name",
    "user__email_address": "email",
    "user__phone_number": "phone",
}

# Sort columns for deduplicating sign-up versions. The highest-sorting version is kept.
VERSION_ORDER = (
    "created_date",
    "attended",
    "start_date",
    "event_id",
    "timeslot_id",
    "user_id",
    "status",
    "email",
    "first_name",
    "last_name",
    "phone",
)


def _event_creators(events: DataFrame) -> DataFrame:
    return events.select(
        F.col("id").alias("event_id"),
        normalize_email("creator__email_address").alias("creator"),
    )


def _hub_emails(hubs: DataFrame) -> DataFrame:
    return hubs.select(
        F.col("hub_name").alias("hub"), normalize_email("hub_email").alias("creator")
    )


def map_events_to_hubs(events: DataFrame, hubs: DataFrame) -> DataFrame:
    """Map each event to every hub whose email matches the creator's, ignoring case."""
    return (
        skew_safe_join(_event_creators(events), _hub_emails(hubs), ["creator"], "inner")
        .select("event_id", "hub")
        .distinct()
    )


def scope_to_hubs(participations: DataFrame, event_hubs: DataFrame) -> DataFrame:
    """Join every sign-up version to its hubs in ``event_hubs``, the output of ``map_events_to_hubs``."""
    return skew_safe_join(participations, event_hubs, ["event_id"], "inner").select(
        "hub",
        "id",
        "created_date",
        "user_id",
        *(F.col(source).alias(target) for source, target in PERSON_COLUMNS.items()),
        "status",
        "timeslot_id",
        "event_id",
        "attended",
        "start_date",
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each sign-up per hub."""
    return latest_per_key(versions, ["id", "hub"], VERSION_ORDER)


def build_hub_signups(
    participations: DataFrame, events: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Return one row per hub and sign-up.

    Versions are deduplicated within each hub, so when a sign-up moves to another hub's event, the
    original hub keeps the last version from before the move.
    """
    versions = scope_to_hubs(participations, map_events_to_hubs(events, hubs))
    return get_latest_versions(versions).withColumn("email", blank_to_null("email"))


def unassigned_signups(
    participations: DataFrame, events: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Return sign-ups that match no hub, with the reason from the version that passed the most checks."""
    reasons = ["no_event_id", "unknown_event", "no_creator", "creator_not_a_hub"]
    hub_counts = _hub_emails(hubs).groupBy("creator").agg(F.count("*").alias("hubs"))
    known_events = (
        skew_safe_join(_event_creators(events), hub_counts, ["creator"])
        .groupBy("event_id")
        .agg(F.count("creator").alias("creators"), F.count("hubs").alias("owners"))
    )
    checks_passed = (
        F.when(F.col("event_id").isNull(), 0)
        .when(F.col("creators").isNull(), 1)
        .when(F.col("creators") == 0, 2)
        .when(F.col("owners") == 0, 3)
        .otherwise(len(reasons))
    )
    return (
        skew_safe_join(participations, known_events, ["event_id"])
        .groupBy("id")
        .agg(
            F.count("*").alias("versions"),
            F.get(F.lit(reasons), F.max(checks_passed)).alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def with_event_titles(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add each row's event ``title``, using the maximum title if the event has duplicate rows."""
    titles = events.groupBy(F.col("id").alias("event_id")).agg(
        F.max("title").alias("title")
    )
    return skew_safe_join(df, titles, ["event_id"])


def event_reminders(
    signups: DataFrame, events: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Return each member's next event within ``days`` and past no-show count, ignoring cancellations."""
    start = F.col("start_date")
    now = to_timestamp_column(as_of)
    is_upcoming = (start >= now) & (
        start < to_timestamp_column(as_of + timedelta(days=days))
    )
    members = (
        signups.filter(
            F.col("email").isNotNull() & ~F.col("status").eqNullSafe(CANCELLED)
        )
        .groupBy("hub", "email")
        .agg(
            F.min(
                F.when(
                    is_upcoming, F.struct("start_date", "id", "event_id", "first_name")
                )
            ).alias("next"),
            F.count_if((start < now) & ~F.col("attended")).alias("no_shows"),
        )
        .filter(F.col("next").isNotNull())
        .select(
            "hub",
            "email",
            "next.first_name",
            "no_shows",
            "next.start_date",
            "next.event_id",
        )
    )
    return with_event_titles(members, events)


def event_turnout(signups: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate sign-ups, attendance, first-time attendees and their retention per hub and event."""
    first_attendance = F.min(F.struct("start_date", "id", "event_id"))
    first_timer_counts = (
        signups.filter("attended")
        .dropna(subset=["email", "start_date"])
        .groupBy("email", "hub")
        .agg(
            first_attendance["event_id"].alias("event_id"),
            (F.max("start_date") > first_attendance["start_date"]).alias("came_back"),
        )
        .groupBy("hub", "event_id")
        .agg(
            F.count("*").alias("first_timers"),
            F.count_if("came_back").alias("came_back"),
        )
    )
    turnout = signups.groupBy("hub", "event_id").agg(
        F.count_distinct("timeslot_id").alias("timeslots"),
        F.count("*").alias("signups"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
        F.count_if("attended").alias("attendances"),
        safe_rate(F.count_if("attended"), F.count("attended")).alias("show_rate"),
    )
    return (
        with_event_titles(
            turnout.join(first_timer_counts, ["hub", "event_id"], "left"), events
        )
        .fillna(0, ["first_timers", "came_back"])
        .select(
            "hub",
            "event_id",
            "title",
            "timeslots",
            "signups",
            "cancelled",
            "attendances",
            "show_rate",
            "first_timers",
            "came_back",
        )
    )
