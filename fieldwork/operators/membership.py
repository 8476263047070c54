"""Attendance, lifecycle status and retention of hub members."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.dates import (
    days_since,
    to_timestamp_column,
    utc_date,
    within_days,
)
from fieldwork.functions.numbers import safe_rate
from fieldwork.operators.cohorts import cohort_retention
from fieldwork.settings import MEMBERSHIP_RULES, MembershipRules

# Membership statuses displayed on the roster.
HOT_LEAD = "HOT LEAD"
PROSPECTIVE = "Prospective/New Member"
ACTIVE = "Active Member"
INACTIVE = "Inactive Member"
NEVER_INVOLVED = "Never got involved"
UNCLASSIFIED = "error"


def attendance_aggregates() -> list[Column]:
    """Return the per-member sign-up aggregates that do not depend on the as-of time."""
    return [
        F.min("created_date").alias("date_joined"),
        F.count("*").alias("total_signups"),
        F.count_if("attended").alias("total_attendances"),
        utc_date(F.min("start_date")).alias("first_signup"),
        utc_date(F.min(_attended_start_date())).alias("first_attendance"),
    ]


def _attended_start_date() -> Column:
    return F.when(F.col("attended"), F.col("start_date"))


def attendance_summary(signups: DataFrame, as_of: datetime) -> DataFrame:
    """Build one profile per hub and email with contact details, totals, first dates and recency.

    Sign-up dates and recency use the event start date, so upcoming events yield negative day counts.
    """
    return signups.groupBy("hub", "email").agg(
        *(F.max(c).alias(c) for c in ("first_name", "last_name", "phone")),
        *attendance_aggregates(),
        days_since(F.max("start_date"), as_of).alias("days_since_last_signup"),
        days_since(F.max(_attended_start_date()), as_of).alias(
            "days_since_last_attendance"
        ),
    )


def status_at(
    as_of: datetime | Column, rules: MembershipRules = MEMBERSHIP_RULES
) -> Column:
    """Derive the membership status at ``as_of`` from tenure, sign-up count and recency."""
    idle_days = F.col("days_since_last_signup")
    return (
        F.when(F.col("date_joined").isNull(), UNCLASSIFIED)
        .when(within_days("date_joined", as_of, rules.hot_days), HOT_LEAD)
        .when(within_days("date_joined", as_of, rules.new_days), PROSPECTIVE)
        .when(F.col("total_signups") < rules.min_signups, NEVER_INVOLVED)
        .when(idle_days < rules.active_days, ACTIVE)
        .when(idle_days.isNotNull(), INACTIVE)
        .otherwise(UNCLASSIFIED)
    )


def with_membership_status(
    summary: DataFrame, as_of: datetime, rules: MembershipRules = MEMBERSHIP_RULES
) -> DataFrame:
    """Drop profiles with a null email and add a ``status`` column."""
    return summary.filter(F.col("email").isNotNull()).withColumn(
        "status", status_at(as_of, rules)
    )


def membership_history(
    signups: DataFrame,
    snapshot_times: Sequence[datetime],
    rules: MembershipRules = MEMBERSHIP_RULES,
) -> DataFrame:
    """Build each member's status history (SCD Type 2) from point-in-time snapshots of their sign-ups.

    All snapshots are computed in one aggregation, so sign-ups are shuffled once rather than per snapshot.
    """

    def build_snapshot(snapshot_time: Column) -> Column:
        is_known = F.col("created_date") < snapshot_time
        return F.struct(
            snapshot_time.alias("moment"),
            F.count_if(is_known).alias("total_signups"),
            F.max(F.when(is_known, F.col("start_date"))).alias("last_start"),
        )

    snapshot_time = F.col("moment")
    member_window = Window.partitionBy("hub", "email").orderBy("moment")
    return (
        signups.dropna(subset=["email", "created_date"])
        .groupBy("hub", "email")
        .agg(
            F.min("created_date").alias("date_joined"),
            F.array(
                *(build_snapshot(to_timestamp_column(ts)) for ts in snapshot_times)
            ).alias("moments"),
        )
        .select("hub", "email", "date_joined", F.inline("moments"))
        .filter(F.col("total_signups") > 0)
        .withColumn("days_since_last_signup", days_since("last_start", snapshot_time))
        .withColumn("status", status_at(snapshot_time, rules))
        .withColumn(
            "unchanged", F.lag("status").over(member_window).eqNullSafe(F.col("status"))
        )
        .filter(~F.col("unchanged"))
        .select(
            "hub",
            "email",
            utc_date(snapshot_time).alias("valid_from"),
            utc_date(F.lead(snapshot_time).over(member_window)).alias("valid_to"),
            "status",
        )
    )


def count_status_transitions(history: DataFrame) -> DataFrame:
    """Count members per date and status transition in the output of ``membership_history``.

    ``from_status`` is null for members with no previous status.
    """
    previous_status = F.lag("status").over(
        Window.partitionBy("hub", "email").orderBy("valid_from")
    )
    return (
        history.withColumn("from_status", previous_status)
        .groupBy(
            F.col("valid_from").alias("moved_on"),
            "from_status",
            F.col("status").alias("to_status"),
        )
        .agg(F.count("*").alias("members"))
    )


def member_retention(signups: DataFrame) -> DataFrame:
    """Count the members of each monthly cohort who attended in each month from their join month onward."""
    month_offsets = F.transform(
        F.filter("months", lambda month: month >= F.col("cohort_month")),
        lambda month: F.months_between(month, "cohort_month").cast("int"),
    )
    # The collected set holds at most one entry per month, regardless of a member's sign-up count.
    members = (
        signups.filter(F.col("email").isNotNull())
        .groupBy("hub", "email")
        .agg(
            F.trunc(utc_date(F.min("created_date")), "month").alias("cohort_month"),
            F.collect_set(F.trunc(utc_date(_attended_start_date()), "month")).alias(
                "months"
            ),
        )
        .filter(F.col("cohort_month").isNotNull())
        .withColumn("months_later", month_offsets)
    )
    return cohort_retention(members, "cohort_month", "months_later", "attending")


def hub_health(
    signups: DataFrame,
    hubs: DataFrame,
    as_of: datetime,
    rules: MembershipRules = MEMBERSHIP_RULES,
) -> DataFrame:
    """Report each hub's member counts by status, members shared with other hubs, and turnout."""
    status_by_column = {
        "hot_leads": HOT_LEAD,
        "prospective": PROSPECTIVE,
        "active": ACTIVE,
        "inactive": INACTIVE,
        "never_involved": NEVER_INVOLVED,
        "unclassified": UNCLASSIFIED,
    }
    members = with_membership_status(attendance_summary(signups, as_of), as_of, rules)
    status_counts = members.groupBy("hub").agg(
        F.count("*").alias("members"),
        *(
            F.count_if(F.col("status") == status).alias(name)
            for name, status in status_by_column.items()
        ),
    )
    # Count single-hub members to avoid joining back to the members on a potentially skewed email key.
    single_hub_counts = (
        members.groupBy("email")
        .agg(F.min("hub").alias("hub"), F.count("*").alias("hubs"))
        .filter(F.col("hubs") == 1)
        .groupBy("hub")
        .agg(F.count("*").alias("exclusive"))
    )
    turnout = signups.groupBy("hub").agg(
        F.count("*").alias("signups"),
        safe_rate(F.count_if("attended"), F.count("attended")).alias("show_rate"),
    )
    return (
        hubs.select(F.col("hub_name").alias("hub"))
        .join(status_counts, "hub", "left")
        .join(single_hub_counts, "hub", "left")
        .join(turnout, "hub", "left")
        .fillna(0, ["members", *status_by_column, "exclusive", "signups"])
        .select(
            "hub",
            "members",
            *status_by_column,
            (F.col("members") - F.col("exclusive")).alias("shared_members"),
            "signups",
            "show_rate",
        )
    )
