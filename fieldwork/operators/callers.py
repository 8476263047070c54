"""Volunteer caller metrics: shifts, rankings, retention and call outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.numbers import safe_rate
from fieldwork.functions.text import display_name
from fieldwork.operators.calls import is_conversation
from fieldwork.operators.cohorts import cohort_retention
from fieldwork.operators.joins import skew_safe_join
from fieldwork.operators.measures import CONVERSATIONS_COLUMN, aggregate_call_counts
from fieldwork.operators.ordering import number_rows, sort_report
from fieldwork.session import materialize
from fieldwork.settings import CAMPAIGN, Campaign


def caller_shifts(sessions: DataFrame) -> DataFrame:
    """Aggregate login sessions into one shift per caller, day and line (service account).

    ``total_dials`` is null if the dialer reported no value for any one of its three counts.
    """
    total_dials = (
        F.sum("no_contact")
        + F.sum("remove_number_from_list")
        + F.sum("talked_to_correct_person")
    )
    return sessions.groupBy("email", "session_date", "service_account").agg(
        display_name(F.max("caller_name")).alias("caller_name"),
        F.sum("minutes_in_ready").alias("minutes_in_ready"),
        total_dials.alias("total_dials"),
    )


def _aggregate_by_line_and_day(shifts: DataFrame) -> DataFrame:
    # A caller has one shift per day and line, so counting emails counts distinct callers.
    return shifts.groupBy("session_date", "service_account").agg(
        F.count("email").alias("total_callers"),
        F.avg("minutes_in_ready").alias("avg_minutes_in_ready"),
        F.avg("total_dials").alias("avg_dials_per_caller"),
        F.sum("total_dials").alias("session_dials"),
    )


def caller_metrics(shifts: DataFrame) -> DataFrame:
    """Return the caller count, average wait time and average dials per day and line."""
    return _aggregate_by_line_and_day(shifts).drop("session_dials")


def callshifts_by_date(shifts: DataFrame) -> DataFrame:
    """Count the shifts worked on each day."""
    return shifts.groupBy("session_date").agg(F.count("*").alias("shifts"))


def minutes_in_ready_by_phonebank(shifts: DataFrame) -> DataFrame:
    """Return the average minutes per shift spent waiting for calls, by day."""
    return shifts.groupBy("session_date").agg(
        F.avg("minutes_in_ready").alias("avg_minutes_in_ready")
    )


def caller_totals(shifts: DataFrame) -> DataFrame:
    """Return the total shifts, wait time and dials for each caller."""
    return shifts.groupBy("email").agg(
        F.max("caller_name").alias("caller_name"),
        F.count("*").alias("total_shifts"),
        F.sum("minutes_in_ready").alias("minutes_in_ready"),
        F.sum("total_dials").alias("total_dials"),
    )


def top_callers(shifts: DataFrame, limit: int | None = None) -> DataFrame:
    """Rank callers by total dials, breaking ties by email. Keep only the top ``limit`` if given."""
    sort_order = [F.desc_nulls_last("total_dials"), F.asc_nulls_last("email")]
    totals = caller_totals(shifts)
    if limit is not None:
        totals = totals.orderBy(*sort_order).limit(limit)
    return number_rows(totals, [], sort_order, "place")


def returner_rate(shifts: DataFrame) -> DataFrame:
    """Return a histogram of callers by number of shifts worked."""
    histogram = (
        caller_totals(shifts)
        .groupBy(F.col("total_shifts").alias("shifts_attended"))
        .agg(F.count("*").alias("callers"))
    )
    return sort_report(histogram, "shifts_attended")


def caller_retention(sessions: DataFrame) -> DataFrame:
    """Compute weekly caller retention, with cohorts defined by each caller's first active week."""
    week = F.trunc("session_date", "week")
    week_offsets = F.transform(
        "weeks",
        lambda week_start: (F.datediff(week_start, "cohort_week") / 7).cast("int"),
    )
    # The collected set has at most one entry per calendar week, regardless of session count.
    callers = (
        sessions.filter(F.col("session_date").isNotNull() & (F.col("email") != ""))
        .groupBy("email")
        .agg(F.min(week).alias("cohort_week"), F.collect_set(week).alias("weeks"))
        .withColumn("weeks_later", week_offsets)
    )
    return cohort_retention(callers, "cohort_week", "weeks_later", "callers")


def line_day_report(
    reported_calls: DataFrame, shifts: DataFrame, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Join call outcomes to caller activity per day and line, with the difference in dial counts."""
    outcomes = aggregate_call_counts(
        reported_calls, ["date_called", "service_account"], campaign
    )
    activity = _aggregate_by_line_and_day(shifts).withColumnRenamed(
        "service_account", "line"
    )
    same_day = F.col("date_called").eqNullSafe(F.col("session_date"))
    same_line = F.col("service_account").eqNullSafe(F.col("line"))
    return (
        outcomes.join(activity, same_day & same_line, "full")
        .fillna(
            0,
            [
                "dials",
                CONVERSATIONS_COLUMN,
                "positive_ids",
                "total_callers",
                "session_dials",
            ],
        )
        .select(
            F.coalesce("date_called", "session_date").alias("report_date"),
            F.coalesce("service_account", "line").alias("service_account"),
            "dials",
            F.col(CONVERSATIONS_COLUMN).alias("conversations"),
            "positive_ids",
            "total_callers",
            "avg_minutes_in_ready",
            "avg_dials_per_caller",
            "session_dials",
            (F.col("session_dials") - F.col("dials")).alias("dial_gap"),
            safe_rate(CONVERSATIONS_COLUMN, "total_callers").alias(
                "conversations_per_caller"
            ),
        )
    )


def caller_scorecard(facts: DataFrame, campaign: Campaign = CAMPAIGN) -> DataFrame:
    """Return each login's results and its expected conversations at its phone banks' average rates."""
    phonebank_keys = ["date_called", "service_account"]
    group_keys = ["caller_login", *phonebank_keys]
    is_phonebank_level = F.grouping("voter_id") == 1
    metrics = {
        "dials": F.count("*"),
        "conversations": F.count_if(is_conversation(campaign)),
        "positive_ids": F.count_if(F.col("rating") >= campaign.positive_from),
    }
    metric_sums = [F.sum(name).alias(name) for name in metrics]

    # Grouping sets compute each login's counts per phone bank and its distinct voters in one pass.
    caller_counts = materialize(
        facts.groupingSets(
            [group_keys, ["caller_login", "voter_id"]], *group_keys, "voter_id"
        )
        .agg(
            *(
                F.when(is_phonebank_level, metric).alias(name)
                for name, metric in metrics.items()
            )
        )
        .groupBy(*group_keys)
        .agg(F.count("voter_id").alias("voters"), *metric_sums)
    )
    phonebank_rates = caller_counts.groupBy(*phonebank_keys).agg(
        safe_rate(F.sum("conversations"), F.sum("dials")).alias("bank_rate")
    )
    return (
        skew_safe_join(caller_counts, phonebank_rates, phonebank_keys, null_safe=True)
        .groupBy("caller_login")
        .agg(
            F.sum("dials").alias("dials"),
            F.sum("voters").alias("voters"),
            F.size(F.collect_set("date_called")).cast("bigint").alias("days_active"),
            F.sum("conversations").alias("conversations"),
            F.sum("positive_ids").alias("positive_ids"),
            F.sum(F.col("dials") * F.col("bank_rate")).alias("expected_conversations"),
        )
    )
