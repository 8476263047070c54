"""Voter contact history, contact rates, call lists and do-not-call lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.numbers import safe_rate
from fieldwork.functions.text import contains_any, normalize_phone
from fieldwork.operators.calls import is_conversation
from fieldwork.operators.joins import distinct_keys, skew_safe_join
from fieldwork.operators.ordering import expand_ranges, number_rows
from fieldwork.session import materialize
from fieldwork.settings import CAMPAIGN, Campaign


def filter_voter_calls(facts: DataFrame) -> DataFrame:
    """Keep calls with a non-empty ``voter_id`` and lowercase that column."""
    return facts.filter(F.col("voter_id") != "").withColumn(
        "voter_id", F.lower("voter_id")
    )


def voter_contact_history(facts: DataFrame, campaign: Campaign = CAMPAIGN) -> DataFrame:
    """Summarise each voter's attempts, conversations, first and last rating, and last disposition."""
    call_order = F.struct("date_called", "id")
    rated_call_order = F.when(F.col("rating").isNotNull(), call_order)
    answered_call_order = F.when(F.col("first_question").isNotNull(), call_order)
    return (
        filter_voter_calls(facts)
        .groupBy("voter_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_conversation(campaign)).alias("conversations"),
            F.min("date_called").alias("first_called"),
            F.max("date_called").alias("last_called"),
            F.min_by("rating", rated_call_order).alias("first_rating"),
            F.max_by("rating", rated_call_order).alias("last_rating"),
            F.max_by("first_question", answered_call_order).alias("last_disposition"),
        )
    )


def do_not_call_list(facts: DataFrame, campaign: Campaign = CAMPAIGN) -> DataFrame:
    """Return do-not-call numbers with the removal reason and the dial count after the day first flagged.

    ``facts`` must include ``voter_phone``.
    """
    reasons = campaign.removal_words
    priority = F.coalesce(
        *(F.when(contains_any("first_question", r), i) for i, r in enumerate(reasons))
    )
    daily_dials = (
        facts.select(
            normalize_phone("voter_phone").alias("phone"),
            "date_called",
            priority.alias("p"),
        )
        .groupBy("phone", "date_called")
        .agg(
            F.count("*").alias("dials"),
            F.count("p").alias("flags"),
            F.min("p").alias("priority"),
        )
    )
    # Pre-aggregation limits each window partition to one row per day, even for a hot key like a switchboard.
    call_date = F.col("date_called")
    first_flagged = F.min(F.when(F.col("flags") > 0, call_date)).over(
        Window.partitionBy("phone")
    )
    dials_after = F.when(call_date > F.col("first_flagged"), F.col("dials")).otherwise(
        0
    )
    return (
        daily_dials.withColumn("first_flagged", first_flagged)
        .groupBy("phone")
        .agg(
            F.get(F.lit(list(reasons)), F.min("priority")).alias("reason"),
            F.sum("flags").alias("flagged_calls"),
            F.min("first_flagged").alias("first_flagged"),
            F.sum(dials_after).alias("dials_after"),
        )
        .dropna(subset=["phone", "reason"])
    )


def next_call_list(facts: DataFrame, campaign: Campaign = CAMPAIGN) -> DataFrame:
    """Rank unreached voters for calling, excluding those whose latest number is flagged do-not-call.

    Voters are ordered by fewest attempts, then by least recently called.
    ``facts`` must include ``voter_phone``.
    """
    calls = materialize(
        facts.select(
            "id",
            "voter_id",
            "date_called",
            normalize_phone("voter_phone").alias("phone"),
            is_conversation(campaign).alias("reached"),
            contains_any("first_question", *campaign.removal_words).alias("unwanted"),
        )
    )
    dial_order = F.when(F.col("phone").isNotNull(), F.struct("date_called", "id"))
    unreached_voters = (
        filter_voter_calls(calls)
        .groupBy("voter_id")
        .agg(
            F.max_by("phone", dial_order).alias("phone"),
            F.count("*").alias("attempts"),
            F.max("date_called").alias("last_called"),
            F.bool_or("reached").alias("reached"),
        )
        .filter(~F.col("reached") & F.col("phone").isNotNull())
        .drop("reached")
    )
    do_not_call_phones = distinct_keys(calls.filter("unwanted").select("phone"))
    callable_voters = skew_safe_join(
        unreached_voters, do_not_call_phones, ["phone"], "left_anti"
    )
    return number_rows(
        callable_voters, [], ["attempts", "last_called", "voter_id"], "place"
    )


def _count_daily_calls_until_reached(facts: DataFrame, campaign: Campaign) -> DataFrame:
    """Count each voter's daily calls up to and including their first conversation, flagging that day."""
    # IDs are never null, but the explicit filter lets both branches of the plan reuse the same shuffle.
    calls = filter_voter_calls(
        facts.filter(F.isnotnull("id") & F.isnotnull("date_called"))
    ).select(
        "voter_id",
        F.struct("date_called", "id").alias("call"),
        is_conversation(campaign).alias("reached"),
    )
    first_conversations = (
        calls.filter("reached")
        .groupBy("voter_id")
        .agg(F.min("call").alias("first_reached"))
    )
    return (
        skew_safe_join(calls, first_conversations, ["voter_id"])
        .filter(
            F.col("first_reached").isNull() | (F.col("call") <= F.col("first_reached"))
        )
        .groupBy("voter_id", "call.date_called")
        .agg(F.count("*").alias("calls"), F.bool_or("reached").alias("reached"))
    )


def compute_contact_rate_by_attempt(
    facts: DataFrame, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Compute the rate of first conversations at each attempt number.

    Instead of numbering individual calls, each voter's calls on one day form a range of attempt numbers.
    Only the first attempt in a range can follow a gap in days, and only the last can be the conversation.
    """
    voter_window = Window.partitionBy("voter_id").orderBy("date_called")
    attempt_ranges = (
        _count_daily_calls_until_reached(facts, campaign)
        .select(
            "calls",
            "reached",
            F.sum("calls").over(voter_window).alias("last"),
            F.datediff("date_called", F.lag("date_called").over(voter_window)).alias(
                "pause"
            ),
        )
        .groupBy((F.col("last") - F.col("calls") + 1).alias("first"), "last")
        .agg(
            F.count("*").alias("voters"),
            F.count_if("reached").alias("reached"),
            F.sum("pause").alias("pause"),
        )
    )
    attempt = F.col("attempt_no")
    dials = F.sum("voters")
    conversations = F.sum(
        F.when(attempt == F.col("last"), F.col("reached")).otherwise(0)
    )
    total_gap_days = F.sum(
        F.when(attempt == F.col("first"), F.col("pause")).otherwise(0)
    )
    return (
        expand_ranges(attempt_ranges, "first", "last", "attempt_no")
        .groupBy(attempt)
        .agg(
            dials.alias("dials"),
            conversations.alias("conversations"),
            safe_rate(conversations, dials).alias("contact_rate"),
            safe_rate(total_gap_days, dials).alias("avg_days_since_previous"),
        )
    )
