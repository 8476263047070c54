"""Call metrics for the dashboard, aggregated at any grain."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.numbers import safe_rate
from fieldwork.functions.text import blank_to_null, contains_any
from fieldwork.operators.calls import is_conversation
from fieldwork.session import get_shuffle_partitions
from fieldwork.settings import CAMPAIGN, Campaign

CONVERSATIONS_COLUMN = "talking_to_correct_person_total"

# Non-numeric answers to the scale question.
SCALE_LABELS = ("not_voting", "already_voted", "ineligible")

# Maps each rate to (numerator, denominator). Underscore-prefixed counts are excluded from the output.
RATES = {
    "talked_to_correct_voter_rate": (CONVERSATIONS_COLUMN, "dials"),
    "wrong_number_rate": ("wrong_number_total", "dials"),
    "refused_rate": ("refused_total", "dials"),
    "id_rate": ("ids", "dials"),
    "positive_id_rate": ("_rated_positive", "_rated"),
    "undecided_rate": ("_rated_undecided", "_rated"),
    "not_voting_rate": ("not_voting", CONVERSATIONS_COLUMN),
    "completed_ballot_ready_rate": ("completed_ballot_ready", CONVERSATIONS_COLUMN),
    "vote_triple_rate": ("vote_triple_total", CONVERSATIONS_COLUMN),
}

# Drill-down tuning: target calls per sort task, and salt buckets per (voter, state, date, line) key.
CALLS_PER_TASK = 250_000
_CELL_SALT_BUCKETS = 16


def call_count_conditions(campaign: Campaign = CAMPAIGN) -> dict[str, Column]:
    """Map each dashboard count to the predicate a call must satisfy to be counted."""
    rating = F.col("rating")
    scale_answer = F.col("scale_answer")
    return {
        "dials": F.lit(True),
        CONVERSATIONS_COLUMN: is_conversation(campaign),
        "wrong_number_total": contains_any("first_question", "wrong"),
        "refused_total": contains_any("first_question", "refused"),
        "ids": scale_answer.isNotNull(),
        "positive_ids": rating >= campaign.positive_from,
        "completed_ballot_ready": F.col("ballot_ready").isin(
            *campaign.completed_ballot_answers
        ),
        "vote_triple_total": F.col("votetrip").isNotNull(),
        **{f"rated_{score}": rating == score for score in range(1, 11)},
        **{label: scale_answer.like(label) for label in SCALE_LABELS},
        "_rated": rating.isNotNull(),
        "_rated_positive": rating >= campaign.positive_rate_from,
        "_rated_undecided": rating == campaign.undecided_rating,
    }


def aggregate_call_counts(
    facts: DataFrame, group_cols: Sequence[str], campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Compute all call counts per group. Counts are additive, so ``roll_up`` can re-aggregate them."""
    conditions = call_count_conditions(campaign)
    flags = facts.select(
        *group_cols, *(condition.alias(name) for name, condition in conditions.items())
    )
    return flags.groupBy(*group_cols).agg(
        *(F.expr(f"count_if({name}) AS {name}") for name in conditions)
    )


def roll_up(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up the output of ``aggregate_call_counts`` to a coarser grain."""
    count_cols = counts.columns[counts.columns.index("dials") :]
    return counts.groupBy(*group_cols).agg(
        *(F.expr(f"coalesce(sum({c}), 0) AS {c}") for c in count_cols)
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Derive the 30 measures from counts. Rates are computed from each row's counts, never averaged."""
    return counts.select(
        *(name for name in counts.columns if not name.startswith("_")),
        *(safe_rate(*operands).alias(name) for name, operands in RATES.items()),
    )


def compute_call_measures(
    facts: DataFrame, group_cols: Sequence[str], campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Compute the 30 measures per group, or across all calls if ``group_cols`` is empty."""
    return with_rates(aggregate_call_counts(facts, group_cols, campaign))


def build_drilldown(
    calls: DataFrame, campaign: Campaign = CAMPAIGN, expected_calls: int | None = None
) -> DataFrame:
    """Compute key measures and exact distinct voter counts for every grouping set of state, date and line.

    A cube with a distinct count would shuffle every call eight times. Instead, calls are aggregated by
    voter, state, date and line, and each voter's first row per group is flagged for every grain. The
    flags are additive, so the cube only runs over pre-aggregated totals.

    Computing the flags needs many times the shuffle size in memory, so the partition count scales with
    the number of calls. Pass an estimate as ``expected_calls`` to skip the count; it never affects the result.
    """
    num_calls = calls.count() if expected_calls is None else expected_calls
    num_partitions = max(
        get_shuffle_partitions(calls), math.ceil(num_calls / CALLS_PER_TASK)
    )
    dim_codes = {"state": "s", "date_called": "d", "service_account": "l"}
    dims, first_flags = list(dim_codes), {}
    # Prefixes of the three rotations of the dimensions cover all eight grouping sets, so three sorts suffice.
    for rotation in range(3):
        order = dims[rotation:] + dims[:rotation]
        voter_window = Window.partitionBy("voter_id").orderBy(*order)
        is_first = F.lag("voter_id").over(voter_window).isNull()
        first_flags.setdefault("---", is_first)
        for prefix_len, column in enumerate(order, start=1):
            is_first |= ~F.equal_null(column, F.lag(column).over(voter_window))
            first_flags.setdefault(
                "".join(dim_codes[c] if c in order[:prefix_len] else "-" for c in dims),
                is_first,
            )

    count_cols = (
        "dials",
        CONVERSATIONS_COLUMN,
        "ids",
        "positive_ids",
        "_rated",
        "_rated_positive",
        *first_flags,
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    grain = F.concat(
        *(
            F.when(F.grouping(c) == 0, code).otherwise("-")
            for c, code in dim_codes.items()
        )
    )
    voters = F.coalesce(
        *(F.when(F.col("grain") == name, F.col(name)) for name in first_flags)
    )
    rate_cols = ("talked_to_correct_voter_rate", "positive_id_rate")
    salted_keys = ["voter_id", *dims, "share"]
    salted = calls.withColumn(
        "share", F.pmod(F.xxhash64("id"), _CELL_SALT_BUCKETS)
    ).repartition(num_partitions, *salted_keys)
    return (
        aggregate_call_counts(salted, salted_keys, campaign)
        .repartition(num_partitions, "voter_id")
        .withColumns(
            {
                name: (flag & F.isnotnull("voter_id")).cast("int")
                for name, flag in first_flags.items()
            }
        )
        .groupBy(*dims)
        .agg(*sum_exprs)
        .cube(*dims)
        .agg(grain.alias("grain"), *sum_exprs)
        .select(
            "grain",
            *dims,
            "dials",
            voters.alias("voters"),
            F.col(CONVERSATIONS_COLUMN).alias("conversations"),
            "ids",
            "positive_ids",
            *(safe_rate(*RATES[name]).alias(name) for name in rate_cols),
        )
    )


def campaign_progress(calls: DataFrame, campaign: Campaign = CAMPAIGN) -> DataFrame:
    """Compute running totals, newly reached voters and the rolling 7-day contact rate per state and day.

    Calls are aggregated by day before either window, so a window partition has at most one row per date.
    """
    conversation = is_conversation(campaign)
    reached_voter = F.when(conversation, blank_to_null("voter_id")).alias("voter")
    voter_days = (
        calls.filter(F.col("date_called").isNotNull())
        .groupBy("state", reached_voter, "date_called")
        .agg(
            F.count("*").alias("dials"), F.count_if(conversation).alias("conversations")
        )
        .withColumn(
            "first_day", F.min("date_called").over(Window.partitionBy("state", "voter"))
        )
    )
    is_first_contact = F.col("voter").isNotNull() & (
        F.col("date_called") == F.col("first_day")
    )
    daily_totals = voter_days.groupBy("state", "date_called").agg(
        F.sum("dials").alias("dials"),
        F.sum("conversations").alias("conversations"),
        F.count_if(is_first_contact).alias("new_voters_reached"),
    )

    running_window = Window.partitionBy("state").orderBy("day_number")
    week_window = running_window.rangeBetween(-6, 0)
    return daily_totals.withColumn("day_number", F.unix_date("date_called")).select(
        "state",
        "date_called",
        "dials",
        "conversations",
        F.sum("dials").over(running_window).alias("dials_to_date"),
        F.sum("conversations").over(running_window).alias("conversations_to_date"),
        "new_voters_reached",
        safe_rate(
            F.sum("conversations").over(week_window), F.sum("dials").over(week_window)
        ).alias("week_contact_rate"),
    )
