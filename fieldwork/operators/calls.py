"""Transform raw dialer exports into a fact table with one row per call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.numbers import rating
from fieldwork.functions.text import contains_any
from fieldwork.operators.dedupe import collapse_duplicates
from fieldwork.operators.joins import skew_safe_join
from fieldwork.settings import CAMPAIGN, Campaign

CALL_FIELDS = (
    "voter_id",
    "date_called",
    "service_account",
    "caller_login",
    "dial_result",
)
ANSWER_FIELDS = ("scale_answer", "ballot_ready", "votetrip", "first_question")


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate calls re-sent by the dialer, keeping each column's maximum value per call ID."""
    return collapse_duplicates(calls.select("id", "voter_phone", *CALL_FIELDS), ["id"])


def classify_answers(answers: DataFrame, campaign: Campaign = CAMPAIGN) -> DataFrame:
    """Map each script answer to every matching column in ``ANSWER_FIELDS``.

    ``first_question`` is the call's disposition. Callers often enter it under the wrong question,
    so it is matched on the answer text alone.
    """
    question = F.col("question")
    conditions = {
        "scale_answer": question.isin(campaign.scale_questions),
        "ballot_ready": question.like(campaign.ballot_question),
        "votetrip": question.ilike(campaign.friends_question),
        "first_question": contains_any("answer", *campaign.disposition_words),
    }
    return answers.select(
        F.col("call_result_id").alias("id"),
        *(
            F.when(condition, F.col("answer")).alias(field)
            for field, condition in conditions.items()
        ),
    )


def call_facts(
    calls: DataFrame,
    answers: DataFrame,
    campaign: Campaign = CAMPAIGN,
    call_fields: Sequence[str] = CALL_FIELDS,
) -> DataFrame:
    """Return one row per call with the maximum value of each answer field and a numeric rating.

    Both sides are aggregated to one row per call before the join, which reuses their partitioning,
    so each table is read once and shuffled once.
    """
    call_answers = collapse_duplicates(
        classify_answers(answers, campaign).dropna(how="all", subset=ANSWER_FIELDS),
        ["id"],
    )
    return (
        deduplicate_calls(calls)
        .join(call_answers, "id", "left")
        .select(
            "id", *call_fields, *ANSWER_FIELDS, rating("scale_answer").alias("rating")
        )
    )


def exclude_phonebanks(facts: DataFrame, campaign: Campaign = CAMPAIGN) -> DataFrame:
    """Keep only the calls known not to belong to the unreported phone bank."""
    is_unreported_voter = contains_any("voter_id", campaign.unreported_voters)
    is_unreported_line = contains_any("service_account", campaign.unreported_lines)
    return facts.filter(~(is_unreported_voter & is_unreported_line))


def assign_state(facts: DataFrame, campaign: Campaign = CAMPAIGN) -> DataFrame:
    """Add each call's ``state`` from the first matching schedule rule."""
    rule_states = (
        F.when(
            (F.col("date_called") == rule.day) & contains_any(rule.column, rule.text),
            rule.state,
        )
        for rule in campaign.schedule
    )
    return facts.withColumn(
        "state", F.coalesce(*rule_states, F.lit(campaign.unscheduled_state))
    )


def filter_reported_calls(facts: DataFrame, campaign: Campaign = CAMPAIGN) -> DataFrame:
    """Return the calls reported on the dashboard, with ``state`` assigned."""
    return assign_state(exclude_phonebanks(facts, campaign), campaign)


def is_conversation(campaign: Campaign = CAMPAIGN) -> Column:
    """Return a non-null boolean column indicating whether the caller reached the intended voter."""
    return F.coalesce(
        contains_any("first_question", campaign.conversation_phrase), F.lit(False)
    )


def audit_schedule(
    facts: DataFrame, rules: DataFrame, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Count the calls assigned to each schedule rule and those shadowed by a lower-numbered rule.

    Unmatched calls are counted by day. ``rules`` comes from ``read_schedule``, which limits its size.
    """
    rules_by_day = rules.groupBy("date_called").agg(
        F.sort_array(F.collect_list(F.struct("rule_no", "field", "pattern"))).alias(
            "rules"
        )
    )

    def matches_rule(rule: Column) -> Column:
        field_value = F.when(rule["field"] == "voter_id", F.col("voter_id")).otherwise(
            F.col("service_account")
        )
        return F.lower(field_value).contains(F.lower(rule["pattern"]))

    is_first_match = F.zeroifnull("place") == 0
    conditions = {
        "dials": is_first_match,
        "conversations": is_first_match & is_conversation(campaign),
        "shadowed": ~is_first_match,
    }
    return (
        skew_safe_join(facts, F.broadcast(rules_by_day), ["date_called"])
        .select(
            "*",
            F.posexplode_outer(F.filter("rules", matches_rule)["rule_no"]).alias(
                "place", "rule_no"
            ),
        )
        .groupBy("rule_no", "date_called")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .join(rules, ["rule_no", "date_called"], "full")
        .fillna({"state": campaign.unscheduled_state, **dict.fromkeys(conditions, 0)})
        .select(*rules.columns, *conditions)
    )


def miscoded_calls(facts: DataFrame, campaign: Campaign = CAMPAIGN) -> DataFrame:
    """Return calls whose ``dial_result`` is missing or inconsistent with their disposition."""
    expected_result = (
        F.when(is_conversation(campaign), "Talked to Correct Person")
        .when(
            contains_any("first_question", *campaign.removal_words),
            "Remove Number From List",
        )
        .otherwise("No Contact")
    )
    return facts.select(
        "id",
        "date_called",
        "caller_login",
        "dial_result",
        "first_question",
        expected_result.alias("expected_result"),
    ).filter(~F.lower("dial_result").eqNullSafe(F.lower("expected_result")))
