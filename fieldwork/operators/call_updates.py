"""Incrementally merge new dialer rows into stored call facts.

Every fact column is a max aggregate, so a stored call can be updated without rereading its older source rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.numbers import rating
from fieldwork.functions.text import any_of
from fieldwork.operators.calls import (
    ANSWER_FIELDS,
    CALL_FIELDS,
    filter_reported_calls,
    classify_answers,
)
from fieldwork.operators.dedupe import collapse_duplicates
from fieldwork.operators.measures import CONVERSATIONS_COLUMN, call_count_conditions
from fieldwork.settings import CAMPAIGN, Campaign

_FACT_FIELDS = (*CALL_FIELDS, *ANSWER_FIELDS)
_STATE_FIELDS = (*_FACT_FIELDS, "first_load")

# A null ``first_load`` marks answers whose call record has not arrived yet.
STORED_CALL_SCHEMA = """
    id bigint, voter_id string, date_called date, service_account string, caller_login string,
    dial_result string, scale_answer string, ballot_ready string, votetrip string,
    first_question string, first_load int, changed_load int"""

LEADERBOARD_COUNTS = (
    "dials",
    CONVERSATIONS_COLUMN,
    "ids",
    "positive_ids",
    "vote_triple_total",
)
LEADERBOARD_SCHEMA = "date_called date, state string, " + ", ".join(
    f"{c} bigint" for c in LEADERBOARD_COUNTS
)


def union_calls_and_answers(
    calls: DataFrame, answers: DataFrame, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Union call and answer rows into one schema. Supports both batch and streaming DataFrames."""
    return calls.select("id", *CALL_FIELDS, F.lit(True).alias("is_call")).unionByName(
        classify_answers(answers, campaign), allowMissingColumns=True
    )


def compute_call_changes(
    incoming: DataFrame, stored: DataFrame, load_no: int
) -> DataFrame:
    """Return the rows to upsert for a load, each with its prior state in ``previous``."""
    previous_state = stored.select("id", F.struct(*_STATE_FIELDS).alias("previous"))
    first_load = F.coalesce("previous.first_load", F.when(F.col("is_call"), load_no))
    return (
        collapse_duplicates(incoming, ["id"])
        .join(previous_state, "id", "left")
        .select(
            "id",
            *(
                F.greatest(field, f"previous.{field}").alias(field)
                for field in _FACT_FIELDS
            ),
            first_load.alias("first_load"),
            F.lit(load_no).alias("changed_load"),
            "previous",
        )
        .filter(
            any_of(~F.equal_null(field, f"previous.{field}") for field in _STATE_FIELDS)
        )
    )


def to_call_facts(stored: DataFrame) -> DataFrame:
    """Convert stored calls to fact rows, keeping any extra columns after ``rating``."""
    extra_cols = [c for c in stored.columns if c not in ("id", *_FACT_FIELDS)]
    return stored.filter(F.col("first_load").isNotNull()).select(
        "id", *_FACT_FIELDS, rating("scale_answer").alias("rating"), *extra_cols
    )


def update_leaderboard(
    leaderboard: DataFrame, changes: DataFrame, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Apply ``compute_call_changes`` output to the phone bank totals, retracting old states and adding new ones."""
    signed_states = F.array(
        F.struct(*_STATE_FIELDS, F.lit(1).alias("sign")),
        F.col("previous").withField("sign", F.lit(-1)),
    )
    calls = filter_reported_calls(
        to_call_facts(changes.select("id", F.inline(signed_states))), campaign
    )
    conditions = call_count_conditions(campaign)
    deltas = calls.select(
        "date_called",
        "state",
        *(
            F.when(conditions[c], F.col("sign")).otherwise(0).alias(c)
            for c in LEADERBOARD_COUNTS
        ),
    )
    return (
        leaderboard.unionByName(deltas)
        .groupBy("date_called", "state")
        .agg(*(F.sum(count_col).alias(count_col) for count_col in LEADERBOARD_COUNTS))
        .filter(F.col("dials") > 0)
    )
