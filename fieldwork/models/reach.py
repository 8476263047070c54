"""Predict which calls will reach the intended voter."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.text import blank_to_null, contains_any
from fieldwork.models.logistic import fit_probability_column, with_target_encoding
from fieldwork.operators.calls import is_conversation
from fieldwork.session import materialize
from fieldwork.settings import CAMPAIGN, Campaign


def predict_reach(
    facts: DataFrame, cutoff: date, campaign: Campaign = CAMPAIGN
) -> DataFrame:
    """Predict the reach probability ``p_reach`` for each call on or after ``cutoff``.

    The model is trained on earlier calls, with call outcomes target-encoded by voter and by caller.
    """
    is_past = F.col("date_called") < cutoff
    reached = is_conversation(campaign)
    outcomes = {
        "talked": reached,
        "answered": F.col("first_question").isNotNull(),
        "refused": contains_any("first_question", "refused"),
        "unwanted": contains_any("first_question", *campaign.removal_words),
    }
    calls = materialize(
        facts.filter(F.col("date_called").isNotNull()).select(
            "id",
            "caller_login",
            reached.alias("reached"),
            is_past.alias("is_past"),
            blank_to_null(F.lower("voter_id")).alias("voter"),
            *(
                F.when(is_past, F.zeroifnull(condition.cast("int"))).alias(name)
                for name, condition in outcomes.items()
            ),
        )
    )
    calls, features = with_target_encoding(
        calls, ["voter", "caller_login"], list(outcomes)
    )
    probability = fit_probability_column(calls.filter("is_past"), "talked", features)
    return calls.filter(~F.col("is_past")).select(
        "id", "reached", probability.alias("p_reach")
    )
