"""Predict event attendance and member churn."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.dates import days_since, to_timestamp_column
from fieldwork.functions.text import normalize_email
from fieldwork.models.logistic import fit_probability_column, with_target_encoding
from fieldwork.operators.signups import CANCELLED, CONFIRMED, with_event_titles
from fieldwork.session import materialize


def predict_attendance(
    signups: DataFrame, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the attendance probability ``p_attend`` for each sign-up to an event starting at or after ``cutoff``.

    The model is trained on earlier events. Features are sign-up status, lead time, and historical
    turnout by person, event, hub and event type (the part of the title before the colon).
    """
    is_past = F.col("start_date") < to_timestamp_column(cutoff)
    event_signups = materialize(
        with_event_titles(signups, events).select(
            "hub",
            "id",
            "attended",
            "event_id",
            "status",
            normalize_email(F.trim("email")).alias("person"),
            F.lower(F.substring_index("title", ":", 1)).alias("kind"),
            days_since("created_date", F.col("start_date")).alias("days_ahead"),
            is_past.alias("is_past"),
            F.when(is_past, F.col("attended")).cast("int").alias("came"),
        )
    )
    event_signups, encodings = with_target_encoding(
        event_signups, ["person", "event_id", "hub", "kind"], ["came"]
    )
    features = [
        F.col("status") == CANCELLED,
        F.col("status") == CONFIRMED,
        F.sqrt(F.greatest("days_ahead", F.lit(0))),
        *encodings,
    ]
    probability = fit_probability_column(
        event_signups.dropna(subset="came"), "came", features
    )
    return event_signups.filter(~F.col("is_past")).select(
        "hub", "id", "attended", probability.alias("p_attend")
    )


def predict_lapse(
    signups: DataFrame, cutoff: datetime, horizon_days: int = 60
) -> DataFrame:
    """Predict the probability ``p_lapse`` that a member has no sign-ups in the ``horizon_days`` after ``cutoff``.

    The model is trained on a snapshot of members one horizon earlier, whose outcomes are known by
    the cutoff. ``lapsed`` is the observed outcome, returned for evaluation.
    """
    horizon = timedelta(days=horizon_days)
    snapshots = F.array(
        *(
            F.struct(
                to_timestamp_column(as_of).alias("moment"),
                to_timestamp_column(as_of + horizon).alias("horizon_end"),
            )
            for as_of in (cutoff - horizon, cutoff)
        )
    )
    created = F.col("created_date")
    as_of = F.col("moment")
    is_past = created < as_of
    age_days = F.when(is_past, days_since(created, as_of))
    attended = F.when(is_past & (F.col("start_date") < as_of), F.col("attended"))
    members = materialize(
        signups.filter(F.col("email").isNotNull())
        .select(
            "hub",
            "email",
            "created_date",
            "start_date",
            "attended",
            F.inline(snapshots),
        )
        .filter(created < F.col("horizon_end"))
        .groupBy("hub", "email", "moment")
        .agg(
            F.bool_and(is_past).alias("lapsed"),
            F.count(age_days).alias("signups"),
            F.count_if(age_days <= horizon_days).alias("recent_signups"),
            F.min(age_days).alias("idle_days"),
            F.max(age_days).alias("tenure_days"),
            F.count_if(attended).alias("came"),
            F.count_if(~attended).alias("missed"),
        )
        .filter(F.col("signups") > 0)
    )
    features = [
        *map(F.log1p, ("signups", "recent_signups", "came", "missed")),
        *map(F.sqrt, ("idle_days", "tenure_days")),
    ]
    probability = fit_probability_column(
        members.filter(as_of < to_timestamp_column(cutoff)), "lapsed", features
    )
    return members.filter(as_of == to_timestamp_column(cutoff)).select(
        "hub", "email", "lapsed", probability.alias("p_lapse")
    )
