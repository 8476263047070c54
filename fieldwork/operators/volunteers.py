"""Volunteer profiles aggregated from phone banks, events, forms and contact lists."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.dates import utc_date
from fieldwork.functions.text import normalize_email
from fieldwork.session import materialize

_ACTIVITY_COLUMNS = ("call_days", "signups", "attendances", "submissions")


def _normalize_email_key(df: DataFrame) -> DataFrame:
    return df.withColumn("email", normalize_email("email")).dropna(subset=["email"])


def build_volunteer_profiles(
    shifts: DataFrame,
    signups: DataFrame,
    submissions: DataFrame,
    members: DataFrame,
    contacts: DataFrame,
) -> DataFrame:
    """Build one profile per email with activity counts, ``home_hub`` and ``unplaced`` (active but on no roster).

    Each input is first reduced to the grain being counted, such as email and day or email and sign-up.
    The rest supports partial aggregation, so a skewed key, such as a placeholder email on a third of
    the rows, is summed across many tasks.
    """
    signups = materialize(
        _normalize_email_key(signups).select(
            "email", "hub", "id", "attended", "created_date"
        )
    )
    one = F.lit(1).cast("bigint")
    partial_profiles = [
        _normalize_email_key(shifts)
        .select("email", F.col("session_date").alias("day"))
        .distinct()
        .withColumn("call_days", F.when(F.col("day").isNotNull(), one)),
        signups.groupBy("email", "id").agg(
            one.alias("signups"),
            F.when(F.bool_or("attended"), one).alias("attendances"),
            utc_date(F.max("created_date")).alias("day"),
        ),
        signups.groupBy("email", "hub").agg(
            F.struct(-F.count("*"), "hub").alias("claim")
        ),
        _normalize_email_key(submissions).select(
            "email", one.alias("submissions"), utc_date("submitted_at").alias("day")
        ),
        _normalize_email_key(members)
        .select("email", "hub")
        .distinct()
        .withColumn("rosters", one),
        _normalize_email_key(contacts).select("email", F.lit(True).alias("in_master")),
    ]
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), partial_profiles
        )
        .groupBy("email")
        .agg(
            *(
                F.zeroifnull(F.sum(column)).alias(column)
                for column in (*_ACTIVITY_COLUMNS, "rosters")
            ),
            (F.count("in_master") > 0).alias("in_master"),
            F.min("claim")["hub"].alias("home_hub"),
            F.max("day").alias("last_active"),
        )
        .withColumn(
            "unplaced", (F.col("rosters") == 0) & (F.greatest(*_ACTIVITY_COLUMNS) > 0)
        )
    )
