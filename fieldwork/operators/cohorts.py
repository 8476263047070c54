"""Cohort retention over calendar periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.numbers import safe_rate


def cohort_retention(
    members: DataFrame, cohort_col: str, period_col: str, count_col: str
) -> DataFrame:
    """Compute active members (``count_col``), ``cohort_size`` and ``retention`` per cohort and period.

    ``members`` has one row per person. ``cohort_col`` holds their cohort, and ``period_col`` holds an
    array of the distinct periods in which they were active, as offsets from the cohort's start.
    """
    # Append a null period for every member to compute the cohort size in the same pass.
    counts = (
        members.select(
            cohort_col,
            F.explode(F.array_append(period_col, F.lit(None).cast("int"))).alias(
                period_col
            ),
        )
        .groupBy(cohort_col, period_col)
        .agg(F.count("*").alias(count_col))
    )
    return (
        counts.withColumn(
            "cohort_size", F.max(count_col).over(Window.partitionBy(cohort_col))
        )
        .filter(F.col(period_col).isNotNull())
        .withColumn("retention", safe_rate(count_col, "cohort_size"))
    )
