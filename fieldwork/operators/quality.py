"""Data quality checks to run on dialer exports before refreshing the dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.dates import utc_date
from fieldwork.functions.text import any_of, blank_to_null
from fieldwork.operators.calls import CALL_FIELDS

SESSION_COUNT_COLUMNS = (
    "no_contact",
    "remove_number_from_list",
    "talked_to_correct_person",
)


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _build_check_report(
    df: DataFrame, checks: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Evaluate each check's (checked, failed) aggregates and return one row per check."""
    check_structs = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce(checked, F.lit(0)).alias("checked"),
            F.coalesce(failed, F.lit(0)).alias("failed"),
        )
        for name, (checked, failed) in checks.items()
    )
    return df.agg(F.array(*check_structs).alias("checks")).select(F.inline("checks"))


def dialer_data_quality(
    calls: DataFrame, answers: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Run nine checks for duplicate, conflicting, orphaned, late and missing data, in one pass per table."""
    call_stats = calls.groupBy("id").agg(
        F.count("*").alias("call_rows"),
        F.count("date_called").alias("dated_rows"),
        F.count_if(F.datediff(utc_date("loaded_at"), "date_called") > 1).alias(
            "late_rows"
        ),
        any_of(map(_has_multiple_values, ("voter_phone", *CALL_FIELDS))).alias(
            "conflicting"
        ),
    )
    answer_stats = (
        answers.groupBy(F.col("call_result_id").alias("id"), "question")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(blank_to_null("answer").isNull()).alias("blanks"),
            _has_multiple_values("answer").alias("conflicting"),
        )
        .groupBy("id")
        .agg(
            F.sum("rows").alias("answer_rows"),
            F.sum("blanks").alias("blank_rows"),
            F.count("question").alias("questions"),
            F.count(F.when(F.col("conflicting"), F.col("question"))).alias(
                "disputed_questions"
            ),
        )
    )

    call_rows = F.col("call_rows")
    call_count = F.count("call_rows")
    orphan_count = F.sum(F.when(call_rows.isNull(), F.col("answer_rows")))
    call_checks = {
        "repeated_call": (call_count, F.count_if(call_rows > 1)),
        "conflicting_call": (call_count, F.count_if("conflicting")),
        "undated_call": (call_count, F.count_if(F.col("dated_rows") == 0)),
        "late_call_row": (F.sum(call_rows), F.sum("late_rows")),
        "orphan_answer": (F.sum("answer_rows"), orphan_count),
        "blank_answer": (F.sum("answer_rows"), F.sum("blank_rows")),
        "conflicting_answer": (F.sum("questions"), F.sum("disputed_questions")),
    }
    session_checks = {
        "anonymous_session": (
            F.count("*"),
            F.count_if(blank_to_null("email").isNull()),
        ),
        "incomplete_session": (
            F.count("*"),
            F.count_if(any_of(map(F.isnull, SESSION_COUNT_COLUMNS))),
        ),
    }
    return _build_check_report(
        call_stats.join(answer_stats, "id", "full"), call_checks
    ).union(_build_check_report(sessions, session_checks))
