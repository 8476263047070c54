"""Publish the tables for the phone-bank dashboard."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators import callers, calls, measures, persuasion
from fieldwork.session import materialize, resolve_output_folder, run_concurrently
from fieldwork.settings import CAMPAIGN, Campaign
from fieldwork.sources.published import publish_and_read
from fieldwork.sources.schedule import scheduled_campaign
from fieldwork.sources.tables import read_tables

# Maps each chart to the column summed for its control total.
CHARTS = {
    "overall_program_results": "dials",
    "results_by_phonebank": "positive_ids",
    "results_by_state": measures.CONVERSATIONS_COLUMN,
    "callshifts_by_date": "shifts",
    "top_callers": "total_dials",
    "returner_rate": "callers",
    "minutes_in_ready_by_phonebank": "avg_minutes_in_ready",
    "persuasion_effectiveness": "total_ids",
}


def build_charts(
    call_results_df: DataFrame,
    answers_df: DataFrame,
    sessions_df: DataFrame,
    campaign: Campaign = CAMPAIGN,
) -> dict[str, DataFrame]:
    """Build the table for each chart. Call counts and shifts are materialized once and reused."""
    reported_calls_df = calls.filter_reported_calls(
        calls.call_facts(call_results_df, answers_df, campaign), campaign
    )
    call_counts_df, shifts_df = run_concurrently(
        call_results_df.sparkSession,
        lambda: materialize(
            measures.aggregate_call_counts(
                reported_calls_df, ["date_called", "state"], campaign
            )
        ),
        lambda: materialize(callers.caller_shifts(sessions_df)),
    )
    return {
        "overall_program_results": measures.with_rates(
            measures.roll_up(call_counts_df, [])
        ),
        "results_by_phonebank": measures.with_rates(call_counts_df),
        "results_by_state": measures.roll_up(call_counts_df, ["state"]).select(
            "state", measures.CONVERSATIONS_COLUMN
        ),
        "callshifts_by_date": callers.callshifts_by_date(shifts_df),
        "top_callers": callers.top_callers(shifts_df),
        "returner_rate": callers.returner_rate(shifts_df),
        "minutes_in_ready_by_phonebank": callers.minutes_in_ready_by_phonebank(
            shifts_df
        ),
        "persuasion_effectiveness": persuasion.persuasion_effectiveness(
            persuasion.pair_ratings(answers_df, campaign)
        ),
    }


def _publish_chart(name: str, table: DataFrame, output_dir: str) -> DataFrame:
    """Publish one chart table and return the row count and control total of the written data."""
    return publish_and_read(table, f"{output_dir}/{name}").select(
        F.lit(name).alias("chart"),
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum(CHARTS[name])).cast("double").alias("control_total"),
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    campaign: Campaign = CAMPAIGN,
    schedule_file: str | None = None,
) -> DataFrame:
    """Rebuild and overwrite the eight dashboard tables; return each table's row count and control total.

    States come from ``schedule_file``, falling back to a schedule published in ``output_dir`` or
    ``data_dir``, then to the campaign's own schedule.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    tables = read_tables(
        spark, data_dir, "call_results", "script_results", "caller_sessions"
    )
    charts = build_charts(
        *tables,
        scheduled_campaign(spark, [output_dir, data_dir], schedule_file, campaign),
    )
    control_totals = run_concurrently(
        spark,
        *(
            partial(_publish_chart, name, table, output_dir)
            for name, table in charts.items()
        ),
    )
    return reduce(DataFrame.union, control_totals)
