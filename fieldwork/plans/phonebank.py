"""Reports on phone banks, from ``call_results``, ``script_results`` and ``caller_sessions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.operators import (
    callers,
    calls,
    measures,
    persuasion,
    quality,
    sketches,
    voters,
)
from fieldwork.sources.schedule import scheduled_campaign
from fieldwork.sources.tables import read_table, read_tables


def calls_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the dialer's call records to one row per call."""
    return calls.deduplicate_calls(read_table(spark, data_dir, "call_results"))


def call_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call with its rating, vote plan, three-friends answer and disposition."""
    return calls.call_facts(
        *read_tables(spark, data_dir, "call_results", "script_results")
    )


def reported_calls(
    spark: SparkSession, data_dir: str, schedule_file: str | None = None
) -> DataFrame:
    """Return the calls included in the dashboard, each with its scheduled state."""
    return calls.filter_reported_calls(
        call_facts(spark, data_dir),
        scheduled_campaign(spark, [data_dir], schedule_file),
    )


def call_metrics(
    spark: SparkSession, data_dir: str, schedule_file: str | None = None
) -> DataFrame:
    """Compute the 30 dashboard measures per line, date and state."""
    grain = ["service_account", "date_called", "state"]
    return measures.compute_call_measures(
        reported_calls(spark, data_dir, schedule_file), grain
    )


def overall_program_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30 dashboard measures for the whole calling programme."""
    return measures.compute_call_measures(reported_calls(spark, data_dir), [])


def results_by_phonebank(
    spark: SparkSession, data_dir: str, schedule_file: str | None = None
) -> DataFrame:
    """Compute the 30 dashboard measures per phone bank (date and state)."""
    return measures.compute_call_measures(
        reported_calls(spark, data_dir, schedule_file), ["date_called", "state"]
    )


def results_by_state(
    spark: SparkSession, data_dir: str, schedule_file: str | None = None
) -> DataFrame:
    """Count conversations with the intended voter per state."""
    counts = measures.aggregate_call_counts(
        reported_calls(spark, data_dir, schedule_file), ["state"]
    )
    return counts.select("state", measures.CONVERSATIONS_COLUMN)


def call_metrics_drilldown(
    spark: SparkSession, data_dir: str, schedule_file: str | None = None
) -> DataFrame:
    """Compute key call measures for every combination of state, date and line, including subtotals."""
    raw_call_count = read_table(spark, data_dir, "call_results").count()
    return measures.build_drilldown(
        reported_calls(spark, data_dir, schedule_file), expected_calls=raw_call_count
    )


def campaign_progress(
    spark: SparkSession, data_dir: str, schedule_file: str | None = None
) -> DataFrame:
    """Compute running totals, newly reached voters and the trailing-week contact rate per state."""
    return measures.campaign_progress(reported_calls(spark, data_dir, schedule_file))


def miscoded_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls whose recorded result contradicts their script answers."""
    return calls.miscoded_calls(call_facts(spark, data_dir))


def persuasion_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often callers record a second rating and how much it changes, per initial rating."""
    rating_pairs = persuasion.pair_ratings(
        read_table(spark, data_dir, "script_results")
    )
    return persuasion.persuasion_effectiveness(rating_pairs)


def rating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls by initial and final rating, to show how persuadable voters shift."""
    return persuasion.rating_transitions(read_table(spark, data_dir, "script_results"))


def top_script_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common answers to each script question."""
    return persuasion.top_script_answers(read_table(spark, data_dir, "script_results"))


def caller_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions into one shift per caller, day and line."""
    return callers.caller_shifts(read_table(spark, data_dir, "caller_sessions"))


def caller_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the caller count, mean wait time and mean dials per date and line."""
    return callers.caller_metrics(caller_shifts(spark, data_dir))


def callshifts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shifts worked on each date."""
    return callers.callshifts_by_date(caller_shifts(spark, data_dir))


def top_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all callers by dial count."""
    return callers.top_callers(caller_shifts(spark, data_dir))


def returner_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count callers by number of shifts worked."""
    return callers.returner_rate(caller_shifts(spark, data_dir))


def minutes_in_ready_by_phonebank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean minutes that callers spent waiting for calls, per date."""
    return callers.minutes_in_ready_by_phonebank(caller_shifts(spark, data_dir))


def line_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine call outcomes with caller activity per date and line, and reconcile their dial counts."""
    return callers.line_day_report(
        reported_calls(spark, data_dir), caller_shifts(spark, data_dir)
    )


def caller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each login's conversations with the average for the same dates and lines, for coaching."""
    return callers.caller_scorecard(call_facts(spark, data_dir))


def caller_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute caller retention by weekly cohort."""
    return callers.caller_retention(read_table(spark, data_dir, "caller_sessions"))


def voter_contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each voter's contact history across all phone banks."""
    return voters.voter_contact_history(call_facts(spark, data_dir))


def contact_rate_by_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contact rate by attempt number, to help decide when to stop calling."""
    return voters.compute_contact_rate_by_attempt(call_facts(spark, data_dir))


def dialer_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, conflicts, orphaned rows, late-arriving rows and missing data in the dialer tables."""
    tables = read_tables(
        spark, data_dir, "call_results", "script_results", "caller_sessions"
    )
    return quality.dialer_data_quality(*tables)


def approx_voter_reach(
    spark: SparkSession, data_dir: str, schedule_file: str | None = None
) -> DataFrame:
    """Estimate distinct voters dialled per state and week, with totals that count each voter once."""
    campaign = scheduled_campaign(spark, [data_dir], schedule_file)
    return sketches.estimate_voter_reach(
        calls.filter_reported_calls(calls_deduplicated(spark, data_dir), campaign)
    )


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wait time percentiles per line, to show the median and the long tail that averages hide."""
    return sketches.estimate_wait_quantiles(caller_shifts(spark, data_dir))


def approx_overdialed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers, such as switchboards, that account for about 0.1% or more of all dials."""
    return sketches.find_overdialed_numbers(calls_deduplicated(spark, data_dir))
