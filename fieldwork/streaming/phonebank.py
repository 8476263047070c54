"""Maintain live totals per phone bank from calls and answers that arrive separately and out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldwork.jobs.call_loads import apply_load, get_call_store
from fieldwork.operators.call_updates import (
    LEADERBOARD_SCHEMA,
    union_calls_and_answers,
    update_leaderboard,
)
from fieldwork.session import resolve_output_folder
from fieldwork.settings import CAMPAIGN, Campaign
from fieldwork.sources.published import publish_snapshot, read_published
from fieldwork.sources.schedule import scheduled_campaign
from fieldwork.sources.tables import stream_table
from fieldwork.streaming.runner import AVAILABLE_NOW, Pace, start_stream

STREAM_NAME = "phonebank_board"


def start_phonebank_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    campaign: Campaign = CAMPAIGN,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that upserts each batch into the call store and applies the changes to the leaderboard."""
    call_store = get_call_store(spark, f"{output_dir}/board_calls")
    leaderboard_path = f"{output_dir}/{STREAM_NAME}"
    campaign = scheduled_campaign(spark, [output_dir, data_dir], campaign=campaign)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        apply_load(call_store, batch_df, call_store.next_version(), batch_label)
        leaderboard_df = read_published(spark, leaderboard_path, LEADERBOARD_SCHEMA)
        updated_df = update_leaderboard(
            leaderboard_df, call_store.changes(batch_label), campaign
        )
        publish_snapshot(updated_df, leaderboard_path, batch_label)

    calls_df, answers_df = (
        stream_table(spark, data_dir, table_name, pace.files_per_batch)
        for table_name in ("call_results", "script_results")
    )
    return start_stream(
        union_calls_and_answers(calls_df, answers_df, campaign),
        process_batch,
        output_dir,
        STREAM_NAME,
        pace,
    )


def stream_phonebank_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    campaign: Campaign = CAMPAIGN,
) -> DataFrame:
    """Process all available calls and answers and return the totals per phone bank."""
    output_dir = resolve_output_folder(spark, output_dir)
    start_phonebank_board(spark, data_dir, output_dir, campaign).awaitTermination()
    return read_published(spark, f"{output_dir}/{STREAM_NAME}", LEADERBOARD_SCHEMA)
