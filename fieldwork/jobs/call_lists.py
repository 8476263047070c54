"""Build the call list and do-not-call list for the next phone bank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.operators import calls, voters
from fieldwork.session import resolve_output_folder
from fieldwork.settings import CAMPAIGN, Campaign
from fieldwork.sources.published import publish_and_read
from fieldwork.sources.tables import read_tables


def _load_call_facts_with_phones(
    spark: SparkSession, data_dir: str, campaign: Campaign
) -> DataFrame:
    tables = read_tables(spark, data_dir, "call_results", "script_results")
    return calls.call_facts(
        *tables, campaign, call_fields=["voter_phone", "voter_id", "date_called"]
    )


def do_not_call_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    campaign: Campaign = CAMPAIGN,
) -> DataFrame:
    """Publish and return the phone numbers to exclude from future phone banks."""
    do_not_call_df = voters.do_not_call_list(
        _load_call_facts_with_phones(spark, data_dir, campaign), campaign
    )
    return publish_and_read(
        do_not_call_df, f"{resolve_output_folder(spark, output_dir)}/do_not_call_list"
    )


def next_call_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    campaign: Campaign = CAMPAIGN,
) -> DataFrame:
    """Publish and return the voters not yet reached, in dialing order."""
    call_list_df = voters.next_call_list(
        _load_call_facts_with_phones(spark, data_dir, campaign), campaign
    )
    return publish_and_read(
        call_list_df, f"{resolve_output_folder(spark, output_dir)}/next_call_list"
    )
