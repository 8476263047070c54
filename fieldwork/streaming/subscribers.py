"""Stream contacts to the CRM as rows are appended to the rosters.

Progress is tracked by the streaming checkpoint instead of the sync watermarks, so unlike the batch
feed, the stream also sends contacts with backdated join dates.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldwork.jobs.runs import log_record_errors
from fieldwork.operators import feed
from fieldwork.session import resolve_output_folder, run_concurrently
from fieldwork.settings import AS_OF
from fieldwork.sources.published import write_outbox
from fieldwork.sources.tables import read_output, read_table, stream_table
from fieldwork.streaming.runner import AVAILABLE_NOW, Pace, start_stream

STREAM_NAME = "subscriber_feed"


def _deduplicate_by_hub_email(contacts_df: DataFrame) -> DataFrame:
    contact_struct = F.struct("row_seq", "first_name", "last_name", "joined_at")
    first_rows_df = contacts_df.groupBy("hub", "email").agg(
        F.min(contact_struct).alias("first")
    )
    return first_rows_df.select("hub", "email", "first.*")


def start_subscriber_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: datetime | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that queues one CRM payload per hub and email.

    Rejected rows are logged with ``as_of`` if given, otherwise with the processing time.
    """
    hubs_df = read_table(spark, data_dir, "hubs", published_in=output_dir)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        now = as_of or datetime.now(timezone.utc)
        valid_df, rejected_df = feed.validate_contacts(
            feed.filter_registered_hubs(batch_df, hubs_df)
        )
        payloads_df = feed.build_subscriber_payloads(
            _deduplicate_by_hub_email(valid_df)
        )
        run_concurrently(
            spark,
            lambda: write_outbox(
                payloads_df, f"{output_dir}/crm_outbox", ["hub", "email"], batch_label
            ),
            lambda: log_record_errors(rejected_df, output_dir, now, batch_label),
        )

    stream_df = stream_table(spark, data_dir, "roster", pace.files_per_batch).select(
        "hub", "row_seq", "first_name", "last_name", "email", "date_joined"
    )
    return start_stream(stream_df, process_batch, output_dir, STREAM_NAME, pace)


def stream_subscriber_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Queue each available roster contact for the CRM once and return the payloads."""
    output_dir = resolve_output_folder(spark, output_dir)
    start_subscriber_feed(spark, data_dir, output_dir, as_of).awaitTermination()
    outbox_df = read_output(spark, output_dir, "crm_outbox", STREAM_NAME)
    return outbox_df.select("hub", "email", "row_seq", "payload")
