"""Streaming queries over form submissions: welcome messages and hourly volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldwork.jobs.welcome import SUBJECT, queue_welcomes, queued_welcomes
from fieldwork.operators import forms
from fieldwork.operators.templates import mail_merge, render_html
from fieldwork.session import materialize, resolve_output_folder, run_concurrently
from fieldwork.sources.keyed import KeyedTable
from fieldwork.sources.tables import read_tables, stream_table
from fieldwork.streaming.runner import AVAILABLE_NOW, Pace, start_stream


def start_welcome_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    subject: str = SUBJECT,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that queues a welcome message per submission. Headers and templates are read once at startup."""
    sheet_rows_df, template_runs_df = read_tables(
        spark, data_dir, "sheet_rows", "template_runs"
    )
    layouts_df, templates_df = run_concurrently(
        spark,
        lambda: materialize(forms.form_layouts(sheet_rows_df)),
        lambda: materialize(render_html(template_runs_df)),
    )

    def process_batch(batch_df: DataFrame, _batch_label: str) -> None:
        submissions_df = forms.form_submissions(batch_df, layouts_df)
        queue_welcomes(mail_merge(submissions_df, templates_df, subject), output_dir)

    stream_df = stream_table(spark, data_dir, "sheet_rows", pace.files_per_batch)
    return start_stream(
        forms.form_responses(stream_df),
        process_batch,
        output_dir,
        "welcome_messages",
        pace,
    )


def stream_welcome_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subject: str = SUBJECT,
) -> DataFrame:
    """Queue a welcome message exactly once for each available submission and return the outbox."""
    output_dir = resolve_output_folder(spark, output_dir)
    start_welcome_messages(spark, data_dir, output_dir, subject).awaitTermination()
    return queued_welcomes(spark, output_dir)


def volume_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of submission counts per form and hour."""
    schema = "spreadsheet_id string, hour_start timestamp_ltz, submissions bigint"
    return KeyedTable(
        spark, f"{output_dir}/form_volume", ("hour_start", "spreadsheet_id"), schema
    )


def start_form_volume(
    spark: SparkSession, data_dir: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stateless query that adds each batch's hourly counts to the stored totals."""
    table = volume_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        if not table.has(batch_label):
            counts_df = materialize(forms.hourly_volume(batch_df))
            combined_df = counts_df.union(
                table.read(matching=counts_df.select(*table.keys)).select(
                    *counts_df.columns
                )
            )
            table.upsert(
                combined_df.groupBy(*table.keys).agg(
                    F.sum("submissions").alias("submissions")
                ),
                batch_label,
            )

    stream_df = stream_table(spark, data_dir, "sheet_rows", pace.files_per_batch)
    return start_stream(
        forms.form_responses(stream_df).drop("cells"),
        process_batch,
        output_dir,
        "form_volume",
        pace,
    )


def stream_form_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count all available submissions per form and hour, for detecting sign-up spikes."""
    output_dir = resolve_output_folder(spark, output_dir)
    start_form_volume(spark, data_dir, output_dir).awaitTermination()
    return volume_table(spark, output_dir).read()
