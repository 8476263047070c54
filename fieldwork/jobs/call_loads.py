"""Incrementally update the call facts table from warehouse loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.functions.dates import to_timestamp_column
from fieldwork.jobs.runs import run_label
from fieldwork.operators import call_updates
from fieldwork.session import resolve_output_folder
from fieldwork.sources.keyed import KeyedTable
from fieldwork.sources.published import publish_snapshot, read_published
from fieldwork.sources.tables import read_tables

# Cutoff timestamps between consecutive loads of the October campaign.
LOAD_BOUNDARIES = (
    datetime(2020, 10, 10, tzinfo=timezone.utc),
    datetime(2020, 10, 20, tzinfo=timezone.utc),
)

_WATERMARK_SCHEMA = "source string, loaded_micros bigint"


def get_call_store(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table at ``path`` that stores calls, plus answers whose call has not arrived yet."""
    return KeyedTable(spark, path, ("id",), call_updates.STORED_CALL_SCHEMA)


def apply_load(
    store: KeyedTable, incoming_df: DataFrame, load_no: int, label: str | None = None
) -> None:
    """Upsert the calls changed by a load, skipping the load if its label is already committed.

    ``incoming_df`` is the output of ``union_calls_and_answers``.
    """
    if label is None or not store.has(label):
        existing_df = store.read(matching=incoming_df.select("id"))
        store.upsert(
            call_updates.compute_call_changes(incoming_df, existing_df, load_no), label
        )


def read_call_facts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored call facts as of the last committed load."""
    return call_updates.to_call_facts(
        get_call_store(spark, f"{output_dir}/call_facts").read()
    )


def _loaded_between(start: datetime | None, end: datetime | None) -> Column:
    after_start = (
        F.lit(True)
        if start is None
        else F.col("loaded_at") >= to_timestamp_column(start)
    )
    before_end = (
        F.lit(True) if end is None else F.col("loaded_at") < to_timestamp_column(end)
    )
    return after_start & before_end


def call_facts_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: Sequence[datetime] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Upsert the dialer's loads into the call facts table and return the updated facts.

    ``boundaries`` splits the rows by ``loaded_at`` into sequentially numbered loads. The last load is
    open-ended: later runs read each table from its watermark (the latest ``loaded_at`` seen by the
    previous run) and update only the calls that have new rows.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    store = get_call_store(spark, f"{output_dir}/call_facts")
    watermarks_path = f"{output_dir}/call_load_marks"
    calls_df, answers_df = read_tables(
        spark, data_dir, "call_results", "script_results"
    )
    watermarks = dict(
        read_published(spark, watermarks_path, _WATERMARK_SCHEMA).dropna().collect()
    )
    incremental_dfs = {
        source: (
            df.filter(
                F.col("loaded_at") >= F.timestamp_micros(F.lit(watermarks[source]))
            )
            if source in watermarks
            else df
        )
        for source, df in (("calls", calls_df), ("answers", answers_df))
    }
    for load_no, (start, end) in enumerate(
        pairwise([None, *boundaries, None]), start=1
    ):
        incoming_df = call_updates.union_calls_and_answers(
            *(df.filter(_loaded_between(start, end)) for df in incremental_dfs.values())
        )
        apply_load(store, incoming_df, load_no, run_label(end, "load") if end else None)

    max_loaded_micros = F.unix_micros(F.max("loaded_at")).alias("loaded_micros")
    call_watermark_df, answer_watermark_df = (
        df.select(F.lit(source).alias("source"), max_loaded_micros)
        for source, df in incremental_dfs.items()
    )
    publish_snapshot(call_watermark_df.union(answer_watermark_df), watermarks_path)
    return read_call_facts(spark, output_dir)
