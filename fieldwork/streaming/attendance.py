"""Incrementally update member attendance totals as new sign-up versions arrive.

A new version can retract a member's earliest date, which a running aggregate cannot handle. The
latest version of each sign-up is therefore stored, and totals are recomputed for the members
affected by each batch. Sign-ups are looked up by id and aggregated by member, so they are stored
under both keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldwork.functions.text import blank_to_null
from fieldwork.operators.joins import skew_safe_join
from fieldwork.operators.membership import attendance_aggregates
from fieldwork.operators.signups import VERSION_ORDER, map_events_to_hubs, scope_to_hubs
from fieldwork.session import materialize, resolve_output_folder
from fieldwork.sources.keyed import TOMBSTONE_COLUMN, KeyedTable
from fieldwork.sources.tables import read_tables, stream_table
from fieldwork.streaming.runner import AVAILABLE_NOW, Pace, start_stream

STREAM_NAME = "attendance_summary"

_MEMBER_KEY = ("hub", "email")
_SIGNUP_SCHEMA = """
    id bigint, hub string, version struct<
        created_date timestamp_ltz, attended boolean, start_date timestamp_ltz, event_id bigint,
        timeslot_id bigint, user_id bigint, status string, email string, first_name string,
        last_name string, phone string>"""
_MEMBER_SIGNUP_SCHEMA = """
    hub string, email string, id bigint, created_date timestamp_ltz, attended boolean,
    start_date timestamp_ltz"""
_PROFILE_SCHEMA = """
    hub string, email string, date_joined timestamp_ltz, total_signups bigint,
    total_attendances bigint, first_signup date, first_attendance date"""


def profile_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of attendance totals, keyed by hub and email."""
    return KeyedTable(
        spark, f"{output_dir}/attendance_profiles", _MEMBER_KEY, _PROFILE_SCHEMA
    )


def _filter_newer_versions(incoming_df: DataFrame, signups: KeyedTable) -> DataFrame:
    """Return each sign-up's latest incoming ``version`` if it is new or supersedes the stored one (``previous``)."""
    latest_df = incoming_df.groupBy("id", "hub").agg(
        F.max(F.struct(*VERSION_ORDER)).alias("version")
    )
    stored_df = signups.read(
        matching=incoming_df.select("id", "hub")
    ).withColumnRenamed("version", "previous")
    return latest_df.join(stored_df, ["id", "hub"], "left").filter(
        F.col("previous").isNull() | (F.col("version") > F.col("previous"))
    )


def _build_member_signup_changes(updates_df: DataFrame) -> DataFrame:
    """Build sign-up upserts keyed by member, plus a tombstone for the old key when the email changed."""

    def build_change(version_col: str, is_deleted: bool) -> Column:
        attendance_cols = (
            f"{version_col}.{field}"
            for field in ("created_date", "attended", "start_date")
        )
        return F.struct(
            blank_to_null(f"{version_col}.email").alias("email"),
            *attendance_cols,
            F.lit(is_deleted).alias(TOMBSTONE_COLUMN),
        )

    upsert = build_change("version", False)
    tombstone = build_change("previous", True)
    email_changed = F.col("previous").isNotNull() & ~upsert["email"].eqNullSafe(
        tombstone["email"]
    )
    return updates_df.select(
        "hub",
        "id",
        F.inline(
            F.when(email_changed, F.array(upsert, tombstone)).otherwise(F.array(upsert))
        ),
    )


def _recompute_profiles(members_df: DataFrame, member_signups: KeyedTable) -> DataFrame:
    """Recompute profiles from stored sign-ups, emitting tombstones for members with none left."""
    totals_df = (
        member_signups.read(matching=members_df)
        .groupBy(*_MEMBER_KEY)
        .agg(*attendance_aggregates())
    )
    return skew_safe_join(
        members_df.distinct(), totals_df, _MEMBER_KEY, null_safe=True
    ).withColumn(TOMBSTONE_COLUMN, F.isnull("total_signups"))


def start_attendance_summary(
    spark: SparkSession, data_dir: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that upserts the profiles affected by each batch. Events and hubs are read once at startup."""
    event_hubs_df = materialize(
        map_events_to_hubs(
            *read_tables(spark, data_dir, "hub_events", "hubs", published_in=output_dir)
        )
    )
    signups = KeyedTable(
        spark, f"{output_dir}/current_signups", ("id", "hub"), _SIGNUP_SCHEMA
    )
    member_signups = KeyedTable(
        spark,
        f"{output_dir}/member_signups",
        (*_MEMBER_KEY, "id"),
        _MEMBER_SIGNUP_SCHEMA,
    )
    profiles = profile_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        signups.upsert(
            _filter_newer_versions(scope_to_hubs(batch_df, event_hubs_df), signups),
            batch_label,
        )
        member_signups.upsert(
            _build_member_signup_changes(signups.changes(batch_label)), batch_label
        )
        profiles.upsert(
            _recompute_profiles(
                member_signups.changes(batch_label).select(*_MEMBER_KEY), member_signups
            ),
            batch_label,
        )

    stream_df = stream_table(spark, data_dir, "participations", pace.files_per_batch)
    return start_stream(stream_df, process_batch, output_dir, STREAM_NAME, pace)


def stream_attendance_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available sign-ups and return every member's attendance totals."""
    output_dir = resolve_output_folder(spark, output_dir)
    start_attendance_summary(spark, data_dir, output_dir).awaitTermination()
    return profile_table(spark, output_dir).read()
