"""Sync each hub's roster sheet with its event sign-ups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.dates import format_timestamp, parse_date, parse_timestamp
from fieldwork.functions.numbers import cell_integer, count_true
from fieldwork.functions.text import blank_to_null, normalize_email
from fieldwork.operators.dedupe import flag_first_occurrence
from fieldwork.operators.joins import skew_safe_join
from fieldwork.operators.membership import HOT_LEAD, status_at
from fieldwork.operators.ordering import number_inserts
from fieldwork.schemas import ROSTER_COLUMNS, ROSTER_PREAMBLE_ROWS
from fieldwork.settings import MEMBERSHIP_RULES, MembershipRules

# Columns overwritten by a sync. The rest are maintained manually by the sheet's owners.
SYNCED_COLUMNS = ROSTER_COLUMNS[ROSTER_COLUMNS.index("total_signups") :]

# Values of the ``sync_action`` column, which records what the last sync did to a row.
REFRESHED, APPENDED = "refreshed", "appended"


def get_roster_contacts(roster: DataFrame) -> DataFrame:
    """Return the contact rows, skipping each sheet's title, tips and header."""
    return roster.filter(F.col("row_seq") > ROSTER_PREAMBLE_ROWS)


def match_members(
    summary: DataFrame,
    roster: DataFrame,
    as_of: datetime,
    rules: MembershipRules = MEMBERSHIP_RULES,
) -> DataFrame:
    """Add ``status`` and the matching roster ``row_seq`` (null if unmatched) to each attendance profile.

    A profile matches the first row of its hub's roster with exactly the same email.
    """
    first_rows = (
        get_roster_contacts(roster)
        .groupBy("hub", "email")
        .agg(F.min("row_seq").alias("row_seq"))
    )
    return summary.join(first_rows, ["hub", "email"], "left").withColumn(
        "status", status_at(as_of, rules)
    )


def filter_new_members(profiles: DataFrame) -> DataFrame:
    """Return ``match_members`` profiles with no roster row, marked as hot leads until the next sync."""
    return (
        profiles.filter(F.col("email").isNotNull() & F.col("row_seq").isNull())
        .drop("row_seq")
        .withColumn("status", F.lit(HOT_LEAD))
    )


def with_near_match(members: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``near_row_seq``, the hub's first roster row with the same email, ignoring case and spaces."""
    email_key = normalize_email(F.trim("email")).alias("folded")
    near_matches = (
        get_roster_contacts(roster)
        .groupBy("hub", email_key)
        .agg(F.min("row_seq").alias("near_row_seq"))
    )
    return skew_safe_join(
        members.select("*", email_key), near_matches, ["hub", "folded"]
    ).drop("folded")


def to_roster_rows(profiles: DataFrame) -> DataFrame:
    """Format the profiles' roster columns as strings, preserving the join timestamp in ``joined_at``."""
    return profiles.withColumns(
        {
            "joined_at": F.col("date_joined"),
            "date_joined": format_timestamp("date_joined"),
            **{column: F.col(column).cast("string") for column in SYNCED_COLUMNS},
        }
    )


def refresh_roster(roster: DataFrame, profiles: DataFrame) -> DataFrame:
    """Update the metrics and status of matched roster rows. Nulls also overwrite existing values.

    Updated rows are flagged in ``sync_action`` and keep their old values in ``previous``.
    """
    updates = to_roster_rows(profiles.filter(F.col("row_seq").isNotNull())).select(
        "hub", "row_seq", F.struct(*SYNCED_COLUMNS).alias("fresh")
    )
    is_matched = F.col("fresh").isNotNull()
    return roster.join(updates, ["hub", "row_seq"], "left").select(
        "hub",
        "row_seq",
        *(column for column in ROSTER_COLUMNS if column not in SYNCED_COLUMNS),
        *(
            F.when(is_matched, F.col("fresh")[c]).otherwise(F.col(c)).alias(c)
            for c in SYNCED_COLUMNS
        ),
        F.when(is_matched, REFRESHED).alias("sync_action"),
        F.when(is_matched, F.struct(*SYNCED_COLUMNS)).alias("previous"),
    )


def sync_roster(roster: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert profiles into all hubs' rosters; return the result and inserts rejected for ``row_seq`` overflow.

    Existing rows are updated in place, and new members are appended in order of join time.
    """
    inserts = to_roster_rows(filter_new_members(profiles)).withColumns(
        {"sync_action": F.lit(APPENDED), "previous": F.lit(None)}
    )
    order = [F.asc_nulls_last("joined_at"), "email"]
    numbered = number_inserts(roster, inserts, order, ["hub"], ROSTER_PREAMBLE_ROWS)
    refreshed = refresh_roster(roster, profiles)
    has_row_seq = F.col("row_seq").isNotNull()
    return refreshed.union(
        numbered.filter(has_row_seq).select(*refreshed.columns)
    ), numbered.filter(~has_row_seq)


def roster_changes(synced: DataFrame) -> DataFrame:
    """Return rows inserted or changed by ``sync_roster``, ignoring day counts because they change daily."""

    def has_changed(column: str) -> Column:
        return ~blank_to_null(column).eqNullSafe(blank_to_null(f"previous.{column}"))

    is_new = F.col("sync_action") == APPENDED
    changed_cells = count_true(
        has_changed(c) for c in SYNCED_COLUMNS if not c.startswith("days_since")
    )
    change_kind = (
        F.when(is_new, "appended")
        .when(has_changed("status"), "status_changed")
        .otherwise("metrics_changed")
    )
    return synced.filter(
        is_new | ((F.col("sync_action") == REFRESHED) & (changed_cells > 0))
    ).select(
        "hub",
        "row_seq",
        "email",
        change_kind.alias("change_kind"),
        blank_to_null("previous.status").alias("old_status"),
        F.col("status").alias("new_status"),
        F.when(~is_new, changed_cells).alias("changed_cells"),
    )


def roster_duplicates(roster: DataFrame) -> DataFrame:
    """Return rows that duplicate an earlier email in the same hub and are therefore never refreshed."""
    emails = (
        get_roster_contacts(roster)
        .filter(F.col("email") != "")
        .select("hub", "row_seq", "email")
    )
    flagged = flag_first_occurrence(
        emails, ["hub", "email"], "row_seq", "first_row_seq", "copies"
    )
    return flagged.filter(F.col("first_row_seq").isNotNull())


def cast_roster_columns(roster: DataFrame) -> DataFrame:
    """Cast string columns to their target types. ``bad_cells`` counts the values that failed to parse."""
    cast_exprs = {column: blank_to_null(column) for column in ROSTER_COLUMNS} | {
        "date_joined": parse_timestamp("date_joined"),
        "total_signups": cell_integer("total_signups").cast("bigint"),
        "total_attendances": cell_integer("total_attendances").cast("bigint"),
        "first_signup": parse_date("first_signup"),
        "first_attendance": parse_date("first_attendance"),
        "days_since_last_signup": cell_integer("days_since_last_signup"),
        "days_since_last_attendance": cell_integer("days_since_last_attendance"),
    }
    return roster.withColumns(
        {**cast_exprs, "bad_cells": count_true(F.col(c) != "" for c in ROSTER_COLUMNS)}
    ).withColumn(
        "bad_cells", F.col("bad_cells") - count_true(map(F.isnotnull, ROSTER_COLUMNS))
    )
