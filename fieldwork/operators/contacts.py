"""Upsert sign-up rows into the master contact list, matching on email or phone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.numbers import count_true
from fieldwork.functions.text import blank_to_null, normalize_email, normalize_phone
from fieldwork.operators.dedupe import flag_first_occurrence
from fieldwork.operators.joins import skew_safe_join
from fieldwork.operators.ordering import append_inserts
from fieldwork.schemas import MASTER_PREAMBLE_ROWS
from fieldwork.session import materialize

# Composite key of a sign-up row, which also defines the merge order.
SOURCE_ROW = ("source_seq", "row_seq")
MATCH_KEYS = ("email", "phone")

INSERT = "insert"
DUPLICATE = "duplicate"
NOOP = "noop"
UPDATE_PHONE = "update_phone"
UPDATE_EMAIL = "update_email"


def master_contacts(master: DataFrame) -> DataFrame:
    """Return the master list's data rows, excluding the title and header."""
    return master.filter(F.col("row_seq") > MASTER_PREAMBLE_ROWS)


def normalize_master(master: DataFrame) -> DataFrame:
    """Normalize master contacts for comparison with sign-up rows."""
    return master_contacts(master).select(
        "row_seq",
        blank_to_null("first_name").alias("first_name"),
        blank_to_null("last_name").alias("last_name"),
        normalize_email("email").alias("email"),
        normalize_phone("phone").alias("phone"),
    )


def match_contacts(incoming: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``email_row`` and ``phone_row``, the first master row matching on each key."""
    normalized_master = normalize_master(master)
    for key in MATCH_KEYS:
        first_rows = normalized_master.groupBy(key).agg(
            F.min("row_seq").alias(f"{key}_row")
        )
        incoming = skew_safe_join(incoming, first_rows, [key])
    return incoming


def _updated_field() -> Column:
    """Return the field to update when a row matches on one key and has a new value for the other."""
    email_matched = F.col("email_row").isNotNull()
    phone_matched = F.col("phone_row").isNotNull()
    return F.when(
        email_matched & ~phone_matched & F.col("phone").isNotNull(), "phone"
    ).when(phone_matched & ~email_matched & F.col("email").isNotNull(), "email")


def classify_contacts(matches: DataFrame) -> DataFrame:
    """Add the merge ``action`` for each row in ``matches``.

    A row that matches on one key and has a new value for the other updates that contact. An
    unmatched row is inserted, unless an earlier unmatched row shares its email or phone.
    """
    matches = materialize(matches)
    is_matched = F.coalesce("email_row", "phone_row").isNotNull()
    first_seen_counts = (
        matches.filter(~is_matched)
        .unpivot(list(SOURCE_ROW), list(MATCH_KEYS), "key", "value")
        .dropna(subset=["value"])
        .groupBy("value", "key")
        .agg(F.min(F.struct(*SOURCE_ROW)).alias("first"))
        .groupBy(*(f"first.{column}" for column in SOURCE_ROW))
        .agg(F.count("*").alias("keys_first_seen"))
    )
    has_only_new_keys = F.zeroifnull("keys_first_seen") == count_true(
        map(F.isnotnull, MATCH_KEYS)
    )
    updated_field = _updated_field()
    action = (
        F.when(updated_field == "phone", UPDATE_PHONE)
        .when(updated_field == "email", UPDATE_EMAIL)
        .when(is_matched, NOOP)
        .when(has_only_new_keys, INSERT)
        .otherwise(DUPLICATE)
    )
    return matches.join(first_seen_counts, list(SOURCE_ROW), "left").select(
        *matches.columns, action.alias("action")
    )


def _cell_updates(matches: DataFrame) -> DataFrame:
    new_value = F.when(F.col("field") == "phone", F.col("phone")).otherwise(
        F.col("email")
    )
    return (
        matches.withColumn("field", _updated_field())
        .filter(F.col("field").isNotNull())
        .select(
            F.coalesce("email_row", "phone_row").alias("master_row"),
            "field",
            new_value.alias("new_value"),
            *SOURCE_ROW,
        )
    )


def get_latest_updates(matches: DataFrame) -> DataFrame:
    """Return the latest ``new_email`` and ``new_phone`` for each updated ``master_row``."""
    update = F.struct(*SOURCE_ROW, "new_value")
    return (
        _cell_updates(matches)
        .groupBy("master_row")
        .agg(
            *(
                F.max(F.when(F.col("field") == key, update))["new_value"].alias(
                    f"new_{key}"
                )
                for key in MATCH_KEYS
            )
        )
    )


def merge_contacts(
    master: DataFrame, actions: DataFrame, dedupe_batch: bool = True
) -> DataFrame:
    """Return the master list with updates applied, inserts appended and all other cells unchanged.

    If ``dedupe_batch`` is false, duplicate sign-ups for a new contact are all appended.
    """
    updated = master.join(
        get_latest_updates(actions), F.col("row_seq") == F.col("master_row"), "left"
    )
    updated = updated.withColumns(
        {key: F.coalesce(f"new_{key}", key) for key in MATCH_KEYS}
    )
    inserts = actions.filter(
        F.col("action").isin([INSERT] if dedupe_batch else [INSERT, DUPLICATE])
    )
    merged = append_inserts(
        updated.select(*master.columns),
        inserts.select("source_seq", *master.columns),
        order=SOURCE_ROW,
        preamble_rows=MASTER_PREAMBLE_ROWS,
    )
    overflow_error = F.raise_error("The master list has no row numbers left.")
    return merged.withColumn("row_seq", F.coalesce("row_seq", overflow_error))


def contact_field_updates(matches: DataFrame, master: DataFrame) -> DataFrame:
    """List each master cell a merge overwrites, with its old value, latest update and update counts."""
    latest_updates = (
        _cell_updates(matches)
        .groupBy("master_row", "field")
        .agg(
            F.max(F.struct(*SOURCE_ROW, "new_value")).alias("winner"),
            F.count("*").alias("updates"),
            F.count_distinct("new_value").alias("distinct_values"),
        )
    )
    old_value = F.when(F.col("field") == "phone", F.col("phone")).otherwise(
        F.col("email")
    )
    return latest_updates.join(master, F.col("master_row") == F.col("row_seq")).select(
        "master_row",
        "field",
        old_value.alias("old_value"),
        "winner.new_value",
        "winner.source_seq",
        "winner.row_seq",
        "updates",
        "distinct_values",
    )


def contact_conflicts(matches: DataFrame) -> DataFrame:
    """Find pairs of master rows where a sign-up matches one by email and the other by phone."""
    row_cols = ("email_row", "phone_row")
    return (
        matches.filter(F.col("email_row") != F.col("phone_row"))
        .groupBy(
            F.least(*row_cols).alias("row_a"), F.greatest(*row_cols).alias("row_b")
        )
        .agg(
            F.count("*").alias("signups"),
            F.count_distinct("source_seq").alias("sources"),
        )
    )


def source_yield(
    statuses: DataFrame, contacts: DataFrame, actions: DataFrame
) -> DataFrame:
    """Count rows per registered source, with unsynced rows broken down by merge action."""
    metric_actions = {
        "inserts": INSERT,
        "duplicates": DUPLICATE,
        "phone_updates": UPDATE_PHONE,
        "email_updates": UPDATE_EMAIL,
        "noops": NOOP,
    }
    synced_rows = contacts.filter(F.col("synced_date").isNotNull()).select("source_seq")
    counts = (
        actions.select("source_seq", "action")
        .unionByName(synced_rows, allowMissingColumns=True)
        .groupBy("source_seq")
        .agg(
            F.count("*").alias("data_rows"),
            F.count_if(F.isnull("action")).alias("already_synced"),
            *(
                F.count_if(F.col("action") == action).alias(name)
                for name, action in metric_actions.items()
            ),
        )
    )
    return (
        statuses.select("source_seq", "is_valid")
        .join(counts, "source_seq", "left")
        .fillna(0)
    )


def master_duplicates(master: DataFrame) -> DataFrame:
    """Return master rows that duplicate an earlier row's email or phone and so never match on that key."""
    flagged = normalize_master(master).select("row_seq", *MATCH_KEYS)
    for key in MATCH_KEYS:
        flagged = flag_first_occurrence(flagged, [key], "row_seq", f"same_{key}_row")
    return flagged.filter(F.coalesce("same_email_row", "same_phone_row").isNotNull())
