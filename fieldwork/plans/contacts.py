"""Reports on the sign-up sheets and the master contact list that they are merged into."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldwork.operators import contacts, identity, sheets
from fieldwork.schemas import WORKSHEET_KEY
from fieldwork.session import materialize
from fieldwork.settings import AS_OF
from fieldwork.sources.tables import read_table, read_tables


def _read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "master_contacts")


def sheet_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the email, name, phone and sync date columns of each worksheet."""
    return sheets.detect_column_roles(read_table(spark, data_dir, "sheet_rows")).drop(
        "width"
    )


def source_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform rows from all valid source sheets to one schema, with normalised emails and phones."""
    registry, sheet_rows = read_tables(spark, data_dir, "source_registry", "sheet_rows")
    sources = sheets.get_valid_sources(
        registry, sheets.detect_column_roles(sheets.filter_header_rows(sheet_rows))
    )
    return sheets.conform_contacts(sheet_rows, sources).drop(*WORKSHEET_KEY)


def _match_unsynced(source_rows: DataFrame, master: DataFrame) -> DataFrame:
    unsynced_keys = sheets.filter_unsynced_rows(source_rows).select(
        *contacts.SOURCE_ROW, *contacts.MATCH_KEYS
    )
    return contacts.match_contacts(unsynced_keys, master)


def _load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _match_unsynced(
        source_contacts(spark, data_dir), _read_master(spark, data_dir)
    )


def contact_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge, classifying each unsynced row as an insert, update or no-op."""
    return contacts.classify_contacts(_load_matches(spark, data_dir))


def contact_field_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each master email or phone that a merge would overwrite, with the new value's source row."""
    return contacts.contact_field_updates(
        _load_matches(spark, data_dir), _read_master(spark, data_dir)
    )


def contact_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find master contact pairs to review, where a sign-up matches one by email and the other by phone."""
    return contacts.contact_conflicts(_load_matches(spark, data_dir))


def source_yield(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the new contacts, updates and duplicates that each source would contribute to a merge."""
    registry, sheet_rows = read_tables(spark, data_dir, "source_registry", "sheet_rows")
    roles = materialize(sheets.detect_column_roles(sheet_rows))
    source_rows = sheets.conform_contacts(
        sheet_rows, sheets.get_valid_sources(registry, roles)
    )
    actions = contacts.classify_contacts(
        _match_unsynced(source_rows, _read_master(spark, data_dir))
    )
    return contacts.source_yield(
        sheets.validate_sources(registry, roles, as_of), source_rows, actions
    )


def _load_contact_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.union_contact_records(
        source_contacts(spark, data_dir), _read_master(spark, data_dir)
    )


def shifted_phone_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources whose phone column is offset by one row and would overwrite correct numbers if merged."""
    return identity.detect_shifted_phone_columns(
        materialize(_load_contact_records(spark, data_dir))
    )


def placeholder_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails and phones shared by five or more names, which cause false matches."""
    return identity.find_placeholder_values(_load_contact_records(spark, data_dir))


def master_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find master contacts whose email or phone duplicates that of an earlier row."""
    return contacts.master_duplicates(_read_master(spark, data_dir))


def contact_email_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find master emails one edit apart, to catch duplicates that exact matching misses."""
    return identity.find_email_typos(_read_master(spark, data_dir))


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster master contacts and sign-up rows that are transitively linked by email or phone."""
    return identity.build_identity_clusters(
        identity.link_records(_load_contact_records(spark, data_dir))
    )


def golden_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the contact list with one golden record per person."""
    return identity.build_golden_contacts(
        identity.link_records(_load_contact_records(spark, data_dir))
    )
