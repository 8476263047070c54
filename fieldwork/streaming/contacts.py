"""Incrementally merge sign-up rows into the master contact list.

The stream maintains a secondary index of contacts by email and by phone. Each batch looks up its
candidate matches, merges into only those contacts, and upserts the changed rows, so its cost does
not grow with the size of the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldwork.functions.text import normalize_email, normalize_phone
from fieldwork.operators import contacts, sheets
from fieldwork.schemas import CONTACT_COLUMNS, SCHEMAS, WORKSHEET_KEY
from fieldwork.session import materialize, resolve_output_folder
from fieldwork.sources.keyed import TOMBSTONE_COLUMN, KeyedTable
from fieldwork.sources.published import list_live_commits, publish_snapshot
from fieldwork.sources.tables import master_table, read_table, stream_table
from fieldwork.sources.worksheets import current_registry
from fieldwork.streaming.runner import AVAILABLE_NOW, Pace, start_stream

STREAM_NAME = "contact_merge"

_INDEX_KEY_COLUMNS = ("heading", "row_seq")
# Index key for the row with the highest row_seq. Each batch numbers its inserts after that row.
_LAST_ROW_KEY = "last row"


def _explode_lookup_keys(df: DataFrame) -> DataFrame:
    """Explode each row into two, with its email or phone lookup key in ``heading``."""
    keys = {"email": normalize_email("email"), "phone": normalize_phone("phone")}
    return df.withColumn(
        "heading",
        F.explode(F.array(*(F.concat_ws(":", F.lit(k), v) for k, v in keys.items()))),
    )


def _build_index_entries(master_df: DataFrame) -> DataFrame:
    last_row_df = (
        master_df.select(F.max(F.struct("row_seq", *CONTACT_COLUMNS)).alias("row"))
        .dropna()
        .select("row.*")
    )
    return _explode_lookup_keys(master_df).union(
        last_row_df.withColumn("heading", F.lit(_LAST_ROW_KEY))
    )


def _open_contact_index(
    spark: SparkSession, data_dir: str, output_dir: str
) -> KeyedTable:
    """Open the index of the published master list, rebuilding it if another job has replaced the list."""
    master = master_table(spark, output_dir)
    live_commits = list_live_commits(spark, master.path)
    snapshot = (
        live_commits[0]
        if live_commits
        else publish_snapshot(
            read_table(spark, data_dir, "master_contacts"), master.path
        )
    )
    schema = f"{SCHEMAS['master_contacts']}, heading string"
    contact_index = KeyedTable(
        spark,
        f"{output_dir}/master_directory/{snapshot.number}",
        _INDEX_KEY_COLUMNS,
        schema,
    )
    if not contact_index.has("opening"):
        contact_index.upsert(_build_index_entries(master.read()), "opening")
    return contact_index


def _compute_index_changes(
    incoming_df: DataFrame, contact_index: KeyedTable
) -> DataFrame:
    """Return the index inserts, updates and tombstones that result from merging the incoming rows."""
    lookup_keys_df = (
        _explode_lookup_keys(incoming_df)
        .select("heading")
        .filter(F.col("heading").contains(":"))
    )
    last_row_key_df = incoming_df.sparkSession.range(1).select(F.lit(_LAST_ROW_KEY))
    existing_df = materialize(
        contact_index.read(matching=lookup_keys_df.union(last_row_key_df))
        .drop("heading")
        .distinct()
    )
    actions_df = contacts.classify_contacts(
        contacts.match_contacts(incoming_df, existing_df)
    )
    new_entries_df = _build_index_entries(
        materialize(contacts.merge_contacts(existing_df, actions_df))
    )
    contact_struct = F.struct(*CONTACT_COLUMNS)
    return (
        new_entries_df.select(*_INDEX_KEY_COLUMNS, contact_struct.alias("new"))
        .join(
            _build_index_entries(existing_df).select(
                *_INDEX_KEY_COLUMNS, contact_struct.alias("old")
            ),
            list(_INDEX_KEY_COLUMNS),
            "full",
        )
        .filter(~F.equal_null("new", "old"))
        .select(*_INDEX_KEY_COLUMNS, "new.*", F.isnull("new").alias(TOMBSTONE_COLUMN))
    )


def start_contact_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    landing_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that merges each batch into the master list published by the previous batch.

    Headers and the registry are read from ``data_dir`` at startup. Rows are streamed from
    ``landing_dir`` if given, otherwise from ``data_dir``. A row can match a contact from an earlier
    batch but not from its own, so batch boundaries affect the result. All available files are
    processed as one batch unless ``pace`` specifies otherwise.
    """
    column_roles_df = sheets.detect_column_roles(
        sheets.filter_header_rows(read_table(spark, data_dir, "sheet_rows"))
    )
    sources_df = materialize(
        sheets.get_valid_sources(
            current_registry(spark, data_dir, output_dir), column_roles_df
        )
    )
    master = master_table(spark, output_dir)
    contact_index = _open_contact_index(spark, data_dir, output_dir)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        if master.has(batch_label):
            return
        if not contact_index.has(batch_label):
            incoming_df = sheets.filter_unsynced_rows(
                sheets.conform_contacts(batch_df, sources_df)
            ).drop(*WORKSHEET_KEY)
            contact_index.upsert(
                _compute_index_changes(materialize(incoming_df), contact_index),
                batch_label,
            )
        changed_df = contact_index.changes(batch_label).filter(~F.col(TOMBSTONE_COLUMN))
        master.upsert(
            changed_df.select("row_seq", *CONTACT_COLUMNS).distinct(), batch_label
        )

    stream_df = stream_table(
        spark, landing_dir or data_dir, "sheet_rows", pace.files_per_batch
    )
    return start_stream(stream_df, process_batch, output_dir, STREAM_NAME, pace)


def stream_contact_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Merge the sign-up rows that have arrived since the last run, and return the master list."""
    output_dir = resolve_output_folder(spark, output_dir)
    start_contact_merge(spark, data_dir, output_dir, landing_dir).awaitTermination()
    master_df = read_table(spark, data_dir, "master_contacts", published_in=output_dir)
    return contacts.master_contacts(master_df)
