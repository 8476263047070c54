"""Upserts that write only the changed rows instead of the whole table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators.dedupe import latest_per_key
from fieldwork.sources.published import (
    MERGE_WIDTH,
    Commit,
    append_rows,
    compact,
    find_commit,
    get_latest_commit_number,
    list_live_commits,
    read_commits,
    read_matching,
)

TOMBSTONE_COLUMN = "_removed"
_VERSION_COLUMN = "_version"


@dataclass(frozen=True)
class KeyedTable:
    """A published merge-on-read table with one current row per key.

    Upserts append only the changed rows, and reads keep the latest version of each key. Every
    ``merge_width`` upserts are compacted and sorted by key, so that lookups can prune files.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    schema: str
    merge_width: int = MERGE_WIDTH

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by ``matching``, whose columns must be a prefix of ``keys``."""
        live_commits = list_live_commits(self.spark, self.path)
        if matching is None:
            df = read_commits(self.spark, live_commits, self._stored_schema)
        else:
            df = read_matching(live_commits, self._stored_schema, matching)
        if len(live_commits) > 1:
            df = latest_per_key(df, self.keys, [_VERSION_COLUMN])
        return df.filter(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True)).drop(
            TOMBSTONE_COLUMN, _VERSION_COLUMN
        )

    def next_version(self) -> int:
        """Return a version number greater than that of any previous upsert."""
        return get_latest_commit_number(self.spark, self.path) + 1

    def has(self, label: str) -> bool:
        """Return whether an upsert with this label has been committed."""
        return find_commit(self.spark, self.path, label) is not None

    def changes(self, label: str) -> DataFrame:
        """Read a committed upsert's rows, including tombstones and any columns not in the table schema."""
        return read_commits(self.spark, [find_commit(self.spark, self.path, label)])

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert ``df``, which must have one row per key, unless ``label`` is already committed.

        A row whose ``TOMBSTONE_COLUMN`` is true deletes its key from the table.
        """
        is_tombstone = (
            F.col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else F.lit(False)
        )
        version = F.lit(self.next_version()).cast("bigint")
        append_rows(
            df.withColumns({TOMBSTONE_COLUMN: is_tombstone, _VERSION_COLUMN: version}),
            self.path,
            label,
        )
        compact(self.spark, self.path, self.keys, self.merge_width, self._newest_rows)

    def _newest_rows(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the latest row per key, retaining tombstones while an older commit may contain their keys."""
        df = latest_per_key(
            read_commits(self.spark, commits, self._stored_schema),
            self.keys,
            [_VERSION_COLUMN],
        )
        return df.filter(~F.col(TOMBSTONE_COLUMN)) if commits[0].first == 1 else df

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, {TOMBSTONE_COLUMN} boolean, {_VERSION_COLUMN} bigint"
