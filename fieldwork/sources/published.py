"""Atomic, idempotent Parquet writes, so that failed jobs can be restarted safely.

Each write is staged in a hidden directory and committed with a single rename::

    roster/page=0/snapshot-00000002-20210601T000000-roster_sync/    full table; supersedes earlier commits
    hub_errors/page=0/batch=00000007-20210601T000000-roster_sync/   rows appended to earlier commits
    hub_errors/page=0/_merged-00000009-1-1/rows/                    commits 1 to 8, compacted and sorted

The directory name ends with the label of the run that wrote it, and a second write with the same
label is a no-op. Pagination keeps listings short, and compaction limits the directories opened per
read. Nothing is ever overwritten or deleted. This requires a single writer per table and a file
system with atomic directory renames, such as HDFS.
"""

from __future__ import annotations

import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldwork.operators.joins import filter_by_keys
from fieldwork.operators.ordering import running_min
from fieldwork.sources.files import exists, resolve_hadoop_path, get_size_bytes

WRITES_PER_PAGE = 20

# Number of same-tier commits compacted into one commit of the next tier, and the row limit per output file.
MERGE_WIDTH = 8
ROWS_PER_MERGED_FILE = 500_000

# Every lookup scans all uncompacted batches, so compact them early once they exceed this total size.
MAX_UNSORTED_BYTES = 256 * 1024**2

_SNAPSHOT = "snapshot-"
_BATCH = "batch="
_MERGED = "_merged-"
_FOLDER_NAME_PATTERN = re.compile(rf"({_SNAPSHOT}|{_BATCH}|{_MERGED})(\d+)-(.+)")


class Commit(NamedTuple):
    """A completed write to a table. A compaction's label encodes the first commit it covers and its tier."""

    number: int
    label: str
    kind: str
    folder: str

    @property
    def is_snapshot(self) -> bool:
        return self.kind == _SNAPSHOT

    @property
    def first(self) -> int:
        return int(self.label.split("-")[0]) if self.kind == _MERGED else self.number

    @property
    def tier(self) -> int:
        return int(self.label.split("-")[1]) if self.kind == _MERGED else 0

    @property
    def path(self) -> str:
        return f"{self.folder}/rows" if self.tier else self.folder


def _page(spark: SparkSession, path: str, page: int) -> list[Commit]:
    file_system, folder = resolve_hadoop_path(spark, f"{path}/page={page}")
    names = (entry.getPath().getName() for entry in file_system.listStatus(folder))
    return sorted(
        Commit(int(match[2]), match[3], match[1], f"{path}/page={page}/{match[0]}")
        for match in map(_FOLDER_NAME_PATTERN.fullmatch, names)
        if match
    )


def _iter_commits_newest_first(spark: SparkSession, path: str) -> Iterator[Commit]:
    """Yield all commits, including compactions. Finds the last page by binary search and lists pages lazily."""

    def is_missing(page: int) -> bool:
        return not exists(spark, f"{path}/page={page}")

    low, high = 0, 0
    while not is_missing(high):
        low, high = high + 1, 2 * high + 1
    for page in reversed(range(bisect_left(range(high), True, low, key=is_missing))):
        yield from reversed(_page(spark, path, page))


def get_latest_commit_number(spark: SparkSession, path: str) -> int:
    """Return the table's latest commit number, or 0 if it has no commits."""
    return next(
        (commit.number for commit in _iter_commits_newest_first(spark, path)), 0
    )


def iter_recent_commits(spark: SparkSession, path: str) -> Iterator[Commit]:
    """Lazily iterate over the table's commits, newest first, excluding compactions."""
    return (
        commit for commit in _iter_commits_newest_first(spark, path) if not commit.tier
    )


def list_commits(spark: SparkSession, path: str) -> list[Commit]:
    """List the table's commits, oldest first, excluding compactions."""
    return sorted(iter_recent_commits(spark, path))


def list_live_commits(spark: SparkSession, path: str) -> list[Commit]:
    """List the commits that form the current table: the latest snapshot, and later batches or their compactions."""
    list_page, number, commits = (
        cache(partial(_page, spark, path)),
        get_latest_commit_number(spark, path),
        [],
    )
    while number:
        commits.insert(
            0,
            next(
                commit
                for commit in list_page(number // WRITES_PER_PAGE)
                if commit.number == number
            ),
        )
        number = 0 if commits[0].is_snapshot else commits[0].first - 1
    return commits


def _label_marker_path(path: str, label: str) -> str:
    return f"{path}/_labels/{zlib.crc32(label.encode()) % 256:02x}/{label}"


def find_commit(spark: SparkSession, path: str, label: str) -> Commit | None:
    """Return the commit with this label, or None if there is none.

    A marker is created before a labelled write commits, so a new label needs one existence check and no listing.
    """
    if not exists(spark, _label_marker_path(path, label)):
        return None
    return next(
        (
            commit
            for commit in iter_recent_commits(spark, path)
            if commit.label == label
        ),
        None,
    )


def _read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str | None
) -> DataFrame:
    if not paths:
        # limit(0) tells the optimiser that the relation is empty, so it can eliminate joins against it.
        return spark.createDataFrame([], schema).limit(0)
    reader = (
        spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    )
    return reader.parquet(*paths)


def read_commits(
    spark: SparkSession,
    chosen: Sequence[Commit],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read the given commits, merging their schemas by column name if ``schema`` is omitted."""
    return _read_parquet(spark, [commit.path for commit in chosen], schema)


def read_published(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the table at ``path``. If it has no commits, ``schema`` is required and the result is empty."""
    live_commits = list_live_commits(spark, path)
    if not live_commits and not schema:
        raise FileNotFoundError(f"Nothing has been published at {path}.")
    return read_commits(spark, live_commits, schema)


def _prune_files_by_key_range(
    compacted: Sequence[Commit], keys: DataFrame
) -> list[str]:
    """Return the paths of compacted files whose min/max range contains a lookup key.

    A file qualifies if the smallest key at or above its lower bound does not exceed its upper bound.
    """

    def get_bound_key(bound: str) -> Column:
        return F.struct(*(F.col(bound)[name].alias(name) for name in keys.columns))

    ranges_df = keys.sparkSession.read.parquet(
        *(f"{commit.folder}/ranges" for commit in compacted)
    )
    ranges_and_keys_df = ranges_df.select(
        "number",
        "file",
        get_bound_key("low").alias("at"),
        get_bound_key("high").alias("high"),
    ).unionByName(
        keys.distinct().select(
            F.struct("*").alias("at"), F.struct("*").alias("next_key")
        ),
        allowMissingColumns=True,
    )
    matched_df = running_min(
        ranges_and_keys_df, [], [F.desc("at"), "file"], ["next_key"]
    ).filter(F.col("next_key") <= F.col("high"))
    paths = {commit.number: commit.path for commit in compacted}
    return [
        f"{paths[number]}/{file}"
        for number, file in matched_df.select("number", "file").collect()
    ]


def read_matching(
    live_commits: Sequence[Commit], schema: StructType | str, keys: DataFrame
) -> DataFrame:
    """Read the rows that match ``keys``, whose columns must be a prefix of the table's sort order.

    Compacted files are pruned by key range, so the cost scales with the number of keys rather than
    the table's history. The few batches since the last compaction are scanned in full.
    """
    spark = keys.sparkSession
    compacted = [commit for commit in live_commits if commit.tier]
    paths = [commit.path for commit in live_commits if not commit.tier] + (
        _prune_files_by_key_range(compacted, keys) if compacted else []
    )
    return (
        filter_by_keys(_read_parquet(spark, paths, schema), keys)
        if paths
        else _read_parquet(spark, [], schema)
    )


def _write_rows(df: DataFrame, folder: str, _number: int) -> None:
    df.write.parquet(folder)


def _write_sorted(
    order: Sequence[str], df: DataFrame, folder: str, number: int
) -> None:
    """Write sorted rows and per-file min/max key ranges. The row hash spreads skewed keys across partitions."""
    sorted_df = df.repartitionByRange(
        *order, F.xxhash64(*df.columns)
    ).sortWithinPartitions(*order)
    sorted_df.write.option("maxRecordsPerFile", ROWS_PER_MERGED_FILE).parquet(
        f"{folder}/rows"
    )
    (
        _read_parquet(df.sparkSession, [f"{folder}/rows"], df.schema)
        .groupBy(F.col("_metadata.file_name").alias("file"))
        .agg(
            F.min(F.struct(*order)).alias("low"), F.max(F.struct(*order)).alias("high")
        )
        .withColumn("number", F.lit(number))
        .write.parquet(f"{folder}/ranges")
    )


def _commit(
    df: DataFrame,
    path: str,
    kind: str,
    label: str | None,
    write: Callable[[DataFrame, str, int], None] = _write_rows,
) -> Commit:
    spark = df.sparkSession
    attempt_id = uuid.uuid4().hex
    if label and (existing_commit := find_commit(spark, path, label)):
        return existing_commit

    number = get_latest_commit_number(spark, path) + 1
    staging_dir = f"{path}/_staging-{attempt_id}"
    commit_dir = f"{path}/page={number // WRITES_PER_PAGE}/{kind}{number:08d}-{label or attempt_id}"
    write(df, staging_dir, number)
    file_system, source = resolve_hadoop_path(spark, staging_dir)
    _, target = resolve_hadoop_path(spark, commit_dir)
    if label and kind != _MERGED:
        file_system.mkdirs(
            resolve_hadoop_path(spark, _label_marker_path(path, label))[1]
        )
    file_system.mkdirs(target.getParent())
    if get_latest_commit_number(spark, path) != number - 1 or not file_system.rename(
        source, target
    ):
        raise OSError(
            f"Could not publish {commit_dir}. Is another job writing to this table?"
        )
    return Commit(number, label or attempt_id, kind, commit_dir)


def compact(
    spark: SparkSession,
    path: str,
    order: Sequence[str],
    width: int = MERGE_WIDTH,
    combine: Callable[[Sequence[Commit]], DataFrame] | None = None,
    is_searched: bool = True,
) -> None:
    """Run tiered compaction: merge the latest commits into the next tier whenever ``width`` of them share a tier.

    After n batches, each row has been rewritten about log n times and each tier has fewer than
    ``width`` live commits. ``combine`` builds the compacted rows; by default, all rows are kept.
    """
    while batches := [
        commit for commit in list_live_commits(spark, path) if not commit.is_snapshot
    ]:
        candidates = [commit for commit in batches if commit.tier == batches[-1].tier]
        unsorted_bytes = sum(
            get_size_bytes(spark, commit.path)
            for commit in candidates
            if is_searched and not commit.tier
        )
        if len(candidates) < width and unsorted_bytes <= MAX_UNSORTED_BYTES:
            return
        df = combine(candidates) if combine else read_commits(spark, candidates)
        _commit(
            df,
            path,
            _MERGED,
            f"{candidates[0].first}-{candidates[0].tier + 1}",
            partial(_write_sorted, order),
        )


def publish_snapshot(df: DataFrame, path: str, label: str | None = None) -> Commit:
    """Atomically replace the table with ``df``. Readers see the previous version until the write commits."""
    return _commit(df, path, _SNAPSHOT, label)


def publish_and_read(df: DataFrame, path: str) -> DataFrame:
    """Replace the table with ``df`` and read it back to avoid recomputation."""
    return read_commits(df.sparkSession, [publish_snapshot(df, path)], df.schema)


def append_rows(df: DataFrame, path: str, label: str | None = None) -> Commit:
    """Atomically append ``df`` to the table. It may be empty or contain new columns."""
    return _commit(df, path, _BATCH, label)


def append_log(
    df: DataFrame, path: str, cluster_by: str, sort_by: str, label: str | None = None
) -> Commit:
    """Append to a log table whose files are clustered by ``cluster_by`` and sorted by ``sort_by``.

    The rebalance hint co-locates rows with the same value but splits skewed values across files.
    """
    compact(df.sparkSession, path, [cluster_by, sort_by], is_searched=False)
    clustered_df = df.hint("rebalance", cluster_by).sortWithinPartitions(
        cluster_by, sort_by
    )
    return append_rows(clustered_df, path, label)


def write_outbox(
    messages: DataFrame,
    path: str,
    keys: Sequence[str],
    run_label: str,
    extra_id_columns: Sequence[str] = (),
) -> Commit:
    """Append the messages that are not already in the outbox.

    ``keys`` are the outbox's sort and lookup columns. Together with ``extra_id_columns``, they must
    uniquely identify each row of ``messages``. Their hash is stored as ``message_id``, which the
    receiving service can use as an idempotency key. A retry may have more messages than the failed
    attempt, so each attempt commits under ``run_label`` plus a unique suffix.
    """
    outbox_df = messages.select(
        F.sha2(
            F.to_json(F.struct(*keys, *extra_id_columns), {"timeZone": "UTC"}), 256
        ).alias("message_id"),
        "*",
    )
    if live_commits := list_live_commits(messages.sparkSession, path):
        existing_df = read_matching(
            live_commits,
            outbox_df.select("message_id", *keys).schema,
            messages.select(*keys),
        )
        outbox_df = outbox_df.join(existing_df, "message_id", "left_anti")
    commit = append_rows(outbox_df, path, f"{run_label}-{uuid.uuid4().hex}")
    compact(messages.sparkSession, path, keys)
    return commit
