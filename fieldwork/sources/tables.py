"""Batch and streaming readers for the programme's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.schemas import SCHEMAS
from fieldwork.sources.keyed import KeyedTable
from fieldwork.sources.published import (
    list_commits,
    get_latest_commit_number,
    read_commits,
    read_published,
)


def read_table(
    spark: SparkSession, data_dir: str, name: str, published_in: str | None = None
) -> DataFrame:
    """Read a table with its declared schema from the file or directory ``<data_dir>/<name>.parquet``.

    A published version takes precedence, checked first in ``published_in`` and then in ``data_dir``.
    This is how one run's output becomes the next run's input.
    """
    for base_dir in filter(None, (published_in, data_dir)):
        if get_latest_commit_number(spark, f"{base_dir}/{name}"):
            return read_output(spark, base_dir, name)
    return _read_raw_table(spark, data_dir, name)


def read_tables(
    spark: SparkSession, data_dir: str, *names: str, published_in: str | None = None
) -> list[DataFrame]:
    """Read multiple tables from the same directory with ``read_table``."""
    return [read_table(spark, data_dir, name, published_in) for name in names]


def _read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw input table, ignoring any published versions."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def master_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the master contacts table: a batch merge snapshot plus subsequent streaming upserts."""
    return KeyedTable(
        spark, f"{output_dir}/master_contacts", ("row_seq",), SCHEMAS["master_contacts"]
    )


def read_output(
    spark: SparkSession, output_dir: str, name: str, label_prefix: str = ""
) -> DataFrame:
    """Read a published output table, or only the commits whose label starts with ``label_prefix``."""
    path = f"{output_dir}/{name}"
    if label_prefix:
        return read_commits(
            spark,
            [c for c in list_commits(spark, path) if c.label.startswith(label_prefix)],
            SCHEMAS[name],
        )
    if name == "master_contacts":
        return master_table(spark, output_dir).read()
    return read_published(spark, path, SCHEMAS[name])


def read_sync_control(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all sync watermarks: those in the raw input plus those published by the feed."""
    published_df = read_output(spark, output_dir or data_dir, "sync_control")
    return _read_raw_table(spark, data_dir, "sync_control").union(published_df)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a file stream, oldest files first.

    All available files form one micro-batch, regardless of size, unless ``files_per_batch`` is set.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark would skip a file that is copied in with a week-old modification time.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a directory or glob. The braces make the path a glob, so a single file works too.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
