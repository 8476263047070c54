"""Shared job helpers for run labels and the hub and record error logs."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldwork.functions.dates import to_utc
from fieldwork.operators import errors
from fieldwork.sources.published import append_log, find_commit


def run_label(as_of: datetime, job: str = "") -> str:
    """Return the commit label for a job run. Without ``job``, return the prefix of all labels for ``as_of``."""
    return f"{to_utc(as_of):%Y%m%dT%H%M%S}-{job}"


def attempt_label(as_of: datetime, job: str) -> str:
    """Return a unique label per attempt, for jobs whose input can change between runs with the same ``as_of``."""
    return f"{run_label(as_of, job)}-{uuid.uuid4().hex}"


def has_written(spark: SparkSession, output_dir: str, label: str, *tables: str) -> bool:
    """Return whether the run with this label has committed to all of the given tables."""
    return all(find_commit(spark, f"{output_dir}/{table}", label) for table in tables)


def log_hub_errors(
    failures: DataFrame,
    output_dir: str,
    as_of: datetime,
    job: str,
    label: str | None = None,
) -> None:
    """Append a job's failed hubs to the hub error log. Idempotent per label (default: the job's run label)."""
    log_df = errors.hub_error_log(failures, job, as_of)
    append_log(
        log_df,
        f"{output_dir}/hub_errors",
        "hub",
        "log_date",
        label or run_label(as_of, job),
    )


def log_record_errors(
    rejects: DataFrame, output_dir: str, as_of: datetime, label: str
) -> None:
    """Append rejected contacts to the record error log. Idempotent per label."""
    log_df = errors.record_error_log(rejects, as_of)
    append_log(log_df, f"{output_dir}/record_errors", "error", "log_date", label)
