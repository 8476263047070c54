"""Deduplication by key. All operators use aggregates, so duplicates are combined before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.joins import skew_safe_join


def collapse_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, taking the maximum non-null value of each other column independently."""
    return df.groupBy(*keys).agg(
        *(F.max(c).alias(c) for c in df.columns if c not in keys)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key.

    Nulls sort lowest and the remaining columns break ties, so the result is independent of row order.
    """
    sort_cols = [
        *order_by,
        *(c for c in df.columns if c not in keys and c not in order_by),
    ]
    latest_rows = df.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("_row"))
    return latest_rows.select(*(c if c in keys else f"_row.{c}" for c in df.columns))


def flag_first_occurrence(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    output_col: str,
    count_col: str | None = None,
) -> DataFrame:
    """Flag each duplicate row with the position of its key's first occurrence.

    ``output_col`` holds the key's minimum ``position_col``, or null for the first occurrence itself
    and for rows with a null key. ``count_col``, if given, holds the row count of each duplicated key.
    """
    duplicate_keys = (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.min(position_col).alias(output_col), F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
    )
    flagged = skew_safe_join(df, duplicate_keys, keys).withColumn(
        output_col, F.nullif(output_col, position_col)
    )
    return (
        flagged.withColumnRenamed("_copies", count_col)
        if count_col
        else flagged.drop("_copies")
    )
