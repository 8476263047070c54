"""Order-dependent operations on groups that are too large for a single task.

A window function processes each group in one task. These operators instead range-partition the rows
evenly, process the partitions in parallel, and combine the results using per-partition summary rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fieldwork.operators.joins import skew_safe_join
from fieldwork.session import materialize, get_shuffle_partitions

_NUMBERS_PER_CHUNK = 100_000


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort rows, adding a partition ID (``_slice``) and a row ID (``_slot``).

    Row IDs are consecutive within a partition. Spark samples the data to pick range boundaries, so the
    result is materialized: every downstream use and retry must see the same partitions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )


def _preceding_partitions_window(group_cols: Sequence[str]) -> WindowSpec:
    """Return a window over a group's summary rows from preceding partitions (at most one per partition)."""
    return (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number as ``output_col``, sorted by ``order`` per group, or globally if ungrouped.

    If ``size_col`` is given, also add a column with the group's row count.
    """
    keys = list(group_cols) or ["_all"]
    partitioned = _range_partition(
        df if group_cols else df.withColumn("_all", F.lit(0)), [*group_cols, *order]
    )
    preceding_count = F.zeroifnull(
        F.sum("_rows").over(_preceding_partitions_window(keys))
    )
    size_exprs = (
        {size_col: F.sum("_rows").over(Window.partitionBy(*keys))} if size_col else {}
    )
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_slot").alias("_first_slot"))
        .withColumns(
            {"_shift": preceding_count + 1 - F.col("_first_slot"), **size_exprs}
        )
    )
    if not group_cols:
        # Safe to broadcast: there is exactly one row per partition.
        offsets = F.broadcast(offsets)
    return skew_safe_join(
        partitioned, offsets, [*keys, "_slice"], null_safe=True
    ).select(
        *df.columns, (F.col("_slot") + F.col("_shift")).alias(output_col), *size_exprs
    )


def running_min(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Replace each of ``columns`` with its running minimum within the group, including the current row."""
    partitioned = _range_partition(
        df if group_cols else df.withColumn("_all", F.lit(0)), [*group_cols, *order]
    )
    group_cols = list(group_cols) or ["_all"]
    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    preceding_mins = F.broadcast(
        partitioned.groupBy(*group_cols, "_slice")
        .agg(
            *(
                F.min(F.min(c))
                .over(_preceding_partitions_window(group_cols))
                .alias(f"_carried_{c}")
                for c in columns
            )
        )
        .dropna(how="all", subset=[f"_carried_{c}" for c in columns])
    )
    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        skew_safe_join(
            partitioned, preceding_mins, [*group_cols, "_slice"], null_safe=True
        )
        .withColumns(
            {
                c: F.least(F.min(c).over(running_window), f"_carried_{c}")
                for c in columns
            }
        )
        .select(*df.columns)
    )


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values, averaging the middle two for even counts.

    Unlike the built-in aggregate, this never buffers a group's values in a single task's memory.
    """
    return (
        number_rows(
            df.select(*group_cols, value_col).dropna(subset=[value_col]),
            group_cols,
            [value_col],
            "_rank",
            "_size",
        )
        .filter((2 * F.col("_rank") - F.col("_size")).between(0, 2))
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias(output_col))
    )


def number_inserts(
    existing: DataFrame,
    inserts: DataFrame,
    order: Sequence[Column | str],
    sheet_keys: Sequence[str] = (),
    preamble_rows: int = 0,
) -> DataFrame:
    """Assign each insert a ``row_seq``, continuing from the maximum in ``existing``.

    Each sheet, identified by ``sheet_keys``, is numbered independently and always after its preamble.
    ``row_seq`` is null if it would overflow a 64-bit integer.
    """
    numbered = number_rows(inserts, sheet_keys, order, "_insert_no")
    max_row_seqs = existing.groupBy(*sheet_keys).agg(
        F.max("row_seq").alias("_last_row")
    )
    if sheet_keys:
        numbered = skew_safe_join(numbered, max_row_seqs, sheet_keys)
    else:
        numbered = numbered.withColumn("_last_row", max_row_seqs.scalar())
    row_seq = F.try_add(F.greatest("_last_row", F.lit(preamble_rows)), "_insert_no")
    return numbered.withColumn("row_seq", row_seq).drop("_insert_no", "_last_row")


def append_inserts(
    existing: DataFrame,
    inserts: DataFrame,
    order: Sequence[Column | str],
    sheet_keys: Sequence[str] = (),
    preamble_rows: int = 0,
) -> DataFrame:
    """Append the output of ``number_inserts`` to ``existing``, dropping extra columns such as sort keys."""
    return existing.union(
        number_inserts(existing, inserts, order, sheet_keys, preamble_rows).select(
            *existing.columns
        )
    )


def expand_ranges(
    df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Explode each inclusive range into one row per integer, in chunks to distribute the work across tasks."""
    chunks = df.withColumn(
        "_from", F.explode(F.sequence(start_col, end_col, F.lit(_NUMBERS_PER_CHUNK)))
    )
    chunk_end = F.least(F.col("_from") + (_NUMBERS_PER_CHUNK - 1), end_col)
    return (
        chunks.repartition(get_shuffle_partitions(df), "_from", end_col)
        .withColumn(output_col, F.explode(F.sequence("_from", chunk_end)))
        .drop("_from")
    )


def sort_report(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort a report in ascending order, nulls last."""
    return df.orderBy(*(F.asc_nulls_last(column) for column in sort_cols))
