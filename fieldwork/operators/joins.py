"""Join helpers that handle skewed keys."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.session import materialize

# Broadcast size limit for ``filter_by_keys`` and the estimated overhead per key, excluding its text.
MAX_BROADCAST_BYTES = 128 * 1024**2
_BYTES_PER_KEY = 96


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup`` table with few rows per key.

    Spark broadcasts ``lookup`` only if it is under the broadcast threshold. Otherwise adaptive query
    execution splits each skewed partition of ``df`` across tasks. That requires both sides to be
    shuffled specifically for this join, which is not the case if ``lookup`` was just aggregated by
    the same keys. Adding a hash of the keys to the join condition forces dedicated shuffles.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    left_keys = [F.col(key) for key in keys]
    right_keys = [F.col(key_aliases[key]).cast(df.schema[key].dataType) for key in keys]
    key_conditions = [
        a.eqNullSafe(b) if null_safe else a == b for a, b in zip(left_keys, right_keys)
    ]
    # Derive the seed from the lookup's column names so consecutive joins do not share a shuffle either.
    seed = F.lit(zlib.crc32(",".join(lookup.columns).encode()))
    join_conditions = [
        F.xxhash64(seed, *left_keys) == F.xxhash64(seed, *right_keys),
        *key_conditions,
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def distinct_keys(df: DataFrame) -> DataFrame:
    """Deduplicate rows for the right side of a semi or anti join.

    Spark optimises away a plain ``distinct`` there and then sends all duplicates of a key to one task.
    """
    return df.groupBy(*df.columns).count().filter(F.col("count") > 0).drop("count")


def filter_by_keys(
    df: DataFrame, batch_keys: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Filter a large stored table to the rows matching ``batch_keys``, using a null-safe semi join.

    Key statistics are computed first. A range filter on the first key column enables file skipping.
    Keys within ``max_broadcast_bytes`` are broadcast, so a small batch never shuffles the whole table.
    """
    unique_keys = materialize(distinct_keys(batch_keys))
    leading_key = F.col(batch_keys.columns[0])
    key_bytes = F.octet_length(F.concat_ws("", *batch_keys.columns)) + _BYTES_PER_KEY
    total_bytes, min_key, max_key = unique_keys.agg(
        F.zeroifnull(F.sum(key_bytes)), F.min(leading_key), F.max(leading_key)
    ).first()
    if total_bytes <= max_broadcast_bytes:
        unique_keys = F.broadcast(unique_keys)
    rows_in_range = df.filter(
        leading_key.isNull() | leading_key.between(min_key, max_key)
    )
    return skew_safe_join(
        rows_in_range, unique_keys, batch_keys.columns, "left_semi", null_safe=True
    )
