"""Helpers for reading corpus tables, building document keys, and filtering and sampling documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators.joins import skew_safe_join
from fieldwork.session import materialize

# IDs may be null or duplicated, so the join key combines the ID with a hash of the text.
DOCUMENT_KEY = ("doc_id", "text_sha256")

MAX_BROADCAST_BYTES = 32 * 1024**2
_ROW_OVERHEAD_BYTES = 64


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_digest() -> Column:
    """Return the ``text_sha256`` column of the document key."""
    return F.sha2(text_or_empty(), 256).alias("text_sha256")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, which is never used for training. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if its estimated size is at most ``max_bytes``."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    estimated_bytes = df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    return F.broadcast(df) if estimated_bytes <= max_bytes else df


def _pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select the document key and the full row, nested in a struct to avoid column name collisions."""
    return docs.select("doc_id", text_digest(), F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``exclusions`` by document key. No text is shuffled if the keys fit in a broadcast."""
    keys = broadcast_if_small(materialize(exclusions.select(*DOCUMENT_KEY).distinct()))
    return skew_safe_join(
        _pack_rows_with_key(docs), keys, DOCUMENT_KEY, "left_anti", null_safe=True
    ).select("row.*")


def select_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per key marked ``kept`` in ``keep_flags``, which has one row per input row.

    Among rows with the same ID and text, the one whose JSON representation sorts first is kept.
    """
    key_stats = keep_flags.groupBy(*DOCUMENT_KEY).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialize(key_stats.filter(~F.col("kept") | (F.col("rows") > 1)))
    duplicate_keys = broadcast_if_small(
        affected_keys.filter("kept").select(*DOCUMENT_KEY)
    )
    deduplicated = (
        skew_safe_join(
            _pack_rows_with_key(docs),
            duplicate_keys,
            DOCUMENT_KEY,
            "left_semi",
            null_safe=True,
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return exclude_documents(docs, affected_keys).union(deduplicated.select("row.*"))


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by ID hash, returning doc_id, label, text and ``extra_cols``.

    Null IDs, null labels and labels with no matching document are dropped. If an ID has multiple
    labels or rows, the maximum label and the row whose text sorts last are used.
    """
    valid_labels = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max((F.col(label_col).cast("int") > 0).cast("int")).alias("label"))
    )
    valid_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    # Downsample first to keep the final top-k small regardless of the partition count.
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
    candidates = valid_labels.filter(
        sample_key <= (2 * max_rows + 100) / max(valid_labels.count(), 1)
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_rows)
    content = F.struct(text_or_empty().alias("text"), *extra_cols).alias("content")
    return (
        docs.select("doc_id", content)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("content").alias("content"))
        .select("doc_id", "label", "content.*")
    )
