"""Exact deduplication with content-defined chunking, using only DataFrame functions.

Each text is split at content-defined boundaries. Every distinct chunk is shuffled once to check
for hash collisions. A document is then represented by its *recipe*, the ordered list of its chunk
IDs, so documents with equal recipes have identical text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.corpus import (
    DOCUMENT_KEY,
    broadcast_if_small,
    select_kept_documents,
    text_digest,
    text_or_empty,
)
from fieldwork.llm.expressions import index_range, join_range, let, find_all_matches
from fieldwork.operators.joins import skew_safe_join
from fieldwork.session import materialize

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

# A piece ends before the next full stop or newline, or after 256 characters. Pieces cover the text without overlap.
_PIECE_PATTERN = r"(?s).[^.\n]{0,255}+"
PIECES_PER_CHUNK = 16


def split_content_defined_chunks(
    text: Column, pieces_per_chunk: int = PIECES_PER_CHUNK
) -> Column:
    """Split text into chunks that concatenate back to the original. Empty text produces one empty chunk.

    A chunk starts at each piece whose hash is divisible by ``pieces_per_chunk``, so an edit only
    affects the chunks around it.
    """

    def build_chunks(pieces: Column) -> Column:
        boundaries = F.filter(
            index_range(F.lit(1), F.size(pieces)),
            lambda index: F.xxhash64(pieces[index]) % pieces_per_chunk == 0,
        )
        return let(
            boundaries,
            lambda offsets: F.zip_with(
                F.concat(F.array(F.lit(0)), offsets),
                F.concat(offsets, F.array(F.size(pieces))),
                lambda start, stop: join_range(pieces, start, stop),
            ),
        )

    # A regex cannot match invalid UTF-8 bytes, so text containing them is kept as a single chunk.
    return F.when(
        F.is_valid_utf8(text), let(find_all_matches(text, _PIECE_PATTERN), build_chunks)
    ).otherwise(F.array(text))


def _resolve_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Compare chunks sharing a hash byte for byte and number the collisions. Return hash, variant and chunk."""
    chunks_by_hash = chunks.groupBy("hash").agg(F.collect_set("chunk").alias("chunks"))
    return chunks_by_hash.filter(F.size("chunks") > 1).select(
        "hash", F.posexplode(F.sort_array("chunks")).alias("variant", "chunk")
    )


def build_chunk_recipes(
    docs: DataFrame,
    pieces_per_chunk: int = PIECES_PER_CHUNK,
    chunk_hash: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Build each document's ``recipe``, an ordered list of collision-free ``(hash, variant)`` chunk IDs.

    Two chunks share an ID only if they are byte-identical, even with a weak ``chunk_hash``.
    Rows with the same ID and text in one input ``partition`` are aggregated and counted in ``copies``.
    """
    chunks = (
        docs.select(
            "doc_id",
            text_digest(),
            F.spark_partition_id().alias("partition"),
            split_content_defined_chunks(text_or_empty(), pieces_per_chunk).alias(
                "chunks"
            ),
        )
        .select(
            *DOCUMENT_KEY,
            "partition",
            F.posexplode_outer("chunks").alias("position", "chunk"),
        )
        .withColumn("hash", chunk_hash(F.col("chunk")))
    )
    variants = broadcast_if_small(materialize(_resolve_hash_collisions(chunks)))
    chunk_id = F.struct("hash", F.zeroifnull("variant").alias("variant")).alias(
        "identifier"
    )
    return (
        skew_safe_join(chunks, variants, ["hash", "chunk"])
        .groupBy(*DOCUMENT_KEY, "partition")
        .agg(
            F.sort_array(F.collect_set(F.struct("position", chunk_id)))[
                "identifier"
            ].alias("recipe"),
            F.count_if(F.col("position") == 0).alias("copies"),
        )
    )


def group_recipes(recipes: DataFrame) -> DataFrame:
    """Group by recipe and return doc_id, keep_id, group_size, kept, text_sha256 and n_chunks per original row."""
    recipes = materialize(recipes)
    row_key = F.struct("doc_id", "partition")
    groups = recipes.groupBy("recipe").agg(
        F.max(row_key).alias("keeper"), F.sum("copies").alias("group_size")
    )
    exploded = skew_safe_join(recipes, groups, ["recipe"]).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return exploded.select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        ((row_key == F.col("keeper")) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
        F.size("recipe").alias("n_chunks"),
    )


def find_exact_duplicates(
    docs: DataFrame, pieces_per_chunk: int = PIECES_PER_CHUNK
) -> DataFrame:
    """Return, per row, the largest ID with identical text (``keep_id``) and whether to retain the row (``kept``).

    Null and empty texts form one group. Exactly one row per group is kept, even if it has identical
    copies, which count towards ``group_size``. A null ID is kept only if its group has no non-null ID.
    Text length is unrestricted, other columns are ignored, and empty input returns no rows.
    """
    return group_recipes(build_chunk_recipes(docs, pieces_per_chunk))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text using ``find_exact_duplicates``, preserving all columns."""
    return select_kept_documents(docs, find_exact_duplicates(docs))
